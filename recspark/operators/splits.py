"""Reproducible train / validation / test labels at user level, k-fold sets and exact per-user halves.

All hash-based splits are per-row expressions over seeded uniform values, so labelling a table is a
projection: no shuffle, no collect of user ids to the driver, and the same labels on any partitioning.

- g = u('split', user) assigns users: train below 0.6, validation below 0.8, test above.
- h = u('holdout', user, item) holds out about half of a validation or test user's rows; the rest go to
  train so the model learns a factor for that user. Hashing on (user, item) keeps repeated rows of a pair
  on the same side, so row counts are conserved.
- group = floor(k * u('fold', user)) assigns non-test users to one of k folds.

Exact halves (alternate positions in a stated order) need row positions within each user; they are
computed with range partitioning and carried counts (``recspark.plans.ordering``), so a user with a very
large number of rows is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.functions.hashing import (
    DEFAULT_SEED,
    SALT_FOLD,
    SALT_HOLDOUT,
    SALT_SHUFFLE,
    SALT_SPLIT,
    seeded_below,
    seeded_uniform,
)
from recspark.operators.encoding import key_counts
from recspark.plans.ordering import positions_within
from recspark.plans.rows import computed_once
from recspark.plans.skew import hot_keys, salted_join

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def _label(g: Column, train: float, validation: float) -> Column:
    return (
        F.when(g < F.lit(train), F.lit(TRAIN))
        .when(g < F.lit(train + validation), F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )


def _check_weights(train: float, validation: float) -> None:
    if train < 0 or validation < 0 or train + validation > 1:
        raise ValueError("weights must be non-negative and sum to at most 1")


def user_split(user: str = "user_id", seed: int = DEFAULT_SEED, train: float = 0.6, validation: float = 0.2) -> Column:
    """The user-level label: 'train', 'validation' or 'test' by cumulative weights."""
    _check_weights(train, validation)
    return _label(seeded_uniform(SALT_SPLIT, user, seed=seed), train, validation)


def held_out(user: str = "user_id", item: str = "book_id", seed: int = DEFAULT_SEED, share: float = 0.5) -> Column:
    """True for rows held out from a user: u('holdout', user, item) < share (null item as empty text)."""
    return seeded_below(share, SALT_HOLDOUT, user, item, seed=seed)


# The user's hash and the label are columns of their own that are computed once for each row, whatever is filtered by them
# later. The hash that holds rows out is named once in a label, and only computed where the user's hash leaves it open.
_G, _H, _GROUP = "_g", "_h", "_group"


def split_users(
    df: DataFrame, seed: int = DEFAULT_SEED, user: str = "user_id", train: float = 0.6, validation: float = 0.2
) -> DataFrame:
    """(user, split) for every distinct non-null user; what the two weights leave is test."""
    users = df.select(user).where(F.col(user).isNotNull()).distinct()
    return users.select(user, user_split(user, seed, train, validation).alias("split"))


def holdout_rows(df: DataFrame, users_split: str, seed: int = DEFAULT_SEED, user: str = "user_id", item: str = "book_id") -> DataFrame:
    """Rows of the users whose user-level label is ``users_split``, with a ``held_out`` flag."""
    mine = df.where(F.col(user).isNotNull() & (user_split(user, seed) == users_split))
    return mine.withColumn("held_out", held_out(user, item, seed))


def holdout_of_users(
    df: DataFrame, users: DataFrame, seed: int = DEFAULT_SEED, user: str = "user_id", item: str = "book_id"
) -> DataFrame:
    """Rows of the users listed in the table ``users``, with a ``held_out`` flag that is true for about half of each."""
    hot = hot_keys(key_counts(df, user), [user], "_rows")
    return salted_join(df, users.select(user), [user], "left_semi", hot=hot).withColumn("held_out", held_out(user, item, seed))


def train_val_test(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    user: str = "user_id",
    item: str = "book_id",
    train: float = 0.6,
    validation: float = 0.2,
) -> DataFrame:
    """Every row with a non-null user, labelled train, validation or test in a new ``split`` column.

    Expected row shares are 80/10/10: held-out halves of validation and test users, the rest train.
    """
    _check_weights(train, validation)
    hashed = computed_once(df.where(F.col(user).isNotNull()), _G, seeded_uniform(SALT_SPLIT, user, seed=seed))
    label = _label(F.col(_G), train, validation)
    split = F.when((label != TRAIN) & held_out(user, item, seed), label).otherwise(F.lit(TRAIN))
    return computed_once(hashed, "split", split).drop(_G)


def _fold_hashes(df: DataFrame, user: str, item: str, k: int, seed: int) -> DataFrame:
    return (
        df.withColumn(_G, seeded_uniform(SALT_SPLIT, user, seed=seed))
        .withColumn(_H, held_out(user, item, seed))
        .withColumn(_GROUP, F.floor(F.lit(float(k)) * seeded_uniform(SALT_FOLD, user, seed=seed)).cast("int"))
    )


def kfold_split(df: DataFrame, k: int = 4, seed: int = DEFAULT_SEED, user: str = "user_id", item: str = "book_id", test: float = 0.2) -> DataFrame:
    """Every row with a non-null user once per fold 0..k-1, labelled in a ``split`` column, ``fold`` first.

    One test group (u('split') >= 1 - test) is shared by all folds. The other users fall in k groups of
    equal expected size; in fold i the held-out half of group i is validation. Everything else is train.
    The hashes are computed once per input row, before the row is repeated for each fold.
    """
    if k < 2:
        raise ValueError("k-fold splitting needs at least 2 folds")
    hashed = _fold_hashes(df.where(F.col(user).isNotNull()), user, item, k, seed)
    folds = hashed.select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"), *df.columns, _G, _H, _GROUP)
    h = F.col(_H)
    split = (
        F.when(F.col(_G) >= F.lit(1.0 - test), F.when(h, F.lit(TEST)).otherwise(F.lit(TRAIN)))
        .when((F.col(_GROUP) == F.col("fold")) & h, F.lit(VALIDATION))
        .otherwise(F.lit(TRAIN))
    )
    return folds.withColumn("split", split).drop(_G, _H, _GROUP)


def with_fold_validation_group(
    df: DataFrame, name: str, user: str = "user_id", item: str = "book_id", k: int = 4, seed: int = DEFAULT_SEED, test: float = 0.2
) -> DataFrame:
    """Add ``name``: the fold in which a row is validation, -1 when it is train in every fold, null when test.

    Lets fold-wise statistics be computed from one pass: a row is train in fold i unless this equals i.
    """
    group = F.floor(F.lit(float(k)) * seeded_uniform(SALT_FOLD, user, seed=seed)).cast("int")
    validates = F.when(seeded_uniform(SALT_SPLIT, user, seed=seed) < F.lit(1.0 - test), group)
    return computed_once(df, name, F.when(held_out(user, item, seed), validates).otherwise(F.lit(-1)))


def refit_split(labelled: DataFrame) -> DataFrame:
    """Everything outside test becomes train; test stays test."""
    return labelled.withColumn("split", F.when(F.col("split") == TEST, F.lit(TEST)).otherwise(F.lit(TRAIN)))


def alternating_split(
    df: DataFrame,
    order: list[Column | str] | None = None,
    user: str = "user_id",
    columns: list[str] | None = None,
) -> DataFrame:
    """Exact halves of each user's rows: ``position`` 1..n in ``order`` and ``half`` 'even' or 'odd'.

    The default order is all other columns ascending, nulls first. A user with n rows gets floor(n / 2)
    even and ceil(n / 2) odd rows.
    """
    cols = columns or [c for c in df.columns if c != user]
    order = order or [F.col(c).asc_nulls_first() for c in cols]
    base = df.where(F.col(user).isNotNull())
    numbered = positions_within(base, [user], order, name="position")
    return numbered.withColumn("half", F.when(F.col("position") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")))


def alternating_split_shuffled(
    df: DataFrame, seed: int = DEFAULT_SEED, user: str = "user_id", item: str = "book_id"
) -> DataFrame:
    """Exact halves in a seeded random order: u('shuffle', user, item) first, then the row's columns."""
    cols = [c for c in df.columns if c != user]
    hashed = df.withColumn(_H, seeded_uniform(SALT_SHUFFLE, user, item, seed=seed))
    order = [F.col(_H).asc()] + [F.col(c).asc_nulls_first() for c in cols]
    return alternating_split(hashed, order=order, user=user, columns=cols).drop(_H)


def holdout_exact_half(
    df: DataFrame, seed: int = DEFAULT_SEED, user: str = "user_id", train: float = 0.6, validation: float = 0.2
) -> DataFrame:
    """Train / validation / test labels where held-out users give up exactly their even positions."""
    _check_weights(train, validation)
    halves = alternating_split(df, user=user).withColumn(_G, seeded_uniform(SALT_SPLIT, user, seed=seed))
    label = _label(F.col(_G), train, validation)
    split = F.when((label != TRAIN) & (F.col("half") == "even"), label).otherwise(F.lit(TRAIN))
    return halves.withColumn("split", split).drop("position", "half", _G)
