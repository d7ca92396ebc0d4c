"""Joins that stay balanced when a few keys hold a large share of the rows.

Interaction logs are heavily skewed: a single bulk-import account or a handful of popular items can hold a
tenth of all rows or more. A plain shuffle join sends every row of such a key to one task. ``salted_join``
spreads the large side's rows of each hot key over several buckets and copies the small side's rows of that
key into every bucket, so each task receives a bounded slice.

Hot keys come from a per-key count table the caller usually has already (an activity count, an item's
training count). A key is hot from a row budget on, or from a fixed share of all rows where that is more. Fewer keys than
one over that share can reach it, which bounds the table that is broadcast without leaving any hot key out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is split once it holds more rows than one task should process.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Upper bound on the number of hot keys broadcast to every task.
DEFAULT_MAX_HOT_KEYS = 10_000

_HOT = "_hot_buckets"
_SALT = "_salt"


def hot_keys(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """All keys with more rows than ``rows_per_bucket`` and than 1 / ``max_keys`` of the total, with their bucket counts.

    Fewer than ``max_keys`` keys can have that share of the rows, so the result is safe to broadcast.
    A key with n rows gets ceil(n / rows_per_bucket) buckets.
    """
    if rows_per_bucket < 1 or max_keys < 1:
        raise ValueError("rows_per_bucket and max_keys must be positive")
    share = counts.agg(F.sum(count_col) / max_keys).scalar()
    return counts.where((F.col(count_col) > rows_per_bucket) & (F.col(count_col) > share)).select(
        *keys, F.ceil(F.col(count_col) / F.lit(rows_per_bucket)).cast("int").alias(_HOT)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``on``, spreading the rows of hot keys over several buckets.

    ``hot`` is the output of ``hot_keys``; its key columns must be a subset of ``on``. ``how`` may be inner,
    left, left_semi or left_anti (the large side is the left side). Without hot keys this is a plain join.
    Rows with a null key behave exactly as in a plain join. The result has the columns of the plain join.
    """
    on = list(on)
    if hot is None:
        return big.join(small, on, how)
    hot_on = [c for c in hot.columns if c != _HOT]
    if not set(hot_on) <= set(on):
        raise ValueError("hot key columns must be join columns")
    tag = F.broadcast(hot)
    # Large side: a deterministic bucket from a hash of the whole row, only for hot keys.
    big_cols = big.columns
    big_tagged = big.join(tag, hot_on, "left").select(
        *big_cols,
        F.when(
            F.col(_HOT).isNotNull(),
            F.pmod(F.xxhash64(*[F.col(c) for c in big_cols]), F.col(_HOT)),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias(_SALT),
    )
    # Small side: one copy of each hot key's rows per bucket.
    small_cols = small.columns
    small_tagged = small.join(tag, hot_on, "left").select(
        *small_cols,
        F.explode(
            F.when(F.col(_HOT).isNotNull(), F.sequence(F.lit(0), F.col(_HOT) - 1)).otherwise(
                F.array(F.lit(0))
            )
        ).alias(_SALT),
    )
    joined = big_tagged.join(small_tagged, on + [_SALT], how)
    return joined.drop(_SALT)
