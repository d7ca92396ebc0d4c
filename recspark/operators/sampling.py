"""Reproducible user samples.

A user is in a sample of fraction f when u('sample', user) < f (see ``recspark.functions.hashing``). The
test is a per-row expression, so sampling needs no shuffle, keeps each user whole, gives the same users on
every partitioning, and a larger fraction always keeps a superset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.functions.hashing import DEFAULT_SEED, SALT_SAMPLE, seeded_uniform
from recspark.operators.activity import keep_active, rows_per_user


def _check_fraction(fraction: float) -> None:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")


def in_sample(user: str, fraction: float, seed: int = DEFAULT_SEED):
    """Predicate: the user is in the seeded sample of the given fraction (never for a null user)."""
    return F.col(user).isNotNull() & (seeded_uniform(SALT_SAMPLE, user, seed=seed) < F.lit(float(fraction)))


def sample_users(df: DataFrame, fraction: float = 0.25, seed: int = DEFAULT_SEED, user: str = "user_id") -> DataFrame:
    """All rows of a seeded fraction of the users, columns unchanged."""
    _check_fraction(fraction)
    return df.where(in_sample(user, fraction, seed))


def active_subset(
    df: DataFrame,
    threshold: int = 20,
    fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
    user: str = "user_id",
) -> DataFrame:
    """All rows of sampled users that have at least ``threshold`` rows in the whole table.

    The sample is applied first: both conditions act on whole users, so they commute, and counting only
    the sampled users' rows shrinks the aggregate and the join by the sample fraction.
    """
    _check_fraction(fraction)
    return keep_active(sample_users(df, fraction, seed, user), threshold, user=user)


def subset_sizes(
    df: DataFrame,
    threshold: int,
    fractions: Sequence[float],
    seed: int = DEFAULT_SEED,
    user: str = "user_id",
) -> DataFrame:
    """Rows and users of the active subset at several fractions, from one per-user aggregate.

    Because samples are nested, each user is counted in every fraction above its hash value.
    """
    for f in fractions:
        _check_fraction(f)
    counts = rows_per_user(df, user).where(F.col("n_rows") >= threshold)
    u = seeded_uniform(SALT_SAMPLE, user, seed=seed)
    figures = []
    for i, f in enumerate(fractions):
        inside = u < F.lit(float(f))
        figures.append(F.coalesce(F.sum(F.when(inside, F.col("n_rows"))), F.lit(0)).cast("long").alias(f"r{i}"))
        figures.append(F.count(F.when(inside, True)).alias(f"u{i}"))
    wide = counts.agg(*figures)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(f)).alias("fraction"),
                    F.col(f"r{i}").alias("n_rows"),
                    F.col(f"u{i}").alias("n_users"),
                )
                for i, f in enumerate(fractions)
            ]
        )
    ).alias("s")
    return wide.select(rows).select("s.fraction", "s.n_rows", "s.n_users")
