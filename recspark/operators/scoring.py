"""A stand-in predictor: the item's mean training rating, optionally damped.

prediction(item) = sum(rating) / (count + damping) over the training rows of the item with a non-null
rating. Its scores are exact in SQL, so the metric and tuning code can be checked end to end without a
fitted model. Rows are scored by joining to the per-item statistics; popular items are salted so that
their rows spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.columns import DEFAULT, Columns
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join

SUM, COUNT = "_rating_sum", "_rating_count"


def item_stats(train: DataFrame, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """(by..., item, rating sum, rating count) over training rows with non-null item and rating."""
    rated = train.where(F.col(cols.item).isNotNull() & F.col(cols.rating).isNotNull())
    return rated.groupBy(*by, cols.item).agg(
        F.sum(cols.rating).cast("double").alias(SUM), F.count(F.lit(1)).alias(COUNT)
    )


def _scorable(rows: DataFrame, cols: Columns) -> DataFrame:
    return rows.where(F.col(cols.item).isNotNull() & F.col(cols.rating).isNotNull())


def join_stats(
    rows: DataFrame,
    stats: DataFrame,
    cols: Columns = DEFAULT,
    by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows with non-null item and rating that have item statistics, with the statistics attached."""
    keys = list(by) + [cols.item]
    hot = hot_keys(stats, keys, COUNT, rows_per_bucket)
    return salted_join(_scorable(rows, cols), stats, keys, "inner", hot=hot)


def score_item_mean(
    train: DataFrame,
    rows: DataFrame,
    damping: float = 0.0,
    cols: Columns = DEFAULT,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """(user, item, rating, prediction) for the scorable rows whose item has training ratings."""
    if damping < 0:
        raise ValueError("damping must be non-negative")
    needed = rows.select(cols.user, cols.item, cols.rating)
    joined = join_stats(needed, item_stats(train, cols), cols, rows_per_bucket=rows_per_bucket)
    return joined.select(
        cols.user, cols.item, cols.rating,
        (F.col(SUM) / (F.col(COUNT) + F.lit(float(damping)))).alias(cols.prediction),
    )


def scored_row_counts(train: DataFrame, test: DataFrame, cols: Columns = DEFAULT) -> DataFrame:
    """One row: test rows, those with a null item or rating, cold ones (item never rated in train), scored.

    Test rows are counted by item before they meet the training items, so a very popular item is one row in the join.
    """
    known = item_stats(train, cols).select(cols.item, F.lit(True).alias("_known"))
    is_null = F.col(cols.item).isNull() | F.col(cols.rating).isNull()
    counts = test.groupBy(cols.item, is_null.alias("_null")).agg(F.count(F.lit(1)).alias("_n"))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0))
    return counts.join(known, cols.item, "left").agg(
        total(F.lit(True)).alias("n_test"),
        total(F.col("_null")).alias("n_null"),
        total(~F.col("_null") & F.col("_known").isNull()).alias("n_cold"),
        total(~F.col("_null") & F.col("_known").isNotNull()).alias("n_scored"),
    )
