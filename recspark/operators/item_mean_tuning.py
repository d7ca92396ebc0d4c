"""Tuning loops driven by the mean-rating stand-in predictor.

The predictor's only parameter is the damping d in sum(rating) / (count + d). All configurations are
scored in one pass: the validation rows are joined to the item statistics once, then fanned out per
configuration, and the metric is computed grouped by configuration (and fold).

For k-fold sets, the per-fold training statistics come from one aggregate. Each row is train in every
fold except the one where it is validation (test rows are never train), so an item's fold-i training sum
is its total minus the part held out in fold i.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.columns import DEFAULT, Columns
from recspark.functions.exact import exact_avg
from recspark.operators import ranking
from recspark.operators.scoring import COUNT, SUM, item_stats, join_stats
from recspark.operators.splits import with_fold_validation_group
from recspark.operators.tuning import mark_best


def damping_grid(spark: SparkSession, dampings: Sequence[float]) -> DataFrame:
    """(config_id, damping) in grid order."""
    if not dampings or any(d < 0 for d in dampings):
        raise ValueError("dampings must be a non-empty list of non-negative numbers")
    schema = T.StructType([T.StructField("config_id", T.IntegerType()), T.StructField("damping", T.DoubleType())])
    return spark.createDataFrame([(i, float(d)) for i, d in enumerate(dampings)], schema)


def _fan_out(joined: DataFrame, dampings: Sequence[float], cols: Columns, by: Sequence[str]) -> DataFrame:
    configs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("config_id"), F.lit(float(d)).alias("damping")) for i, d in enumerate(dampings)])
    ).alias("c")
    fanned = joined.select(*by, cols.user, cols.item, cols.rating, SUM, COUNT, configs)
    return fanned.select(
        *by, F.col("c.config_id").alias("config_id"), cols.user, cols.item, cols.rating,
        (F.col(SUM) / (F.col(COUNT) + F.col("c.damping"))).alias(cols.prediction),
    )


def holdout_grid(
    train: DataFrame,
    validation: DataFrame,
    dampings: Sequence[float],
    metric: str = "rmse",
    k: int = 10,
    cols: Columns = DEFAULT,
) -> DataFrame:
    """(config_id, damping, score, is_best) for each damping, scored on the validation rows."""
    direction = ranking.check_metric(metric)
    spark = train.sparkSession
    grid = damping_grid(spark, dampings)
    scored = _fan_out(join_stats(validation, item_stats(train, cols), cols), dampings, cols, ())
    scores = ranking.evaluate(scored, metric, k, cols, by=("config_id",)).withColumnRenamed("value", "score")
    table = grid.join(scores, "config_id", "left")
    return mark_best(table, "score", "config_id", direction).select("config_id", "damping", "score", "is_best")


def kfold_stats(rows: DataFrame, n_folds: int, seed: int, cols: Columns = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Per-(fold, item) training statistics and the validation rows with their fold, from one pass.

    ``rows`` is the unfolded interaction table (non-null users). Returns (stats, validation).
    """
    tagged = with_fold_validation_group(rows, "_vg", cols.user, cols.item, n_folds, seed).where(F.col("_vg").isNotNull())
    rated = tagged.where(F.col(cols.item).isNotNull() & F.col(cols.rating).isNotNull())
    parts = [F.sum(cols.rating).cast("double").alias("_s"), F.count(F.lit(1)).alias("_n")]
    for i in range(n_folds):
        parts.append(F.coalesce(F.sum(F.when(F.col("_vg") == i, F.col(cols.rating))), F.lit(0)).cast("double").alias(f"_s{i}"))
        parts.append(F.count(F.when(F.col("_vg") == i, True)).alias(f"_n{i}"))
    totals = rated.groupBy(cols.item).agg(*parts)
    per_fold = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("fold"), (F.col("_s") - F.col(f"_s{i}")).alias("s"), (F.col("_n") - F.col(f"_n{i}")).alias("n"))
                for i in range(n_folds)
            ]
        )
    ).alias("f")
    stats = (
        totals.select(cols.item, per_fold)
        .select(F.col("f.fold").alias("fold"), cols.item, F.col("f.s").alias(SUM), F.col("f.n").alias(COUNT))
        .where(F.col(COUNT) > 0)
    )
    validation = tagged.where(F.col("_vg") >= 0).withColumn("fold", F.col("_vg")).drop("_vg")
    return stats, validation


def kfold_grid_scores(
    rows: DataFrame,
    n_folds: int,
    seed: int,
    dampings: Sequence[float],
    metric: str = "rmse",
    k: int = 10,
    cols: Columns = DEFAULT,
) -> DataFrame:
    """(config_id, damping, fold, score): each damping scored on each fold's validation rows."""
    ranking.check_metric(metric)
    if n_folds < 2:
        raise ValueError("k-fold tuning needs at least 2 folds")
    spark = rows.sparkSession
    stats, validation = kfold_stats(rows.where(F.col(cols.user).isNotNull()), n_folds, seed, cols)
    joined = join_stats(validation, stats, cols, by=("fold",))
    scored = _fan_out(joined, dampings, cols, ("fold",))
    scores = ranking.evaluate(scored, metric, k, cols, by=("config_id", "fold")).withColumnRenamed("value", "score")
    cells = _grid_by_fold(spark, dampings, n_folds)
    return cells.join(scores, ["config_id", "fold"], "left").select("config_id", "damping", "fold", "score")


def _grid_by_fold(spark: SparkSession, dampings: Sequence[float], n_folds: int) -> DataFrame:
    schema = T.StructType(
        [T.StructField("config_id", T.IntegerType()), T.StructField("damping", T.DoubleType()), T.StructField("fold", T.IntegerType())]
    )
    return spark.createDataFrame(
        [(i, float(d), f) for i, d in enumerate(dampings) for f in range(n_folds)], schema
    )


def fold_means(fold_scores: DataFrame, direction: str) -> DataFrame:
    """(config_id, damping, mean_score, n_folds, is_best) from per-fold scores; null folds are skipped."""
    means = fold_scores.groupBy("config_id", "damping").agg(
        exact_avg(F.col("score")).alias("mean_score"), F.count("score").cast("int").alias("n_folds")
    )
    return mark_best(means, "mean_score", "config_id", direction).select(
        "config_id", "damping", "mean_score", "n_folds", "is_best"
    )
