"""Top-k selections and ranking and error metrics over scored rows.

Scored rows are (user, item, rating, prediction). For each user:

- P, the predicted list: rows whose prediction rank (1 + rows with a strictly greater prediction) is at most
  k, ordered by prediction descending, then item ascending. Ties at the cut keep more than k rows.
- R, the relevant set: distinct items of rows whose rating rank is at most k, ties kept.

hit(j) is 1 when the j-th entry of P is in R, and hits(j) its running sum. Per user, precision at k is
hits(min(k, |P|)) / k; average precision at k sums hit(j) hits(j) / j over j <= k and divides by
min(k, |R|); the uncut form sums over all of P and divides by |R|; NDCG at k divides the discounted hits
by the ideal discounted gain of min(k, |R|) hits. Each metric is the unweighted mean over users. RMSE, MAE
and R^2 pool the rows of P over all users.

Every function takes ``by``: extra grouping columns (a configuration id, a fold) so that many scored sets
are evaluated in one pass.

How the plans stay balanced when one user holds a large share of the rows:

- The prediction rank filter is a rank window with a limit, which Spark plans as a per-partition partial
  limit before the shuffle, so at most k rows plus ties per user and map task are shuffled.
- Ratings take few distinct values, so rating ranks are computed on per-(user, rating) counts, and the
  relevant set is "rating at or above the user's cut-off" with no window over raw rows.
- Membership of P's items in R uses per-(user, item) maximum ratings, joined on (user, item), a key with
  no heavy values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.columns import DEFAULT, Columns
from recspark.functions.exact import exact_avg, exact_sum
from recspark.plans.rows import materialize, one_row
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join

# Metric names and which direction is better.
DIRECTIONS = {
    "precisionAt": "higher",
    "meanAveragePrecision": "higher",
    "ndcgAt": "higher",
    "rmse": "lower",
    "mae": "lower",
    "r2": "higher",
}
RANKING_METRICS = ("precisionAt", "meanAveragePrecision", "ndcgAt")
ERROR_METRICS = ("rmse", "mae", "r2")


def check_metric(metric: str) -> str:
    """Raise ValueError for an unknown metric name; return its direction."""
    if metric not in DIRECTIONS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {sorted(DIRECTIONS)}")
    return DIRECTIONS[metric]


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def top_k_predicted(scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Rows with prediction rank at most k within their user, with the rank as ``pred_rank``."""
    _check_k(k)
    w = Window.partitionBy(*by, cols.user).orderBy(F.col(cols.prediction).desc())
    return scored.withColumn("pred_rank", F.rank().over(w)).where(F.col("pred_rank") <= k)


def rating_counts(scored: DataFrame, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by..., user, rating). Ratings take few values, so the partial aggregate is tiny."""
    return scored.groupBy(*by, cols.user, cols.rating).agg(F.count(F.lit(1)).alias("_n"))


def _ranked_values(counts: DataFrame, k: int, cols: Columns, by: Sequence[str]) -> DataFrame:
    above = Window.partitionBy(*by, cols.user).orderBy(F.col(cols.rating).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = counts.withColumn(
        "rating_rank", (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int")
    )
    return ranked.where(F.col("rating_rank") <= k)


def rating_cutoffs(scored: DataFrame, k: int, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., user, rating) value with rating rank at most k: the rank, from per-value row counts."""
    return _ranked_values(rating_counts(scored, cols, by), k, cols, by)


def top_k_rated(
    scored: DataFrame,
    k: int = 10,
    cols: Columns = DEFAULT,
    by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Rows with rating rank at most k within their user, with the rank as ``rating_rank``."""
    _check_k(k)
    keep = rating_cutoffs(scored, k, cols, by)
    per_user = keep.groupBy(*by, cols.user).agg(F.sum("_n").alias("_rows"))
    hot = hot_keys(per_user, list(by) + [cols.user], "_rows", rows_per_bucket)
    kept = salted_join(
        scored, keep.select(*by, cols.user, cols.rating, "rating_rank"), list(by) + [cols.user, cols.rating],
        "inner", hot=hot,
    )
    return kept.select(*scored.columns, "rating_rank")


def ranked_lists(scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """One row per user: ``predicted`` (P's items in order) and ``relevant`` (top-rated items in order).

    The relevant list holds every top-rated row's item, ordered by rating descending then item ascending;
    repeated rows give repeated entries. It is built for inspection; the metrics never materialise it.
    """
    keys = list(by) + [cols.user]
    pred = top_k_predicted(scored, k, cols, by).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct((-F.col(cols.prediction)).alias("p"), F.col(cols.item).alias("i")))).alias("_p")
    )
    rel = top_k_rated(scored, k, cols, by).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct((-F.col(cols.rating)).alias("r"), F.col(cols.item).alias("i")))).alias("_r")
    )
    return pred.join(rel, keys, "full").select(
        *keys,
        F.transform(F.coalesce("_p", F.array()), lambda s: s["i"]).alias("predicted"),
        F.transform(F.coalesce("_r", F.array()), lambda s: s["i"]).alias("relevant"),
    )


def _ideal_dcg(m: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
        F.lit(0.0),
        lambda acc, j: acc + F.when(j <= m, F.lit(1.0) / F.log2(j + 1)).otherwise(F.lit(0.0)),
    )


def per_user_ranking(
    scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = (), top: DataFrame | None = None
) -> DataFrame:
    """Per user: n_scored, precision, average_precision (at k), average_precision_uncut and ndcg.

    ``top`` is the result of ``top_k_predicted``, if there is one already.

    Reads the scored rows three times: the top-k window (shuffling at most k rows plus ties per user and
    map task), the per-(user, rating) counts (a tiny partial aggregate) and the per-(user, item) maximum
    rating (the one full shuffle, on a key without heavy values).
    """
    _check_k(k)
    keys = list(by) + [cols.user]
    top = top if top is not None else top_k_predicted(scored, k, cols, by)
    pos_w = Window.partitionBy(*keys).orderBy(F.col(cols.prediction).desc(), F.col(cols.item).asc())
    p_rows = top.select(*keys, cols.item, F.row_number().over(pos_w).alias("pos"))
    counts = rating_counts(scored, cols, by)
    n_scored = counts.groupBy(*keys).agg(F.sum("_n").alias("n_scored"))
    # An item is relevant when its highest rating reaches the user's cut-off rating.
    cut = _ranked_values(counts, k, cols, by).groupBy(*keys).agg(F.min(cols.rating).alias("_cut"))
    pair_max = scored.groupBy(*keys, cols.item).agg(F.max(cols.rating).alias("_maxr"))
    level = pair_max.groupBy(*keys, "_maxr").agg(F.count(F.lit(1)).alias("_items"))
    rel_size = (
        level.join(cut, keys)
        .where(F.col("_maxr") >= F.col("_cut"))
        .groupBy(*keys)
        .agg(F.sum("_items").alias("_rel"))
    )
    hits = (
        p_rows.join(pair_max, keys + [cols.item])
        .join(cut, keys)
        .withColumn("hit", F.when(F.col("_maxr") >= F.col("_cut"), F.lit(1)).otherwise(F.lit(0)))
    )
    run_w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("hits", F.sum("hit").over(run_w))
    in_k = F.col("pos") <= k
    gain = F.col("hit") * F.col("hits") / F.col("pos")
    per_user = hits.groupBy(*keys).agg(
        F.sum(F.when(in_k, F.col("hit")).otherwise(0)).alias("_hk"),
        exact_sum(F.when(in_k, gain).otherwise(0.0)).alias("_apk"),
        exact_sum(gain).alias("_ap"),
        exact_sum(F.when(in_k, F.col("hit") / F.log2(F.col("pos") + 1)).otherwise(0.0)).alias("_dcg"),
    )
    joined = per_user.join(rel_size, keys).join(n_scored, keys)
    rel = F.col("_rel")
    return joined.select(
        *keys,
        "n_scored",
        (F.col("_hk") / F.lit(float(k))).alias("precision"),
        (F.col("_apk").cast("double") / F.least(F.lit(k).cast("long"), rel)).alias("average_precision"),
        (F.col("_ap").cast("double") / rel).alias("average_precision_uncut"),
        (F.col("_dcg").cast("double") / _ideal_dcg(F.least(F.lit(k).cast("long"), rel).cast("int"))).alias("ndcg"),
    )


def ranking_metrics(
    scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = (), top: DataFrame | None = None
) -> DataFrame:
    """Per group of ``by``: the user means precisionAt, meanAveragePrecision, ndcgAt and the uncut MAP."""
    per_user = per_user_ranking(scored, k, cols, by, top)
    return per_user.groupBy(*by).agg(
        exact_avg(F.col("precision")).alias("precisionAt"),
        exact_avg(F.col("average_precision")).alias("meanAveragePrecision"),
        exact_avg(F.col("ndcg")).alias("ndcgAt"),
        exact_avg(F.col("average_precision_uncut")).alias("meanAveragePrecisionUncut"),
    )


def error_metrics(
    scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = (), top: DataFrame | None = None
) -> DataFrame:
    """Per group of ``by``: rmse, mae and r2 pooled over the rows of each user's predicted top k.

    r2 is null when there are no rows or all their ratings are equal.
    """
    rows = top if top is not None else top_k_predicted(scored, k, cols, by)
    err = F.col(cols.rating).cast("double") - F.col(cols.prediction).cast("double")
    whole = "decimal(38,0)"
    agg = rows.groupBy(*by).agg(
        exact_sum(err * err).alias("_sse"),
        exact_sum(F.abs(err)).alias("_sae"),
        F.count(F.lit(1)).cast(whole).alias("_n"),
        F.sum(F.col(cols.rating).cast(whole)).alias("_sr"),
        F.sum((F.col(cols.rating).cast("long") * F.col(cols.rating).cast("long")).cast(whole)).alias("_sr2"),
    )
    # n * total sum of squares, exact: n * sum(r^2) - (sum r)^2 over integer ratings.
    n_sst = F.col("_n") * F.col("_sr2") - F.col("_sr") * F.col("_sr")
    n = F.col("_n").cast("double")
    return agg.select(
        *by,
        F.sqrt(F.col("_sse").cast("double") / n).alias("rmse"),
        (F.col("_sae").cast("double") / n).alias("mae"),
        F.when(n_sst > 0, F.lit(1.0) - F.col("_sse").cast("double") * n / n_sst.cast("double")).alias("r2"),
    )


def _empty_safe(metrics: DataFrame, names: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Without grouping, a metric over no rows is one row of nulls rather than no row."""
    if by:
        return metrics
    blank = metrics.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(n) for n in names])
    return metrics.select(*names).unionByName(blank).agg(*[F.max(n).alias(n) for n in names])


def evaluate(scored: DataFrame, metric: str, k: int = 10, cols: Columns = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """One metric by name per group of ``by`` as a ``value`` column (one null row on empty input)."""
    check_metric(metric)
    table = ranking_metrics(scored, k, cols, by) if metric in RANKING_METRICS else error_metrics(scored, k, cols, by)
    return _empty_safe(table.select(*by, F.col(metric).alias("value")), ["value"], by)


def metric_value(scored: DataFrame, name: str, k: int, cols: Columns = DEFAULT) -> DataFrame:
    """One row with one column ``name``: a ranking or error metric (null on empty input)."""
    source = {
        "precision_at_k": ("precisionAt", True),
        "map_at_k": ("meanAveragePrecision", True),
        "map_uncut": ("meanAveragePrecisionUncut", True),
        "ndcg_at_k": ("ndcgAt", True),
        "rmse_at_k": ("rmse", False),
        "mae_at_k": ("mae", False),
        "r2_at_k": ("r2", False),
    }[name]
    metric, ranking = source
    table = ranking_metrics(scored, k, cols) if ranking else error_metrics(scored, k, cols)
    return _empty_safe(table.select(F.col(metric).alias(name)), [name], ())


def metrics_report(scored: DataFrame, k: int = 10, cols: Columns = DEFAULT, metrics: Sequence[str] | None = None) -> DataFrame:
    """One row per metric name: (metric, value, better). Unknown names fail before any data is read."""
    names = list(metrics or DIRECTIONS)
    for m in names:
        check_metric(m)
    # Both kinds of metric look at the same rows, about k for each user.
    top = materialize(top_k_predicted(scored, k, cols).select(cols.user, cols.item, cols.rating, cols.prediction))
    ranking = _empty_safe(ranking_metrics(scored, k, cols, top=top).select(*RANKING_METRICS), RANKING_METRICS, ())
    errors = _empty_safe(error_metrics(scored, k, cols, top=top).select(*ERROR_METRICS), ERROR_METRICS, ())
    wide = one_row(ranking, errors)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(DIRECTIONS[m]).alias("better"))
                for m in names
            ]
        )
    ).alias("m")
    return wide.select(rows).select("m.metric", "m.value", "m.better")
