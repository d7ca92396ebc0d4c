"""User activity: rows per user, active-user filters and retention reports.

Every figure here rests on one aggregate, rows per user, which Spark computes with a partial (map-side)
aggregate before the shuffle, so a single very active user costs no more than any other key. Filters
that keep the rows of active users attach the per-user outcome with a salted join, so that the rows of
the few heaviest users are spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recspark.plans.rows import one_row
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join


def rows_per_user(df: DataFrame, user: str = "user_id") -> DataFrame:
    """(user, n_rows): all rows of each non-null user, repeats and rows with other nulls included."""
    return df.where(F.col(user).isNotNull()).groupBy(user).agg(F.count(F.lit(1)).alias("n_rows"))


def _passes(n: str, threshold: int, strict: bool):
    return F.col(n) > threshold if strict else F.col(n) >= threshold


def active_users(df: DataFrame, threshold: int = 20, strict: bool = False, user: str = "user_id") -> DataFrame:
    """Users with at least ``threshold`` rows (more than, with ``strict``); the null user never counts."""
    counts = rows_per_user(df, user)
    return counts.where(_passes("n_rows", threshold, strict)).select(user)


def keep_active(
    df: DataFrame,
    threshold: int = 20,
    strict: bool = False,
    user: str = "user_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """All rows of active users, with the input's columns in the input's order.

    The per-user counts are joined back with a salted semi join: users with more than ``rows_per_bucket``
    rows are spread over several tasks.
    """
    counts = rows_per_user(df, user)
    active = counts.where(_passes("n_rows", threshold, strict)).select(user, "n_rows")
    hot = hot_keys(active, [user], "n_rows", rows_per_bucket)
    kept = salted_join(df, active.select(user), [user], "left_semi", hot=hot)
    return kept.select(*df.columns)


def dataset_summary(df: DataFrame, user: str = "user_id", item: str = "book_id") -> DataFrame:
    """One row: n_rows (all rows), n_users and n_books (distinct non-null ids)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(user).alias("n_users"),
        F.countDistinct(item).alias("n_books"),
    )


def dataset_summary_approx(
    df: DataFrame, user: str = "user_id", item: str = "book_id", rsd: float = 0.01
) -> DataFrame:
    """One row: exact n_rows and HyperLogLog++ estimates of distinct users and books.

    The estimate needs a few kilobytes of state per task and no shuffle of ids, unlike an exact distinct
    count. ``rsd`` is the target relative standard deviation.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(user, rsd).alias("n_users_approx"),
        F.approx_count_distinct(item, rsd).alias("n_books_approx"),
    )


def removed_pct(removed, total):
    """100 * removed / total rounded half away from zero to 2 decimals; null when total is 0."""
    return F.round(F.lit(100.0) * removed / F.when(total > 0, total).cast("double"), 2)


def retention_sweep(df: DataFrame, thresholds: Sequence[int], user: str = "user_id") -> DataFrame:
    """Users and rows an activity threshold removes, for several thresholds from one aggregate.

    One row per threshold: n_users, n_rows (non-null users only) before the filter, kept_users and
    kept_rows with at least the threshold, and the removed shares in percent rounded to 2 decimals (half
    away from zero). Empty input gives zero counts and null percentages.
    """
    if not thresholds:
        raise ValueError("at least one threshold is required")
    counts = rows_per_user(df, user)
    figures = [F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")]
    for i, t in enumerate(thresholds):
        figures.append(F.count(F.when(F.col("n_rows") >= t, True)).alias(f"ku{i}"))
        figures.append(F.coalesce(F.sum(F.when(F.col("n_rows") >= t, F.col("n_rows"))), F.lit(0)).alias(f"kr{i}"))
    wide = counts.agg(*figures)
    per_threshold = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(t)).alias("threshold"),
                    F.col(f"ku{i}").alias("kept_users"),
                    F.col(f"kr{i}").cast("long").alias("kept_rows"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    ).alias("t")
    long = wide.select("n_users", F.col("n_rows").cast("long").alias("n_rows"), per_threshold)
    return long.select(
        F.col("t.threshold").alias("threshold"),
        "n_users",
        "n_rows",
        F.col("t.kept_users").alias("kept_users"),
        F.col("t.kept_rows").alias("kept_rows"),
        removed_pct(F.col("n_users") - F.col("t.kept_users"), F.col("n_users")).alias("users_removed_pct"),
        removed_pct(F.col("n_rows") - F.col("t.kept_rows"), F.col("n_rows")).alias("rows_removed_pct"),
    )


def retention_report(df: DataFrame, threshold: int = 20, user: str = "user_id") -> DataFrame:
    """The retention figures of one threshold as one row."""
    return retention_sweep(df, [threshold], user)


def activity_profile(
    df: DataFrame,
    user: str = "user_id",
    item: str = "book_id",
    cuts: Sequence[tuple[str, str, int]] = (("users_ge_20", ">=", 20), ("users_ge_40", ">=", 40), ("users_gt_40", ">", 40)),
) -> DataFrame:
    """Sizes, spread of rows per user and users passing common thresholds, as one row.

    median_rows is the per-user count at position ceil(n_users / 2) in ascending order. It is found by
    counting users per activity level (a table of at most max_rows entries, far smaller than the user
    table) and taking the first level whose running user count reaches the median position.
    """
    # Distinct users come from the per-user counts, so the raw scan needs only one distinct aggregate.
    sizes = df.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(item).alias("n_books"))
    counts = rows_per_user(df, user)
    figures = [
        F.count(F.lit(1)).alias("n_users"),
        F.min("n_rows").alias("min_rows"),
        F.max("n_rows").alias("max_rows"),
    ]
    for name, op, t in cuts:
        cond = F.col("n_rows") >= t if op == ">=" else F.col("n_rows") > t
        figures.append(F.count(F.when(cond, True)).alias(name))
    spread = counts.agg(*figures)
    median = exact_quantile_rows(counts, [0.5]).select(F.col("q0").alias("median_rows"))
    names = [c[0] for c in cuts]
    return (
        one_row(sizes, spread, median)
        .select(
            "n_rows", "n_users", "n_books",
            F.col("min_rows").cast("long"), F.col("median_rows").cast("long"), F.col("max_rows").cast("long"),
            *[F.col(n).cast("long") for n in names],
        )
    )


def exact_quantile_rows(counts: DataFrame, probs: Sequence[float], n_col: str = "n_rows") -> DataFrame:
    """One row with q0, q1, ...: the per-user count at position ceil(p * n_users) in ascending order.

    Works on the histogram of activity levels (how many users have exactly c rows). Distinct levels sum
    to at most the row count N, so there are fewer than sqrt(2N) of them (about 5 million at 10^13 rows),
    far fewer than users; the running count over them is one ordered window. Null columns on empty input.
    """
    hist = counts.groupBy(n_col).agg(F.count(F.lit(1)).alias("_users"))
    running = Window.orderBy(n_col).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    cum = hist.select(
        n_col,
        F.sum("_users").over(running).alias("_cum"),
        F.sum("_users").over(total).alias("_total"),
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(float(p)) * F.col("_total")), F.col(n_col))).alias(f"q{i}")
        for i, p in enumerate(probs)
    ]
    return cum.agg(*picks)


def activity_profile_approx(df: DataFrame, user: str = "user_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate profile of rows per user: exact sizes and extremes, sketched distinct count and quantiles.

    ``percentile_approx`` with the given accuracy keeps the rank error below 1 / accuracy of the users.
    """
    counts = rows_per_user(df, user)
    total = df.agg(F.count(F.lit(1)).alias("n_rows"))
    per_user = counts.agg(
        F.approx_count_distinct(user, 0.01).alias("n_users_approx"),
        F.min("n_rows").alias("min_rows"),
        F.percentile_approx("n_rows", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("n_rows").alias("max_rows"),
    )
    return one_row(total, per_user).select(
        "n_rows",
        "n_users_approx",
        F.col("min_rows").cast("long"),
        F.col("_q")[0].cast("long").alias("median_rows"),
        F.col("_q")[1].cast("long").alias("p90_rows"),
        F.col("_q")[2].cast("long").alias("p99_rows"),
        F.col("max_rows").cast("long"),
    )


def user_rating_profile(df: DataFrame, user: str = "user_id", low: int = 1, high: int = 5) -> DataFrame:
    """Per non-null user: rows, rated rows, ratings outside ``low``..``high``, unread rows with a rating,
    and the mean of the in-range star ratings.

    A rating of 0 means "not rated". Accounts with many out-of-range ratings or many ratings on unread
    rows stand out before any activity filter is applied. One partial aggregate, so a very active user
    costs no more than any other.
    """
    rating = F.col("rating")
    rated = rating.isNotNull() & (rating != 0)
    in_range = rating.between(low, high)
    return df.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(rated, True)).alias("n_rated"),
        F.count(F.when(rated & ~in_range, True)).alias("n_out_of_range"),
        F.count(F.when(rated & (F.col("is_read") == 0), True)).alias("n_unread_rated"),
        F.avg(F.when(in_range, rating)).alias("mean_rating"),
    )
