"""Jobs on user activity: sizes, active users, retention, samples and working subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.functions.hashing import SALT_SAMPLE, seeded_uniform
from recspark.jobs import tables
from recspark.jobs.tables import shelf_log
from recspark.operators import activity, sampling
from recspark.session import scratch_path
from recspark.sources.parquet import read_typed, write_overwrite

THRESHOLD = 20
FRACTION = 0.25
SEED = 123

# u(salt, user) of the sampling and splitting operators, written for DuckDB.
U_USER_SQL = "CAST(concat('0x', substr(md5(concat_ws(':', '123', '{salt}', CAST(user_id AS VARCHAR))), 1, 8)) AS BIGINT) / 4294967296.0"


def u_user_sql(salt: str) -> str:
    return U_USER_SQL.format(salt=salt)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct books of the interaction log."""
    return activity.dataset_summary(shelf_log(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books
FROM shelf_log
"""


def dataset_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and sketched distinct users and books."""
    return activity.dataset_summary_approx(shelf_log(spark, data_dir))


def rows_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows per non-null user."""
    return activity.rows_per_user(shelf_log(spark, data_dir))


ROWS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_rows FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least 20 rows."""
    return activity.active_users(shelf_log(spark, data_dir), THRESHOLD)


ACTIVE_USERS_SQL = """
SELECT user_id FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 20
"""


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of users with at least 20 rows."""
    return activity.keep_active(shelf_log(spark, data_dir), THRESHOLD)


ACTIVE_ROWS_SQL = """
SELECT s.* FROM shelf_log s
WHERE s.user_id IN (SELECT user_id FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 20)
"""


def active_rows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of users with more than 20 rows."""
    return activity.keep_active(shelf_log(spark, data_dir), THRESHOLD, strict=True)


ACTIVE_ROWS_STRICT_SQL = """
SELECT s.* FROM shelf_log s
WHERE s.user_id IN (SELECT user_id FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 20)
"""


def _retention_sql(thresholds: list[int]) -> str:
    values = ", ".join(f"({t})" for t in thresholds)
    return f"""
WITH c AS (SELECT user_id, count(*) AS n FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT * FROM (VALUES {values}) v(threshold)),
tot AS (SELECT count(*) AS n_users, coalesce(sum(n), 0) AS n_rows FROM c)
SELECT CAST(t.threshold AS INTEGER) AS threshold, tot.n_users, CAST(tot.n_rows AS BIGINT) AS n_rows,
       (SELECT count(*) FROM c WHERE n >= t.threshold) AS kept_users,
       CAST((SELECT coalesce(sum(n), 0) FROM c WHERE n >= t.threshold) AS BIGINT) AS kept_rows,
       round(100.0 * (tot.n_users - (SELECT count(*) FROM c WHERE n >= t.threshold)) / nullif(tot.n_users, 0), 2)
         AS users_removed_pct,
       round(100.0 * (tot.n_rows - (SELECT coalesce(sum(n), 0) FROM c WHERE n >= t.threshold)) / nullif(tot.n_rows, 0), 2)
         AS rows_removed_pct
FROM t, tot
"""


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and rows removed by the threshold 20, as counts and percentages."""
    return activity.retention_report(shelf_log(spark, data_dir), THRESHOLD)


RETENTION_REPORT_SQL = _retention_sql([20])


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention at thresholds 20, 100 and 500 from one aggregate."""
    return activity.retention_sweep(shelf_log(spark, data_dir), [20, 100, 500])


RETENTION_SWEEP_SQL = _retention_sql([20, 100, 500])


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, rows-per-user spread and users passing 20 and 40 rows."""
    return activity.activity_profile(shelf_log(spark, data_dir))


ACTIVITY_PROFILE_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id),
o AS (SELECT n, row_number() OVER (ORDER BY n) AS pos, count(*) OVER () AS tot FROM c)
SELECT (SELECT count(*) FROM shelf_log) AS n_rows,
       (SELECT count(DISTINCT user_id) FROM shelf_log) AS n_users,
       (SELECT count(DISTINCT book_id) FROM shelf_log) AS n_books,
       (SELECT min(n) FROM c) AS min_rows,
       (SELECT min(n) FROM o WHERE pos = CAST(ceil(tot / 2.0) AS BIGINT)) AS median_rows,
       (SELECT max(n) FROM c) AS max_rows,
       (SELECT count(*) FROM c WHERE n >= 20) AS users_ge_20,
       (SELECT count(*) FROM c WHERE n >= 40) AS users_ge_40,
       (SELECT count(*) FROM c WHERE n > 40) AS users_gt_40
"""


def activity_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched profile of rows per user: distinct users and median, p90 and p99 of activity."""
    return activity.activity_profile_approx(shelf_log(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of a seeded quarter of the users."""
    return sampling.sample_users(tables.shelf_log(spark, data_dir), FRACTION, SEED)


SAMPLE_USERS_SQL = f"""
SELECT * FROM shelf_log WHERE user_id IS NOT NULL AND {u_user_sql('sample')} < 0.25
"""


def active_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of a seeded quarter of the users with at least 20 rows."""
    return sampling.active_subset(tables.shelf_log(spark, data_dir), THRESHOLD, FRACTION, SEED)


ACTIVE_SUBSET_SQL = f"""
SELECT s.* FROM shelf_log s
WHERE s.user_id IN (SELECT user_id FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 20)
  AND {u_user_sql('sample').replace('user_id', 's.user_id')} < 0.25
"""


def subset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the subset of users with at least 500 rows at fractions 0.01, 0.1 and 1."""
    return sampling.subset_sizes(shelf_log(spark, data_dir), 500, [0.01, 0.1, 1.0], SEED)


SUBSET_SIZES_SQL = f"""
WITH c AS (SELECT user_id, count(*) AS n, {u_user_sql('sample')} AS u
           FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 500),
f AS (SELECT * FROM (VALUES (0.01), (0.1), (1.0)) v(fraction))
SELECT CAST(f.fraction AS DOUBLE) AS fraction,
       CAST(coalesce(sum(CASE WHEN c.u < f.fraction THEN c.n END), 0) AS BIGINT) AS n_rows,
       count(CASE WHEN c.u < f.fraction THEN 1 END) AS n_users
FROM f LEFT JOIN c ON TRUE GROUP BY f.fraction
"""


SUBSET_THRESHOLD = 500


def subset_report(df: DataFrame, threshold: int, fraction: float, seed: int = SEED) -> DataFrame:
    """One row: the retention figures at ``threshold`` plus the subset's rows and users, from one aggregate."""
    counts = activity.rows_per_user(df)
    sampled = (F.col("n_rows") >= threshold) & (seeded_uniform(SALT_SAMPLE, "user_id", seed=seed) < F.lit(float(fraction)))
    wide = counts.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("n_rows") >= threshold, True)).alias("kept_users"),
        F.coalesce(F.sum(F.when(F.col("n_rows") >= threshold, F.col("n_rows"))), F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce(F.sum(F.when(sampled, F.col("n_rows"))), F.lit(0)).cast("long").alias("subset_rows"),
        F.count(F.when(sampled, True)).alias("subset_users"),
    )
    pct = activity.removed_pct
    return wide.select(
        F.lit(int(threshold)).alias("threshold"), "n_users", "n_rows", "kept_users", "kept_rows",
        pct(F.col("n_users") - F.col("kept_users"), F.col("n_users")).alias("users_removed_pct"),
        pct(F.col("n_rows") - F.col("kept_rows"), F.col("n_rows")).alias("rows_removed_pct"),
        "subset_rows", "subset_users",
    )


def run_subset_job(
    spark: SparkSession,
    read_path: str,
    write_path: str,
    threshold: int = SUBSET_THRESHOLD,
    fraction: float = FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Read the typed table, write the sampled active-user subset (replacing the target) and report.

    The report (retention figures at the threshold, and the subset's row and user counts) is written
    beside the subset as ``<target>_report``. Returns (report, subset), both read back.
    """
    df = read_typed(spark, read_path)
    write_overwrite(subset_report(df, threshold, fraction, seed), f"{write_path}_report")
    write_overwrite(sampling.active_subset(df, threshold, fraction, seed), write_path)
    return spark.read.parquet(f"{write_path}_report"), read_typed(spark, write_path)


def subset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subset job at threshold 500 and fraction 0.25, written to a fresh folder and read back."""
    _, subset = run_subset_job(spark, tables.path(data_dir, "shelf_log"), scratch_path(spark, "subset"))
    return subset


SUBSET_JOB_SQL = f"""
SELECT s.* FROM shelf_log s
WHERE s.user_id IN (SELECT user_id FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 500)
  AND {u_user_sql('sample').replace('user_id', 's.user_id')} < 0.25
"""


def user_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, rated rows, out-of-range ratings, ratings on unread rows and mean star rating."""
    return activity.user_rating_profile(shelf_log(spark, data_dir))


USER_RATING_PROFILE_SQL = """
SELECT user_id, count(*) AS n_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0) AS n_rated,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0 AND NOT (rating BETWEEN 1 AND 5)) AS n_out_of_range,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0 AND is_read = 0) AS n_unread_rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM shelf_log WHERE user_id IS NOT NULL GROUP BY user_id
"""
