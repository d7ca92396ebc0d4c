"""Jobs that label interaction rows for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.jobs.activity import SEED, u_user_sql
from recspark.jobs.tables import shelf_log
from recspark.operators import splits

K_FOLDS = 4

# u('holdout', user, book) and u('fold', user), written for DuckDB.
H_SQL = (
    "CAST(concat('0x', substr(md5(concat_ws(':', '123', 'holdout', CAST(user_id AS VARCHAR), "
    "coalesce(CAST(book_id AS VARCHAR), ''))), 1, 8)) AS BIGINT) / 4294967296.0"
)
G_SQL = u_user_sql("split")
FOLD_SQL = f"CAST(floor(4 * {u_user_sql('fold')}) AS INTEGER)"

TRAIN_VAL_TEST_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed,
       CASE WHEN {G_SQL} < 0.6 THEN 'train'
            WHEN {G_SQL} < 0.8 THEN CASE WHEN {H_SQL} < 0.5 THEN 'validation' ELSE 'train' END
            ELSE CASE WHEN {H_SQL} < 0.5 THEN 'test' ELSE 'train' END END AS split
FROM shelf_log WHERE user_id IS NOT NULL
"""

KFOLD_SPLIT_SQL = f"""
SELECT CAST(f.fold AS INTEGER) AS fold, user_id, book_id, is_read, rating, is_reviewed,
       CASE WHEN {G_SQL} >= 0.8 THEN CASE WHEN {H_SQL} < 0.5 THEN 'test' ELSE 'train' END
            WHEN {FOLD_SQL} = f.fold AND {H_SQL} < 0.5 THEN 'validation'
            ELSE 'train' END AS split
FROM shelf_log, range(4) f(fold) WHERE user_id IS NOT NULL
"""


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction log labelled train / validation / test (seed 123)."""
    return splits.train_val_test(shelf_log(spark, data_dir), SEED)


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 60/20/20 train, validation or test label."""
    return splits.split_users(shelf_log(spark, data_dir), SEED)


SPLIT_USERS_SQL = f"""
SELECT user_id, CASE WHEN g < 0.6 THEN 'train' WHEN g < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT DISTINCT user_id, {G_SQL} AS g FROM shelf_log WHERE user_id IS NOT NULL)
"""


def holdout_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of validation users with about half of each user's rows flagged as held out."""
    return splits.holdout_rows(shelf_log(spark, data_dir), splits.VALIDATION, SEED)


HOLDOUT_PER_USER_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, {H_SQL} < 0.5 AS held_out
FROM shelf_log WHERE user_id IS NOT NULL AND {G_SQL} >= 0.6 AND {G_SQL} < 0.8
"""


def train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row labelled train, validation or test."""
    return labelled(spark, data_dir)


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row once per fold of a 4-fold user-level split with a shared test group."""
    return splits.kfold_split(shelf_log(spark, data_dir), K_FOLDS, SEED)


def refit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train plus validation as train, test as test."""
    return splits.refit_split(labelled(spark, data_dir))


REFIT_SPLIT_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed,
       CASE WHEN split = 'test' THEN 'test' ELSE 'train' END AS split
FROM ({TRAIN_VAL_TEST_SQL})
"""


def refit_split_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0 of the k-fold sets with train and validation merged into train."""
    fold0 = splits.kfold_split(shelf_log(spark, data_dir), K_FOLDS, SEED).where(F.col("fold") == 0).drop("fold")
    return splits.refit_split(fold0)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per split."""
    return (
        labelled(spark, data_dir)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"))
    )


SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ({TRAIN_VAL_TEST_SQL}) GROUP BY split
"""


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per fold and split."""
    return (
        splits.kfold_split(shelf_log(spark, data_dir), K_FOLDS, SEED)
        .groupBy("fold", "split")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"))
    )


FOLD_SUMMARY_SQL = f"""
SELECT fold, split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ({KFOLD_SPLIT_SQL}) GROUP BY fold, split
"""

_POSITION_SQL = """
row_number() OVER (PARTITION BY user_id ORDER BY book_id ASC NULLS FIRST, is_read ASC NULLS FIRST,
                   rating ASC NULLS FIRST, is_reviewed ASC NULLS FIRST)
"""


def alternating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rows in exact halves by alternate positions in book order."""
    return splits.alternating_split(shelf_log(spark, data_dir))


ALTERNATING_SPLIT_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos % 2 = 0 THEN 'even' ELSE 'odd' END AS half
FROM (SELECT *, {_POSITION_SQL} AS pos FROM shelf_log WHERE user_id IS NOT NULL)
"""


def alternating_split_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rows in exact halves by alternate positions in a seeded random order."""
    return splits.alternating_split_shuffled(shelf_log(spark, data_dir), SEED)


ALTERNATING_SPLIT_SHUFFLED_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, CAST(pos AS INTEGER) AS position,
       CASE WHEN pos % 2 = 0 THEN 'even' ELSE 'odd' END AS half
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
        CAST(concat('0x', substr(md5(concat_ws(':', '123', 'shuffle', CAST(user_id AS VARCHAR),
             coalesce(CAST(book_id AS VARCHAR), ''))), 1, 8)) AS BIGINT) ASC,
        book_id ASC NULLS FIRST, is_read ASC NULLS FIRST, rating ASC NULLS FIRST, is_reviewed ASC NULLS FIRST) AS pos
      FROM shelf_log WHERE user_id IS NOT NULL)
"""


def holdout_exact_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test labels with exactly half of each held-out user's rows held out."""
    return splits.holdout_exact_half(shelf_log(spark, data_dir), SEED)


HOLDOUT_EXACT_HALF_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed,
       CASE WHEN {G_SQL} < 0.6 THEN 'train'
            WHEN pos % 2 = 1 THEN 'train'
            WHEN {G_SQL} < 0.8 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, {_POSITION_SQL} AS pos FROM shelf_log WHERE user_id IS NOT NULL)
"""


def head_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first rows in (user, book, read, rating, reviewed) order, nulls last."""
    cols = ["user_id", "book_id", "is_read", "rating", "is_reviewed"]
    top = shelf_log(spark, data_dir).orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)
    # The preview holds at most n rows, so numbering it with one window is cheap.
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *cols)


HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS LAST, book_id NULLS LAST, is_read NULLS LAST,
       rating NULLS LAST, is_reviewed NULLS LAST) AS INTEGER) AS position, user_id, book_id, is_read, rating, is_reviewed
FROM shelf_log ORDER BY user_id NULLS LAST, book_id NULLS LAST, is_read NULLS LAST, rating NULLS LAST, is_reviewed NULLS LAST
LIMIT 20
"""
