"""Jobs that score held-out rows with the mean-rating stand-in and evaluate them.

The scored rows S are the 'test' rows of the train / validation / test labelling (seed 123) with a
non-null book and rating whose book has at least one rated 'train' row; the prediction is the book's mean
training rating. Every metric job evaluates S with k = 10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.jobs.splits import TRAIN_VAL_TEST_SQL, labelled
from recspark.operators import ranking, scoring
from recspark.operators.splits import TEST, TRAIN
from recspark.plans.rows import materialize

K = 10


def train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = labelled(spark, data_dir)
    return rows.where(F.col("split") == TRAIN), rows.where(F.col("split") == TEST)


def scored_rows(spark: SparkSession, data_dir: str, damping: float = 0.0) -> DataFrame:
    """The scored rows S, materialised once so every metric step reads the stored copy."""
    train, test = train_and_test(spark, data_dir)
    return materialize(scoring.score_item_mean(train, test, damping))


def item_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored with their book's mean training rating."""
    return scored_rows(spark, data_dir)


SCORED_SQL = f"""
WITH l AS ({TRAIN_VAL_TEST_SQL}),
st AS (SELECT book_id, CAST(sum(rating) AS DOUBLE) AS s, count(*) AS n FROM l
       WHERE split = 'train' AND book_id IS NOT NULL AND rating IS NOT NULL GROUP BY book_id)
SELECT l.user_id, l.book_id, l.rating, st.s / (st.n + 0) AS prediction
FROM l JOIN st ON l.book_id = st.book_id WHERE l.split = 'test' AND l.rating IS NOT NULL
"""
ITEM_MEAN_SCORES_SQL = SCORED_SQL


def scored_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows, rows with nulls, cold rows and scored rows."""
    train, test = train_and_test(spark, data_dir)
    return scoring.scored_row_counts(train, test)


SCORED_ROW_COUNTS_SQL = f"""
WITH l AS ({TRAIN_VAL_TEST_SQL}),
st AS (SELECT DISTINCT book_id FROM l WHERE split = 'train' AND book_id IS NOT NULL AND rating IS NOT NULL),
t AS (SELECT l.*, st.book_id IS NOT NULL AS known FROM l LEFT JOIN st ON l.book_id = st.book_id WHERE l.split = 'test')
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE book_id IS NULL OR rating IS NULL) AS n_null,
       count(*) FILTER (WHERE book_id IS NOT NULL AND rating IS NOT NULL AND NOT known) AS n_cold,
       count(*) FILTER (WHERE book_id IS NOT NULL AND rating IS NOT NULL AND known) AS n_scored
FROM t
"""


def top_k_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top 10 scored rows by prediction, ties kept."""
    out = ranking.top_k_predicted(scored_rows(spark, data_dir), K)
    return out.withColumn("pred_rank", F.col("pred_rank").cast("int"))


TOP_K_PREDICTED_SQL = f"""
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY prediction DESC) AS INTEGER) AS pred_rank
               FROM ({SCORED_SQL})) WHERE pred_rank <= {K}
"""


def top_k_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's top 10 scored rows by rating, ties kept."""
    return ranking.top_k_rated(scored_rows(spark, data_dir), K)


TOP_K_RATED_SQL = f"""
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY rating DESC) AS INTEGER) AS rating_rank
               FROM ({SCORED_SQL})) WHERE rating_rank <= {K}
"""


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the ordered predicted and relevant book lists."""
    return ranking.ranked_lists(scored_rows(spark, data_dir), K)


RANKED_LISTS_SQL = f"""
WITH p AS (SELECT user_id, list(book_id ORDER BY prediction DESC, book_id ASC) AS predicted
           FROM ({TOP_K_PREDICTED_SQL}) GROUP BY user_id),
r AS (SELECT user_id, list(book_id ORDER BY rating DESC, book_id ASC) AS relevant
      FROM ({TOP_K_RATED_SQL}) GROUP BY user_id)
SELECT user_id, predicted, relevant FROM p JOIN r USING (user_id)
"""

PER_USER_SQL = f"""
WITH p AS (SELECT user_id, book_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, book_id ASC) AS pos
           FROM ({TOP_K_PREDICTED_SQL})),
r AS (SELECT DISTINCT user_id, book_id FROM ({TOP_K_RATED_SQL})),
rs AS (SELECT user_id, count(*) AS rel FROM r GROUP BY user_id),
h AS (SELECT p.*, CASE WHEN r.book_id IS NULL THEN 0 ELSE 1 END AS hit FROM p LEFT JOIN r USING (user_id, book_id)),
h2 AS (SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits FROM h),
ideal AS (SELECT range AS m, sum(1.0 / log2(range + 1)) OVER (ORDER BY range) AS idcg FROM range(1, {K} + 1)),
n AS (SELECT user_id, count(*) AS n_scored FROM ({SCORED_SQL}) GROUP BY user_id),
u AS (SELECT user_id,
             sum(CASE WHEN pos <= {K} THEN hit ELSE 0 END) / {K}.0 AS precision,
             sum(CASE WHEN pos <= {K} THEN hit * hits / pos ELSE 0 END) AS apk,
             sum(hit * hits / pos) AS ap,
             sum(CASE WHEN pos <= {K} THEN hit / log2(pos + 1) ELSE 0 END) AS dcg
      FROM h2 GROUP BY user_id)
SELECT u.user_id, n.n_scored, u.precision, u.apk / least({K}, rs.rel) AS average_precision,
       u.ap / rs.rel AS average_precision_uncut, u.dcg / ideal.idcg AS ndcg
FROM u JOIN rs USING (user_id) JOIN n USING (user_id) JOIN ideal ON ideal.m = least({K}, rs.rel)
"""


def per_user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: scored rows, precision, average precision and NDCG at 10."""
    per_user = ranking.per_user_ranking(scored_rows(spark, data_dir), K)
    return per_user.select("user_id", "n_scored", "precision", "average_precision", "ndcg")


PER_USER_RANKING_METRICS_SQL = f"""
SELECT user_id, n_scored, precision, average_precision, ndcg FROM ({PER_USER_SQL})
"""


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at 10 of the scored rows, averaged over users."""
    return ranking.metric_value(scored_rows(spark, data_dir), "precision_at_k", K)


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at 10 of the scored rows."""
    return ranking.metric_value(scored_rows(spark, data_dir), "map_at_k", K)


def map_uncut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision over each user's whole predicted list (lists built with k = 10)."""
    return ranking.metric_value(scored_rows(spark, data_dir), "map_uncut", K)


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG at 10 with binary relevance, averaged over users."""
    return ranking.metric_value(scored_rows(spark, data_dir), "ndcg_at_k", K)


def rmse_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error over each user's top 10 predicted rows, pooled."""
    return ranking.metric_value(scored_rows(spark, data_dir), "rmse_at_k", K)


def mae_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error over each user's top 10 predicted rows, pooled."""
    return ranking.metric_value(scored_rows(spark, data_dir), "mae_at_k", K)


def r2_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of determination over each user's top 10 predicted rows, pooled."""
    return ranking.metric_value(scored_rows(spark, data_dir), "r2_at_k", K)


PRECISION_AT_K_SQL = f"SELECT avg(precision) AS precision_at_k FROM ({PER_USER_SQL})"
MAP_AT_K_SQL = f"SELECT avg(average_precision) AS map_at_k FROM ({PER_USER_SQL})"
MAP_UNCUT_SQL = f"SELECT avg(average_precision_uncut) AS map_uncut FROM ({PER_USER_SQL})"
NDCG_AT_K_SQL = f"SELECT avg(ndcg) AS ndcg_at_k FROM ({PER_USER_SQL})"
_ERRORS_SQL = f"""
SELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse_at_k, avg(abs(rating - prediction)) AS mae_at_k,
       CASE WHEN var_pop(rating) > 0 THEN 1 - avg((rating - prediction) ^ 2) / var_pop(rating) END AS r2_at_k
FROM ({TOP_K_PREDICTED_SQL})
"""
RMSE_AT_K_SQL = f"SELECT rmse_at_k FROM ({_ERRORS_SQL})"
MAE_AT_K_SQL = f"SELECT mae_at_k FROM ({_ERRORS_SQL})"
R2_AT_K_SQL = f"SELECT r2_at_k FROM ({_ERRORS_SQL})"


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six metrics of the scored rows with the direction that counts as better."""
    return ranking.metrics_report(scored_rows(spark, data_dir), K)


METRICS_REPORT_SQL = f"""
WITH a AS (SELECT avg(precision) AS p, avg(average_precision) AS m, avg(ndcg) AS n FROM ({PER_USER_SQL})),
e AS ({_ERRORS_SQL})
SELECT * FROM (
  SELECT 'precisionAt' AS metric, p AS value, 'higher' AS better FROM a
  UNION ALL SELECT 'meanAveragePrecision', m, 'higher' FROM a
  UNION ALL SELECT 'ndcgAt', n, 'higher' FROM a
  UNION ALL SELECT 'rmse', rmse_at_k, 'lower' FROM e
  UNION ALL SELECT 'mae', mae_at_k, 'lower' FROM e
  UNION ALL SELECT 'r2', r2_at_k, 'higher' FROM e)
"""
