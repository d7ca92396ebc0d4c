"""Jobs over the dates of the raw review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.jobs import tables
from recspark.jobs.ingest import NORMALIZE_RECORDS_SQL
from recspark.operators import reviews
from recspark.sources import jsonl


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    records = jsonl.scan_records(tables.review_json(spark, data_dir), more=("review_id", "date_updated"))
    return records.withColumn("updated_at", jsonl.record_time(F.col("date_updated")))


def reading_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct reviews and late lines per month, to see how activity develops and how far lines arrive late."""
    return reviews.monthly_counts(_dated(spark, data_dir))


_TIMES_SQL = f"""
SELECT n.*, CASE WHEN json_type(line, '$.review_id') = 'VARCHAR' THEN json_extract_string(line, '$.review_id') END AS review_id,
       try_strptime(nullif(regexp_extract(json_extract_string(line, '$.date_updated'),
           '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z][a-z] [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}})$',
           1), ''), '%b %d %H:%M:%S %z %Y') AS updated_at
FROM ({NORMALIZE_RECORDS_SQL}) n JOIN review_json USING (line_id)
"""

READING_TIMELINE_SQL = f"""
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(updated_at))) AS DATE) AS month, count(*) AS n_records,
       count(DISTINCT review_id) AS n_reviews, count(*) FILTER (updated_at < latest) AS n_late
FROM (SELECT *, max(updated_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM ({_TIMES_SQL}))
GROUP BY 1
"""


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's current record per book, so that repeats and late lines never replace newer ones."""
    dated = _dated(spark, data_dir)
    return reviews.current_records(jsonl.normalize_records(dated, keep=("line_id", "updated_at")))


CURRENT_REVIEWS_SQL = f"""
SELECT trim(user_id, ' ') AS user_id, trim(book_id, ' ') AS book_id, is_read, rating, is_reviewed, updated_at, line_id
FROM ({_TIMES_SQL})
WHERE trim(user_id, ' ') <> '' AND trim(book_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY trim(user_id, ' '), trim(book_id, ' ')
                           ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's active spells, with pauses of 30 days or more between them, to see who returns and who drifts away."""
    return reviews.sessions(current_reviews(spark, data_dir))


READING_SESSIONS_SQL = f"""
WITH dated AS (SELECT user_id, updated_at FROM ({CURRENT_REVIEWS_SQL}) WHERE updated_at IS NOT NULL),
placed AS (SELECT *, lag(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS before FROM dated),
numbered AS (SELECT *, count(*) FILTER (before IS NULL OR epoch_us(updated_at) - epoch_us(before) >= 2592000000000)
                       OVER (PARTITION BY user_id ORDER BY updated_at) AS session FROM placed)
SELECT user_id, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS n_books
FROM numbered GROUP BY user_id, session
"""
