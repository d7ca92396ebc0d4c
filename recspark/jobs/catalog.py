"""Jobs that report item popularity and cold-start coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.jobs.splits import TRAIN_VAL_TEST_SQL, labelled
from recspark.jobs.tables import shelf_log
from recspark.operators import catalog
from recspark.operators.similar import similar_items


def book_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: shelvings, distinct readers, rated shelvings and mean star rating."""
    return catalog.book_popularity(shelf_log(spark, data_dir))


BOOK_POPULARITY_SQL = """
SELECT book_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE rating > 0) AS n_rated, avg(rating) FILTER (WHERE rating > 0) AS mean_rating
FROM shelf_log WHERE book_id IS NOT NULL GROUP BY book_id
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out split of the train / validation / test labelling: rows a factor model cannot score."""
    return catalog.cold_start_report(labelled(spark, data_dir))


COLD_START_REPORT_SQL = f"""
WITH l AS ({TRAIN_VAL_TEST_SQL}),
t AS (SELECT * FROM l WHERE split = 'train' AND user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL),
h AS (SELECT split, user_id IN (SELECT user_id FROM t) AS uk, book_id IN (SELECT book_id FROM t) AS bk
      FROM l WHERE split <> 'train')
SELECT split, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT coalesce(uk, false)) AS n_cold_user,
       count(*) FILTER (WHERE NOT coalesce(bk, false)) AS n_cold_book,
       count(*) FILTER (WHERE NOT coalesce(uk, false) OR NOT coalesce(bk, false)) AS n_cold
FROM h GROUP BY split
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value in each split of the train / validation / test labelling, with shares."""
    return catalog.rating_distribution(labelled(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT split, rating, count(*) AS n_rows FROM ({TRAIN_VAL_TEST_SQL}) GROUP BY split, rating)
SELECT split, rating, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share FROM c
"""


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten books most often shelved by each book's readers; a reader counts less the more books they shelve."""
    return similar_items(shelf_log(spark, data_dir), "user_id", "book_id")


SIMILAR_BOOKS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, book_id FROM shelf_log WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
weighed AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY user_id) AS w FROM pairs),
mass AS (SELECT book_id, sum(w) AS m, count(*) AS readers FROM weighed GROUP BY 1),
common AS (SELECT a.book_id, b.book_id AS similar_book_id, sum(a.w) AS w, count(*) AS common_readers
           FROM (SELECT * FROM weighed JOIN mass USING (book_id) WHERE readers > 1) a
           JOIN (SELECT * FROM weighed JOIN mass USING (book_id) WHERE readers > 1) b
             ON a.user_id = b.user_id AND a.book_id <> b.book_id
           GROUP BY 1, 2 HAVING count(*) > 1),
scored AS (SELECT c.book_id, similar_book_id, round(w / sqrt(x.m * y.m), 6) AS similarity, common_readers
           FROM common c JOIN mass x ON c.book_id = x.book_id JOIN mass y ON similar_book_id = y.book_id)
SELECT book_id, CAST(row_number() OVER best AS INTEGER) AS position, similar_book_id, similarity, common_readers
FROM scored WHERE similarity >= 0.2
WINDOW best AS (PARTITION BY book_id ORDER BY similarity DESC, similar_book_id)
QUALIFY row_number() OVER best <= 10
"""
