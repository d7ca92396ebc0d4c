"""Jobs that tune and select configurations, and audit the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.jobs.activity import SEED
from recspark.jobs.splits import KFOLD_SPLIT_SQL, K_FOLDS, TRAIN_VAL_TEST_SQL, labelled
from recspark.jobs.tables import shelf_log, tuning_runs
from recspark.operators import item_mean_tuning, tuning
from recspark.operators.splits import TRAIN, VALIDATION

DAMPINGS = [0.0, 5.0, 25.0]
METRIC = "rmse"
K = 10

_GRID_SQL = "SELECT * FROM (VALUES (0, 0.0::DOUBLE), (1, 5.0::DOUBLE), (2, 25.0::DOUBLE)) v(config_id, damping)"


def grid_search_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out tuning of the damping of the mean-rating predictor by top-10 RMSE on validation rows."""
    rows = labelled(spark, data_dir)
    train = rows.where(F.col("split") == TRAIN)
    validation = rows.where(F.col("split") == VALIDATION)
    return item_mean_tuning.holdout_grid(train, validation, DAMPINGS, METRIC, K)


GRID_SEARCH_ITEM_MEAN_SQL = f"""
WITH l AS ({TRAIN_VAL_TEST_SQL}),
st AS (SELECT book_id, CAST(sum(rating) AS DOUBLE) AS s, count(*) AS n FROM l
       WHERE split = 'train' AND book_id IS NOT NULL AND rating IS NOT NULL GROUP BY book_id),
g AS ({_GRID_SQL}),
s AS (SELECT g.config_id, l.user_id, l.rating, st.s / (st.n + g.damping) AS prediction
      FROM l JOIN st ON l.book_id = st.book_id CROSS JOIN g WHERE l.split = 'validation' AND l.rating IS NOT NULL),
t AS (SELECT *, rank() OVER (PARTITION BY config_id, user_id ORDER BY prediction DESC) AS r FROM s),
e AS (SELECT config_id, sqrt(avg((rating - prediction) ^ 2)) AS score FROM t WHERE r <= {K} GROUP BY config_id)
SELECT CAST(g.config_id AS INTEGER) AS config_id, g.damping, e.score,
       (row_number() OVER (ORDER BY e.score ASC NULLS LAST, g.config_id) = 1) AND e.score IS NOT NULL AS is_best
FROM g LEFT JOIN e USING (config_id)
"""


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 RMSE of each damping on each of 4 folds."""
    return item_mean_tuning.kfold_grid_scores(shelf_log(spark, data_dir), K_FOLDS, SEED, DAMPINGS, METRIC, K)


CV_FOLD_SCORES_SQL = f"""
WITH kf AS ({KFOLD_SPLIT_SQL}),
st AS (SELECT fold, book_id, CAST(sum(rating) AS DOUBLE) AS s, count(*) AS n FROM kf
       WHERE split = 'train' AND book_id IS NOT NULL AND rating IS NOT NULL GROUP BY fold, book_id),
g AS ({_GRID_SQL}),
s AS (SELECT g.config_id, kf.fold, kf.user_id, kf.rating, st.s / (st.n + g.damping) AS prediction
      FROM kf JOIN st ON kf.fold = st.fold AND kf.book_id = st.book_id CROSS JOIN g
      WHERE kf.split = 'validation' AND kf.rating IS NOT NULL),
t AS (SELECT *, rank() OVER (PARTITION BY config_id, fold, user_id ORDER BY prediction DESC) AS r FROM s),
e AS (SELECT config_id, fold, sqrt(avg((rating - prediction) ^ 2)) AS score FROM t WHERE r <= {K} GROUP BY config_id, fold)
SELECT CAST(g.config_id AS INTEGER) AS config_id, g.damping, CAST(f.fold AS INTEGER) AS fold, e.score
FROM g CROSS JOIN range({K_FOLDS}) f(fold) LEFT JOIN e ON e.config_id = g.config_id AND e.fold = f.fold
"""


def cv_fold_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold score per damping and the winner (lowest mean)."""
    return item_mean_tuning.fold_means(cv_fold_scores(spark, data_dir), tuning.direction_of(METRIC))


CV_FOLD_MEANS_SQL = f"""
WITH m AS (SELECT config_id, damping, avg(score) AS mean_score, CAST(count(score) AS INTEGER) AS n_folds
           FROM ({CV_FOLD_SCORES_SQL}) GROUP BY config_id, damping)
SELECT config_id, damping, mean_score, n_folds,
       (row_number() OVER (ORDER BY mean_score ASC NULLS LAST, config_id) = 1) AND mean_score IS NOT NULL AS is_best
FROM m
"""


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winner of each recorded tuning run's score list."""
    return tuning.best_config(tuning_runs(spark, data_dir))


_WINNERS_SQL = """
WITH h AS (SELECT row_number() OVER () AS hid, * FROM tuning_runs),
e AS (SELECT hid, metric, unnest(scores) AS s, generate_subscripts(scores, 1) AS pos FROM h),
w AS (SELECT hid, s.rank AS rank, s.reg_param AS reg_param, s.score AS score,
             row_number() OVER (PARTITION BY hid ORDER BY
               CASE WHEN lower(metric) IN ('rmse', 'mae') THEN s.score ELSE -s.score END ASC, pos) AS rn
      FROM e WHERE s.score IS NOT NULL)
"""

BEST_CONFIG_SQL = f"""
{_WINNERS_SQL}
SELECT h.model_path, h.finished_at, h.metric, w.rank AS best_rank, w.reg_param AS best_reg_param, w.score AS best_score
FROM h LEFT JOIN w ON h.hid = w.hid AND w.rn = 1
"""


def history_winner_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each recorded winner matches its recorded score list."""
    return tuning.history_winner_check(tuning_runs(spark, data_dir))


HISTORY_WINNER_CHECK_SQL = f"""
{_WINNERS_SQL}
SELECT h.model_path, h.finished_at, h.metric, h.best_rank AS recorded_rank, h.best_reg_param AS recorded_reg_param,
       CASE WHEN w.rank IS NULL OR h.best_rank IS NULL OR h.best_reg_param IS NULL THEN NULL
            ELSE h.best_rank = w.rank AND h.best_reg_param = w.reg_param END AS consistent
FROM h LEFT JOIN w ON h.hid = w.hid AND w.rn = 1
"""
