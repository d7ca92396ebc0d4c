"""Jobs that fit, score, tune, refit and record matrix factorisation models.

Parameters follow the documented experiment: rank 5 and regularisation 0.1 for single fits, a grid of
ranks [10, 50, 100, 150] x reg_params [0.001, 0.01, 0.1] scored by precision at 500 for tuning, 5 ALS
iterations, seed 123, and 4 folds for cross-validation.
"""

from __future__ import annotations

import datetime
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.jobs import tables
from recspark.jobs.activity import SEED
from recspark.jobs.encoding import run_index_job
from recspark.jobs.splits import K_FOLDS, labelled
from recspark.operators import activity, als_tuning, model, ranking, splits
from recspark.plans.rows import materialize
from recspark.plans.stored import released_after
from recspark.session import scratch_path
from recspark.sources.history import append_run, read_history, run_record
from recspark.sources.parquet import read_typed
from recspark.sources.schemas import INDEXED, INTERACTIONS

BASE = model.ALSConfig(rank=5, reg_param=0.1, max_iter=5, seed=SEED)


@dataclass(frozen=True)
class Experiment:
    """Arguments of a tuning experiment, checked before any job runs."""

    ranks: tuple[int, ...] = (10, 50, 100, 150)
    reg_params: tuple[float, ...] = (0.001, 0.01, 0.1)
    metric: str = "precisionAt"
    k: int = 500
    folds: int = K_FOLDS
    base: model.ALSConfig = field(default=BASE)
    parallel_fits: int = 4

    def validate(self) -> None:
        als_tuning.Grid(self.ranks, self.reg_params).validate()
        ranking.check_metric(self.metric)
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.folds < 2:
            raise ValueError("k-fold tuning needs at least 2 folds")
        if self.parallel_fits < 1:
            raise ValueError("parallel_fits must be at least 1")
        self.base.validate()

    @property
    def grid(self) -> als_tuning.Grid:
        return als_tuning.Grid(tuple(self.ranks), tuple(self.reg_params))


DEFAULT_EXPERIMENT = Experiment()


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = labelled(spark, data_dir)
    return rows.where(F.col("split") == splits.TRAIN), rows.where(F.col("split") == splits.TEST)


def _fit_default(spark: SparkSession, data_dir: str) -> tuple[model.RatingModel, DataFrame]:
    train, test = _train_test(spark, data_dir)
    return model.fit(train, BASE), test


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and book factors of a rank-5 fit on the training rows."""
    fitted, _ = _fit_default(spark, data_dir)
    return fitted.factors()


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by a rank-5 fit; rows without both factors are dropped."""
    fitted, test = _fit_default(spark, data_dir)
    return fitted.predict(test).select("user_id", "book_id", "rating", "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a model before saving and after loading it back, side by side."""
    fitted, test = _fit_default(spark, data_dir)
    path = scratch_path(spark, "model")
    fitted.save(path)
    loaded = model.RatingModel.load(spark, path)
    once = fitted.predict(test).withColumnRenamed("prediction", "prediction_saved")
    both = loaded.predict(once).withColumnRenamed("prediction", "prediction_loaded")
    return both.select("user_id", "book_id", "prediction_saved", "prediction_loaded")


def _holdout_search(spark: SparkSession, rows: DataFrame, exp: Experiment) -> DataFrame:
    train = rows.where(F.col("split") == splits.TRAIN)
    validation = rows.where(F.col("split") == splits.VALIDATION)
    return als_tuning.holdout_search(
        train, validation, exp.grid, exp.metric, exp.k, exp.base, parallel_fits=exp.parallel_fits
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out grid search by precision at 500 on the validation rows."""
    exp = DEFAULT_EXPERIMENT
    exp.validate()
    rows = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    result = _holdout_search(spark, rows, exp)
    rows.unpersist()
    return result


def _indexed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_path(spark, "indexed")
    run_index_job(spark, tables.path(data_dir, "shelf_log"), target)
    return read_typed(spark, target, INDEXED)


def _cv_search(indexed: DataFrame, exp: Experiment) -> tuple[DataFrame, model.IdEncoder, DataFrame]:
    """The rows with their validation fold, the dictionaries behind their indexes, and the scored grid."""
    rows = model.already_encoded(indexed, "user_id_index", "book_id_index")
    encoder = model.IdEncoder.of_indexed(rows)
    rows = splits.with_fold_validation_group(rows, als_tuning.FOLD, k=exp.folds, seed=SEED)
    _, best = als_tuning.kfold_search(
        rows, exp.folds, exp.grid, exp.metric, exp.k, exp.base, parallel_fits=exp.parallel_fits, encoder=encoder
    )
    return rows, encoder, best


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """4-fold cross-validated grid search over the indexed table, by mean precision at 500."""
    exp = DEFAULT_EXPERIMENT
    exp.validate()
    return _cv_search(_indexed_table(spark, data_dir), exp)[2]


def refit_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the hold-out winner on all non-test rows and report its test precision at 500."""
    exp = DEFAULT_EXPERIMENT
    exp.validate()
    rows = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rank, reg = als_tuning.winner(_holdout_search(spark, rows, exp))
    refit = splits.refit_split(rows)
    _, out = als_tuning.refit_and_test(
        refit.where(F.col("split") == splits.TRAIN), refit.where(F.col("split") == splits.TEST), rank, reg,
        exp.metric, exp.k, exp.base,
    )
    out = out.sparkSession.createDataFrame(out.collect(), out.schema)
    rows.unpersist()
    return out


def _record(spark, *, model_path, data_path, exp, results, score_col, test_row, started) -> DataFrame:
    ordered = sorted(results.collect(), key=lambda r: r["config_id"])
    best = [r for r in ordered if r["is_best"]]
    return run_record(
        spark,
        model_path=model_path,
        data_path=data_path,
        ranks=list(exp.ranks),
        reg_params=list(exp.reg_params),
        scores=[(r["rank"], r["reg_param"], r[score_col]) for r in ordered],
        best_rank=best[0]["rank"] if best else None,
        best_reg_param=best[0]["reg_param"] if best else None,
        metric=exp.metric,
        k=exp.k,
        test_score=test_row["test_score"],
        elapsed_seconds=time.monotonic() - started,
        finished_at=datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0),
    )


@released_after()
def run_holdout_experiment(
    spark: SparkSession, data_path: str, model_path: str, history_path: str, exp: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Read, split, tune, refit the winner, test, save the model and append a history record.

    Arguments and the input schema are checked before any fit. The labelled split is persisted once and
    shared by every fit. Returns the appended record as read back from the history table.
    """
    started = time.monotonic()
    exp.validate()
    df = read_typed(spark, data_path, INTERACTIONS)
    rows = splits.train_val_test(df, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    results = _holdout_search(spark, rows, exp)
    rank, reg = als_tuning.winner(results)
    refit = splits.refit_split(rows)
    fitted, out = als_tuning.refit_and_test(
        refit.where(F.col("split") == splits.TRAIN), refit.where(F.col("split") == splits.TEST), rank, reg,
        exp.metric, exp.k, exp.base,
    )
    test_row = out.first()
    fitted.save(model_path)
    rows.unpersist()
    record = _record(spark, model_path=model_path, data_path=data_path, exp=exp, results=results,
                     score_col="score", test_row=test_row, started=started)
    append_run(record, history_path)
    return read_history(spark, history_path).where(
        (F.col("model_path") == model_path) & (F.col("finished_at") == F.lit(record.first()["finished_at"]))
    )


def experiment_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out experiment over the interaction log, with a fresh model folder and history table."""
    return run_holdout_experiment(
        spark, tables.path(data_dir, "shelf_log"), scratch_path(spark, "model"), scratch_path(spark, "history")
    )


@released_after()
def run_cv_experiment(
    spark: SparkSession, indexed_path: str, model_path: str, history_path: str, exp: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Cross-validated experiment over the eight-column indexed table; returns the appended record.

    The table's int indexes are the model's ids. The saved dictionaries lead to them from the raw ids, so the model
    scores raw rows once it is loaded.
    """
    started = time.monotonic()
    exp.validate()
    indexed = read_typed(spark, indexed_path, INDEXED)
    rows, encoder, best = _cv_search(indexed, exp)
    rank, reg = als_tuning.winner(best)
    is_test = F.col(als_tuning.FOLD).isNull()
    fitted, out = als_tuning.refit_and_test(
        rows.where(~is_test), rows.where(is_test), rank, reg, exp.metric, exp.k, exp.base, encoder=encoder
    )
    test_row = out.first()
    fitted.save(model_path)
    record = _record(spark, model_path=model_path, data_path=indexed_path, exp=exp, results=best,
                     score_col="mean_score", test_row=test_row, started=started)
    append_run(record, history_path)
    return read_history(spark, history_path).where(
        (F.col("model_path") == model_path) & (F.col("finished_at") == F.lit(record.first()["finished_at"]))
    )


def experiment_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated experiment: index the interaction log, then tune, refit, test and record."""
    indexed_path = scratch_path(spark, "indexed")
    run_index_job(spark, tables.path(data_dir, "shelf_log"), indexed_path)
    return run_cv_experiment(spark, indexed_path, scratch_path(spark, "model"), scratch_path(spark, "history"))


QUALITY_K = 3
QUALITY_THRESHOLD = 20


def quality_report(df: DataFrame, threshold: int = QUALITY_THRESHOLD, k: int = QUALITY_K, config: model.ALSConfig = BASE) -> DataFrame:
    """How well ALS ranks the held-out books of active users: six metrics at k."""
    active = activity.keep_active(df, threshold)
    rows = splits.train_val_test(active, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = model.fit(rows.where(F.col("split") == splits.TRAIN), config)
    scored = fitted.predict(rows.where((F.col("split") == splits.TEST) & F.col("rating").isNotNull()))
    scored = materialize(scored.select("user_id", "book_id", "rating", "prediction"))
    rows.unpersist()
    return ranking.metrics_report(scored, k)


def holdout_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six ranking and error metrics at k = 3 for a rank-5 model on users with at least 20 rows."""
    return quality_report(tables.shelf_log(spark, data_dir))


