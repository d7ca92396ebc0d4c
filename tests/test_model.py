"""ALS fits: non-negative factors, dot-product predictions, cold rows, persistence and learning."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from recspark.operators import model
from recspark.operators.item_mean_tuning import holdout_grid
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    # Ratings from known non-negative rank-2 factors plus a little noise.
    rng = random.Random(3)
    users = {u: (rng.random(), rng.random()) for u in range(60)}
    items = {i: (rng.random() * 3, rng.random() * 3) for i in range(40)}
    rows = []
    for u, (a, b) in users.items():
        for i in rng.sample(sorted(items), 25):
            c, d = items[i]
            rows.append((u, i, 1, int(round(a * c + b * d + rng.gauss(0, 0.2))), 0))
    return spark.createDataFrame(rows, "user_id int, book_id int, is_read int, rating int, is_reviewed int")


def test_factors_are_nonnegative_with_the_right_rank(planted):
    fitted = model.fit(planted, model.ALSConfig(rank=3, reg_param=0.05, max_iter=8))
    factors = fitted.factors().collect()
    assert {r["side"] for r in factors} == {"user", "book"}
    assert len([r for r in factors if r["side"] == "user"]) == 60
    assert all(len(r["features"]) == 3 and min(r["features"]) >= 0 for r in factors)


def test_prediction_is_the_dot_product_and_cold_rows_drop(spark, planted):
    fitted = model.fit(planted, model.ALSConfig(rank=2, reg_param=0.05))
    f = {(r["side"], r["id"]): r["features"] for r in fitted.factors().collect()}
    rows = spark.createDataFrame([(1, 1, 3), (999, 1, 3), (1, 999, 2), (None, 1, 1)], "user_id int, book_id int, rating int")
    out = fitted.predict(rows).collect()
    assert [(r["user_id"], r["book_id"]) for r in out] == [(1, 1)]
    dot = sum(a * b for a, b in zip(f[("user", 1)], f[("book", 1)]))
    assert abs(out[0]["prediction"] - dot) <= 1e-5 * max(1.0, abs(dot))


def test_refits_are_reproducible_and_saved_models_score_the_same(spark, planted):
    cfg = model.ALSConfig(rank=2, reg_param=0.1)
    a = model.fit(planted, cfg)
    b = model.fit(planted.repartition(5), cfg)
    fa = {(r["side"], r["id"]): r["features"] for r in a.factors().collect()}
    fb = {(r["side"], r["id"]): r["features"] for r in b.factors().collect()}
    assert fa == fb
    path = os.path.join(tempfile.mkdtemp(), "m")
    a.save(path)
    a.save(path)
    loaded = model.RatingModel.load(spark, path)
    p1 = {(r["user_id"], r["book_id"]): r["prediction"] for r in a.predict(planted).collect()}
    p2 = {(r["user_id"], r["book_id"]): r["prediction"] for r in loaded.predict(planted).collect()}
    assert p1 == p2


def test_als_beats_the_global_mean(spark, planted):
    train, test = planted.randomSplit([0.8, 0.2], seed=1)
    fitted = model.fit(train, model.ALSConfig(rank=2, reg_param=0.05, max_iter=10))
    scored = fitted.predict(test)
    mean = train.agg(F.avg("rating")).first()[0]
    rmse = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert rmse < base


def test_item_mean_grid_prefers_the_lowest_rmse(spark, planted):
    rows = planted.withColumn("split", F.when(F.col("user_id") % 4 == 0, "validation").otherwise("train"))
    out = holdout_grid(rows.where("split = 'train'"), rows.where("split = 'validation'"), [0.0, 5.0, 100.0]).collect()
    best = [r for r in out if r["is_best"]]
    assert len(best) == 1 and best[0]["score"] == min(r["score"] for r in out)


def test_scored_rows_are_the_trained_test_rows_and_reload_is_identical(spark):
    from recspark.jobs import modeling
    from recspark.jobs.splits import TRAIN_VAL_TEST_SQL
    from tests.conftest import bag, duck

    folder = data_dir("odd")
    predicted = modeling.als_predict(spark, folder)
    sql = f"""
    WITH l AS ({TRAIN_VAL_TEST_SQL}),
    t AS (SELECT * FROM l WHERE split = 'train' AND user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL)
    SELECT user_id, book_id, rating FROM l
    WHERE split = 'test' AND user_id IN (SELECT user_id FROM t) AND book_id IN (SELECT book_id FROM t)
    """
    want = bag(duck(folder).execute(sql).fetchall())
    assert bag(predicted.select("user_id", "book_id", "rating").collect()) == want
    both = modeling.model_roundtrip(spark, folder)
    assert both.count() == len(want)
    assert both.where("prediction_saved <> prediction_loaded").count() == 0


def test_splitting_popular_items_does_not_change_predictions(spark, planted):
    fitted = model.fit(planted, model.ALSConfig(rank=3, reg_param=0.05))
    encoded = fitted.encoder.encode(planted)
    plain, split = fitted.predict_encoded(encoded), fitted.predict_encoded(encoded, rows_per_bucket=5)
    assert sorted(plain.collect()) == sorted(split.collect())
    assert plain.count() == planted.count()


def test_block_count_comes_from_the_session(spark, planted, monkeypatch):
    seen = []

    class Recorder(model.ALS):
        def fit(self, rows):
            seen.append((self.getNumUserBlocks(), self.getNumItemBlocks()))
            return super().fit(rows)

    monkeypatch.setattr(model, "ALS", Recorder)
    spark.conf.set(model.BLOCKS_SETTING, "3")
    try:
        model.fit(planted)
        model.fit(planted, model.ALSConfig(blocks=4))
    finally:
        spark.conf.unset(model.BLOCKS_SETTING)
    assert seen == [(3, 3), (4, 4)]


def test_blocks_grow_with_the_rows(spark, planted, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_BLOCK", 100)
    assert planted.count() == 1500
    assert model.IdEncoder.build(planted).blocks() == 15
    assert model.IdEncoder.build(planted.limit(150)).blocks() == model.DEFAULT_BLOCKS
    assert len(model.fit(planted).factors().collect()) == 100
