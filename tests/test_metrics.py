"""Ranking and error metrics: a worked example, ties, empty input and agreement with MLlib."""

from __future__ import annotations

import math

import pytest
from pyspark.mllib.evaluation import RankingMetrics

from recspark.operators import ranking

SCHEMA = "user_id int, book_id int, rating int, prediction double"

# (user, item, rating, prediction), k = 2: one hit; rating ties; fewer than k rows; a prediction tie at
# the cut; a perfect order.
WORKED = [
    (1, 10, 5, 4.5), (1, 11, 3, 3.5), (1, 12, 4, 2.0), (1, 13, 0, 1.0),
    (2, 10, 5, 1.0), (2, 11, 5, 2.0), (2, 12, 5, 3.0), (2, 13, 1, 4.0),
    (3, 10, 2, 0.5),
    (4, 10, 5, 3.0), (4, 11, 1, 2.0), (4, 12, 4, 2.0),
    (5, 10, 5, 5.0), (5, 11, 4, 4.0), (5, 12, 1, 1.0),
]


@pytest.fixture(scope="module")
def worked(spark):
    return spark.createDataFrame(WORKED, SCHEMA)


def test_worked_per_user_values(worked):
    rows = {r["user_id"]: r for r in ranking.per_user_ranking(worked, 2).collect()}
    expect = {
        1: (0.5, 0.5, 0.5, 0.613147),
        2: (0.5, 0.25, 0.166667, 0.386853),
        3: (0.5, 1.0, 1.0, 1.0),
        4: (0.5, 0.5, 0.833333, 0.613147),
        5: (1.0, 1.0, 1.0, 1.0),
    }
    for user, (p, ap, apu, ndcg) in expect.items():
        r = rows[user]
        assert round(r["precision"], 6) == p
        assert round(r["average_precision"], 6) == ap
        assert round(r["average_precision_uncut"], 6) == apu
        assert round(r["ndcg"], 6) == ndcg


def test_worked_means_and_errors(worked):
    m = ranking.ranking_metrics(worked, 2).first()
    assert round(m["precisionAt"], 6) == 0.6
    assert round(m["meanAveragePrecision"], 6) == 0.65
    assert round(m["meanAveragePrecisionUncut"], 6) == 0.7
    assert round(m["ndcgAt"], 6) == 0.722629
    e = ranking.error_metrics(worked, 2).first()
    assert round(e["rmse"], 6) == 1.573213
    assert round(e["mae"], 6) == 1.25
    assert round(e["r2"], 6) == -0.010204


def test_ranked_lists_keep_ties(worked):
    lists = {r["user_id"]: r for r in ranking.ranked_lists(worked, 2).collect()}
    assert lists[4]["predicted"] == [10, 11, 12]
    assert lists[2]["relevant"] == [10, 11, 12]
    assert lists[3]["predicted"] == [10] and lists[3]["relevant"] == [10]


def test_agrees_with_mllib_ranking_metrics(spark):
    import random

    rng = random.Random(7)
    rows = [(u, i, rng.randint(0, 5), rng.random()) for u in range(1, 30) for i in rng.sample(range(200), rng.randint(1, 15))]
    df = spark.createDataFrame(rows, SCHEMA)
    k = 5
    ours = ranking.ranking_metrics(df, k).first()
    lists = ranking.ranked_lists(df, k).collect()
    pairs = spark.sparkContext.parallelize([(r["predicted"], list(dict.fromkeys(r["relevant"]))) for r in lists])
    mllib = RankingMetrics(pairs)
    assert math.isclose(ours["precisionAt"], mllib.precisionAt(k), rel_tol=1e-9)
    assert math.isclose(ours["ndcgAt"], mllib.ndcgAt(k), rel_tol=1e-9)
    assert math.isclose(ours["meanAveragePrecision"], mllib.meanAveragePrecisionAt(k), rel_tol=1e-9)
    assert math.isclose(ours["meanAveragePrecisionUncut"], mllib.meanAveragePrecision, rel_tol=1e-9)


def test_empty_and_constant_inputs_give_null(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ranking.metric_value(empty, "precision_at_k", 3).first()[0] is None
    assert ranking.metric_value(empty, "rmse_at_k", 3).first()[0] is None
    constant = spark.createDataFrame([(1, 1, 3, 1.0), (1, 2, 3, 2.0), (2, 1, 3, 0.5)], SCHEMA)
    assert ranking.metric_value(constant, "r2_at_k", 3).first()[0] is None
    report = {r["metric"]: r for r in ranking.metrics_report(empty, 3).collect()}
    assert set(report) == set(ranking.DIRECTIONS) and all(r["value"] is None for r in report.values())


def test_unknown_metric_fails_before_reading(spark):
    with pytest.raises(ValueError):
        ranking.metrics_report(spark.createDataFrame([], SCHEMA), 3, metrics=["accuracy"])
    with pytest.raises(ValueError):
        ranking.evaluate(spark.createDataFrame([], SCHEMA), "rmse ", 3)


def test_large_ratings_do_not_overflow(spark):
    rows = spark.createDataFrame([(1, 1, 50_000, 50_000.0), (1, 2, 0, 0.0)], SCHEMA)
    assert ranking.error_metrics(rows, 2).first()["r2"] == 1.0
