"""With a small row budget the heavy users and books of the data are salted; results must not change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recspark.operators import activity, encoding, ranking, scoring, splits
from recspark.plans.skew import hot_keys
from tests.conftest import bag, data_dir

BUDGET = 200


@pytest.fixture(scope="module")
def rows(spark):
    return spark.read.parquet(data_dir("odd") + "/shelf_log.parquet")


def test_the_budget_makes_keys_hot(rows):
    counts = activity.rows_per_user(rows)
    assert hot_keys(counts, ["user_id"], "n_rows", BUDGET).count() > 0


def test_keep_active_is_unchanged_by_salting(rows):
    assert bag(activity.keep_active(rows, 20, rows_per_bucket=BUDGET).collect()) == bag(activity.keep_active(rows, 20).collect())


def test_item_mean_scores_are_unchanged_by_salting(rows):
    labelled = splits.train_val_test(rows)
    train, test = labelled.where("split = 'train'"), labelled.where("split = 'test'")
    salted = scoring.score_item_mean(train, test, rows_per_bucket=BUDGET)
    plain = scoring.score_item_mean(train, test)
    assert bag(salted.collect()) == bag(plain.collect())


def test_top_k_rated_is_unchanged_by_salting(rows):
    labelled = splits.train_val_test(rows)
    scored = scoring.score_item_mean(labelled.where("split = 'train'"), labelled.where("split = 'test'"))
    salted = ranking.top_k_rated(scored, 10, rows_per_bucket=20)
    plain = ranking.top_k_rated(scored, 10)
    assert bag(salted.collect()) == bag(plain.collect())


def test_dictionary_lookup_is_unchanged_by_salting(rows):
    d = encoding.build_dictionary(rows, "book_id", "book_id_index")
    salted = encoding.apply_dictionary(rows, d, "book_id", "book_id_index", how="left", rows_per_bucket=BUDGET)
    plain = rows.join(d.select("book_id", "book_id_index"), "book_id", "left")
    assert bag(salted.select(*plain.columns).collect()) == bag(plain.collect())
    assert salted.where(F.col("book_id").isNull()).count() == rows.where(F.col("book_id").isNull()).count()
