"""Costly steps happen once for each row, and no task's share grows with the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recspark.functions.hashing import seeded_below, seeded_uniform
from recspark.operators import catalog, model, splits


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def rows(spark):
    user, book = F.when(F.col("id") % 11 > 0, F.col("id") % 37).alias("user_id"), (F.col("id") * 7 % 101).alias("book_id")
    return spark.range(2000).select(user.cast("int"), book.cast("int"), (F.col("id") % 6).cast("int").alias("rating"))


def test_filters_on_a_split_do_not_repeat_its_hashes(rows):
    labelled = splits.train_val_test(rows)
    assert plan(labelled.where("split = 'train'")).count("md5(") == 2
    groups = splits.with_fold_validation_group(rows, "fold")
    assert plan(groups.where("fold is not null").select("fold")).count("md5(") == 3


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 1 / 3, 1.0])
def test_hex_digits_tell_the_same_as_the_number(rows, share):
    same = seeded_below(share, "holdout", "user_id", "book_id") == (seeded_uniform("holdout", "user_id", "book_id") < share)
    assert rows.where(same).count() == rows.count()


def test_a_fit_computes_its_training_rows_once(spark, rows):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    train = rows.dropna()
    model.fit(train.mapInArrow(counted, train.schema), model.ALSConfig(rank=2, max_iter=1))
    assert seen.value == train.count()


def test_more_rows_are_grouped_by_more_tasks(rows, monkeypatch):
    whole = sorted(catalog.book_popularity(rows).collect())
    monkeypatch.setattr(catalog, "ROWS_PER_TASK", 100)
    dealt = catalog.book_popularity(rows)
    assert "RepartitionByExpression [book_id" in plan(dealt) and ", 20" in plan(dealt)
    assert sorted(dealt.collect()) == whole
