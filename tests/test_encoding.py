"""Id encoding: dense bijections, key order, overflow checks and partition independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from recspark.operators import encoding
from recspark.sources.schemas import INTERACTIONS
from tests.conftest import bag, data_dir


def test_sorted_indexes_follow_key_order_and_ignore_partitioning(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/shelf_log.parquet")
    a = encoding.index_sorted(df.coalesce(1))
    b = encoding.index_sorted(df.repartition(9))
    assert bag(a.collect()) == bag(b.collect())
    pairs = sorted({(r["user_id"], r["user_id_index"]) for r in a.collect()})
    assert [i for _, i in pairs] == list(range(len(pairs)))


def test_checked_int_fails_instead_of_wrapping(spark):
    fits = spark.createDataFrame([(2147483647,)], "i long")
    assert fits.select(encoding.checked_int(F.col("i"), "index")).first()[0] == 2147483647
    too_big = spark.createDataFrame([(2147483647,), (2147483648,)], "i long")
    with pytest.raises(Exception, match="does not fit"):
        too_big.select(encoding.checked_int(F.col("i"), "index")).collect()


def test_text_ids_are_ordered_by_binary_utf8(spark):
    rows = spark.createDataFrame([("a",), ("Z",), ("é",), ("b",), (" 1",), ("1",)], "k string")
    d = encoding.build_dictionary(rows, "k", "i").orderBy("i").collect()
    assert [r["k"] for r in d] == [" 1", "1", "Z", "a", "b", "é"]


def test_lookup_keeps_rows_whose_key_is_absent(spark):
    rows = spark.createDataFrame([(1, 10, 1, 5, 0), (2, 11, 1, 0, 0), (3, None, 0, 0, 0)], INTERACTIONS)
    rated = rows.where(F.col("rating") > 0)
    d = encoding.build_dictionary(rated, "book_id", "book_id_index", start=1)
    got = {r["user_id"]: r["book_id_index"] for r in encoding.index_lookup(rows, d).collect()}
    assert got == {1: 1, 2: None, 3: None}
