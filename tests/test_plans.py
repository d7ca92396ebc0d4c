"""Skew-safe plan helpers give the same answers as their plain counterparts."""

from __future__ import annotations

from pyspark.sql import functions as F

from recspark.plans.ordering import dense_index, global_index, positions_within
from recspark.plans.rows import one_row
from recspark.plans.skew import hot_keys, salted_join
from tests.conftest import bag


def _skewed(spark):
    # One key holds most rows, as a bulk account does; key 9 is null-keyed noise.
    rows = [(1, i) for i in range(400)] + [(k, k * 10) for k in range(2, 40)] + [(None, 5), (None, 5)]
    return spark.createDataFrame(rows, "k int, v int").repartition(7)


def test_salted_join_matches_plain_join(spark):
    big = _skewed(spark)
    small = spark.createDataFrame([(k, f"name{k}") for k in range(1, 30)], "k int, name string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("k").isNotNull())
    hot = hot_keys(counts, ["k"], "n", rows_per_bucket=50)
    assert [r["k"] for r in hot.collect()] == [1]
    assert hot.first()["_hot_buckets"] == 8
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(big, small, ["k"], how, hot=hot)
        want = big.join(small, ["k"], how)
        assert got.columns == want.columns
        assert bag(got.collect()) == bag(want.collect()), how


def test_salted_join_spreads_a_hot_key_over_buckets(spark):
    big = _skewed(spark)
    small = spark.createDataFrame([(1, "a")], "k int, name string")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where(F.col("k").isNotNull())
    hot = hot_keys(counts, ["k"], "n", rows_per_bucket=50)
    tagged = big.join(F.broadcast(hot), ["k"]).select(F.pmod(F.xxhash64("k", "v"), F.col("_hot_buckets")).alias("b"))
    assert tagged.distinct().count() > 4


def test_hot_keys_are_bounded_and_complete(spark):
    counts = spark.createDataFrame([(k, 2 ** min(k, 20)) for k in range(24)], "k int, n long")
    total = sum(2 ** min(k, 20) for k in range(24))
    for most in (1, 3, 7, 100, 10**7):
        hot = {r["k"] for r in hot_keys(counts, ["k"], "n", rows_per_bucket=10, max_keys=most).collect()}
        assert hot == {k for k in range(24) if 2 ** min(k, 20) > max(10, total / most)}
        assert len(hot) < most or most == 1 and not hot


def test_global_index_is_dense_and_ordered_on_many_partitions(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "a int, b int").repartition(9)
    out = global_index(df, ["a", "b"], name="idx", partitions=5).collect()
    ordered = sorted(out, key=lambda r: r["idx"])
    assert [r["idx"] for r in ordered] == list(range(500))
    assert [(r["a"], r["b"]) for r in ordered] == sorted((r["a"], r["b"]) for r in out)


def test_global_index_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 11,) for i in range(200)], "a int")
    one = global_index(df.coalesce(1), ["a"], name="idx")
    many = global_index(df.repartition(13), ["a"], name="idx", partitions=6)
    assert bag(one.collect()) == bag(many.collect())


def test_dense_index_unordered_is_a_bijection(spark):
    df = spark.createDataFrame([(k,) for k in [5, 5, 9, None, 2, 9, 100]], "k int")
    d = dense_index(df, "k", "i", start=1, ordered=False).collect()
    assert sorted(r["i"] for r in d) == [1, 2, 3, 4]
    assert sorted(r["k"] for r in d) == [2, 5, 9, 100]


def test_positions_within_a_group_spanning_partitions(spark):
    rows = [(1, i) for i in range(300)] + [(2, i) for i in range(5)] + [(3, 7)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(4)
    out = positions_within(df, ["g"], ["v"], name="pos", partitions=6).collect()
    for r in out:
        expected = r["v"] + 1 if r["g"] in (1, 2) else 1
        assert r["pos"] == expected


def test_one_row_merges_without_a_join(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(5).agg(F.max("id").alias("m"))
    row = one_row(a, b).first()
    assert (row["n"], row["m"]) == (5, 4)
