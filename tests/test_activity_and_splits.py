"""Activity filters, samples and splits: thresholds, nulls, nesting and the laws of the splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from recspark.operators import activity, sampling, splits
from recspark.sources.schemas import INTERACTIONS
from tests.conftest import bag, data_dir


def _users(spark, sizes):
    rows = []
    for user, n in sizes.items():
        rows += [(user, i, 1, i % 6, 0) for i in range(n)]
    rows += [(None, 1, 1, 1, 1)] * 50
    return spark.createDataFrame(rows, INTERACTIONS)


def test_threshold_is_inclusive_by_default_and_strict_on_request(spark):
    df = _users(spark, {1: 19, 2: 20, 3: 21})
    assert sorted(r[0] for r in activity.active_users(df, 20).collect()) == [2, 3]
    assert sorted(r[0] for r in activity.active_users(df, 20, strict=True).collect()) == [3]
    assert activity.keep_active(df, 20).count() == 41
    assert activity.keep_active(df, 20, strict=True).count() == 21


def test_keep_active_with_salting_matches(spark):
    df = _users(spark, {1: 300, 2: 20, 3: 5})
    salted = activity.keep_active(df, 10, rows_per_bucket=40)
    assert salted.columns == df.columns
    assert bag(salted.collect()) == bag(df.where(F.col("user_id").isin(1, 2)).collect())


def test_retention_on_empty_input_is_null(spark):
    empty = spark.createDataFrame([], INTERACTIONS)
    r = activity.retention_report(empty, 20).first()
    assert (r["n_users"], r["n_rows"], r["kept_users"], r["kept_rows"]) == (0, 0, 0, 0)
    assert r["users_removed_pct"] is None and r["rows_removed_pct"] is None
    p = activity.activity_profile(empty).first()
    assert p["n_rows"] == 0 and p["median_rows"] is None


def test_approximate_profile_is_close(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/shelf_log.parquet")
    exact = activity.dataset_summary(df).first()
    approx = activity.dataset_summary_approx(df).first()
    assert abs(approx["n_users_approx"] - exact["n_users"]) <= 0.05 * exact["n_users"]
    assert abs(approx["n_books_approx"] - exact["n_books"]) <= 0.05 * exact["n_books"]
    counts = sorted(r["n_rows"] for r in activity.rows_per_user(df).collect())
    n = len(counts)
    prof = activity.activity_profile_approx(df).first()
    for col, p in (("median_rows", 0.5), ("p90_rows", 0.9), ("p99_rows", 0.99)):
        positions = [i + 1 for i, c in enumerate(counts) if c == prof[col]]
        target = -(-int(p * n * 1000) // 1000)
        assert min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_samples_are_nested_whole_users_and_partition_free(spark):
    df = spark.read.parquet(data_dir("odd") + "/shelf_log.parquet")
    small = sampling.sample_users(df, 0.1)
    large = sampling.sample_users(df, 0.3)
    assert small.exceptAll(large).count() == 0
    users = small.select("user_id").distinct()
    assert df.join(users, "user_id", "left_semi").count() == small.count()
    again = sampling.sample_users(df.repartition(11), 0.1)
    assert bag(again.collect()) == bag(small.collect())


def test_train_val_test_conserves_rows_and_keeps_pairs_together(spark):
    df = spark.read.parquet(data_dir("odd") + "/shelf_log.parquet")
    labelled = splits.train_val_test(df)
    assert labelled.count() == df.where(F.col("user_id").isNotNull()).count()
    sides = labelled.groupBy("user_id", "book_id").agg(F.countDistinct("split").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0


def test_kfold_laws(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/shelf_log.parquet")
    folds = splits.kfold_split(df, 4)
    tests = [folds.where((F.col("fold") == i) & (F.col("split") == "test")).drop("fold") for i in range(4)]
    for t in tests[1:]:
        assert t.exceptAll(tests[0]).count() == 0 and tests[0].exceptAll(t).count() == 0
    val_users = folds.where(F.col("split") == "validation").groupBy("user_id").agg(F.countDistinct("fold").alias("n"))
    assert val_users.where(F.col("n") > 1).count() == 0


def test_alternating_halves_are_exact(spark):
    rows = [(1, b, 1, 1, 1) for b in range(7)] + [(2, 5, 1, 1, 1), (2, 5, 1, 1, 1)] + [(None, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, INTERACTIONS)
    out = splits.alternating_split(df).collect()
    counts = {}
    for r in out:
        counts[(r["user_id"], r["half"])] = counts.get((r["user_id"], r["half"]), 0) + 1
    assert counts == {(1, "odd"): 4, (1, "even"): 3, (2, "odd"): 1, (2, "even"): 1}


def test_holdout_exact_half_holds_out_floor_half(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/shelf_log.parquet")
    out = splits.holdout_exact_half(df)
    per_user = out.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("split") != "train", True)).alias("held")
    )
    label = splits.split_users(df)
    joined = per_user.join(label, "user_id")
    assert joined.where((F.col("split") != "train") & (F.col("held") != F.floor(F.col("n") / 2))).count() == 0
    assert joined.where((F.col("split") == "train") & (F.col("held") != 0)).count() == 0


def test_subset_job_reports_what_it_writes(spark, tmp_path):
    from recspark.jobs.activity import run_subset_job

    report, subset = run_subset_job(spark, data_dir("odd") + "/shelf_log.parquet", str(tmp_path / "subset"), 100, 0.5)
    r = report.first()
    assert r["subset_rows"] == subset.count()
    assert r["subset_users"] == subset.select("user_id").distinct().count()
    assert r["kept_users"] >= r["subset_users"]
    again, _ = run_subset_job(spark, data_dir("odd") + "/shelf_log.parquet", str(tmp_path / "subset"), 100, 0.5)
    assert again.count() == 1


def test_retention_and_subset_size_laws(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/shelf_log.parquet")
    sweep = sorted(activity.retention_sweep(df, [5, 20, 100, 500]).collect(), key=lambda r: r["threshold"])
    for a, b in zip(sweep, sweep[1:]):
        assert b["kept_users"] <= a["kept_users"] and b["kept_rows"] <= a["kept_rows"]
    sizes = sorted(sampling.subset_sizes(df, 20, [0.01, 0.1, 0.5, 1.0]).collect(), key=lambda r: r["fraction"])
    for a, b in zip(sizes, sizes[1:]):
        assert b["n_rows"] >= a["n_rows"] and b["n_users"] >= a["n_users"]
    assert sizes[-1]["n_users"] == activity.active_users(df, 20).count()
