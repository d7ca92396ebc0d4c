"""Dates, late lines and current records of reviews, and ids that CSV finds hard."""

from __future__ import annotations

from pyspark.sql import functions as F

from recspark.jobs import ingest
from recspark.operators import reviews, splits
from recspark.sources.jsonl import record_time
from recspark.sources.schemas import INTERACTIONS_TEXT


def test_only_possible_dates_in_the_known_form_give_a_time(spark):
    texts = [
        "Mon Aug 01 13:41:57 -0700 2016", "Tue Aug 01 13:41:57 -0700 2016", "Mon Feb 30 13:41:57 -0700 2016",
        "2016-08-01", "", None, "Mon Aug 01 25:41:57 -0700 2016", "Mon Aug 1 13:41:57 -0700 2016",
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(F.unix_seconds(record_time(F.col("t")))).collect()]
    assert got == [1470084117, 1470084117] + [None] * 6


def test_latest_date_so_far_crosses_blocks(spark):
    times = [5, None, 3, 9, 1, 9, None, 10, 2]
    rows = spark.createDataFrame([(i * 3, t) for i, t in enumerate(times)], "line_id long, t int")
    want = [max((x for x in times[:i] if x is not None), default=None) for i in range(len(times))]
    for block in (1, 4, 7, 1000):
        got = reviews.with_latest_before(rows, "t", block=block).orderBy("line_id").collect()
        assert [r["latest_before"] for r in got] == want


def test_text_ids_survive_the_csv(spark, tmp_path):
    # Made-up ids with everything that CSV gives a meaning to.
    ids = ["", None, " a ", "007", 'q"q', '"', '""', "a,b", "a\nb", "a\r\nb", "a\rb", "back\\", '\\"', "#x", "é漢", "null", "\t"]
    rows = [(a, b, None, i, 1) for i, a in enumerate(ids) for b in ids]
    df = spark.createDataFrame(rows, INTERACTIONS_TEXT)
    ingest.write_interaction_csv(df, str(tmp_path / "csv"))
    back = ingest.read_interaction_csv(spark, str(tmp_path / "csv"), INTERACTIONS_TEXT)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_rows_are_held_out_for_any_table_of_users(spark):
    rows = spark.range(4000).select((F.col("id") % 4).alias("user_id"), F.col("id").alias("book_id"))
    users = spark.createDataFrame([(1,), (3,), (3,), (None,), (99,)], "user_id long")
    got = splits.holdout_of_users(rows, users).groupBy("user_id").agg(F.count("*").alias("n"), F.avg(F.col("held_out").cast("int")).alias("share"))
    found = {r["user_id"]: (r["n"], r["share"]) for r in got.collect()}
    assert found.keys() == {1, 3} and all(n == 1000 and 0.4 < share < 0.6 for n, share in found.values())
