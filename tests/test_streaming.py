"""Streaming conversion resumes after a stop without losing or repeating a line."""

from __future__ import annotations

import os
import tempfile

from recspark.sources import csv_lines, jsonl
from recspark.streaming import ingest
from tests.conftest import bag


def _write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_csv_stream_survives_restart(spark):
    root = tempfile.mkdtemp()
    src, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    first = ["user_id,book_id,is_read,rating,is_reviewed", "1,2,1,5,0", "1,3,0,0,0"]
    second = ["", "2,2,1,4.0,1", "user_id,book_id,is_read,rating,is_review", "2,2,1,4,1"]
    _write_csv(src, "a.csv", first)
    ingest.csv_files_to_parquet(spark, src, out, ckpt).awaitTermination()
    _write_csv(src, "b.csv", second)
    ingest.csv_files_to_parquet(spark, src, out, ckpt).awaitTermination()
    ingest.csv_files_to_parquet(spark, src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).collect()
    lines = spark.createDataFrame([(x,) for x in first + second], "line string")
    assert bag(got) == bag(csv_lines.parse_lines(lines).collect())


def test_json_stream_survives_restart_and_quarantines(spark):
    root = tempfile.mkdtemp()
    src, out, bad, ckpt = (os.path.join(root, n) for n in ("in", "out", "bad", "ckpt"))
    # Invented review lines for the test.
    batches = [
        [(0, '{"user_id": "a", "book_id": "1", "is_read": true, "rating": 3}'), (1, '{"user_id": "a", "bo')],
        [(2, '{"user_id": "b", "book_id": "2", "is_read": false, "rating": 0, "review_text_incomplete": "x"}'), (3, "")],
    ]
    spark.createDataFrame(batches[0], "line_id long, line string").write.parquet(os.path.join(src, "b0"))
    ingest.jsonl_files_normalize(spark, os.path.join(src, "*"), out, bad, ckpt).awaitTermination()
    spark.createDataFrame(batches[1], "line_id long, line string").write.parquet(os.path.join(src, "b1"))
    ingest.jsonl_files_normalize(spark, os.path.join(src, "*"), out, bad, ckpt).awaitTermination()
    cols = ["line_id", "user_id", "book_id", "is_read", "rating", "is_reviewed"]
    got = ingest.read_batches(spark, out, cols).collect()
    everything = spark.createDataFrame(batches[0] + batches[1], "line_id long, line string")
    assert bag(got) == bag(jsonl.normalize_records(jsonl.scan_records(everything)).collect())
    assert [r["line_id"] for r in ingest.read_batches(spark, bad, ["line_id"]).collect()] == [1]
