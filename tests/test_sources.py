"""Readers, writers and the CSV and JSON-lines parsers on edge cases the test builds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recspark.jobs import ingest
from recspark.sources import csv_lines, jsonl
from recspark.sources.parquet import SchemaMismatch, read_typed, write_append, write_if_absent, write_overwrite
from recspark.sources.schemas import INTERACTIONS


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_csv_fields_bind_by_position_and_bad_values_become_null(spark):
    # Invented export lines for the test, dirty on purpose.
    lines = [
        "user_id,book_id,is_read,rating,is_reviewed",
        '1,"20",1, 4 ,0',
        "",
        "user_id,book_id,is_read,rating,is_review",
        "00ff00ff00ff00ff,5,0,4.0,1",
        "2,3,1",
        "3,4,1,55,0,extra",
        "4,99999999999,,-1,1",
    ]
    rows = csv_lines.parse_lines(_lines(spark, lines)).collect()
    assert [tuple(r) for r in rows] == [
        (1, 20, 1, 4, 0),
        (None, 5, 0, None, 1),
        (2, 3, 1, None, None),
        (3, 4, 1, 55, 0),
        (4, None, None, -1, 1),
    ]
    bad = {r["line_id"]: r["reason"] for r in csv_lines.bad_lines(_lines(spark, lines)).collect()}
    assert bad == {4: "bad_value", 5: "field_count", 6: "field_count", 7: "bad_value"}


def test_csv_header_is_checked(spark):
    csv_lines.check_header("user_id,book_id,is_read,rating,is_review")
    with pytest.raises(ValueError):
        csv_lines.check_header("book_id,user_id,is_read,rating,is_reviewed")
    with pytest.raises(ValueError):
        ingest.convert_csv(_lines(spark, ["a,b", "1,2"]), os.path.join(tempfile.mkdtemp(), "t"))


def test_csv_files_to_parquet_replaces_target(spark):
    root = tempfile.mkdtemp()
    src = os.path.join(root, "in.csv")
    with open(src, "w") as f:
        f.write("user_id,book_id,is_read,rating,is_reviewed\n1,2,1,5,0\n1,2,1,5,0\n")
    target = os.path.join(root, "out")
    write_overwrite(spark.createDataFrame([(9, 9, 9, 9, 9)], INTERACTIONS), target)
    out = ingest.convert_csv_files(spark, src, target).collect()
    assert [tuple(r) for r in out] == [(1, 2, 1, 5, 0), (1, 2, 1, 5, 0)]


def test_json_records_are_strictly_typed(spark):
    # Invented review lines for the test.
    lines = [
        '{"user_id": "u1", "book_id": " 7 ", "is_read": true, "rating": 4, "review_text_incomplete": " "}',
        '{"user_id": null, "book_id": "8", "is_read": 1, "rating": "4"}',
        '{"user_id": "u\\u00e9", "book_id": "9", "is_read": false, "rating": 0, "review_text_incomplete": ""}',
        '{"user_id": "u3", "book_id": "1',
        "   ",
        "[1, 2]",
        '{"user_id": "u4"} trailing',
    ]
    df = _lines(spark, lines)
    recs = {r["line_id"]: r for r in jsonl.scan_records(df).collect()}
    assert sorted(recs) == [0, 1, 2]
    assert tuple(recs[0])[1:] == ("u1", " 7 ", True, 4, " ")
    assert tuple(recs[1])[1:] == (None, "8", None, None, None)
    assert recs[2]["user_id"] == "ué"
    norm = {r["line_id"]: r for r in jsonl.normalize_records(jsonl.scan_records(df)).collect()}
    assert (norm[0]["is_read"], norm[0]["is_reviewed"]) == (1, 1)
    assert (norm[1]["is_read"], norm[1]["is_reviewed"]) == (None, 0)
    assert (norm[2]["is_read"], norm[2]["is_reviewed"]) == (0, 0)
    bad = sorted(r["line_id"] for r in jsonl.malformed_lines(df).collect())
    assert bad == [3, 5, 6]


def test_json_head_returns_exactly_n(spark):
    df = _lines(spark, ['{"user_id": "a"}'] * 5)
    recs = jsonl.scan_records(df)
    assert jsonl.head_records(recs, 3).count() == 3
    assert jsonl.head_records(recs, 10).count() == 5


def test_jsonl_to_csv_keeps_spaces_and_nulls(spark):
    df = _lines(spark, ['{"user_id": "u1", "book_id": " 12 ", "is_read": true, "rating": 4}', '{"user_id": "u2", "rating": "x"}'])
    out = ingest.convert_jsonl_to_csv(df, os.path.join(tempfile.mkdtemp(), "csv")).collect()
    assert sorted(tuple(r) for r in out) == [("u1", " 12 ", "1", "4", "0"), ("u2", None, None, None, "0")]


def test_typed_read_refuses_missing_or_mistyped_columns(spark):
    root = tempfile.mkdtemp()
    missing = os.path.join(root, "missing")
    spark.createDataFrame([(1, 2)], "user_id int, book_id int").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="missing column is_read"):
        read_typed(spark, missing)
    wrong = os.path.join(root, "wrong")
    spark.createDataFrame([("1", 2, 1, 1, 1)], "user_id string, book_id int, is_read int, rating int, is_reviewed int").write.parquet(wrong)
    with pytest.raises(SchemaMismatch, match="user_id is string"):
        read_typed(spark, wrong)


def test_typed_read_checks_every_file(spark):
    folder = os.path.join(tempfile.mkdtemp(), "mixed")
    whole = spark.createDataFrame([(1, 1, 1, 1, 1)], INTERACTIONS)
    write_overwrite(whole.repartition(2).union(whole), folder)
    assert read_typed(spark, folder).count() == 2
    write_append(whole.drop("is_reviewed"), folder)
    with pytest.raises(SchemaMismatch, match="missing column is_reviewed"):
        read_typed(spark, folder)


def test_write_modes(spark):
    root = tempfile.mkdtemp()
    a = spark.createDataFrame([(1, 1, 1, 1, 1)], INTERACTIONS)
    b = spark.createDataFrame([(2, 2, 2, 2, 2), (3, 3, 3, 3, 3)], INTERACTIONS)
    target = os.path.join(root, "t")
    write_if_absent(a, target)
    write_if_absent(b, target)
    assert read_typed(spark, target).count() == 1
    write_overwrite(b, target)
    assert read_typed(spark, target).count() == 2
    write_append(a, target)
    assert sorted(r["user_id"] for r in read_typed(spark, target).collect()) == [1, 2, 3]


def test_int_field_rules(spark):
    df = spark.createDataFrame([(" 12 ",), ('"7"',), ("+3",), ("-0",), ("2147483648",), ('""',), ("1e3",)], "f string")
    got = [r[0] for r in df.select(csv_lines.int_field(F.col("f"))).collect()]
    assert got == [12, 7, 3, 0, None, None, None]


def test_a_line_is_one_complete_json_object_with_any_white_space_around(spark):
    good = ['{"user_id": "a"}', '\t{"user_id": "a"}\r', ' {"user_id": "a", "x": [1, {"y": "}{"}]} ', "{}"]
    bad = ['{"user_id": "a"}{"user_id": "b"}', '{"user_id": "a"},{"user_id": "b"}', '{"user_id": "a"}]', '{"a": 1}] {}', "[{}]", "7", "null", "{", "{},"]
    blank = ["", " ", "\t", " \r\t"]
    df = spark.createDataFrame(list(enumerate(good + bad + blank)), "line_id long, line string")
    assert {r["line_id"] for r in jsonl.scan_records(df).collect()} == set(range(len(good)))
    assert {r["line"] for r in jsonl.malformed_lines(df).collect()} == set(bad)


def test_repeated_keys_and_text_that_imitates_the_end(spark):
    # Made-up lines: objects with a repeated key, then lines that go on after their object.
    good = ['{"user_id": "a", "user_id": "b", "rating": 1, "rating": 5}', '{"user_id": {"x": 1, "x": 2}, "rating": 3}']
    bad = ['{"user_id": "a"},7919]', '{"user_id": "a"},"7919"]', "{'user_id': 'a'}", '{"user_id": NaN}', '{"user_id": "a"} // b']
    df = _lines(spark, good + bad)
    assert [(r["user_id"], r["rating"]) for r in jsonl.scan_records(df).orderBy("line_id").collect()] == [("b", 5), (None, 3)]
    assert {r["line"] for r in jsonl.malformed_lines(df).collect()} == set(bad)
