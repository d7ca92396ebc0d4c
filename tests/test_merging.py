"""A newer export merged into a stored table: odd rows, repeated merges and writes that stopped midway."""

from __future__ import annotations

import os

import pytest

from recspark.jobs import ingest
from recspark.sources.schemas import INTERACTIONS
from recspark.sources.versions import newest_version, write_version
from tests.conftest import bag


def test_merge_of_odd_rows_and_again(spark, tmp_path):
    table, quarantine = str(tmp_path / "log"), str(tmp_path / "unmatched")
    kept = [(1, 9, 1, 5, 0), (1, 9, 1, 5, 0), (None, 1, 1, 1, 1), (1, None, 0, 0, 0), (None, None, None, None, None)]
    write_version(spark.createDataFrame([*kept, (1, 1, 0, 3, 0), (1, 1, 1, 4, 0)], INTERACTIONS), table)
    # Lines made up for the test: a pair twice, the later one with an empty rating; a new pair; lines without ids.
    texts = ["user_id,book_id,is_read,rating,is_reviewed", "1,1,1,,1", "1,1,1,2,1", "2,2,0,0,0", ",1,1,1,1", "1,x,1,1,1", ""]
    lines = spark.createDataFrame(list(zip([0, 8, 3, 4, 5, 6, 7], texts)), "line_id long, line string")
    expected = bag([*kept, (1, 1, 1, None, 1), (2, 2, 0, 0, 0)])
    for parts in (1, 5):
        merged = ingest.merge_csv(lines.repartition(parts), table, quarantine)
        assert bag([tuple(r) for r in merged.collect()]) == expected
        assert sorted(r.line_id for r in spark.read.parquet(quarantine).collect()) == [5, 6]
    assert bag([tuple(r) for r in ingest.merge_csv(lines.limit(0), table, quarantine).collect()]) == expected


def test_readers_keep_the_last_finished_version(spark, tmp_path):
    table = str(tmp_path / "log")
    with pytest.raises(FileNotFoundError):
        newest_version(spark, table)
    first = write_version(spark.range(3), table)
    os.makedirs(f"{table}/version-2/_temporary")  # as a write leaves it that stopped midway
    assert newest_version(spark, table) == first
    assert write_version(spark.range(4), table).endswith("version-3")
    assert spark.read.parquet(newest_version(spark, table)).count() == 4
