"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recspark.sources.jsonl import read_line_table
from recspark.sources.parquet import read_stored, read_typed


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shelf_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed interaction log, checked against the declared five-int schema."""
    return read_typed(spark, path(data_dir, "shelf_log"))


def shelf_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV export as (line_id, line)."""
    return read_line_table(spark, path(data_dir, "shelf_csv"))


def review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw JSON-lines review file as (line_id, line)."""
    return read_line_table(spark, path(data_dir, "review_json"))


def tuning_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of finished tuning runs."""
    return read_stored(spark, path(data_dir, "tuning_runs"))
