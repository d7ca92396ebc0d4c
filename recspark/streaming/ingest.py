"""Streaming conversion of arriving CSV and JSON-lines files, with restart after a stop.

Both jobs are Structured Streaming queries with a checkpoint folder, so a stopped job resumes at the
first file it has not committed. The CSV job writes through the Parquet file sink, whose commit log makes
every micro-batch land exactly once. The JSON-lines job routes each micro-batch to two outputs (good
records and quarantined lines) with ``foreachBatch``; each batch is written to a folder named after its
batch id in replace mode, so a batch that is re-run after a failure replaces its own earlier attempt
instead of adding to it.

Each line is converted with the same column expressions as the batch jobs, so the final tables equal
what the batch conversion of all lines gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recspark.sources import csv_lines, jsonl
from recspark.sources.schemas import LINES


def csv_files_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start converting CSV text files arriving under ``source`` into typed Parquet at ``target``.

    Runs until no unprocessed file is left (an available-now trigger), then stops by itself; start it
    again with the same checkpoint to pick up files that arrived since.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(source).withColumnRenamed("value", "line")
    typed = csv_lines.parse_lines(lines)
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )


def _batch_writer(target: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        records = jsonl.normalize_records(jsonl.scan_records(batch))
        records.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        jsonl.malformed_lines(batch).select("line_id", "line").write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}"
        )

    return write


def jsonl_files_normalize(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start normalising line tables (line_id, line) arriving as Parquet files under ``source``.

    Good records go to ``target`` as the five interaction columns plus line_id; malformed lines go to
    ``quarantine``. Stops when no unprocessed file is left; restart with the same checkpoint.
    """
    reader = spark.readStream.schema(LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    return (
        lines.writeStream.foreachBatch(_batch_writer(target, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The union of all batch folders written by ``jsonl_files_normalize`` (without the batch column)."""
    return spark.read.parquet(path).select(*columns)
