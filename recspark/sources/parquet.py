"""Parquet scans with a checked schema, and the three write modes the jobs use."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recspark.sources.schemas import INTERACTIONS


# Files whose footers are read at the same time.
FOOTER_THREADS = 16


class SchemaMismatch(ValueError):
    """The stored table lacks a required column or stores it with another type."""


def check_schema(actual: T.StructType, required: T.StructType) -> None:
    """Raise SchemaMismatch unless every required column is present with the required type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in required.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


class UnfinishedTable(RuntimeError):
    """A folder holds some files of a table, but not the marker of a finished write."""


def read_typed(spark: SparkSession, path: str, schema: T.StructType = INTERACTIONS) -> DataFrame:
    """Read a Parquet table with a declared schema, refusing it before any rows are read if a file does not fit.

    Only the footers are consulted for the check, each file's own: in a folder of mixed files, one that lacks a column
    would otherwise give nulls. The scan itself reads exactly the declared columns in the declared order.
    """
    found = spark.read.parquet(path)
    check_schema(found.schema, schema)
    files = found.inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            for actual in pool.map(lambda file: spark.read.parquet(file).schema, files):
                check_schema(actual, schema)
    return spark.read.schema(schema).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with the schema stored in its files."""
    return spark.read.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end, on any storage that Spark reaches.

    A folder without data files, such as a write leaves that stopped midway, counts as absent. One with data but without
    the marker of a finished write raises ``UnfinishedTable``: its files may be of any origin, so nothing is deleted.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return False
    names = [status.getPath().getName() for status in files.listStatus(place)]
    if "_SUCCESS" in names:
        return True
    if any(not name.startswith(("_", ".")) for name in names):
        raise UnfinishedTable(f"{path} holds data of a write that did not finish; delete it to have it written again")
    return False


def write_overwrite(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` only when the folder does not exist yet; otherwise do nothing."""
    df.write.mode("ignore").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path`` without touching its existing files."""
    df.write.mode("append").parquet(path)
