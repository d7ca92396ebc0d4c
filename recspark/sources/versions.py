"""Tables that are replaced as a whole while others read them: a folder with one subfolder for each version.

Readers take the newest version whose write was finished, so a job that stops midway leaves them the one before. Older
versions stay until their owner deletes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"version-(\d+)")


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The number of each version, and whether its write was finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(table)):
        return {}
    folders = [status.getPath() for status in files.listStatus(path(table))]
    return {int(m[1]): files.exists(path(f, "_SUCCESS")) for f in folders if (m := _NAME.fullmatch(f.getName()))}


def newest_version(spark: SparkSession, table: str) -> str:
    """The folder of the newest finished version."""
    finished = [number for number, done in _versions(spark, table).items() if done]
    if not finished:
        raise FileNotFoundError(f"{table} has no finished version")
    return f"{table}/version-{max(finished)}"


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version and return its folder. Of two jobs that write the same version, one fails."""
    path = f"{table}/version-{max(_versions(df.sparkSession, table), default=0) + 1}"
    df.write.mode("error").parquet(path)
    return path
