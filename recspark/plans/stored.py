"""Intermediate tables written to the session's shared scratch folder.

Several steps can read such a table without computing it again, it survives the loss of an executor, and it
cuts the lineage of iterative jobs. Parquet keeps it small and lets readers skip columns. Tables go as soon
as their maker drops them; what is left goes with ``drop_stored`` or when the session's JVM ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from recspark.session import scratch_path

# Tables this process has written and not dropped yet: path by the id of the frame that reads it.
_made: dict[str, str] = {}
# The tables written within the innermost ``released_after`` block of this thread.
_inside: ContextVar[list[Stored] | None] = ContextVar("inside", default=None)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


class Stored:
    """One written table: ``frame`` reads it, ``drop`` deletes it."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self.path = scratch_path(self._spark, name)
        files, place = _file_system(self._spark, self.path)
        files.deleteOnExit(place)
        _made[self.path] = name
        if (tables := _inside.get()) is not None:
            tables.append(self)
        df.write.parquet(self.path)
        self.frame = self._spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        if _made.pop(self.path, None) is not None:
            files, place = _file_system(self._spark, self.path)
            files.delete(place, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back."""
    return Stored(df, name).frame


@contextmanager
def released_after() -> Iterator[None]:
    """Delete the intermediate tables written in the block once it ends.

    For jobs that write their result themselves: what they return must not read such a table any more.
    """
    tables: list[Stored] = []
    token = _inside.set(tables)
    try:
        yield
    finally:
        _inside.reset(token)
        for table in tables:
            table.drop()


def drop_stored(spark: SparkSession) -> None:
    """Delete every intermediate table this process still holds; call it once the results are written."""
    for path in list(_made):
        files, place = _file_system(spark, path)
        files.delete(place, True)
        _made.pop(path, None)
