"""Reading the text tables and handing whole texts to Arrow functions in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recspark.plans.stored import stored

# Bytes of text a task works on at once; a single longer text is still taken whole.
SLICE_BYTES = 4 << 20
# The column that holds row numbers once they are written.
ROW = "__row_id"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows written once with their numbers, so that every later read sees the same ones, however it is split."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def row_number(docs: DataFrame) -> Column:
    """The written number of each row, or else a new one that holds for a single read."""
    return F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: the hold-out rule of the trained models."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``text`` at most, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    carry: dict[str, Column],
    text: Column,
    function: Callable[..., dict[str, object]],
    schema: str | StructType,
    labelled: bool = False,
) -> DataFrame:
    """Apply ``function`` to the texts (UTF-8 bytes or None), keeping the ``carry`` columns beside its results.

    Where a text isn't valid UTF-8, the replacement character stands for the bytes that are not.

    ``function`` returns one Arrow array, or a list, for each column that ``schema`` adds after the carried
    ones. With ``labelled`` it also gets the carried columns, as an Arrow batch. Only the carried columns are read, so other columns of ``docs`` never clash with the results.
    """
    source = docs.select(*[c.alias(n) for n, c in carry.items()], F.make_valid_utf8(text).cast("binary").alias("__text"))
    added = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    out = StructType([source.schema[n] for n in carry] + list(added))
    kinds, kept = to_arrow_schema(added), list(carry)

    def run(batches):
        for piece in slices(batches, "__text"):
            texts = piece.column("__text").to_pylist()
            made = function(texts, piece) if labelled else function(texts)
            yield pa.RecordBatch.from_arrays(
                [piece.column(n) for n in kept]
                + [
                    made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type)
                    for f in kinds
                ],
                [*kept, *kinds.names],
            )

    return source.mapInArrow(run, out)
