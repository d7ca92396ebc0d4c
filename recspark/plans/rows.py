"""Combining single-row results without a join, and keeping what was computed for later steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.plans.stored import stored


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row.

    The rows are stacked (each part's missing columns as null) and collapsed with ``max``, which picks the
    only non-null value of every column. No join, and so no cartesian product, is involved.
    """
    columns = [c for p in parts for c in p.columns]
    if len(set(columns)) != len(columns):
        raise ValueError("parts must have disjoint columns")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared scratch folder and continue from the written copy.

    Use it for a table that several later steps read: they scan the stored copy instead of re-running
    its plan, and the copy survives the loss of an executor.
    """
    return stored(df, "rows")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, whose costly ``value`` is computed once for each row.

    A filter on a plain column is moved below it and repeats its expression, once for each mention. It stays above a
    generated column.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))
