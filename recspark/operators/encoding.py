"""Id encoding: dense dictionaries for user and item ids, and row numbers.

Matrix factorisation needs compact 32-bit ids. A dictionary maps each distinct non-null id to a dense
index with no gaps; sorted dictionaries number ids in ascending key order. Dictionaries are built with
range partitioning and per-partition offsets (``recspark.plans.ordering``), never with a single-task
window or a driver-side map, and are attached to rows with a salted join so that very active users and
very popular items do not overload one task. Dictionary building starts from per-key counts, which both
list the distinct keys and tell which keys are hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recspark.plans.ordering import global_index
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join

INT_MAX = 2147483647


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """(key, _rows): rows per distinct non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))


def build_dictionary(
    df: DataFrame, key: str, index: str = "key_index", start: int = 0, ordered: bool = True, counts: DataFrame | None = None
) -> DataFrame:
    """(key, _rows, index): each distinct non-null key of ``df`` numbered start, start + 1, ... with no gaps.

    With ``ordered`` the index increases with the key (text keys in binary UTF-8 order); otherwise
    the numbering follows the partitions of the distinct keys, which avoids a range shuffle.
    """
    counts = counts if counts is not None else key_counts(df, key)
    return global_index(counts, [F.col(key).asc()] if ordered else None, name=index, start=start)


def checked_int(c: Column, what: str) -> Column:
    """Cast a non-negative index to int, failing the job instead of wrapping past 2^31 - 1."""
    return F.when(c > F.lit(INT_MAX), F.raise_error(F.lit(f"{what} does not fit in a 32-bit int"))).otherwise(c).cast("int")


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    key: str,
    index: str,
    how: str = "inner",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Attach ``index`` to the rows of ``df`` by ``key``.

    ``dictionary`` carries per-key row counts (``_rows``) when it comes from ``build_dictionary``; they
    mark the hot keys to salt. ``how='inner'`` drops rows whose key is null or absent; ``'left'`` keeps them
    with a null index.
    """
    hot = hot_keys(dictionary, [key], "_rows", rows_per_bucket) if "_rows" in dictionary.columns else None
    return salted_join(df, dictionary.select(key, index), [key], how, hot=hot)


def index_sorted(df: DataFrame, user: str = "user_id", item: str = "book_id", as_int: bool = False) -> DataFrame:
    """Rows with non-null user and item, plus 0-based ``<user>_index`` and ``<item>_index`` in key order."""
    kept = df.where(F.col(user).isNotNull() & F.col(item).isNotNull())
    out = kept
    for key in (user, item):
        dictionary = build_dictionary(df, key, f"{key}_index")
        out = apply_dictionary(out, dictionary, key, f"{key}_index")
    if as_int:
        out = out.withColumn(f"{user}_index", checked_int(F.col(f"{user}_index"), "user index")).withColumn(
            f"{item}_index", checked_int(F.col(f"{item}_index"), "item index")
        )
    return out.select(*df.columns, f"{user}_index", f"{item}_index")


def index_dense(df: DataFrame, key: str = "book_id") -> DataFrame:
    """Rows with a non-null key plus a 1-based dense ``<key>_index`` in an unspecified key order."""
    dictionary = build_dictionary(df, key, f"{key}_index", start=1, ordered=False)
    return apply_dictionary(df, dictionary, key, f"{key}_index").select(*df.columns, f"{key}_index")


def index_lookup(df: DataFrame, dictionary: DataFrame, key: str = "book_id", index: str = "book_id_index") -> DataFrame:
    """Every row of ``df`` with the dictionary's index of its key, null when the key is absent or null."""
    return apply_dictionary(df, dictionary, key, index, how="left").select(*df.columns, index)


def with_row_index(df: DataFrame, order: list[Column | str], name: str = "row_index") -> DataFrame:
    """Add ``name`` = 0 .. N-1 in ``order``; rows equal under the order are numbered in any order."""
    return global_index(df, order, name=name, start=0)


def id_dictionaries(df: DataFrame, keys: list[str], start: int = 0) -> DataFrame:
    """(id_column, key, key_index): sorted dense dictionaries of several id columns of one type."""
    parts = [
        build_dictionary(df, k, "key_index", start=start).select(
            F.lit(k).alias("id_column"), F.col(k).alias("key"), "key_index"
        )
        for k in keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grow_dictionary(old: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """(id_column, key, key_index, is_new): the dictionaries of ``id_dictionaries``, with the keys of ``rows`` that they lack.

    Old keys keep their index. New ones get the next free numbers in key order, so tables and models built on the old
    dictionary stay valid. Growing again with the same rows changes nothing.
    """
    parts = [old.select("id_column", "key", "key_index", F.lit(False).alias("is_new"))]
    for column in keys:
        mine = old.where(F.col("id_column") == column)
        free = (mine.agg(F.max("key_index")).first()[0] if not mine.isEmpty() else -1) + 1
        found = rows.select(F.col(column).alias("key")).dropna().distinct().join(mine.select("key"), "key", "left_anti")
        added = global_index(found, [F.col("key").asc()], name="key_index", start=free)
        parts.append(added.select(F.lit(column).alias("id_column"), "key", "key_index", F.lit(True).alias("is_new")))
    return reduce(DataFrame.unionByName, parts)
