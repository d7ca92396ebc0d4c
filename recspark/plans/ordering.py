"""Dense numbering of rows without a single-partition window.

A window with no partitioning (``row_number() over (order by ...)``) runs in one task. Instead:

1. range-partition and sort the rows (or, when any order will do, keep the existing partitions),
2. tag each row with its partition id and its position inside the partition,
3. write them once, so the tags stay fixed even if a task is re-run and the range bounds are re-sampled,
4. count the rows of each partition and turn the counts into start offsets. The offset table has one row
   per partition, a proven bound, so it is broadcast.

``positions_within`` numbers rows within groups the same way. A group may span several range partitions
(a very active user does), so the count of the group's rows in earlier partitions is carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.plans.stored import stored

_PID = "_pid"
_MID = "_mid"


def _tag(df: DataFrame) -> DataFrame:
    """Attach the partition id and a per-partition increasing id, then pin them by writing the rows once."""
    return stored(df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()), "tagged-rows")


def _sorted(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def _offsets(tagged: DataFrame) -> DataFrame:
    """Per partition: the first tag id and the number of rows in earlier partitions (one row per partition)."""
    stats = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        _PID, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_offset")
    )


def global_index(
    df: DataFrame,
    order: Sequence[Column | str] | None,
    name: str = "index",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: start, start + 1, ... over all rows in ``order`` (any order when ``order`` is None).

    Rows equal under ``order`` take consecutive numbers in an unspecified order among themselves. The
    numbering has no gaps and does not depend on how the input is partitioned.
    """
    if order is None:
        base = df
    else:
        cols = [F.col(c) if isinstance(c, str) else c for c in order]
        base = _sorted(df, cols, partitions)
    tagged = _tag(base)
    offsets = _offsets(tagged)
    out = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, F.col("_offset") + (F.col(_MID) - F.col("_first")) + F.lit(start)
    )
    return out.select(*df.columns, name)


def dense_index(keys: DataFrame, key: str, name: str, start: int = 0, ordered: bool = True) -> DataFrame:
    """A dictionary (key, name) mapping each distinct non-null key to start, start + 1, ... with no gaps.

    With ``ordered`` the numbers increase with the key; otherwise the order is whatever is cheapest.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return global_index(distinct, [key] if ordered else None, name=name, start=start)


def positions_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, skew-safe for groups of any size.

    Rows are range-partitioned on (group, order), so a very large group is split across tasks. Within a
    partition a group's rows stand together, so a row's position is its distance from the group's first row there;
    rows of the group in earlier partitions are added as a carried count, computed on a table with one row per
    (partition, group).
    """
    group = list(group)
    cols = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = _tag(_sorted(df, cols, partitions))
    counts = tagged.groupBy(_PID, *group).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(
        _PID, *group, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry")
    )
    position = F.col(_MID) - F.col("_first") + 1 + F.col("_carry")
    out = tagged.join(carry, [_PID] + group).withColumn(name, position.cast("int"))
    return out.select(*df.columns, name)
