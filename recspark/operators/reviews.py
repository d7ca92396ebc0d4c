"""Review records in time: counts per month, late arrivals, and each reader's current record per book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Line ids that one task looks through at a time for the latest date so far.
LINES_PER_BLOCK = 1_000_000


def with_latest_before(records: DataFrame, time: str, line: str = "line_id", block: int = LINES_PER_BLOCK) -> DataFrame:
    """Add ``latest_before``: the latest ``time`` among the records with a smaller line id, null for the first.

    Lines are cut into blocks of ids. Within a block a running maximum does it; earlier blocks add their own maximum, from
    a table with one row per block. That table alone is ordered in one task: a million lines are one row of it.
    """
    cut = records.withColumn("_block", F.floor(F.col(line) / block))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("_block").agg(F.max(time).alias("_latest"))
    carried = blocks.select("_block", F.max("_latest").over(before(Window.orderBy("_block"))).alias("_carried"))
    inside = F.max(time).over(before(Window.partitionBy("_block").orderBy(line)))
    found = cut.withColumn("_inside", inside).join(carried, "_block")
    return found.select(*records.columns, F.greatest("_inside", "_carried").alias("latest_before"))


def utc_day(time: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def monthly_counts(records: DataFrame) -> DataFrame:
    """(month, n_records, n_reviews, n_late) per UTC month of ``updated_at``, with a null month for records without one.

    ``n_reviews`` counts distinct review ids. A record is late when one with a smaller line id is newer.
    """
    late = F.col("updated_at") < F.col("latest_before")
    return (
        with_latest_before(records.select("line_id", "review_id", "updated_at"), "updated_at")
        .groupBy(F.trunc(utc_day("updated_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_if(late).alias("n_late"),
        )
    )


def current_records(records: DataFrame) -> DataFrame:
    """The newest record per reader and book; undated ones are oldest, and the greater line id wins a tie.

    Ids are trimmed of spaces; records without one of them are left out. A reader's repeats are reduced before the shuffle.
    """
    keys = ("user_id", "book_id")
    rest = ("updated_at", "line_id", "is_read", "rating", "is_reviewed")
    named = records.withColumns({k: F.trim(k) for k in keys}).where("user_id <> '' AND book_id <> ''")
    newest = named.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("newest"))
    return newest.select(*keys, *[f"newest.{c}" for c in ("is_read", "rating", "is_reviewed", "updated_at", "line_id")])


def sessions(records: DataFrame, pause: str = "720 hours") -> DataFrame:
    """(user_id, started_at, ended_at, n_books): each reader's dated records, divided where ``pause`` or more lies between two.

    ``records`` has one row per reader and book. Records without ``updated_at`` belong to no session.
    """
    dated = records.where(F.col("updated_at").isNotNull())
    spells = dated.groupBy("user_id", F.session_window("updated_at", pause)).agg(
        F.min("updated_at").alias("started_at"), F.max("updated_at").alias("ended_at"), F.count("*").alias("n_books")
    )
    return spells.select("user_id", "started_at", "ended_at", "n_books")
