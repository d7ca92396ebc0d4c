"""Removing line runs that an earlier document, or an earlier part of the same one, already has.

The suffixes of all documents, as sequences of line ids, are put in classes by prefix doubling: the class of a prefix of
2^k lines follows from the classes of its two halves. In a suffix array the members of a class stand side by side, and
each class of two or more is an interval with that common prefix. Lines that occur once can't be part of a repeated run,
so they are left out from the start.

A run counts if it has ``least_words`` words. Any longer repeated run is covered by its shortest runs of that many words:
those that start at each of its lines and those that end there. So it is enough to double up to that length, and each
such run is named by the classes of the two prefixes that cover it. Of each named run the first occurrence stays and the
later copies go, which removes exactly the maximal repeated runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recspark.llm.texts import map_texts, numbered, read_table, row_number
from recspark.plans.stored import Stored, stored

LEAST_WORDS = 10


def _lines(texts: list[bytes | None], least_words: int) -> dict[str, object]:
    """The lines with words of each text: their ids, and how many lines from or up to each have enough words."""
    ids, starting, ending, sizes = [], [], [], []
    for text in texts:
        lines = [x for x in (text or b"").split(b"\n") if x.strip()]
        n = len(lines)
        words = np.concatenate([[0], np.cumsum(np.fromiter((len(x.split()) for x in lines), np.int64, n))])
        end = np.searchsorted(words, words[:-1] + least_words)
        start = np.searchsorted(words, words[1:] - least_words, "right") - 1
        at = np.arange(n)
        starting.append(np.where(end <= n, end - at, 0))
        ending.append(np.where(start >= 0, at + 1 - start, 0))
        ids += [xxh3_128_digest(x.strip()) for x in lines]
        sizes.append(n)
    places = np.concatenate([np.arange(n) for n in sizes])
    fields = {
        "at": pa.array(places, pa.int32()),
        "id": pa.array(ids, pa.binary()),
        "starting": pa.array(np.concatenate(starting), pa.int32()),
        "ending": pa.array(np.concatenate(ending), pa.int32()),
    }
    offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
    return {"lines": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields)))}


def _doubled(prefixes: DataFrame, length: int) -> DataFrame:
    """The classes of prefixes of twice ``length`` lines, where both halves recur."""
    later = prefixes.select("row_id", (F.col("at") - length).alias("at"), F.col("class").alias("second"))
    both = F.unhex(F.md5(F.concat("class", "second")))
    return prefixes.join(later, ["row_id", "at"]).select("row_id", "at", both.alias("class"))


def repeated_runs(docs: DataFrame, key: str, text: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row_id, start, lines): runs of lines with words that have an earlier copy. Runs of a document can overlap.

    Documents come in order of their keys, null keys first, then as they are read; ``row_id`` is the number that
    ``numbered`` gave a row, or else numbers them as read. Lines are compared without the white space around them.
    """
    carry = {"row_id": row_number(docs), "doc": F.col(key)}
    schema = "lines array<struct<at: int, id: binary, starting: int, ending: int>>"
    every = stored(
        map_texts(docs, carry, F.col(text), lambda t: _lines(t, least_words), schema).select(
            "row_id", "doc", F.inline("lines")
        ),
        "lines",
    )
    recurring = stored(every.groupBy("id").count().where("count > 1").select("id"), "recurring-lines")
    lines = stored(every.join(recurring, "id"), "recurring-places")
    levels = [stored(lines.select("row_id", "at", F.col("id").alias("class")), "classes-1")]
    while 2 ** len(levels) <= least_words:  # each line has a word, so no run needs more lines than words
        levels.append(stored(_doubled(levels[-1], 2 ** (len(levels) - 1)), f"classes-{2 ** len(levels)}"))
    prefixes = levels[0].withColumn("level", F.lit(0))
    for level, table in enumerate(levels[1:], 1):
        prefixes = prefixes.unionByName(table.withColumn("level", F.lit(level)))
    runs = lines.select("row_id", "doc", F.col("at").alias("start"), F.col("starting").alias("lines")).unionByName(
        lines.select("row_id", "doc", F.expr("at + 1 - ending").alias("start"), F.col("ending").alias("lines"))
    )
    # The largest power of two in the run's length; two prefixes of that many lines cover the run.
    level = (F.length(F.bin("lines")) - 1).cast("int")
    runs = runs.where("lines > 0").distinct().withColumn("level", level)
    head = prefixes.select("row_id", F.col("at").alias("start"), "level", F.col("class").alias("head"))
    tail = prefixes.select("row_id", F.col("at").alias("last"), "level", F.col("class").alias("tail"))
    named = stored(
        runs.join(head, ["row_id", "start", "level"])
        .withColumn("last", F.expr("start + lines - cast(shiftleft(1, level) as int)"))
        .join(tail, ["row_id", "last", "level"])
        .select("row_id", "doc", "start", "lines", F.unhex(F.md5(F.concat("head", "tail"))).alias("name")),
        "runs",
    )
    place = F.struct("doc", "row_id", "start")
    first = named.groupBy("name", "lines").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.drop("n"), "first-runs")
    met = named.join(first, ["name", "lines"])
    return met.where((F.col("row_id") != F.col("first.row_id")) | (F.col("start") != F.col("first.start"))).select(
        "row_id", "start", "lines"
    )


def _without(text: bytes | None, runs: list[dict] | None) -> tuple[bytes | None, int]:
    """The text without the lines of the runs and blank lines between them, and how many lines with words went."""
    if not runs:
        return text, 0
    lines = text.split(b"\n")
    filled = [i for i, x in enumerate(lines) if x.strip()]
    deleted = np.zeros(len(filled) + 1, bool)  # the last place stands for the ends of the text
    for run in runs:
        deleted[run["start"] : run["start"] + run["lines"]] = True
    before = np.searchsorted(filled, np.arange(len(lines)), "right") - 1
    after = np.searchsorted(filled, np.arange(len(lines)))
    gone = deleted[before] & deleted[after]
    return b"\n".join(x for x, g in zip(lines, gone) if not g), int(deleted.sum())


def remove_repeated_lines(
    docs: DataFrame, key: str, text: str, carry: dict[str, Column], least_words: int = LEAST_WORDS
) -> DataFrame:
    """The carried columns, ``kept_text`` and ``deleted_lines`` for each row of ``docs``.

    A text that is all later copies becomes empty. Null texts stay null, and texts without a repeated run stay as they
    are. No row is added or dropped.
    """
    docs = numbered(docs)
    runs = repeated_runs(docs, key, text, least_words)
    runs = stored(runs.groupBy("row_id").agg(F.collect_set(F.struct("start", "lines")).alias("runs")), "later-copies")
    rows = docs.select(
        row_number(docs).alias("row_id"),
        F.struct(*[c.alias(n) for n, c in carry.items()]).alias("carried"),
        F.col(text).alias("text"),
    )
    # Few or many runs: texts always meet them in a merge join, so that the job's needs grow evenly with its input.
    joined = rows.join(runs.hint("merge"), "row_id", "left")

    def delete(texts, rows):
        done = [_without(t, r) for t, r in zip(texts, rows.column("runs").to_pylist())]
        kept = pa.array([t for t, _ in done], pa.binary()).cast(pa.string())
        return {"kept_text": kept, "deleted_lines": [n for _, n in done]}

    columns = {"carried": F.col("carried"), "runs": F.col("runs")}
    cleaned = map_texts(joined, columns, F.col("text"), delete, "kept_text string, deleted_lines bigint", labelled=True)
    return cleaned.select(*[F.col("carried").getField(n).alias(n) for n in carry], "kept_text", "deleted_lines")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs of ten words or more that an earlier one has."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs, "doc_id", "text", {"doc_id": F.col("doc_id")}).withColumnRenamed("kept_text", "text")
