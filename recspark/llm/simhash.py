"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Fingerprints are compared by pigeonring filtering. The 64 bits are cut into one more segment than bits may
differ, placed in a ring. If two fingerprints differ in at most ``max_bits`` bits, some segment starts a chain
whose first l segments together differ in at most l * max_bits / segments bits, for every l. For a chain of two
that means: the first segment is equal and the second differs in one bit at most. So each fingerprint is
stored under its pairs of neighbouring segments and looks up those pairs with each single bit turned. Both sides
grow in proportion to the number of distinct fingerprints, and a lookup key spans two segments, so few others share
it. The rest of the chain is checked next, then the whole distance.

Equal texts have equal fingerprints and are reduced to one row before the search, so a large group of copies
costs no more than one text.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recspark.llm.components import components
from recspark.llm.texts import map_texts, read_table, row_number
from recspark.plans.stored import stored

SEED = 42
# Shingles whose bits are counted at once.
CHUNK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z lower-cased. Repeated shingles count each time. A text with
    fewer words than a shingle is one shingle; a null text or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if count > 1 else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        octets = hashes[start : start + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _chain(fingerprint: Column, start: int, bounds: list[int]) -> list[Column]:
    """The segments from ``start`` on around the ring, as numbers."""
    n = len(bounds) - 1
    order = [(start + i) % n for i in range(n)]
    return [
        F.shiftrightunsigned(fingerprint, bounds[i]).bitwiseAND(F.lit((1 << (bounds[i + 1] - bounds[i])) - 1))
        for i in order
    ]


def close_fingerprints(distinct: DataFrame, fingerprint: str, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct non-null fingerprints that differ in 1 to ``max_bits`` bits.

    A pair can come several times. ``max_bits`` lies between 1 and 31.
    """
    if not 1 <= max_bits <= 31:
        raise ValueError("max_bits must lie between 1 and 31")
    n = max_bits + 1
    bounds = [round(64 * i / n) for i in range(n + 1)]
    value = F.col(fingerprint)
    stored_under, looked_up = [], []
    for start in range(n):
        first, second = _chain(value, start, bounds)[:2]
        after = (start + 1) % n
        turned = [F.lit(0).cast("long")] + [F.lit(1 << bit).cast("long") for bit in range(bounds[after + 1] - bounds[after])]
        stored_under.append(F.struct(F.lit(start).alias("start"), first.alias("first"), second.alias("second")))
        looked_up += [
            F.struct(F.lit(start).alias("start"), first.alias("first"), second.bitwiseXOR(t).alias("second"))
            for t in turned
        ]
    there = distinct.select(value.alias("b"), F.inline(F.array(*stored_under)))
    asked = distinct.select(value.alias("a"), F.inline(F.array(*looked_up)))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within_budget = F.lit(False)
    for start in range(n):
        parts = [F.bit_count(s) for s in _chain(differing, start, bounds)]
        sums = [reduce(lambda x, y: x + y, parts[:k]) for k in range(1, n + 1)]
        chain = reduce(lambda x, y: x & y, [s <= (k * max_bits) // n for k, s in enumerate(sums, 1)])
        within_budget = within_budget | ((F.col("asked.start") == start) & chain)
    same = [F.col(f"asked.{c}") == F.col(f"there.{c}") for c in ("start", "first", "second")]
    met = asked.alias("asked").join(there.alias("there"), [*same, F.col("a") < F.col("b"), within_budget])
    return met.where(F.bit_count(differing) <= max_bits).select("a", "b")


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """One row for each row of ``docs``: (row_id, key, fingerprint, component_id, is_kept).

    Texts are linked if their fingerprints differ in ``max_bits`` bits or fewer; ``component_id`` is the smallest key
    that a chain of links reaches. ``is_kept`` marks one row of each component: that with the smallest key, null keys
    last, and of repeated rows the first. ``row_id`` is the number that ``numbered`` gave a row, or else
    numbers them as read. An empty table gives an empty result.
    """
    rows = stored(
        map_texts(
            docs,
            {"row_id": row_number(docs), key: F.col(key)},
            F.col(text),
            lambda texts: {"fingerprint": [simhash(t, shingle) for t in texts]},
            "fingerprint long",
        ),
        "fingerprints",
    )
    order = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), "row_id")
    first = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    links = close_fingerprints(first.select("fingerprint"), "fingerprint", max_bits)
    linked = stored(components(links, "a", "b").withColumnRenamed("node", "fingerprint"), "linked-fingerprints")
    groups = first.join(linked, "fingerprint").groupBy("root").agg(F.min("first").alias("group_first"))
    merged = linked.join(groups, "root").select("fingerprint", "group_first")
    of = first.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("first")
    )
    return rows.join(stored(of, "fingerprint-groups"), "fingerprint").select(
        "row_id",
        key,
        "fingerprint",
        F.col("first.key").alias("component_id"),
        (F.col("row_id") == F.col("first.row_id")).alias("is_kept"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, fingerprints at most two bits apart."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", shingle=3, max_bits=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id", "is_kept")
