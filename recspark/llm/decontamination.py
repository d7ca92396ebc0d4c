"""Finding benchmark passages in documents, by a prefix-filtered join on rare shingles.

An item occurs in a document where ``window`` consecutive words of both are the same. All such windows hold the
same shingles, so it is enough to meet on one of them: the prefix of a window is its rarest shingle, by how
often the corpus has each shingle of the benchmark. Neighbouring windows mostly share that shingle, so an item is
indexed under few of them, each with the words around it that its windows can reach.

Documents are searched for the prefix shingles only, and send those with the words around them to the join. There
the lengths of the common stretch to the left and right of the shingle give the exact result: from ``window`` words
on, or the whole of a shorter item, all words of the stretch lie in common windows.

What is broadcast is a bit table of fixed size that tells most shingles of no interest; it lets some pass, which
the join then drops.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from recspark.llm.texts import map_texts, read_table, row_number, slices
from recspark.plans.stored import stored

# Words in a shingle; an item of fewer words is one shingle.
SHINGLE = 3
# Places that a task holds at once.
PLACES = 100_000
# log2 of the bits in the broadcast table: 2 MB.
TABLE_BITS = 24

# Lower-cases A-Z and turns each ASCII byte other than letters and digits into a space.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_TO_WORDS).split()


def _shingles(words: list[bytes], size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words, repeat(size)), np.uint64, len(words))
    out = each[: len(words) - size + 1].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + each[i : len(each) - size + 1 + i]
    return out ^ (out >> np.uint64(32))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def _bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """Which slots the hashes fall in. The driver gets one 64-bit word for each 64 slots at most."""
    slot = F.col(column).bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    words = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({column} & 63 as int)))").alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    filled = words.toPandas()
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return np.unpackbits(table.astype("<i8").view(np.uint8), bitorder="little").view(bool)


def _item_shingles(items: DataFrame, item_key: str, text: str) -> DataFrame:
    """Each item's number of words and its shingles in order, with the words around them left to the caller."""

    def cut(texts):
        words = [words_of(t) for t in texts]
        hashes = [_shingles(w, min(SHINGLE, max(len(w), 1))).view(np.int64) for w in words]
        return {"words": words, "shingles": hashes}

    whole = map_texts(
        items, {"item": F.col(item_key)}, F.col(text), cut, "words array<binary>, shingles array<bigint>"
    )
    return whole.where(F.size("words") > 0)


def _count_shingles(docs: DataFrame, text: str, table, sizes: list[int]) -> DataFrame:
    """How often the documents have each shingle that the bit table lets pass."""

    def count(texts):
        found = []
        for t in texts:
            words = words_of(t)
            for size in sizes:
                hashes = _shingles(words, size)
                found.append(hashes[table.value[_slot(hashes)]])
        shingles, counts = np.unique(np.concatenate(found), return_counts=True)
        rows = [[], *[None] * (len(texts) - 1)]
        rows[0] = [{"shingle": int(s), "n": int(n)} for s, n in zip(shingles.view(np.int64), counts)]
        return {"found": rows}

    found = map_texts(docs, {}, F.col(text), count, "found array<struct<shingle: bigint, n: bigint>>")
    return found.select(F.inline("found")).groupBy("shingle").agg(F.sum("n").alias("n"))


def _prefixes(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Under which shingles each item is indexed: (shingle, item, least, before, after).

    For each window that is its rarest shingle, the first of equally rare ones by hash. ``before`` has the words to
    its left, nearest first, and ``after`` those from it on, as far as its windows reach. ``least`` is the length from
    which a common stretch counts.
    """
    each = items.select("item", "words", F.posexplode("shingles").alias("at", "shingle"))
    rare = each.join(counts, "shingle", "left").groupBy("item", "words").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "shingle"))).alias("all")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    order = F.expr(
        f"transform(starts, s -> array_min(transform(slice(all, s + 1, {window - SHINGLE + 1}),"
        " x -> struct(x.n, x.shingle, x.at))))"
    )
    picked = rare.withColumn("starts", starts).select(
        "item", "words", F.explode(F.array_distinct(order)).alias("pick")
    )
    reach = window - 1
    return picked.select(
        F.col("pick.shingle").alias("shingle"),
        "item",
        F.least(F.size("words"), F.lit(window)).alias("least"),
        F.expr(
            f"reverse(slice(words, greatest(pick.at - {reach}, 0) + 1, least(pick.at, {reach})))"
        ).alias("item_before"),
        F.expr(f"slice(words, pick.at + 1, {window})").alias("item_after"),
    ).distinct()


def _find(docs: DataFrame, carry: dict[str, Column], text: str, table, sizes: list[int], window: int) -> DataFrame:
    """Each document's number of words and its places with a shingle that the bit table lets pass.

    A document with very many places gets further rows for them, without a number of words, so that a task never holds
    more than a fixed number.
    """
    words_type = pa.list_(pa.binary())
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", words_type), ("after", words_type)])
    source = docs.select(*[c.alias(n) for n, c in carry.items()], F.make_valid_utf8(text).cast("binary").alias("__text"))

    kept = list(carry)

    def places(words):
        for size in sizes:
            hashes = _shingles(words, size)
            # An item shorter than a shingle is one itself, so nothing around it matters.
            left, right = (window - 1, window) if size == SHINGLE else (0, size)
            for at in np.flatnonzero(table.value[_slot(hashes)]).tolist():
                yield int(hashes[at].view(np.int64)), at, words[max(at - left, 0) : at][::-1], words[at : at + right]

    def run(batches):
        for piece in slices(batches, "__text"):
            rows, lengths, found, held = [], [], [], 0

            def made():
                columns = [piece.column(n).take(pa.array(rows, pa.int64())) for n in kept]
                columns += [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(place))]
                return pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "places"])

            for i, cell in enumerate(piece.column("__text")):
                words = words_of(cell.as_py())
                rows.append(i), lengths.append(len(words)), found.append([])
                for each in places(words):
                    found[-1].append(dict(zip(("shingle", "at", "before", "after"), each)))
                    held += 1
                    if held == PLACES:
                        yield made()
                        rows, lengths, found, held = [i], [None], [[]], 0
            yield made()

    kinds = ", ".join(f"{n} {source.schema[n].dataType.simpleString()}" for n in kept)
    schema = f"{kinds}, n_words bigint, places array<struct<shingle: bigint, at: bigint, before: array<binary>, after: array<binary>>>"
    return source.mapInArrow(run, schema)


def _common(a: str, b: str) -> str:
    """SQL for how many leading elements two arrays share."""
    shared = f"least(size({a}), size({b}))"
    same = f"zip_with(slice({a}, 1, {shared}), slice({b}, 1, {shared}), (x, y) -> x = y)"
    return f"coalesce(nullif(array_position({same}, false), 0) - 1, {shared})"


def benchmark_overlap(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, window: int = 10
) -> DataFrame:
    """One row for each row of ``docs``: (row_id, key, n_words, n_hit, items).

    ``n_hit`` counts the document's words that lie in an occurrence of ``window`` consecutive words of an item, or of
    all words of a shorter item; ``items`` has the distinct non-null keys of the items met, in order. Null texts and
    texts without words have no words, and items without words never occur. ``row_id`` is the number that
    ``numbered`` gave a row, or else numbers them as read.
    """
    spark = docs.sparkSession
    # A repeated item would have each shingle twice, and shingles are found by their place.
    parts = stored(_item_shingles(items, item_key, item_text).dropDuplicates(["item", "words"]), "benchmark-items")
    size = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in parts.select(size).distinct().collect())  # three values at most
    every = spark.sparkContext.broadcast(_bit_table(parts.select(F.explode("shingles").alias("s")), "s"))
    counts = _count_shingles(docs, text, every, sizes or [SHINGLE])
    prefixes = stored(_prefixes(parts, counts, window), "benchmark-prefixes")
    wanted = spark.sparkContext.broadcast(_bit_table(prefixes, "shingle"))
    row = {"row_id": row_number(docs), "doc": F.col(key)}
    found = stored(_find(docs, row, text, wanted, sizes or [SHINGLE], window), "benchmark-places")
    met = (
        found.select("row_id", F.inline("places"))
        .join(prefixes, "shingle")
        .withColumn("left", F.expr(_common("before", "item_before")))
        .withColumn("right", F.expr(_common("after", "item_after")))
        .where("left + right >= least AND right > 0")
    )
    spans = F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("a"), (F.col("at") + F.col("right")).alias("b"))))
    hits = met.groupBy("row_id").agg(spans.alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0L as reached), (s, x) -> struct("
        "s.n + greatest(x.b - greatest(x.a, s.reached), 0L) as n, greatest(s.reached, x.b) as reached), s -> s.n)"
    )
    hits = hits.select("row_id", covered.alias("n_hit"), "items")
    return found.where("n_words IS NOT NULL").select("row_id", "doc", "n_words").join(hits, "row_id", "left").select(
        "row_id",
        F.col("doc").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(prefixes.select(F.array("item")).schema[0].dataType)).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it benchmark items hold, and which items as a digest of their sorted ids."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = benchmark_overlap(docs, "doc_id", "text", items, "item_id", "text")
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
