"""Log-probabilities of texts under a log-bilinear neural language model trained on the corpus.

The model predicts each token from the two before it. Frequent words are units of their own, and their number grows with
the corpus. Only the rare words share units, by how they end; there a word has its smoothed share of the unit's tokens.

Each unit has one vector for each of the two places before a token, and one as the predicted token. The vectors of a
context add up to a prediction. It first picks a group of about equally frequent units, then a unit of that group. Each
step is normalised over its choices, so the probabilities of all words add up to one at the cost of few of them.

Training is noise-contrastive: the model learns to tell the corpus's tokens from drawn ones. Tasks read the texts themselves,
so nothing but vectors is stored or sent. Every task learns from its share of the texts, and the vectors are
averaged by how often each task used them. A task's share grows as the vectors do, so what is sent in all stays
proportional to the corpus.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.texts import map_texts, read_table, remainder, slices
from recspark.plans.stored import stored

# Units that rare words share.
ENDINGS = 47
# Words with a unit of their own: at most this many times the cube root of the tokens, each so frequent at least. Three
# million words, or 600 MB of vectors, thus serve 25 trillion tokens.
GROWTH, LEAST_COUNT = 100, 5
# What each count is raised by.
SMOOTHING = 0.1
# Size of the vectors, and drawn groups for each step and units for each token.
WIDTH, NOISE_GROUPS, NOISE_UNITS = 16, 16, 2
# Tokens in the first steps of training, in later ones, in the stretch they are mixed in, and of a task for each unit.
FIRST_BATCH, BATCH, STRETCH, SHARE = 64, 2048, 1 << 20, 100
# The first of so many parts of the texts gives the tasks that learn from the others a common start.
PARTS, RATE = 8, 0.2
# Tokens scored together, and at once, so that their scores stay in the processor's cache.
SCORED, CACHED = 1 << 18, 256
# Vectors averaged together.
BLOCK = 1024
# The end of a text counts as a token. No word is empty.
END = b""


def tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The tokens of all texts in a row, and how many each text has.

    They are runs without ASCII white space, with A-Z lower-cased, then the end. A null text counts as an empty one.
    """
    words = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    # An empty string is left after the last space: the end.
    spaced = pc.if_else(pc.equal(words, ""), words, pc.binary_join_element_wise(words, "", " "))
    parts = pc.ascii_split_whitespace(spaced)
    return parts.flatten().cast(pa.binary()).dictionary_encode(), np.diff(parts.offsets.to_numpy()).astype(np.int64)


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass(frozen=True)
class Units:
    """The predicted units, the most frequent first, in groups of neighbours."""

    counts: np.ndarray

    @cached_property
    def group(self) -> np.ndarray:
        """The group of each unit. Groups are smaller where units are frequent."""
        weight = np.sqrt(self.counts + 0.5)
        before = np.cumsum(weight) - weight
        part = (before / weight.sum() * np.ceil(0.6 * np.sqrt(len(weight)))).astype(np.int64)
        return np.unique(part, return_inverse=True)[1].astype(np.int16)

    @cached_property
    def starts(self) -> np.ndarray:
        """The first unit of each group, and the number of units."""
        return np.searchsorted(self.group, np.arange(int(self.group[-1]) + 2))

    @cached_property
    def group_share(self) -> np.ndarray:
        return np.add.reduceat(self.counts + 0.5, self.starts[:-1]) / (self.counts + 0.5).sum()

    @cached_property
    def log_share(self) -> np.ndarray:
        """Log of each unit's share of its group's tokens."""
        total = self.group_share[self.group] * (self.counts + 0.5).sum()
        return np.log((self.counts + 0.5) / total).astype(np.float32)

    def first_vectors(self, seed: int = 0) -> np.ndarray:
        """Vectors as the farther token, as the nearer one and as the predicted one, then those of the groups."""
        n = len(self.counts)
        out = np.zeros((3 * n + len(self.group_share), WIDTH), np.float32)
        out[: 2 * n] = np.random.default_rng(seed).normal(0, 0.1, (2 * n, WIDTH))
        out[:n, -1] = 1  # lets shares differ from the counts' in every context
        return out


@dataclass(frozen=True)
class Vocabulary:
    """The words with units of their own, the units that others share, and totals over all words."""

    index: dict[bytes, int]
    endings: np.ndarray
    units: Units
    unit_sizes: np.ndarray  # smoothed number of tokens by ending, with room for one unknown word
    total: int  # training tokens
    distinct: int

    def units_of(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each word, and whether it is the word's own."""
        distinct = words.dictionary.to_pylist()
        units = np.fromiter(map(self.index.get, distinct, repeat(-1)), np.int64, len(distinct))
        own = units >= 0
        units[~own] = self.endings[[ending_class(distinct[i]) for i in np.flatnonzero(~own)]] if not own.all() else 0
        at = words.indices.to_numpy()
        return units[at], own[at]


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """(token, n) over all texts; a null text counts as an empty one."""

    def count(texts, piece):
        found, _ = tokens(piece.column("__text"))
        n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
        rows = pa.StructArray.from_arrays([found.dictionary, pa.array(n, pa.int64())], ["token", "n"])
        offsets = pa.array([0, *[len(rows)] * len(texts)], pa.int32())
        return {"found": pa.ListArray.from_arrays(offsets, rows)}

    found = map_texts(docs, {}, F.col(text), count, "found array<struct<token: binary, n: bigint>>", labelled=True)
    return found.select(F.inline("found")).groupBy("token").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect the frequent words and the totals of the others by ending."""
    words = counts.where(F.length("token") > 0)
    spread = words.groupBy("n").agg(F.count("*").alias("types")).toPandas().sort_values("n", ascending=False)
    n, types = spread["n"].to_numpy(np.int64), spread["types"].to_numpy(np.int64)
    ends = counts.where(F.length("token") == 0).agg(F.sum("n")).first()[0] or 0
    total = int((n * types).sum()) + ends
    fits = n[(np.cumsum(types) <= GROWTH * total ** (1 / 3)) & (n >= LEAST_COUNT)]
    least = int(fits[-1]) if len(fits) else total + 1
    frequent = words.where(F.col("n") >= least).select("token", "n").toArrow()
    ending = (F.crc32(F.substring("token", -2, 2)) % ENDINGS).alias("ending")
    rare = words.where(F.col("n") < least).groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("types"))
    sizes, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in rare.collect():
        sizes[r["ending"]], kinds[r["ending"]] = r["n"], r["types"]
    every = np.concatenate([sizes, [ends], frequent["n"].to_numpy()])
    order = np.argsort(-every, kind="stable")
    unit = np.empty(len(order), np.int64)
    unit[order] = np.arange(len(order))
    index = dict(zip([END, *frequent["token"].to_pylist()], unit[ENDINGS:].tolist()))
    smoothed = sizes + SMOOTHING * (kinds + 1)
    return Vocabulary(index, unit[:ENDINGS], Units(every[order]), smoothed, total, int(types.sum()) + (ends > 0))


def _before(units: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units two places and one place before each token; before a text stands its end."""
    near, far = np.roll(units, 1), np.roll(units, 2)
    near[first], far[first] = end, end
    far[first[first + 1 < len(units)] + 1] = end
    return far, near


class Learner:
    """Noise-contrastive steps on a copy of the vectors. ``used`` counts how often each one took part."""

    def __init__(self, units: Units, vectors: np.ndarray, seed: int | tuple[int, ...] = 0):
        self.units, self.vectors, self.rng = units, vectors.copy(), np.random.default_rng(seed)
        self.squares = np.full(len(vectors), 1e-6, np.float32)
        self.used = np.zeros(len(vectors), np.float32)
        self.group_ends = np.cumsum(units.group_share)[:-1]
        self.seen = 0

    def learn(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> None:
        """One pass over tokens and the two before each, in random order."""
        rows, start = self.rng.permutation(len(unit)), 0
        while start < len(rows):
            # Steps start small, so that few tokens are enough to learn from.
            part = rows[start : start + min(max(self.seen // 8, FIRST_BATCH), BATCH)]
            start, self.seen = start + len(part), self.seen + len(part)
            part = part[np.argsort(self.units.group[unit[part]], kind="stable")]
            self._step(far[part], near[part], unit[part])

    def _step(self, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> None:
        """Learn from tokens that are sorted by group, and in random order within each.

        Vectors stand in columns here, which numpy adds and multiplies faster.
        """
        n, group = len(self.units.counts), self.units.group[unit].astype(np.int64)
        rows = [far, n + near, 2 * n + unit]
        farther, nearer, word, own = np.split(self._columns(np.concatenate([*rows, 3 * n + group])), 4, axis=1)
        context = farther + nearer
        true = lambda score: 1 / (1 + np.exp(-score))  # that a token is the corpus's, not noise
        # Groups are drawn by their share, which cancels out of the scores.
        drawn = np.searchsorted(self.group_ends, self.rng.random(NOISE_GROUPS))
        others, log_noise = self._columns(3 * n + drawn), np.float32(np.log(NOISE_GROUPS))
        up = 1 - true(np.einsum("di,di->i", context, own) - log_noise)
        down = true(others.T @ context - log_noise)
        back = up * own - others @ down
        # The next tokens of the same group serve as noise: they too are drawn by their share.
        forth, against = np.zeros_like(word), np.zeros(len(unit), np.float32)
        for step in range(1, min(NOISE_UNITS, len(unit) - 1) + 1):
            same = group[:-step] == group[step:]
            slope = same * true(np.einsum("di,di->i", context[:, :-step], word[:, step:]))
            back[:, :-step] -= slope * word[:, step:]
            forth[:, step:] -= slope * context[:, :-step]
            against[:-step] += same
        fit = against * (1 - true(np.einsum("di,di->i", context, word)))
        back += fit * word
        forth += fit * context
        first = np.flatnonzero(np.diff(group, prepend=-1))
        self._move(
            np.concatenate([*rows, 3 * n + group[first], 3 * n + drawn]),
            np.concatenate([back, back, forth, np.add.reduceat(up * context, first, axis=1), -context @ down.T], axis=1),
        )

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.vectors.take(rows, axis=0).T)

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of each vector and move it, by less the more it has moved."""
        order = np.argsort(rows)
        rows = rows[order]
        last = np.flatnonzero(np.diff(rows, append=-1))
        slope, at = np.cumsum(slopes.take(order, axis=1), axis=1).take(last, axis=1), rows[last]
        slope[:, 1:] -= slope[:, :-1].copy()
        self.used[at] += np.diff(last, prepend=-1)
        squares = self.squares[at] + np.einsum("di,di->i", slope, slope) / WIDTH
        self.squares[at] = squares
        self.vectors[at] = self.vectors.take(at, axis=0) + (slope * (RATE / np.sqrt(squares))).T


def _averaged(learned: DataFrame) -> DataFrame:
    """The tasks' vectors of each block, averaged by use."""

    def average(table: pa.Table) -> pa.Table:
        sums, used = np.zeros((BLOCK, WIDTH)), np.zeros(BLOCK)
        for r in table.to_pylist():
            at, weight = np.frombuffer(r["places"], np.int64), np.frombuffer(r["used"], np.float32)
            sums[at] += weight[:, None] * np.frombuffer(r["vectors"], np.float32).reshape(-1, WIDTH)
            used[at] += weight
        at = np.flatnonzero(used)
        mean = (sums[at] / used[at, None]).astype(np.float32)
        return pa.table({"block": table["block"][:1], "places": [at.tobytes()], "vectors": [mean.tobytes()]})

    return learned.groupBy("block").applyInArrow(average, "block long, places binary, vectors binary")


def train(docs: DataFrame, text: str, words) -> np.ndarray:
    """The vectors after both rounds, in which each text is read once; ``words`` is the broadcast vocabulary."""
    context, units, end = docs.sparkSession.sparkContext, words.value.units, words.value.index[END]
    vectors = units.first_vectors()
    texts = docs.select(F.make_valid_utf8(text).cast("binary").alias("text"))
    part = F.coalesce(F.crc32("text"), F.lit(0)) % PARTS
    tasks = words.value.total / (SHARE * len(units.counts))
    first, others = texts.where(part == 0).coalesce(int(tasks / PARTS) + 1), texts.where(part != 0).coalesce(int(tasks) + 1)
    for turn, share in enumerate([first, others]):
        shared = context.broadcast(vectors)

        def run(batches, shared=shared, turn=turn):
            learner, held = Learner(words.value.units, shared.value, seed=(turn, TaskContext.get().partitionId())), []
            for piece in chain(slices(batches, "text"), [None]):
                if piece is not None:
                    flat, lengths = tokens(piece.column("text"))
                    unit, _ = words.value.units_of(flat)
                    held.append((*_before(unit, np.cumsum(lengths) - lengths, end), unit))
                if held and (piece is None or sum(len(h[2]) for h in held) >= STRETCH):
                    learner.learn(*map(np.concatenate, zip(*held)))
                    held = []
            at = np.flatnonzero(learner.used)
            for part in np.split(at, np.flatnonzero(np.diff(at // BLOCK)) + 1) if len(at) else []:
                columns = [part % BLOCK, learner.used[part], learner.vectors[part]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part[0] // BLOCK]), *[pa.array([c.tobytes()]) for c in columns]],
                    ["block", "places", "used", "vectors"],
                )

        learned = share.mapInArrow(run, "block long, places binary, used binary, vectors binary")
        for r in _averaged(learned).toArrow().to_pylist():
            at = r["block"] * BLOCK + np.frombuffer(r["places"], np.int64)
            vectors[at] = np.frombuffer(r["vectors"], np.float32).reshape(-1, WIDTH)
        shared.destroy()
    return vectors


def _log_parts(context: np.ndarray, choices: np.ndarray, base: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Log-probability of the choice taken in each context, among all choices."""
    out, ones = np.empty(len(context), np.float32), np.ones(len(choices), np.float32)
    choices = np.ascontiguousarray(choices.T)
    for start in range(0, len(context), CACHED):
        part = slice(start, start + CACHED)
        scores = context[part] @ choices
        scores += base
        scores -= scores.max(axis=1, keepdims=True)
        out[part] = scores[np.arange(len(scores)), taken[part]]
        out[part] -= np.log(np.exp(scores, out=scores) @ ones)
    return out


def log_shares(units: Units, vectors: np.ndarray, far: np.ndarray, near: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Log10-probability of each unit after the two before it."""
    n, out = len(units.counts), np.empty(len(unit))
    group_base = np.log(units.group_share).astype(np.float32)
    for start in range(0, len(unit), SCORED):
        part = slice(start, start + SCORED)
        order = start + np.argsort(units.group[unit[part]], kind="stable")
        context, chosen = vectors[far[order]] + vectors[n + near[order]], unit[order]
        group = units.group[chosen]
        found = _log_parts(context, vectors[3 * n :], group_base, group)
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for i, j in zip(cuts[:-1], cuts[1:]):
            first, end = units.starts[group[i] :][:2]
            if end - first > 1:
                choices = vectors[2 * n + first : 2 * n + end]
                found[i:j] += _log_parts(context[i:j], choices, units.log_share[first:end], chosen[i:j] - first)
        out[order] = found
    return out / np.log(10)


def _score(texts: pa.Array, words: Vocabulary, vectors: np.ndarray) -> dict[str, object]:
    flat, lengths = tokens(texts)
    first = np.cumsum(lengths) - lengths
    units, own = words.units_of(flat)
    counts = np.where(own, words.units.counts[units], 0)
    modelled = log_shares(words.units, vectors, *_before(units, first, words.index[END]), units)
    shared = np.zeros(len(words.units.counts))
    shared[words.endings] = np.log10(words.unit_sizes)
    rest = np.flatnonzero(~own)
    offsets = np.searchsorted(rest, [*first, len(flat)]).astype(np.int32)
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
        "counted": np.add.reduceat(np.where(own, np.log10(counts + SMOOTHING), 0.0), first),
        "modelled": np.add.reduceat(modelled - shared[units], first),
        "rest": pa.ListArray.from_arrays(offsets, flat.take(pa.array(rest)).dictionary_decode()),
    }


def score_texts(docs: DataFrame, key: str, text: str, training: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: (key, n_tokens, n_known, train_tokens, base_score, score).

    Both scores are log10-probabilities of the whole text: ``base_score`` by smoothed word frequency alone, ``score`` by
    the model. ``n_known`` counts the tokens that the texts of ``training`` have. A null text is scored as an empty one: a
    single end. Without training texts every word is unknown.
    """
    context = docs.sparkSession.sparkContext
    counts = stored(count_tokens(training, text), "token-counts")
    vocabulary_ = vocabulary(counts)
    words = context.broadcast(vocabulary_)
    model = context.broadcast(train(training, text, words))
    scored = stored(
        map_texts(
            docs,
            {"row_id": F.monotonically_increasing_id(), "doc": F.col(key)},
            F.col(text),
            lambda texts, piece: _score(piece.column("__text"), words.value, model.value),
            "n_tokens bigint, n_known bigint, counted double, modelled double, rest array<binary>",
            labelled=True,
        ),
        "scored-texts",
    )
    rest = scored.select("row_id", F.explode("rest").alias("token")).join(counts, "token", "left")
    joined = rest.groupBy("row_id").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more")
    )
    size = vocabulary_.total + SMOOTHING * (vocabulary_.distinct + 1)
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rest").join(joined, "row_id", "left").select(
        F.col("doc").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary_.total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("modelled") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of nine tenths of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, "doc_id", "text", docs.where(remainder("doc_id", 10) != 0))
    held_out = (remainder("doc_id", 10) == 0).alias("held_out")
    return scored.select("doc_id", held_out, *scored.columns[1:])
