"""Which languages a text is written in, span by span.

Every word gets a score for each language from the letter triples in it. The script of a word narrows the
candidates to the languages that use it. A Viterbi search over the words then picks the best labels, where each
change of language costs a penalty, so that a few unclear words don't break up a span.

The model is fitted on a bounded sample of labelled texts, taken evenly by a hash of the text. It holds letter-triple
counts in a table of fixed width for each language.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.texts import map_texts, read_table, remainder

# First code points of Unicode's blocks for scripts in wide use, and the script that starts there.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Burmese"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
_FIRST = np.array([s[0] for s in SCRIPTS], np.uint32)
_SCRIPT = np.unique([s[1] for s in SCRIPTS], return_inverse=True)[1]

WORD = re.compile(r"[^\W\d_]+")
# Width of a language's table of letter-triple counts.
TRIPLES = 1 << 15
# A language is a candidate for a script that holds this share of its words.
SCRIPT_SHARE = 0.01
# What a change of language costs, in natural logarithms of a probability ratio.
SWITCH = 12.0
# Labelled texts that the model is fitted on, at most about.
SAMPLE = 20_000
# Letters scored at once.
CHUNK = 1 << 18


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter its triple's place in the table, with the letters beside it; where words start; scripts."""
    letters = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), "<u4")
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    places = (mixed >> np.uint32(17)).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    inside = letters[1:-1] != 32
    places[~inside] = TRIPLES  # the place of no letter
    return places, starts, _SCRIPT[np.searchsorted(_FIRST, letters[1:-1][starts], "right") - 1]


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    triples: np.ndarray  # log-probability of a triple by language, with a last row of zeros
    allowed: np.ndarray  # penalty for a language in a script: 0 or a large negative number

    def scores(self, words: list[str]) -> np.ndarray:
        """A row of language scores for each word."""
        out = np.zeros((len(words), len(self.names)), np.float32)
        ends = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
        cuts = np.flatnonzero(np.diff(ends // CHUNK)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(words)]):
            if a < b:
                places, starts, scripts = _triples(words[a:b])
                out[a:b] = np.add.reduceat(self.triples[places], starts, axis=0) + self.allowed[scripts]
        return out


def fit(docs: DataFrame, text: str, language: str, sample: int = SAMPLE) -> LanguageModel:
    """Count letter triples by language over at most about ``sample`` texts whose language is known."""
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    part = known.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(texts, rows):
        by: dict[str, list[str]] = {}
        for name, t in zip(rows.column("language").to_pylist(), texts):
            by.setdefault(name, []).extend(WORD.findall(t.decode().lower()))
        found = []
        for name, words in by.items():
            if words:
                places, _, scripts = _triples(words)
                counts = np.bincount(np.concatenate([places, TRIPLES + 1 + scripts]))
                found += [{"language": name, "place": int(p), "n": int(counts[p])} for p in np.flatnonzero(counts)]
        return {"found": [found, *[None] * (len(texts) - 1)]}

    counted = map_texts(
        part,
        {"language": F.col(language)},
        F.col(text),
        count,
        "found array<struct<language: string, place: bigint, n: bigint>>",
        labelled=True,
    ).select(F.inline("found"))
    table = counted.groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(table["language"].unique())
    scripts = int(_SCRIPT.max()) + 1
    counts = np.zeros((TRIPLES + 1 + scripts, len(names)))
    np.add.at(counts, (table["place"].to_numpy(int), np.searchsorted(names, table["language"])), table["n"].to_numpy(float))
    seen = counts[:TRIPLES] + 0.5
    logs = np.vstack([np.log(seen / seen.sum(axis=0)), np.zeros(len(names))]).astype(np.float32)
    used = counts[TRIPLES + 1 :] / np.maximum(counts[TRIPLES + 1 :].sum(axis=0), 1) >= SCRIPT_SHARE
    used |= ~used.any(axis=1, keepdims=True)
    return LanguageModel(names, logs, np.where(used, 0, -1e4).astype(np.float32))


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each word: per text, the path with the highest sum of scores less ``penalty`` for each change.

    ``scores`` holds the words of all texts in turn. The texts advance together, a word at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")  # texts with a word at each step
    if not longest:
        return np.zeros(0, np.int64)
    value = scores[starts[: active[0]]].copy()
    stays = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)
    for step in range(1, longest):
        n = active[step]
        before, at = value[:n], starts[:n] + step
        top = before.argmax(axis=1)
        change = before[np.arange(n), top][:, None] - penalty
        stays[at], best[at] = before >= change, top
        value[:n] = np.maximum(before, change) + scores[at]
    out = np.zeros(len(scores), np.int64)
    label = value.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        out[at] = label[:n]
        if step:
            label[:n] = np.where(stays[at, label[:n]], label[:n], best[at])
    return out


def _label(texts: list[bytes | None], model: LanguageModel) -> dict[str, object]:
    found = [WORD.findall(t.decode().lower()) if t else [] for t in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], object))
    words = list(words)
    letters = np.fromiter((len(w) if any(map(str.isalpha, w)) else 0 for w in words), np.int64, len(words))[codes]
    count = len(model.names)
    if not len(codes) or not count:
        nothing = pa.array([[]] * len(texts), _SPANS)
        return {"language": [None] * len(texts), "share": [0.0] * len(texts), "spans": nothing}
    labels = best_labels(model.scores(words)[codes], lengths, SWITCH)
    text = np.repeat(np.arange(len(texts)), lengths)
    by = np.bincount(text * count + labels, letters, len(texts) * count).reshape(-1, count)
    total, top = by.sum(axis=1), by.argmax(axis=1)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(labels) != 0)]))
    spans = pa.StructArray.from_arrays(
        [
            pa.array(model.names).take(pa.array(labels[first])),
            pa.array(np.diff([*first, len(text)])),
        ],
        ["language", "words"],
    )
    offsets = np.searchsorted(text[first], np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "language": [model.names[i] if n else None for i, n in zip(top, total)],
        "share": by.max(axis=1) / np.maximum(total, 1),
        "spans": pa.ListArray.from_arrays(offsets, spans),
    }


_SPANS = pa.list_(pa.struct([("language", pa.string()), ("words", pa.int64())]))


def label_languages(docs: DataFrame, key: str, text: str, model: LanguageModel) -> DataFrame:
    """One row for each row of ``docs``: (key, language, share, spans).

    ``spans`` lists the stretches of one language, with their numbers of words; ``language`` is the one with the most
    letters (the first by name of equals) and ``share`` its share of the letters. A null text and one without letters
    has a null language and share 0, as has any text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        {key: F.col(key)},
        F.col(text),
        lambda texts: _label(texts, shared.value),
        "language string, share double, spans array<struct<language: string, words: bigint>>",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(remainder("doc_id", 3) != 1), "text", "lang")
    return label_languages(docs, "doc_id", "text", model).select(
        "doc_id",
        (remainder("doc_id", 3) == 1).alias("held_out"),
        F.coalesce("language", F.lit("und")).alias("lang_pred"),
        F.col("share").alias("score"),
        "spans",
    )
