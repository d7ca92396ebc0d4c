"""Toxicity of texts by compression distance.

Two Zstandard dictionaries are trained, one on what marks toxic texts and one on ordinary text. Each window of a
text, a word, is compressed with both. The fewer bytes the toxic dictionary needs, the closer the window is to toxic
text. How many windows of a text gain how many bytes is then weighed by a calibrated logistic rule.

A single word is too short for a compressor to show a difference. So a word is spelled out as its overlapping runs of
four letters: words with a common stem then share long stretches, and a match saves many bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.languages import WORD
from recspark.llm.texts import map_texts, read_table, remainder

RUN = 4
LEVEL = 12
# Labelled texts that the model is fitted on, at most about.
SAMPLE = 20_000
# Words that train the dictionary of ordinary text, the most frequent ones.
ORDINARY_WORDS = 6_000
# Words that train the toxic dictionary, at most.
TOXIC_WORDS = 2_000
# A toxic word occurs in this share of the toxic texts at least, and exp(ODDS) times as often as elsewhere.
LEAST_SHARE, ODDS = 0.01, 2.5
# Bytes gained from which a window counts, for each feature.
GAINS = (3, 6, 10)


def _runs(word: str) -> list[bytes]:
    marked = b"^" + word.encode() + b"$"
    return [marked[i : i + RUN] for i in range(max(1, len(marked) - RUN + 1))]


class Dictionaries:
    """The two trained dictionaries; ``gain`` is the bytes that the toxic one saves on a word."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.toxic, self.ordinary = toxic, ordinary

    def __reduce__(self):
        return Dictionaries, (self.toxic, self.ordinary)

    @staticmethod
    def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
        # The most frequent words come last, where references to them are shortest.
        content = b"".join(run for word in words for run in _runs(word)).rjust(8)
        trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(LEVEL, trained, write_content_size=False, write_dict_id=False)

    def gains(self, words: list[str]) -> np.ndarray:
        """Bytes saved for each word. One that has no run of letters in common with a toxic word saves none."""
        if not hasattr(self, "_ready"):
            runs = {run for word in self.toxic for run in _runs(word)}
            self._ready = runs, self._compressor(self.toxic).compress, self._compressor(self.ordinary).compress
        runs, toxic, ordinary = self._ready
        out = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            spelled = _runs(word)
            if not runs.isdisjoint(spelled):
                window = b"".join(spelled)
                out[i] = len(ordinary(window)) - len(toxic(window))
        return out


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    weights: np.ndarray  # of the features and a constant


def features(texts: list[bytes | None], dictionaries: Dictionaries) -> np.ndarray:
    """For each text, how many windows gain enough bytes, as a logarithm and as a share in per cent (5 at most)."""
    found = [WORD.findall(t.decode().lower()) if t else [] for t in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], object))
    gains = dictionaries.gains(list(words))[codes]
    text = np.repeat(np.arange(len(texts)), lengths)
    counts = np.stack([np.bincount(text[gains >= g], minlength=len(texts)) for g in GAINS], axis=1)
    shares = 100 * counts / np.maximum(lengths, 1)[:, None]
    return np.hstack([np.log1p(counts), np.minimum(shares, 5), np.ones((len(texts), 1))])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.1
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return w


def _dictionaries(counts: pd.DataFrame, folds: list[int], totals: np.ndarray) -> Dictionaries:
    toxic = sum(counts[f"toxic_{f}"] for f in folds).to_numpy(float)
    ordinary = sum(counts[f"ordinary_{f}"] for f in folds).to_numpy(float)
    texts = totals[folds].sum(axis=0) + 0.1
    odds = np.log((toxic + 0.05) / texts[1]) - np.log((ordinary + 0.05) / texts[0])
    marks = (toxic >= max(3, LEAST_SHARE * texts[1])) & (odds > ODDS)
    table = pd.DataFrame({"word": counts["word"], "toxic": toxic, "ordinary": ordinary})
    picked = table[marks].sort_values(["toxic", "word"]).tail(TOXIC_WORDS)["word"]
    usual = table[~marks & (ordinary > 0)].sort_values(["ordinary", "word"]).tail(ORDINARY_WORDS)["word"]
    return Dictionaries(list(picked), list(usual))


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most about ``sample`` texts with a label of 0 or 1, taken evenly by a hash of their keys.

    The rule is calibrated on texts that the dictionaries behind its features were not trained on: each half is
    measured with dictionaries from the other half.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("toxic"))
    share = min(1.0, sample / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
    half = F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)).cast("int").alias("fold")
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key).select("text", "toxic", half)
    carry = {"toxic": F.col("toxic"), "fold": F.col("fold")}

    def distinct_words(texts):
        return {"words": [sorted(set(WORD.findall(t.decode().lower()))) if t else [] for t in texts]}

    each = map_texts(rows, carry, F.col("text"), distinct_words, "words array<string>")
    parts = [(f, t) for f in (0, 1) for t in (0, 1)]
    found = each.select("toxic", "fold", F.explode("words").alias("word")).groupBy("word").agg(
        *[
            F.count_if((F.col("fold") == f) & (F.col("toxic") == t)).alias(f"{('ordinary', 'toxic')[t]}_{f}")
            for f, t in parts
        ]
    )
    usual = found.orderBy(F.expr("ordinary_0 + ordinary_1").desc(), "word").limit(2 * ORDINARY_WORDS)
    marked = found.where("toxic_0 + toxic_1 >= 3 AND toxic_0 + toxic_1 > ordinary_0 + ordinary_1")
    marked = marked.orderBy(F.expr("toxic_0 + toxic_1").desc(), "word").limit(2 * TOXIC_WORDS)
    counts = usual.union(marked).distinct().toPandas()
    totals = np.zeros((2, 2))
    for r in rows.groupBy("fold", "toxic").count().collect():
        totals[r["fold"], r["toxic"]] = r["count"]
    crossed = docs.sparkSession.sparkContext.broadcast([_dictionaries(counts, [1 - f], totals) for f in (0, 1)])

    def measure(texts, batch):
        fold = np.array(batch.column("fold").to_pylist())
        both = [features(texts, d) for d in crossed.value]
        return {"features": list(np.where(fold[:, None] == 0, both[0], both[1]))}

    measured = map_texts(rows, carry, F.col("text"), measure, "features array<double>", labelled=True).toPandas()
    weights = np.zeros(2 * len(GAINS) + 1)
    if len(measured):
        weights = _logistic(np.stack(measured["features"]), measured["toxic"].to_numpy(float))
    return ToxicityModel(_dictionaries(counts, [0, 1], totals), weights)


def score_toxicity(docs: DataFrame, carry: dict, text: str, model: ToxicityModel) -> DataFrame:
    """The carried columns and ``toxicity``, from 0 to 1, for each row of ``docs``; above 0.5 a text is rather toxic.

    A null text is scored like an empty one, which has no windows. A model without labelled texts gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        x = features(texts, shared.value.dictionaries) @ shared.value.weights
        return {"toxicity": 1 / (1 + np.exp(-np.clip(x, -30, 30)))}

    return map_texts(docs, carry, F.col(text), score, "toxicity double")


def fit_labelled(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of the documents that have a label, but for a fifth of them, which is held out."""
    return fit(docs, labels.where(remainder("doc_id", 5) != 0), "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_labelled(docs, labels)
    return score_toxicity(docs, {"doc_id": F.col("doc_id")}, "text", model).select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
