"""The trained models: held-out accuracy on the data, exact parts against plain loops, and odd rows."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from recspark.llm import language_model, languages, toxicity
from tests.conftest import data_dir


def test_best_labels_equal_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([0, 5, 1, 3, 0])
    scores = rng.normal(0, 2, (9, 3))
    got, at = languages.best_labels(scores, lengths, 1.5), 0
    for n in lengths:
        value = lambda p: sum(scores[at + i, x] for i, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(got[at : at + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)
        at += n


def test_languages_of_held_out_and_odd_documents(spark):
    found = languages.document_languages(spark, data_dir("sf0.01"))
    known = languages.read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    rows = [(1, None), (1, None), (2, ""), (None, "12 !"), (3, "abc " * 20000)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "id long, t string, share int")
    model = languages.fit(docs.withColumn("l", F.lit("xx")), "t", "l")
    labelled = languages.label_languages(docs, "id", "t", model).collect()
    assert sorted(str(r.language) for r in labelled) == ["None"] * 4 + ["xx"]
    assert languages.label_languages(docs.limit(0), "id", "t", model).count() == 0


def test_toxicity_of_held_out_documents(spark):
    found = toxicity.document_toxicity(spark, data_dir("sf0.1"))
    labels = toxicity.read_table(spark, data_dir("sf0.1"), "labels").where("toxic in (0, 1)")
    seen = Counter((r.toxic, r.predicted) for r in found.where("held_out").join(labels, "doc_id").collect())
    assert seen[1, 1] > 0.85 * (seen[1, 0] + seen[1, 1])
    assert seen[0, 1] < 0.01 * (seen[0, 0] + seen[0, 1])


def plain_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_tokens_of_odd_texts():
    texts = [None, "", " ", "a", " A\tb\n\x0b\x0c\r c ", "\x1cÉ\x85 É\u00a0x\u2003y", "\0 \0", "a  " * 5000]
    found, lengths = language_model.tokens(pa.array([t and t.encode() for t in texts], pa.binary())[0:])
    assert found.to_pylist() == [x for t in texts for x in plain_tokens(t)]
    assert lengths.tolist() == [len(plain_tokens(t)) for t in texts]


def test_scores_of_texts(spark):
    texts = ["a b a\tÉ", None, "", "A b c", "new words only", "a b a b a b", "a b a b a b"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, t string, score int")
    training = docs.where("id != 4")
    counts = Counter(x for i, t in enumerate(texts) if i != 4 for x in plain_tokens(t))
    total, types = sum(counts.values()), len(counts)
    for row in language_model.score_texts(docs, "id", "t", training).collect():
        words = plain_tokens(texts[row["id"]])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words)
        assert math.isclose(row.base_score, base) and row.n_tokens == len(words) and row.train_tokens == total
        assert row.n_known == sum(w in counts for w in words) and row.score < 0
    assert language_model.score_texts(docs.limit(0), "id", "t", docs.limit(0)).count() == 0


def test_probabilities_add_up_to_one():
    units = language_model.Units(np.sort(np.random.default_rng(1).zipf(1.3, 400).clip(0, 10**6))[::-1])
    learner = language_model.Learner(units, units.first_vectors())
    for _ in range(50):
        others = np.random.default_rng(2).integers(0, 400, 1000)
        learner.learn(*[np.concatenate([np.full(1000, unit), others]) for unit in (5, 6, 7)])
    every, same = np.arange(400), np.ones(400, np.int64)
    for far, near in ((5, 6), (0, 399)):
        shares = language_model.log_shares(units, learner.vectors, far * same, near * same, every)
        assert np.isclose((10.0**shares).sum(), 1, atol=1e-4)
        assert far != 5 or shares.argmax() == 7
    assert zlib.crc32(b"ab") % language_model.ENDINGS == language_model.ending_class(b"xab")


def test_words_of_equal_frequency_and_ending_depend_on_their_context(spark):
    texts = [f"a{i}zz b{i}zz" for i in range(150)]
    training = spark.createDataFrame([(0, t) for t in texts * 40], "id long, t string")
    docs = spark.createDataFrame([(i, f"a{i}zz b{i + j}zz") for i in range(100) for j in (0, 1)], "id long, t string")
    scored = language_model.score_texts(docs.withColumn("id", F.monotonically_increasing_id()), "t", "t", training)
    score = {r.t: r.score for r in scored.collect()}
    better = [score[f"a{i}zz b{i}zz"] - score[f"a{i}zz b{i + 1}zz"] for i in range(100)]
    assert min(better) > 0 and np.mean(better) > 0.3
