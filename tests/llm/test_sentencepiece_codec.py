import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from recspark.llm import sentencepiece_codec
from recspark.llm.sentencepiece_codec import MARK, MODEL_FILE, Pieces, decode_pieces, encode_texts, load_pieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def texts():
    rng = random.Random(2)
    parts = ["the", "ing", "Über", "é", " ", "  ", "\n", "\t", "漢字", "😀", "token", "ization", "1234", "\x00", "…", "é", "aaaa", "()", "</s>", "<0x0A>", MARK]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(400)]
    letters = ["".join(rng.choice("etaoinshr .") for _ in range(rng.randrange(60))) for _ in range(400)]
    return made + letters + ["", " ", " " * 40, "a" * 5000, "x" + " " * 33 + "y", "straße " * 300]


def test_ids_and_texts_equal_the_library(library):
    pieces = load_pieces()
    every = texts()
    got = pieces.encode([t.encode() for t in every]).to_pylist()
    for text, ids in zip(every, got):
        assert ids == library.encode(text), text
        assert pieces.decode(ids) == text.replace(MARK, " ")


def test_known_parts_of_words_are_not_searched_again(library, monkeypatch):
    pieces = load_pieces()
    pieces.encode([b"nation ration"])
    searched = lambda *_: pytest.fail("searched again")
    with monkeypatch.context() as known:
        known.setattr(Pieces, "_next", searched)
        known.setattr(Pieces, "_stands", searched)
        assert pieces.encode([b"ration nation"]).to_pylist() == [library.encode("ration nation")]
    # What is remembered is limited, and the ids don't depend on it.
    monkeypatch.setattr(sentencepiece_codec, "KNOWN_STEPS", 5)
    monkeypatch.setattr(sentencepiece_codec, "KNOWN_PAIRS", 5)
    assert pieces.encode([t.encode() for t in texts()[::9]]).to_pylist() == [library.encode(t) for t in texts()[::9]]
    assert sum(map(len, pieces.after)) <= 5


def test_lists_of_a_part_are_decoded(library):
    pieces = load_pieces()
    lists = pa.array([[1000], library.encode("one two"), None, [], library.encode("é 😀"), [2000]], pa.list_(pa.int32()))
    assert pieces.decode_all(lists[1:5]).to_pylist() == ["one two", None, "", "é 😀"]


def test_tables(spark):
    pieces = load_pieces()
    rows = [(1, "Hello  world", "a"), (1, "Hello  world", "a"), (2, None, "b"), (None, "", "c")]
    docs = spark.createDataFrame(rows, "id long, body string, pieces string")
    done = decode_pieces(encode_texts(docs, {"id": F.col("id")}, "body", pieces), "pieces", "back", pieces)
    assert sorted((r.back or "", r.pieces is None) for r in done.collect()) == [("", False), ("", True), ("Hello  world", False), ("Hello  world", False)]
    both = encode_texts(docs, {"id": F.col("id")}, "body", pieces, decoded="back")
    assert sorted(map(repr, both.collect())) == sorted(map(repr, done.collect()))
    assert decode_pieces(encode_texts(docs.limit(0), {"id": F.col("id")}, "body", pieces), "pieces", "back", pieces).count() == 0
