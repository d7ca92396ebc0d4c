"""SentencePiece encoding and decoding of whole texts, with the ids that the model's own library gives.

Encoding splits texts into words marked by the spaces before them. Most words recur, so each distinct word of a slice
is encoded once. The sorted words form a trie, which is walked depth first: a forward search keeps the best last piece
for every prefix of the current word, and the next word goes on from the prefix that both share.

In a byte-pair model the best path is the one that merging by score would give. Merging gives a sequence of pieces
exactly if it gives each two neighbours of it when they stand alone. So a piece may follow a prefix if it holds its
ground beside that prefix's last piece. One piece does at every position, so the search is linear in a word's length.
"""

from __future__ import annotations

import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from recspark.llm.texts import map_texts, read_table

MARK = "▁"
# Answers about pairs of pieces that a task remembers, and steps from one place in a word to the next.
KNOWN_PAIRS, KNOWN_STEPS = 1 << 18, 1 << 18
MODEL_FILE = "piece_bpe_32k.model"


class Pieces:
    """The pieces of a byte-pair model with byte fallback, and the search for the best path."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], control: set[int], unknown: int):
        self.given = pieces, scores, byte_ids, control, unknown
        self.pieces, self.byte_ids, self.control, self.unknown = pieces, byte_ids, control, unknown
        special = {*byte_ids, *control, unknown}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.beginnings = {p[:i] for p in self.ids for i in range(len(p) + 1)}
        if any(MARK in p.lstrip(MARK) or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that cross the border of a word")
        self.known: dict[int, bool] = {}
        # A place in a word is known by the longest beginning of a piece that ends there. By the number of such a beginning:
        # the number after one more character, and the pieces that end there, longest first, as (length, id).
        self.numbers, self.spelling, self.after, self.ending, self.steps = {}, [], [], [], 0
        self._number("")

    def __reduce__(self):
        return Pieces, self.given

    @staticmethod
    def load(path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.vocab_size())
        byte_ids = [i for i in every if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        return Pieces(
            [model.id_to_piece(i) for i in every],
            [model.get_score(i) for i in every],
            byte_ids,
            {i for i in every if model.is_control(i)},
            model.unk_id(),
        )

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging gives: always the neighbours whose union scores highest, leftmost first."""
        parts = list(text)
        while True:
            unions = [(-self.scores[u], i) for i, u in enumerate(map(str.__add__, parts, parts[1:])) if u in self.scores]
            if not unions:
                return parts
            at = min(unions)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stands(self, pair: int) -> bool:
        """Whether merging keeps the border between two pieces, given as one number; the unknown piece is no piece."""
        before, piece = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
        alone = before == self.pieces[self.unknown]
        answer = self._merged(piece) == [piece] if alone else self._merged(before + piece) == [before, piece]
        if len(self.known) >= KNOWN_PAIRS:
            self.known.clear()
        self.known[pair] = answer
        return answer

    def _number(self, text: str) -> int:
        """The number of the longest beginning of a piece with which ``text`` ends."""
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.numbers:
            self.numbers[text] = len(self.spelling)
            self.spelling.append(text)
            self.after.append({})
            tails = (text[i:] for i in range(len(text)))
            self.ending.append([(len(tail), self.ids[tail]) for tail in tails if tail in self.ids])
        return self.numbers[text]

    def _next(self, place: int, character: str) -> int:
        """The number after one more character, remembered for the next time."""
        if self.steps >= KNOWN_STEPS:
            for known in self.after:
                known.clear()
            self.steps = 0
        self.steps += 1
        number = self.after[place][character] = self._number(self.spelling[place] + character)
        return number

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; ``words`` must be sorted. A character that the model lacks becomes its UTF-8 bytes."""
        after, ending, known, unknown, count = self.after, self.ending, self.known, self.unknown, len(self.pieces)
        # The last piece of every prefix of the current word, and the place after it.
        out, last, places, previous = [], [unknown], [0], ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], places[shared + 1 :]
            place = places[shared]
            for end, character in enumerate(word[shared:], shared + 1):
                if (number := after[place].get(character)) is None:
                    number = self._next(place, character)
                place = number
                for length, piece in ending[place]:
                    pair = last[end - length] * count + piece
                    if (stands := known.get(pair)) is None:
                        stands = self._stands(pair)
                    if stands:
                        break
                else:
                    piece = self.ids.get(character, unknown)
                last.append(piece)
                places.append(place)
            path, end = [], len(word)
            while end:
                piece = last[end]
                if piece != unknown:
                    path.append(piece)
                    end -= len(self.pieces[piece])
                else:
                    path += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                    end -= 1
            out.append(path[::-1])
            previous = word
        return out

    def encode(self, texts: list[bytes | None]) -> pa.Array:
        """A list of ids for each text, null for a null text."""
        found = [_WORDS.findall(MARK + t.decode().replace(" ", MARK)) if t else [] for t in texts]
        coded = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
        each = self.encode_words([words[i] for i in order])
        codes = np.argsort(order)[coded.indices.to_numpy()]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        ids = np.fromiter(chain.from_iterable(each), np.int32, int(sizes.sum()))
        length, first = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        flat = ids[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])]
        offsets = ends[np.cumsum([0, *map(len, found)])].astype(np.int32)
        missing = pa.array([t is None for t in texts])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()), mask=missing)

    @cached_property
    def spelled(self) -> list[bytes]:
        table = [p.replace(MARK, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            table[i] = bytes([value])
        for i in self.control:
            table[i] = b""
        table[self.unknown] = " ⁇ ".encode()
        return table

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        whole = b"".join(map(self.spelled.__getitem__, ids))
        return whole.removeprefix(b" ").decode(errors="replace")

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, null for null."""
        spelled = pa.array(self.spelled, pa.binary()).take(lists.values)
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelled), b"").to_pylist()
        texts = (whole.removeprefix(b" ").decode(errors="replace") for whole in joined)
        return pa.array([t if valid else None for t, valid in zip(texts, lists.is_valid().to_pylist())], pa.string())


# A word with the spaces before it, a line break, or spaces that no word follows.
_WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


def encode_texts(
    docs: DataFrame, carry: dict[str, Column], text: str, pieces: Pieces, decoded: str | None = None
) -> DataFrame:
    """The carried columns and ``pieces``, the ids of each text: null for a null text, none for an empty one.

    With ``decoded``, a column of that name has the text decoded from the ids.

    The character U+2581 stands for a space in these models, so a text that has it decodes with a space there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(texts):
        ids = shared.value.encode(texts)
        return {"pieces": ids} | ({decoded: shared.value.decode_all(ids)} if decoded else {})

    added = [StructField("pieces", ArrayType(IntegerType()))]
    if decoded:
        added.append(StructField(decoded, StringType()))
    return map_texts(docs, carry, F.col(text), encode, StructType(added))


def decode_pieces(encoded: DataFrame, pieces_column: str, name: str, pieces: Pieces) -> DataFrame:
    """Add the text of each list of ids as column ``name``; null for null. Bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        for batch in batches:
            lists = batch.column(pieces_column)
            yield pa.RecordBatch.from_arrays([*batch.columns, shared.value.decode_all(lists)], [*batch.schema.names, name])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField(name, StringType())]))


def load_pieces(tokenizer_dir: str | None = None) -> Pieces:
    """The model in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return Pieces.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    pieces = load_pieces(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, {"doc_id": F.col("doc_id")}, "text", pieces, decoded="text")
