"""From raw documents to token ids for training a language model.

Toxic documents go, then line runs that an earlier document has, near copies, and documents that hold passages of
benchmark items. What is left is encoded. ``run`` writes each stage's result to the shared scratch folder, and the next
stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm import decontamination, line_dedup, sentencepiece_codec, simhash, toxicity
from recspark.llm.texts import ROW, numbered, read_table
from recspark.plans.stored import stored


def _without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents whose row numbers are not in ``rows``, without the numbers."""
    rejected = stored(rows.select(F.col("row_id").alias(ROW)), "rejected-rows")
    return docs.join(rejected, ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are rather not toxic, by a model of the labelled ones."""
    model = toxicity.fit_labelled(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, {"doc": F.struct("*")}, "text", model)
    return scored.where("toxicity < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, without the line runs that an earlier one has."""
    done = line_dedup.remove_repeated_lines(docs, "doc_id", "text", {"doc": F.struct("*")})
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return done.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    docs = numbered(docs)
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle=3, max_bits=2)
    return _without_rows(docs, found.where("not is_kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without ten words in a row of a benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    docs = numbered(docs)
    found = decontamination.benchmark_overlap(docs, "doc_id", "text", items, "item_id", "text")
    return _without_rows(docs, found.where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    pieces = sentencepiece_codec.load_pieces()
    return sentencepiece_codec.encode_texts(docs, {"doc_id": F.col("doc_id")}, "text", pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
