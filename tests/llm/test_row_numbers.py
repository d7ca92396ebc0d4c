"""Steps that read documents twice must mean the same rows, even if the reads are split differently."""

import pytest

import corpus_pipeline
from recspark.llm import decontamination, line_dedup, simhash

SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture
def split_later(spark, monkeypatch):
    """Makes reads after a call of the named function use many partitions instead of one."""
    settings = {SPLITS: "1", "spark.sql.files.openCostInBytes": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)

    def patch(module, name):
        real = getattr(module, name)

        def call(*args, **options):
            found = corpus_pipeline.stored(real(*args, **options), "found")
            spark.conf.set(SPLITS, "100")
            return found

        monkeypatch.setattr(module, name, call)

    yield patch
    for name in settings:
        spark.conf.unset(name)


def test_second_read_split_differently(spark, split_later, tmp_path):
    line = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    texts = [line(0), line(1), line(2), line(1), line(3), line(4)]
    rows = [(i, t, "en", "made", len(t)) for i, t in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    made.repartitionByRange(6, "doc_id").write.parquet(str(tmp_path / "documents"))
    spark.createDataFrame([(1, line(4))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    split_later(line_dedup, "repeated_runs")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()}
    assert kept == {i: "" if i == 3 else t for i, t in enumerate(texts)}
    for module, name, step, gone in (
        (simhash, "near_duplicates", corpus_pipeline.drop_near_copies, 3),
        (decontamination, "benchmark_overlap", corpus_pipeline.drop_benchmark_passages, 5),
    ):
        spark.conf.set(SPLITS, "1")
        split_later(module, name)
        left = step(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == [i for i in range(6) if i != gone]
