"""The whole way from raw documents to token ids, on documents made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, __text string"


def write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame([(i, t, None, "web", len(t or ""), "clashing") for i, t in documents], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_planted_documents_go_and_all_others_stay(spark, tmp_path):
    rng = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randrange(2, 5)))
    prose = lambda n=60: " ".join(word() for _ in range(n))
    toxic = lambda: f"{prose(20)} zwixxyquarg {prose(20)} vyxzwhqorp {prose(5)}"
    documents = {i: prose() for i in range(200)} | {i: toxic() for i in range(200, 280)}
    labels = [(i, 1, int(i >= 200)) for i in range(270)]
    passage, line = prose(30), prose(15)
    documents |= {300: f"{prose()} {passage} {prose()}", 301: documents[5], 302: documents[6] + " " + word()}
    documents |= {303: f"{prose()}\n{line}\n{prose()}", 304: f"{prose()}\n{line}\n{prose()}", 305: None, 307: prose(20_000)}
    write(spark, tmp_path, documents.items(), labels, [(1, passage), (1, passage), (2, None)])
    invalid = spark.sql("SELECT 308L AS doc_id, cast(X'C3A96C616E20FF62' AS string) AS text, 'en' AS lang, 'x' AS source, 8 AS n_chars, '' AS __text")
    invalid.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The exact copy 301 loses its only line. Then it is empty, like the null text 305, and one of these two stays.
    # One word more in 302 may or may not move its fingerprint.
    assert set(got) - {302} == set(range(200)) | {301, 303, 304, 307, 308}


def test_stages_keep_the_columns_of_an_empty_table(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and found.count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
