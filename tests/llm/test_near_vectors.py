import numpy as np
from pyspark.sql import functions as F

from recspark.llm.near_vectors import embedding_copies, near_duplicates


def plain(vectors, similarity):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= similarity
    reached = np.arange(len(vectors))
    while (least := np.array([reached[row].min() for row in linked])).tolist() != reached.tolist():
        reached = least
    return linked.sum(axis=1) - 1, reached


def test_finds_nearly_all_links_and_no_other(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    spread = rng.choice([0.05, 0.15, 0.25, 0.35], (900, 1))
    vectors = np.concatenate([centres[np.arange(900) % 30] + rng.normal(size=(900, 24)) * spread, rng.normal(size=(300, 24))])
    vectors = np.concatenate([vectors, np.tile(vectors[0], (100, 1)), 3 * vectors[:50]])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    table = table.withColumn("n", F.lit("a clashing name")).repartition(6)
    got = near_duplicates(table, "id", "v", 0.9).toPandas().sort_values("id")
    links, reached = plain(vectors, 0.9)
    assert (got["n_links"].to_numpy() <= links).all()
    assert got["n_links"].sum() > 0.97 * links.sum()
    assert (got["component_id"].to_numpy() == reached).mean() > 0.97


def test_odd_vectors_link_with_nothing(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.0, 0.0]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 1.0]), (5, []), (6, [1.0, 0.0])]
    rows += [(7, [2.0]), (8, [-1.0, 0.0]), (9, [2.0, 0.1]), (10, [2.0, 0.1]), (11, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_copies(spark, str(tmp_path)).collect()}
    near = {6: (3, 6, True), 7: (3, 6, False), 9: (3, 6, False), 10: (3, 6, False)}
    assert got == {i: near.get(i, (0, i, True)) for i, _ in rows}
    table = spark.createDataFrame(rows[:5], "vec_id long, embedding array<float>")
    assert near_duplicates(table, "vec_id", "embedding", 0.9).count() == 5
    assert near_duplicates(table.limit(0), "vec_id", "embedding", 0.9).count() == 0
