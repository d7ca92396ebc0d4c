import numpy as np
import pytest
from pyspark.sql import functions as F

from recspark.llm.whitening import principal_components, whiten, whitened_embeddings


def test_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 12)) * np.linspace(5, 90, 12)).astype(int)
    x = np.concatenate([x, x[:150], np.tile(x[0], (200, 1))])
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, v array<long>").repartition(5)
    table = table.withColumn("n", F.lit("a clashing name")).withColumn("component", F.lit(None))
    got = whiten(table, "id", "v", 3).toPandas().sort_values(["id", "component"])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - sums / n) @ vectors[:, :3] / np.sqrt(values[:3])
    whitened = got["whitened"].to_numpy().reshape(-1, 3)
    assert np.abs(whitened - want * np.sign((whitened * want).sum(axis=0))).max() < 1e-10
    assert [int(d) for d in got["deviation"][::3]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"][:3], values[:3] / values.sum(), rtol=1e-12)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 1, 1], [4, 4, 0, 0, 0, 0], [2] * 6, [9, 8, 7, 6, 5, 4]])
def test_equal_and_missing_variances(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    x = np.diag(values) @ turn
    product = lambda q: (float((x @ q) @ (x @ q)), x.T @ (x @ q))
    found, vectors = principal_components(product, 6, float((x * x).sum()), 4)
    assert np.allclose(found, [v for v in values[:4] if v])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)))
    assert np.allclose(np.linalg.norm(x @ vectors.T, axis=0), found)


def test_odd_vectors(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, 0.1]), (1, [-0.5, 0.1]), (2, [nan, 0.0]), (3, [None, 1.0]), (4, None), (5, [0.0, inf]), (6, [0.25]), (7, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c) for i in (0, 1, 6, 7) for c in (1, 2)}
    table = spark.createDataFrame([(i, [5, 1]) for i in range(3)], "vec_id long, v array<long>")
    assert whiten(table, "vec_id", "v", 2).count() == 0  # no variance
    assert whiten(table.limit(0), "vec_id", "v", 2).count() == 0


def test_deviations_beyond_a_long_stay_exact(spark):
    far = 1 << 29
    table = spark.createDataFrame([(i, [far * i, i]) for i in range(4)], "id long, v array<long>")
    got = whiten(table, "id", "v", 1).collect()
    assert {r["id"]: int(r["deviation"]) for r in got} == {i: (4 * far * i - 6 * far) ** 2 + (4 * i - 6) ** 2 for i in range(4)}
