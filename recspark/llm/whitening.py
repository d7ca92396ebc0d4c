"""Whitening of embeddings: their strongest components, each scaled to deviation one.

The components are the right singular vectors of the centred vectors, found by Golub-Kahan-Lanczos bidiagonalisation.
Each step multiplies the centred rows by one short vector and their transpose by the result. Tasks do both on the rows
they read, so a step is one pass, and what they send is as long as one vector.

The long left vectors are never stored. Each is the product of the rows with a short vector, which is kept instead, and so
are the transposed rows' products with it. Inner products of left vectors follow from these, which is enough to
orthogonalise both sides fully. The singular values of the small bidiagonal matrix are the components' deviations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.texts import read_table
from recspark.plans.stored import stored

# Entries of a stored block of vectors.
BLOCK = 1 << 18
# Share of all variation below which a direction has none, and remainder at which a component has settled.
NOTHING, SETTLED = 1e-12, 1e-14


@dataclass(frozen=True)
class Moments:
    """Number, sums and sums of squares of the fitted vectors, exactly."""

    n: int
    sums: list[int]
    squares: list[int]

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def variation(self) -> float:
        """The squared length of all centred vectors together."""
        return float(sum(self.n * q - s * s for s, q in zip(self.sums, self.squares)) / self.n)


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The distinct vectors as blocks of 64-bit numbers, written once."""

    def pack(batches):
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy()
            size = max(BLOCK // width, 1) * width
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[i : i + size].tobytes() for i in range(0, len(rows), size)], pa.binary())], ["block"]
            )

    return stored(vectors.select("vector").distinct().mapInArrow(pack, "block binary"), "distinct-vectors")


def _added(blocks: DataFrame, width: int, kind: str, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``function`` makes of each block, an array of numbers of one length."""

    def run(batches):
        total = None
        for batch in batches:
            for cell in batch.column("block"):
                part = function(np.frombuffer(cell.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["part"])

    parts = blocks.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "part"))
    sums = parts.groupBy("at").agg(F.sum("part").alias("part")).toPandas()
    return sums.sort_values("at")["part"].to_numpy()


def _across(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` at right angles to an orthonormal basis; the second turn removes rounding errors."""
    for _ in range(2 if basis else 0):
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def principal_components(
    product: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, variation: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of a matrix X and their right vectors as rows; fewer if the others are zero.

    ``product`` gives the squared length of Xq and XᵀXq for a vector q, and ``variation`` is the squared length of X. Once
    the components have settled, as many steps follow again: rounding brings in directions as strong as one
    already found, which the first vector alone doesn't lead to.
    """
    rng, length = np.random.default_rng(0), variation**0.5
    right, sources, backs = [], [], []  # v, the short vector behind each u, and Xᵀu
    diagonal, beside, last = [], [], width
    start = lambda: _across(rng.normal(size=width), right)
    now, fresh = start(), True
    while variation > 0 and len(right) < last:
        v = now / np.linalg.norm(now)
        source = v
        for _ in range(2 if sources else 0):
            source = source - np.array(sources).T @ (np.array(backs) @ source)
        squared, back = product(source)
        size = squared**0.5 if squared**0.5 > NOTHING * length else 0.0
        if fresh and not size:  # nothing is left outside the directions found
            break
        right.append(v)
        diagonal.append(size)
        sources.append(source / (size or np.inf))
        backs.append(back / (size or np.inf))
        now = _across(backs[-1], right)
        beside.append(np.linalg.norm(now))
        if fresh := beside[-1] <= NOTHING * length:
            now, beside[-1] = start(), 0.0
        left, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(beside[:-1], 1))
        if last == width and len(values) > k and (beside[-1] * np.abs(left[-1, :k]) <= SETTLED * values[0]).all():
            last = min(2 * len(values), width)
    if not right:
        return np.zeros(0), np.zeros((0, width))
    found = values[:k] > NOTHING * length
    return values[:k][found], (turned @ np.array(right))[:k][found]


def _deviations(rows: np.ndarray, moments: Moments) -> list[int]:
    """The squared length of n * x - sums for each row x, in whole numbers of any size."""
    whole, rest = np.array([divmod(s, moments.n) for s in moments.sums], np.int64).reshape(-1, 2).T
    near = rows - whole
    squares, mixed = ((near * near).sum(axis=1), near @ rest)
    n, own = moments.n, sum(int(r) ** 2 for r in rest)
    return [n * n * a - 2 * n * b + own for a, b in zip(squares.tolist(), mixed.tolist())]


def whiten(rows: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for each row and each of ``k`` components.

    ``vector`` is an array of whole numbers, whose sums of squares fit a long. The components are those of the distinct vectors, each counted once, in falling
    order of variance; ``explained`` is a component's share of all variance. ``whitened`` is the row's place along the
    component in standard deviations. ``deviation`` is the squared length of n * x - sums, exactly. ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the identity.

    Rows whose vector is null or has a null entry are left out, and a shorter vector is filled up with zeros. Components
    without variance have no scale and are left out too, so a table with fewer than two distinct vectors gives no rows.
    """
    whole = rows.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    width = max(whole.agg(F.max(F.size(vector))).first()[0] or 0, 1)
    filled = F.concat(F.col(vector).cast("array<bigint>"), F.array_repeat(F.lit(0).cast("long"), width - F.size(vector)))
    whole = whole.select(F.col(key).alias("key"), filled.alias("vector"))
    blocks = _blocks(whole, width)
    found = _added(
        blocks, width, "bigint", lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])
    ).tolist() or [0] * (2 * width + 1)
    moments = Moments(found[0], found[1 : width + 1], found[width + 1 :])
    mean, variation = (moments.mean, moments.variation) if moments.n else (np.zeros(width), 0.0)

    def product(q: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ q
            return np.append(u @ u, u @ centred)

        squared, *back = _added(blocks, width, "double", both)
        return squared, np.array(back)

    values, components = principal_components(product, width, variation, k)
    scaled = components.T / (values / max(moments.n, 1) ** 0.5)
    count, n = len(values), moments.n
    error = 0.0
    if count:
        outer = _added(blocks, width, "double", lambda x: (((x - mean) @ scaled).T @ ((x - mean) @ scaled)).ravel())
        error = float(np.abs(outer.reshape(count, count) / n - np.eye(count)).max())

    def place(batches):
        for batch in batches:
            if not count or not batch.num_rows:
                continue
            x = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            each = np.repeat(np.arange(len(x)), count)
            deviation = pa.array(_deviations(x, moments), pa.decimal128(38, 0)).take(pa.array(each))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation,
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(values**2 / variation, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = whole.schema["key"].dataType.simpleString()
    schema = f"key {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return whole.mapInArrow(place, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest components, from entries in steps of 1/256.

    ``deviation`` is null where it passes the range of a long; ``exact_deviation`` has it then.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    found = whiten(rows.select("vec_id", steps.alias("steps")), "vec_id", "steps", k=4)
    long = F.col("deviation").try_cast("long")
    return found.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", long)
