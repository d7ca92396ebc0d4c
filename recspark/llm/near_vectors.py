"""Near-duplicate embeddings by cross-polytope hashing.

Each vector is turned by random signs and fast Hadamard transforms; the axis it then lies closest to is its hash. Several
hashes make a bucket, and several tables of buckets give near vectors many chances to meet. A vector also looks into the
buckets that it nearly fell in. How many hashes and tables there are follows from the number of vectors and from how often
two vectors at the least similarity meet, which is measured on drawn pairs.

A large group of near copies would meet in all pairs. So vectors first join clumps: each takes the smallest id it meets
within half the allowed angle. Any two members of a clump are then linked without a look. Buckets hold clumps, and a vector is
compared with a clump's centre: by the angles, either all of its members are linked, or none, or they are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.components import components
from recspark.llm.texts import read_table
from recspark.plans.stored import stored

# Share of the pairs at the least similarity that are to meet, and nearly hit buckets looked into for each table.
RECALL, PROBES = 0.95, 2
# Angles this close to a limit are decided by comparing the vectors themselves.
MARGIN = 1e-6


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; its length is a power of two."""
    size = x.shape[-1]
    step = 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], size // (2 * step), 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(x.shape)
        step *= 2
    return x


@dataclass(frozen=True)
class Hashes:
    """The tables: ``signs`` has three rows of signs for each hash of each table."""

    width: int
    hashes: int
    tables: int

    @cached_property
    def signs(self) -> np.ndarray:
        size = max(2, 1 << (self.width - 1).bit_length())
        return np.random.default_rng(1).choice([-1.0, 1.0], (self.tables, self.hashes, 3, size))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector and table its bucket, then those it nearly fell in, the nearest first."""
        size, n = self.signs.shape[-1], len(vectors)
        padded = np.zeros((n, size))
        padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        out = np.empty((n, self.tables, 1 + PROBES), np.int64)
        for table, signs in enumerate(self.signs):
            nearest, gaps, changes = np.zeros(n, np.int64), [], []
            for flips in signs:
                turned = padded
                for flip in flips:
                    turned = _hadamard(turned * flip) / size**0.5
                # The axis with the largest part and, as alternatives, the next ones. The sign tells its ends apart.
                best = np.argsort(-np.abs(turned), axis=1)[:, : PROBES + 1]
                parts = np.take_along_axis(turned, best, axis=1)
                ends = 2 * best + (parts > 0)
                nearest = nearest * 2 * size + ends[:, 0]
                gaps += [*(np.abs(parts[:, :1]) - np.abs(parts[:, 1:])).T]
                changes = [c * 2 * size for c in changes] + [*(ends[:, 1:] - ends[:, :1]).T]
            order = np.argsort(np.array(gaps), axis=0)[:PROBES].T
            out[:, table] = nearest[:, None]
            out[:, table, 1 : 1 + order.shape[1]] += np.take_along_axis(np.array(changes).T, order, axis=1)
        return out


def choose_hashes(width: int, number: int, similarity: float) -> Hashes:
    """As many hashes that chance meetings stay rare, and tables that near vectors meet."""
    axes = 2 * max(2, 1 << (width - 1).bit_length())
    hashes = max(1, int(np.ceil(np.log(8 * max(number, 1)) / np.log(axes))))
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 2000, max(width, 2)))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = similarity * a + (1 - similarity**2) ** 0.5 * b / np.linalg.norm(b, axis=1)[:, None]
    trial = Hashes(max(width, 2), hashes, 4)
    one, other = trial.buckets(a), trial.buckets(b)
    met = (one[:, :, :1] == other).any(axis=2) | (one == other[:, :, :1]).any(axis=2)
    return Hashes(max(width, 2), hashes, int(np.ceil(np.log(1 - RECALL) / np.log(1 - min(met.mean(), RECALL)))))


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of numbers as rows of one length, filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), max(lengths.max(initial=0), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def _with_cosine(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """The pairs with ``cosine`` in place of the two vectors."""
    kept = [c for c in pairs.columns if c not in (a, b)]

    def run(batches):
        for batch in batches:
            x, y = _matrix(batch.column(a)), _matrix(batch.column(b))
            shared = min(x.shape[1], y.shape[1])
            products = np.einsum("ij,ij->i", x[:, :shared], y[:, :shared])
            cosine = products / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(cosine)], [*kept, "cosine"])

    schema = ", ".join(f"{c} {pairs.schema[c].dataType.simpleString()}" for c in kept)
    return pairs.mapInArrow(run, f"{schema}, cosine double")


def _buckets(vectors: DataFrame, hashes: Hashes) -> DataFrame:
    """(id, bucket, own) for each table, with the nearly hit buckets."""
    shape = (hashes.tables, 1 + PROBES)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                found = hashes.buckets(_matrix(part.column("v"))).reshape(-1, *shape)
                table, probe = np.broadcast_to(np.arange(shape[0])[:, None], shape), np.broadcast_to(np.arange(shape[1]), shape)
                ids = np.repeat(part.column("id").to_numpy(), shape[0] * shape[1])
                every = lambda x: pa.array(np.tile(x.ravel(), len(found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), every(table.astype(np.int32)), pa.array(found.ravel()), every(probe == 0)],
                    ["id", "table", "bucket", "own"],
                )

    return vectors.select("id", "v").mapInArrow(run, "id long, table int, bucket long, own boolean")


def _clumps(vectors: DataFrame, places: DataFrame, angle: float) -> DataFrame:
    """(id, centre, lean, v, n) for each vector: the clump it joins, and its angle to the clump's centre."""
    bucket, own = ["table", "bucket"], places.where("own").drop("own")
    first = own.groupBy(bucket).agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    met = own.join(first, bucket).where("id != centre").select("id", "centre").distinct()
    centres = vectors.select(F.col("id").alias("centre"), F.col("v").alias("b"))
    both = met.join(vectors.select("id", F.col("v").alias("a")), "id").join(centres, "centre")
    lean = F.acos(F.least("cosine", F.lit(1.0)))
    near = _with_cosine(both, "a", "b").withColumn("lean", lean).where(F.col("lean") <= angle / 2 - MARGIN)
    joined = near.groupBy("id").agg(F.min(F.struct("centre", "lean")).alias("to"))
    return vectors.join(joined, "id", "left").select(
        "id", F.coalesce("to.centre", "id").alias("centre"), F.coalesce("to.lean", F.lit(0.0)).alias("lean"), "v", "n"
    )


def _links(vectors: DataFrame, members: DataFrame, places: DataFrame, angle: float, similarity: float) -> DataFrame:
    """(id, centre, other, n): how many vectors of the clump ``other`` are linked to a vector of another clump."""
    bucket, of = ["table", "bucket"], members.select("id", "centre")
    met = places.join(of, "id").groupBy(*bucket, "centre").agg(F.max("own").alias("own"))
    there = met.where("own").select(*bucket, F.col("centre").alias("other"))
    pairs = met.join(there, bucket).where("centre != other")
    pairs = stored(pairs.select(F.least("centre", "other").alias("a"), F.greatest("centre", "other").alias("b")).distinct(), "clump-pairs")
    pairs = pairs.union(pairs.select("b", "a")).toDF("centre", "other")
    clumps = members.groupBy("centre").agg(F.max("lean").alias("radius"), F.sum("n").alias("n")).withColumnRenamed("centre", "other")
    clumps = clumps.join(vectors.select(F.col("id").alias("other"), F.col("v").alias("b")), "other")
    asked = pairs.join(clumps, "other").join(members.select("id", "centre", F.col("v").alias("a")), "centre")
    angles = _with_cosine(asked, "a", "b").withColumn("apart", F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0))))
    alone = F.col("radius") == 0  # the centre is all there is
    verdict = (
        F.when(alone, F.when(F.col("cosine") >= similarity, "all").otherwise("none"))
        .when(F.col("apart") + F.col("radius") <= angle - MARGIN, "all")
        .when(F.col("apart") - F.col("radius") > angle + MARGIN, "none")
        .otherwise("some")
    )
    judged = stored(angles.withColumn("linked", verdict).where("linked != 'none'").select("id", "centre", "other", "n", "linked"), "clump-links")
    some = judged.where("linked = 'some'").select("id", "centre", "other").join(vectors.select("id", F.col("v").alias("a")), "id")
    each = some.join(members.select(F.col("centre").alias("other"), F.col("v").alias("b"), "n"), "other")
    found = _with_cosine(each, "a", "b").where(F.col("cosine") >= similarity)
    found = found.groupBy("id", "centre", "other").agg(F.sum("n").alias("n"))
    return judged.where("linked = 'all'").drop("linked").unionByName(found)


def near_duplicates(rows: DataFrame, key: str, vector: str, similarity: float) -> DataFrame:
    """(key, n_links, component_id) for each row: how many other rows' vectors are linked to its own, and the smallest key it reaches.

    Vectors are linked if their cosine is ``similarity`` or more, between 0.5 and 1. Every link counted is exact; of the pairs
    right at the limit about one in twenty is missed, of closer ones fewer. Vectors that are null or zero or have null or
    non-finite entries link with nothing. Shorter vectors are filled up with zeros. Keys are long; a null one never names a
    component unless the row has no links.
    """
    angle = float(np.arccos(similarity))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Equal vectors share a name of 128 bits and are searched for once, so many exact copies cost no more than one.
    names = [F.when(sound, F.xxhash64(F.lit(seed), vector)).alias(f"name{seed}") for seed in (1, 2)]
    named = ["name1", "name2"]
    each = rows.select(F.col(key).cast("long").alias("key"), *names, F.col(vector).alias("v"))
    distinct = each.where("name1 IS NOT NULL").groupBy(named).agg(
        F.min("key").alias("least"), F.count("*").alias("n"), F.any_value("v").alias("v")
    )
    vectors = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    number, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    places = stored(_buckets(vectors, choose_hashes(width or 1, number, similarity)), "vector-buckets")
    members = stored(_clumps(vectors, places, angle), "vector-clumps")
    links = stored(_links(vectors, members, places, angle, similarity), "vector-links")
    groups = stored(components(links, "centre", "other"), "linked-clumps")
    inside = members.groupBy("centre").agg((F.sum("n") - 1).alias("inside"))
    beyond = links.groupBy("id").agg(F.sum("n").alias("beyond"))
    counted = (
        members.select("id", "centre")
        .join(inside, "centre")
        .join(groups.withColumnRenamed("node", "centre"), "centre", "left")
        .join(beyond, "id", "left")
        .join(vectors.select("id", "least", *named), "id")
        .select(*named, "least", F.coalesce("root", "centre").alias("root"), (F.col("inside") + F.coalesce("beyond", F.lit(0))).alias("n_links"))
    )
    counted = stored(counted, "linked-vectors")
    first = counted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = counted.join(first, "root").select(*named, "n_links", "component_id")
    return each.drop("v").join(found, named, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; the smallest id of each group is kept."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", similarity=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
