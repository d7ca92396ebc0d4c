"""Connected components of a link table, by alternating large and small stars.

A large star links the larger neighbours of every node to the smallest node around it; a small star does the
same for the smaller neighbours and the node itself. Repeated in turn, every component ends as one star
around its smallest node, after a number of rounds logarithmic in its size. Each half round writes a table
to the shared scratch folder, so no lineage builds up. The joins are plain equi-joins between written
tables, which adaptive execution can split at a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.plans.stored import Stored


def _around(links: DataFrame, near: DataFrame) -> DataFrame:
    """Link ``far`` of each row to the smallest node around its ``near``; larger node first, no repeats."""
    joined = links.join(near, "near").select(F.col("far").alias("node"), F.col("least").alias("root"))
    return joined.where("node != root").distinct()


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("near").agg(F.least(F.col("near"), F.min("far")).alias("least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link: ``root`` is the smallest node that it can reach.

    Null ends, links of a node to itself and repeated links change nothing. No links give no rows.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    now = Stored(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while (state := _state(now.frame)) != before:
        before = state
        for large in (True, False):
            forth = now.frame.select(F.col("node").alias("near"), F.col("root").alias("far"))
            back = now.frame.select(F.col("root").alias("near"), F.col("node").alias("far"))
            near = Stored(_least(forth.unionByName(back) if large else forth), "least")
            itself = near.frame.select("near", F.col("near").alias("far"))
            # Large star: the larger neighbours move. Small star: the smaller ones and the node itself.
            moved = back.unionByName(itself) if large else forth.unionByName(itself)
            after = Stored(_around(moved, near.frame), "links")
            near.drop()
            now.drop()
            now = after
    roots = now.frame.select(F.col("root").alias("node"), "root").distinct()
    return now.frame.unionByName(roots)
