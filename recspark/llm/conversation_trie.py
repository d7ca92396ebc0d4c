"""The tree of shared beginnings of conversations: how often each sequence of turns starts one, and what sharing saves.

Turns are named by a digest of their role and text, so texts are read once and never compared. Conversations with the same
turns become one row. These rows are sorted and cut into ranges of about equal size, so no beginning is so common that one
task gets all conversations with it. Each range has its own trie as a double array over dense numbers of its turns.

A node lies in several ranges only if it starts the conversations on both sides of a cut. Each range knows its
neighbours across the cuts, and counts as new only what no earlier range has. So the parts of such upper nodes just add up,
and all other nodes are complete where they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.plans.stored import stored

# log2 of the keys whose digits are joined at once.
KEY_BITS = 16
# Free places tried for the children of a node before new ones are added.
TRIES = 16


class DoubleArray:
    """A trie in two arrays: the child of node s by code c stands at BASE[s] + c if CHECK there is s. The root is node 0.

    It holds sequences of codes, given one after the other with their lengths.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self._free, self._end = 0, 1, 1
        self.starts, self.lengths, self.codes = np.cumsum(lengths) - lengths, lengths, codes
        number = int(codes.max(initial=0)) + 1
        last = np.zeros(len(lengths), np.int64)
        for depth, active in self._levels():
            pairs, place = np.unique(last[active] * number + codes[self.starts[active] + depth], return_inverse=True)
            parents, children = np.divmod(pairs, number)
            first = np.flatnonzero(np.diff(parents, prepend=-1))
            counts = np.diff(first, append=len(parents))
            for start, count in zip(first[counts > 1], counts[counts > 1]):
                self.base[parents[start]] = self._fit(children[start : start + count])
            only = first[counts == 1]
            self.base[parents[only]] = self._take(len(only)) - children[only]
            nodes = self.base[parents] + children
            self.check[nodes] = parents
            last[active] = nodes[place]

    def _levels(self):
        """Each depth with the sequences that go beyond it."""
        active, depth = np.flatnonzero(self.lengths > 0), 0
        while len(active):
            yield depth, active
            depth += 1
            active = active[self.lengths[active] > depth]

    def _reach(self, end: int) -> None:
        self._end = max(self._end, end)
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _fit(self, children: np.ndarray) -> int:
        """Where several children find room together. Their places are marked as taken."""
        spots = self._free + np.flatnonzero(self.check[self._free : self._free + 4 * TRIES] < 0)[:TRIES]
        for base in [*(spots - children[0]), self._end - children[0]]:
            places = base + children
            self._reach(int(places[-1]) + 1)
            if (self.check[places] < 0).all():
                self.check[places] = 0
                return base

    def _take(self, count: int) -> np.ndarray:
        """The first free places, one for each only child."""
        found, need = [np.zeros(0, np.int64)], count
        while need:
            end = self._free + 2 * need + 64
            self._reach(min(end, self._end + need))
            spots = self._free + np.flatnonzero(self.check[self._free : end] < 0)[:need]
            self._free = int(spots[-1]) + 1 if len(spots) == need else min(end, len(self.check))
            if len(spots):
                self._reach(int(spots[-1]) + 1)
            found.append(spots)
            need -= len(spots)
        return np.concatenate(found)

    def walk(self):
        """For each depth from 1 on, the sequences that reach it and their nodes there."""
        nodes = np.zeros(len(self.lengths), np.int64)
        for depth, active in self._levels():
            nodes[active] = self.base[nodes[active]] + self.codes[self.starts[active] + depth]
            yield depth + 1, active, nodes[active]

    def path(self, codes: np.ndarray) -> list[int]:
        """The nodes that one sequence passes, from the root to the last that is there. Unknown codes are -1."""
        nodes = [0]
        for code in codes.tolist():
            at = int(self.base[nodes[-1]]) + code
            if code < 0 or not 0 < at < len(self.check) or self.check[at] != nodes[-1]:
                break
            nodes.append(at)
        return nodes


def _named(role: str, text: str) -> tuple[Column, Column]:
    """A turn's digest and the UTF-8 bytes of its text; nulls count as empty."""
    role_, text_ = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    whole = F.concat(F.octet_length(role_).cast("string").cast("binary"), F.lit(b":"), role_.cast("binary"), text_.cast("binary"))
    return F.unhex(F.md5(whole)), F.octet_length(text_)


def _ends(conversations: DataFrame) -> DataFrame:
    """For each distinct conversation its smallest key, the number of keys, and the SHA-256 of all keys in order.

    The digits of neighbouring keys are joined first, so that a very common conversation has few rows left to digest.
    """
    parts = conversations.groupBy("name", F.shiftright("key", KEY_BITS).alias("part")).agg(
        F.min("key").alias("least"), F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("key")), ",").alias("keys")
    )

    def digest(batches):
        name, open_ = None, None

        def closed(rows):
            least, n, hashes = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(least, pa.int64()), pa.array(n, pa.int64()), pa.array([h.digest() for h in hashes], pa.binary())],
                ["least", "n", "ends"],
            )

        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("name", "least", "n", "keys"))):
                if row[0] == name:
                    open_[1] += row[2]
                    open_[2].update(b"," + row[3].encode())
                else:
                    done += [open_] if open_ else []
                    name, open_ = row[0], [row[1], row[2], hashlib.sha256(row[3].encode())]
            yield closed(done)
        yield closed([open_] if open_ else [])

    ordered = parts.repartition("name").sortWithinPartitions("name", "part")
    return ordered.select("name", "least", "n", "keys").mapInArrow(digest, "least long, n long, ends binary")


_NODE = {
    "least": "bigint", "depth": "bigint", "parent_least": "bigint", "n_convs": "bigint", "n_children": "bigint",
    "n_leaves": "bigint", "saved_bytes": "bigint", "ends": "binary", "name": "binary", "parent_name": "binary",
}


def _range_nodes(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of one range. Those that a neighbour has too get a name, and have only what this range adds."""
    rows = rows.combine_chunks()
    if not rows.num_rows:
        return pa.table({c: pa.array([], pa.int64() if t == "bigint" else pa.binary()) for c, t in _NODE.items()})
    lists = rows["turns"].chunk(0)
    turns = lists.flatten().dictionary_encode()
    codes = turns.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    trie = DoubleArray(codes, lengths)
    # Nodes of the ranges before and after. None there means that the range is the first or the last.
    size = len(trie.check)
    known, extended, names = np.zeros(size, bool), np.zeros(size, bool), {}
    for side in ("before", "after"):
        other = beside[side][0].as_py() if beside.num_rows else None
        if other is None:
            continue
        path = trie.path(pc.fill_null(pc.index_in(pa.array(other, pa.binary()), turns.dictionary), -1).to_numpy())
        so_far = hashlib.blake2b(digest_size=16)
        for depth, node in enumerate(path):
            names[node] = so_far.digest()
            known[node] |= side == "before"
            extended[node] |= depth < len(other)
            if depth < len(other):
                so_far.update(other[depth])
    n, least, sizes = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    depths, last = np.full(size, -1), np.zeros(len(lengths), np.int64)
    weight, smallest = rows["n"].to_numpy(), rows["least"].to_numpy()
    bytes_ = rows["sizes"].chunk(0).flatten().to_numpy()
    n[0], least[0], depths[0] = weight.sum(), smallest.min(), 0
    for depth, active, nodes in trie.walk():
        np.add.at(n, nodes, weight[active])
        np.minimum.at(least, nodes, smallest[active])
        sizes[nodes], depths[nodes], last[active] = bytes_[trie.starts[active] + depth - 1], depth, nodes
    ends = np.full(size, None, object)
    ends[last] = rows["ends"].to_pylist()
    saved, children, leaves = (n - ~known) * sizes, np.zeros(size, np.int64), np.zeros(size, np.int64)
    order = np.argsort(-depths, kind="stable")[: int((depths >= 0).sum())]
    inner = np.zeros(size, bool)
    inner[trie.check[order[:-1]]] = True
    leaves[order] = ~inner[order] & ~extended[order]
    for nodes in np.split(order[:-1], np.flatnonzero(np.diff(depths[order[:-1]])) + 1):
        parents = trie.check[nodes]
        np.add.at(children, parents, ~known[nodes])
        np.add.at(leaves, parents, leaves[nodes])
        np.add.at(saved, parents, saved[nodes])
    parents = trie.check[order]
    has_parent = order != 0
    shared = np.fromiter(names, np.int64, len(names))
    unknown = np.isin(parents, shared) | ~has_parent  # the parent's smallest key isn't known here
    return pa.table(
        {
            "least": least[order],
            "depth": depths[order],
            "parent_least": pa.array(least[parents], mask=unknown),
            "n_convs": n[order],
            "n_children": children[order],
            "n_leaves": leaves[order],
            "saved_bytes": saved[order],
            "ends": pa.array(ends[order], pa.binary()),
            "name": pa.array([names.get(x) for x in order.tolist()], pa.binary()),
            "parent_name": pa.array([names.get(x) if y else None for x, y in zip(parents.tolist(), has_parent)], pa.binary()),
        }
    )


def prefix_nodes(
    turns: DataFrame, key: str, order: str, role: str, text: str, keys: DataFrame | None = None, ranges: int | None = None
) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has one row for each turn, with the long ``key`` of its conversation and its place. Conversations without turns
    count if ``keys`` lists all keys. Turns are equal if their roles and texts are, nulls being empty; turns at the same
    place are ordered by digest. Rows with a null key belong to no conversation. An empty table gives no rows.

    The columns: ``key``, the smallest of the conversations that start so; ``depth``, the turns; ``parent``, the smallest key
    of the beginning one turn shorter, null for the empty one; ``n_convs``; ``n_children``, beginnings one turn longer;
    ``n_leaves``, those of its continuations, or itself, that nothing continues; ``saved_bytes``, the text bytes that needn't be
    stored if it and its continuations are stored once each; ``ends_sha256``, a digest of the keys of the conversations that
    end here, joined by commas.

    The turns' digests of one conversation are held together, with 20 bytes for each; its texts aren't.
    """
    name, size = _named(role, text)
    named = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.struct(F.col(order).alias("at"), name.alias("turn"), size.alias("size")).alias("turn")
    )
    whole = named.groupBy("key").agg(F.array_sort(F.collect_list("turn")).alias("all"))
    lists = [F.col("all.turn").alias("turns"), F.col("all.size").alias("sizes")]
    whole = whole.select("key", *lists)
    if keys is not None:
        every = keys.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key")).distinct()
        filled = [F.coalesce(c, F.array().cast(whole.schema[c].dataType)).alias(c) for c in ("turns", "sizes")]
        whole = every.join(whole, "key", "left").select("key", *filled)
    digest = F.unhex(F.md5(F.aggregate("turns", F.lit(b""), lambda s, t: F.concat(s, t))))
    whole = stored(whole.withColumn("name", digest), "conversations")
    found = _ends(whole.select("name", "key"))
    distinct = whole.join(found, F.col("key") == F.col("least")).select("turns", "sizes", "least", "n", "ends")
    number = ranges or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = distinct.repartitionByRange(number, "turns").withColumn("range", F.spark_partition_id())
    cut = stored(cut, "conversation-ranges")
    outer = cut.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    along = Window.orderBy("range")  # one row for each range
    beside = outer.select("range", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    schema = ", ".join(f"{c} {t}" for c, t in _NODE.items())
    nodes = cut.groupBy("range").cogroup(beside.groupBy("range")).applyInArrow(_range_nodes, schema)
    nodes = stored(nodes, "range-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    shared = nodes.where("name IS NOT NULL").groupBy("name").agg(
        F.min("least").alias("least"), F.min("depth").alias("depth"), *sums, F.max("ends").alias("ends"), F.max("parent_name").alias("parent_name")
    )
    shared = stored(shared, "shared-nodes")
    both = nodes.where("name IS NULL").drop("name").unionByName(shared.drop("name"), allowMissingColumns=True)
    above = shared.select(F.col("name").alias("parent_name"), F.col("least").alias("above"))
    return both.join(above, "parent_name", "left").select(
        F.col("least").alias(key),
        "depth",
        F.coalesce("parent_least", "above").alias("parent"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes",
        F.sha2(F.lit(b""), 256).alias("none"),
        F.lower(F.hex("ends")).alias("ends_sha256"),
    ).withColumn("ends_sha256", F.coalesce("ends_sha256", "none")).drop("none")
