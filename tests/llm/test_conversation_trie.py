import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from recspark.llm.conversation_trie import DoubleArray, prefix_nodes


def plain(conversations):
    """All beginnings, by comparing tuples of turns."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    out = []
    for start, keys in members.items():
        below = [m for m in members if m[: len(start)] == start]
        ends = ",".join(map(str, sorted(k for k in keys if len(conversations[k]) == len(start))))
        out.append(
            (
                min(keys),
                len(start),
                min(members[start[:-1]]) if start else None,
                len(keys),
                sum(len(m) == len(start) + 1 for m in below),
                sum(not any(o[: len(m)] == m and o != m for o in below) for m in below),
                sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def found(spark, conversations, ranges, keys=True):
    rows = [(k, i, r or None, t or None) for k, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv long, at int, role string, text string").withColumn("depth", F.lit("clashing"))
    every = spark.createDataFrame([(k,) for k in conversations] + [(None,)], "conv long") if keys else None
    return sorted(map(tuple, prefix_nodes(table, "conv", "at", "role", "text", every, ranges).collect()), key=str)


def test_equals_plain_counting_whatever_the_ranges(spark):
    # Made-up turns: few different ones, so that many conversations share long beginnings.
    rng = random.Random(4)
    turns = [("user", "hé"), ("user", "b"), ("assistant", "b"), ("", ""), ("assistant", "ccc")]
    conversations = {k: [rng.choice(turns[: 1 + i]) for i in range(rng.randrange(5))] for k in range(300)}
    conversations |= {1000 + k: [turns[0]] * 4 for k in range(100)} | {70_000: [turns[0]] * 4, 2000: [turns[1]] * 60}
    want = plain(conversations)
    assert found(spark, conversations, 1) == want
    assert found(spark, conversations, 7) == want
    assert found(spark, conversations, 60) == want


def test_small_tables(spark):
    assert found(spark, {3: []}, 4) == plain({3: []})
    assert found(spark, {3: [("user", "a")], 5: []}, 4) == plain({3: [("user", "a")], 5: []})
    assert found(spark, {3: [("user", "x" * 3_000_000)] * 2}, 4, keys=False) == plain({3: [("user", "x" * 3_000_000)] * 2})
    assert found(spark, {}, 4) == []


def test_double_array_holds_every_sequence_and_no_other():
    rng = np.random.default_rng(0)
    sequences = {tuple(rng.integers(0, 40, rng.integers(0, 6))) for _ in range(2000)}
    ordered = sorted(sequences)
    trie = DoubleArray(np.array([c for s in ordered for c in s]), np.array([len(s) for s in ordered]))
    starts = {s[:i] for s in sequences for i in range(len(s) + 1)}
    assert (trie.check >= 0).sum() == len(starts)
    for s in starts:
        path = trie.path(np.array(s, int))
        assert len(path) == len(s) + 1
        for code in range(40):
            assert (len(trie.path(np.array([*s, code]))) == len(s) + 2) == ((*s, code) in starts)
