import random

import numpy as np
from xxhash import xxh64_intdigest

from recspark.llm.components import components
from recspark.llm.simhash import close_fingerprints, near_duplicates, simhash


def plain_simhash(text, n):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_fingerprint_equals_bit_counts():
    for text in ("", None, " \t", "One", "a b", "A b C d e\x0bf", "é É ü x y", "x " * 500):
        value = simhash(None if text is None else text.encode(), 3)
        assert value % 2**64 == plain_simhash(text, 3), text


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "f long")
    for most in (1, 2, 3):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        got = {tuple(r) for r in close_fingerprints(frame, "f", most).collect()}
        assert got == want


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 90), rng.randrange(50, 90)) for _ in range(25)]
    links += [(100, x) for x in range(101, 130)] + [(7, 7)]
    root = roots(130, links)
    nodes = {x for a, b in links if a != b for x in (a, b)}
    frame = spark.createDataFrame(links + [(None, 3)], "a int, b int")
    assert dict(map(tuple, components(frame, "a", "b").collect())) == {x: root[x] for x in nodes}
    assert components(frame.where("a < 0"), "a", "b").count() == 0


def test_groups_and_kept_rows(spark):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(5, base), (3, base), (3, base), (None, base), (8, "quite another text"), (9, None), (10, ""), (11, base + " x")]
    frame = spark.createDataFrame([(k, t, 0, "q") for k, t in rows], "id long, text string, row_id int, fingerprint string")
    got = near_duplicates(frame, "id", "text", 3, 2).collect()
    fingerprints = [plain_simhash(t, 3) for _, t in rows]
    links = [(a, b) for a in range(8) for b in range(a) if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2]
    root = roots(8, links)
    want = [
        (k, fingerprints[i], min((x for j, (x, _) in enumerate(rows) if root[j] == root[i] and x is not None), default=None))
        for i, (k, _) in enumerate(rows)
    ]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r["id"], r.fingerprint % 2**64, r.component_id) for r in got), key=order) == sorted(want, key=order)
    assert sum(r.is_kept for r in got) == len(set(root))
    assert near_duplicates(frame.limit(0), "id", "text", 3, 2).count() == 0
