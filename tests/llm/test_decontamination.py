import random
import re

from recspark.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(docs, items, window=10):
    out = []
    for key, text in docs:
        words, hit, found = lower(text), set(), set()
        for item, item_text in items:
            parts = lower(item_text)
            size = min(window, len(parts))
            runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found.add(item)
        out.append((key, len(words), len(hit), tuple(sorted(x for x in found if x is not None))))
    return out


def test_overlap_equals_brute_force(spark):
    rng = random.Random(1)
    word = lambda: rng.choice("the a of to é née ü x1 y2 z3 ab cd ef gh".split())
    run = lambda n: " ".join(word() for _ in range(n))
    items = [(i, run(rng.choice([1, 2, 3, 9, 10, 11, 12, 25, 60]))) for i in range(25)]
    items = [(i, t) for i, t in items if len(t.split()) > 2] + [(90, "solo"), (91, "just two"), (92, None), (93, " .,"), (94, items[-1][1]), (94, "again here now")]
    long = " ".join(f"w{i}" for i in range(59))
    items += [(95, long), (95, long)]
    docs = [(-i, " ".join(long.split()[i : i + 10])) for i in range(1, 50)]
    docs += [(0, None), (1, ""), (2, "solo! Just TWO, solo"), (3, "again here now"), (3, "again here now"), (None, "SOLO")]
    for i in range(4, 60):
        text = run(rng.randrange(40))
        for _ in range(rng.randrange(4)):
            parts = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(parts) + 1)
            text += "; " + " ".join(parts[start : start + rng.randrange(5, 40)]).upper() + "\n" + run(rng.randrange(6))
        docs.append((i, text))
    made = spark.createDataFrame([(k, t, "x") for k, t in docs], "k long, t string, items string")
    bench = spark.createDataFrame(items, "i long, t string")
    got = [(r.k, r.n_words, r.n_hit, tuple(r["items"])) for r in benchmark_overlap(made, "k", "t", bench, "i", "t").collect()]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=order) == sorted(plain_overlap(docs, items), key=order)
    none = benchmark_overlap(made, "k", "t", bench.limit(0), "i", "t")
    assert none.where("n_hit = 0").count() == len(docs)
    assert benchmark_overlap(made.limit(0), "k", "t", bench, "i", "t").count() == 0


def test_very_many_places_in_one_text(spark):
    # More places than a task holds at once, and bytes that are not UTF-8.
    text = "solo " * 250_000 + "one two three"
    docs = spark.createDataFrame([(1, text), (2, "none")], "k long, t string").union(spark.sql("SELECT 3L, cast(X'736F6C6F20FF' AS string)"))
    items = spark.createDataFrame([(7, "solo"), (8, "one two three")], "i long, t string")
    got = {r.k: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, "k", "t", items, "i", "t").collect()}
    assert got == {1: (250_003, 250_003, [7, 8]), 2: (1, 0, []), 3: (2, 1, [7])}
