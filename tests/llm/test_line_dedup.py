import random

from pyspark.sql import functions as F

from recspark.llm.line_dedup import remove_repeated_lines


def plain(rows, least):
    """Delete every run of enough words that occurs at an earlier place, by trying all of them."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, i))
    seen, out = set(), {}
    for i in order:
        lines = (rows[i][1] or "").split("\n")
        filled = [j for j, x in enumerate(lines) if x.strip()]
        texts = [lines[j].strip() for j in filled]
        gone = set()
        for a in range(len(texts)):
            for b in range(a + 1, len(texts) + 1):
                if sum(len(t.split()) for t in texts[a:b]) >= least and tuple(texts[a:b]) in seen:
                    gone |= set(filled[a:b])
            seen |= {tuple(texts[a:b]) for b in range(a + 1, len(texts) + 1)}
        gone |= {j for a, b in zip(filled, filled[1:]) if {a, b} <= gone for j in range(a, b)}
        out[i] = None if rows[i][1] is None else "\n".join(x for j, x in enumerate(lines) if j not in gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 1, 2, 3, 5]))) for _ in range(9)]
    rows = [(None, "a\nb c"), (1, None), (2, ""), (2, "\n\n"), (3, "same line " * 3), (3, "same line " * 3), (4, " same line same line same line\n\nx")]
    rows += [(rng.randrange(5, 60), "\n".join(rng.choice([*pool, "", f"own {i} {j}"]) for j in range(rng.randrange(14)))) for i in range(70)]
    rows += [(70, "\n".join(pool)), (71, "\n".join(pool * 3))]
    docs = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k long, t string, row_id int").coalesce(1)
    for least in (1, 3, 6):
        got = remove_repeated_lines(docs, "k", "t", {"row_id": F.col("row_id")}, least).collect()
        assert {r.row_id: r.kept_text for r in got} == plain(rows, least)
    assert remove_repeated_lines(docs.limit(0), "k", "t", {"k": F.col("k")}).count() == 0
