"""Judging page addresses by rules and, where none fits, by what links to and from their hosts.

Trust starts at hosts whose pages the rules allow and follows links forward: what good hosts link to is likely good.
Distrust starts at hosts whose pages the rules block and follows links backward: what links to bad hosts is likely bad.
This is personalised PageRank over the distinct host edges, with both directions on one scale from 0 to 1: a host's score is a
mix of its own share of such pages and the mean score of its neighbours. There a link weighs one part in all links of the host
that has it. So it doesn't matter how many others link to the same bad host, and hosts with few bad pages don't talk each other
up. A host without neighbours keeps its own share. A host is blocked if its distrust passes both its trust and a threshold.

Everything is DataFrame operations. Links are reduced to distinct host edges before the first round, so a host with very
many pages weighs no more than its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.texts import read_table
from recspark.plans.stored import Stored, stored

# Weight of the neighbours in a host's score, and change below which the rounds end. Each round shrinks the largest change to
# DAMPING of it at most, so that takes fewer than 60 rounds on any graph.
DAMPING, SETTLED = 0.85, 1e-4
# Distrust from which a host is blocked: that of a host half of whose pages are blocked.
BLOCKED = 0.5

# Hosts of absolute links in a page; relative ones stay on the page's own host.
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, in lower case, and the path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_verdict(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. The rules become part of the query."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        under = (host == domain) | host.endswith("." + domain)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(under & path.startswith(slash + start), found))
    return F.coalesce(*fits)


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score): seeds' scores carried along the edges of their kind, (kind, source, target, weight).

    Each score is a mix of the host's own and the mean of its edges' sources by weight. Rounds end when no score changes
    any more; each one writes its scores to the shared scratch folder.
    """
    total = edges.groupBy("kind", "target").agg(F.sum("weight").alias("total"))
    parts = edges.join(total, ["kind", "target"]).select("kind", "source", "target", (F.col("weight") / F.col("total")).alias("part"))
    parts = stored(parts, "host-edges")
    reached = total.select("kind", F.col("target").alias("host"), F.lit(1 - DAMPING).alias("kept"))
    own = seeds.join(reached, ["kind", "host"], "left")
    own = stored(own.select("kind", "host", (F.col("score") * F.coalesce("kept", F.lit(1.0))).alias("score")), "own-scores")
    now = Stored(seeds.select("kind", "host", "score"), "host-scores")
    change = 1.0
    while change >= SETTLED:
        old = now.frame.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old"))
        passed = parts.join(now.frame.withColumnRenamed("host", "source"), ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("part")).alias("score")
        )
        terms = own.unionByName(passed).withColumn("old", F.lit(0.0)).unionByName(old)
        summed = terms.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old"))
        after = Stored(summed.withColumn("change", F.abs(F.col("score") - F.col("old"))).drop("old"), "host-scores")
        now.drop()
        now = after
        change = now.frame.agg(F.max("change")).first()[0] or 0.0
    return now.frame.select("kind", "host", "score")


def judge_urls(
    pages: DataFrame, key: str, url: str, html: str, rules: Sequence[tuple[str, str]] = RULES
) -> DataFrame:
    """One row for each row of ``pages``: (key, host, path, rule, verdict, trust, distrust).

    ``verdict`` is allow or block. Null addresses and those without ``://`` have an empty host, which no rule fits and no
    link reaches, so they are allowed. Null pages have no links.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    judged = parsed.withColumn("fit", rule_verdict(F.col("host"), F.col("path"), rules))
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = judged.where("host != ''").select("host", F.explode(targets).alias("to"))
    links = links.select("host", F.translate("to", UPPER, LOWER).alias("to")).where("host != to").distinct()
    links = stored(links, "host-links")
    links = links.join(links.groupBy("host").agg(F.count("*").alias("degree")), "host")
    edges = lambda kind, source, target: links.select(
        F.lit(kind).alias("kind"), F.col(source).alias("source"), F.col(target).alias("target"), (F.lit(1.0) / F.col("degree")).alias("weight")
    )
    forward, backward = edges("trust", "host", "to"), edges("distrust", "to", "host")
    share = lambda verdict: F.avg(F.coalesce((F.col("fit.verdict") == verdict).cast("double"), F.lit(0.0)))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0")
    scores = propagate(forward.unionByName(backward), stored(seeds, "seed-hosts"))
    value = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    known = stored(scores.groupBy("host").agg(value("trust"), value("distrust")), "judged-hosts")
    bad = (F.col("distrust") >= BLOCKED) & (F.col("distrust") > F.col("trust"))
    return judged.drop("html").join(known, "host", "left").select(
        F.col("page").alias(key),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
