"""URL filtering by rules, and by trust that spreads over links between hosts.

Rules name a host and a path prefix and settle what they fit.  For everything
else, trust flows from hosts that the rules allow along the links they give
(personalised PageRank).  A host is distrusted by the share of its own links
that go to blocked or distrusted hosts, however many others link there too.  A host whose distrust is high enough and above its
trust is blocked.  Only host pairs are joined, with pages counted beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.common import written

LINK = r"""(?i)href\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]+)"""
#: What a link keeps of a host's trust or distrust.
DAMPING = 0.85


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (``host/path``) whose host is ``host`` or a parent domain and whose path starts ``path``."""
    found = None
    for rule in sorted(set(rules), key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule) if found is None else found.when(fits, rule)
    return F.lit(None).cast("string") if found is None else found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and their number."""
    targets = F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda h: F.lower(h))
    return (pages.where(F.col("html").contains("://")).select(host_of(F.col("url")).alias("source"), F.explode(targets).alias("target"))
            .where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n")))


def link_shares(links: DataFrame) -> DataFrame:
    """What share of its source's links each pair of hosts has."""
    totals = written(links.groupBy("source").agg(F.sum("n").alias("all")), "link-totals")
    return written(links.join(totals, "source")
                   .select("source", "target", (F.col("n") / F.col("all")).alias("share")), "host-links")


def spread(seeds: DataFrame, links: DataFrame, rounds: int = 10) -> DataFrame:
    """Personalised PageRank of every reached host from ``seeds`` (host, seed) over ``links`` (see link_shares).

    A seed keeps 1 - DAMPING of its worth and passes the rest on in proportion
    to its links; scores are given in units of a lone seed's score.
    """
    seeds = written(seeds.where("seed > 0"), "seeds")
    score = seeds.select("host", F.col("seed").alias("score"))
    if links.isEmpty():
        return score
    for _ in range(rounds):
        given = (score.join(links, F.col("host") == F.col("source"))
                 .select(F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")))
        score = given.union(seeds.select("host", F.col("seed").alias("score"))).groupBy("host").agg(F.sum("score").alias("score"))
        score = written(score, "scores")  # so that the next join can split a host with very many links
    return score


def distrust_linkers(seeds: DataFrame, links: DataFrame, rounds: int = 10) -> DataFrame:
    """Distrust from 0 to 1 of the ``seeds`` (host, seed) and of every host that links to them, directly or not.

    Beyond its own seed, a host is distrusted as its links' targets are on average, times DAMPING.
    """
    seeds = written(seeds.where("seed > 0"), "seeds")
    score = seeds.select("host", F.col("seed").alias("score"))
    if links.isEmpty():
        return score
    for _ in range(rounds):
        taken = (score.join(links, F.col("host") == F.col("target"))
                 .select(F.col("source").alias("host"), F.lit(0.0).alias("seed"), (F.col("score") * F.col("share") * DAMPING).alias("taken")))
        score = (taken.union(seeds.select("host", "seed", F.lit(0.0))).groupBy("host").agg(F.max("seed").alias("seed"), F.sum("taken").alias("taken"))
                 .select("host", (F.col("seed") + (1 - F.col("seed")) * F.col("taken")).alias("score")))
        score = written(score, "scores")  # so that the next join can split a host with very many links
    return score


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], *, threshold: float = 0.5, rounds: int = 10) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits, the verdict, and the host's trust and distrust.

    A host counts as a seed by the share of its pages that rules allow or
    block.  A null url, or one without ``://``, has an empty host and is allowed.
    """
    allow, block = list(allow), list(block)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), allow + block))
    blocked, allowed = (F.coalesce(F.col("rule").isin(r), F.lit(False)) if r else F.lit(False) for r in (block, allow))
    hosts = written(judged.where("host != ''").groupBy("host").agg(
        F.avg(allowed.cast("double")).alias("good"), F.avg(blocked.cast("double")).alias("bad")), "hosts")
    links = link_shares(written(host_links(pages), "links"))
    trust = spread(hosts.select("host", F.col("good").alias("seed")), links, rounds)
    distrust = distrust_linkers(hosts.select("host", F.col("bad").alias("seed")), links, rounds)
    scores = written(hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
                     .join(distrust.withColumnRenamed("score", "distrust"), "host", "left").fillna(0.0), "host-scores")
    bad = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    verdict = F.when(blocked, "block").when(allowed, "allow").when(bad, "block").otherwise("allow")
    return (judged.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"))
