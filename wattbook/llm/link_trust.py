"""URL filtering: host and path rules, and trust that spreads over links between hosts.

Rules decide the addresses they fit. For all others, trust flows from hosts with allowed pages
along their links, and distrust flows back from hosts that are blocked as a whole to those that
link to them; a host whose distrust outweighs its trust is blocked. Both are measured alike: trust is
the mean over the hosts that link to a host, distrust the mean over those that it links to, so neither
depends on how many other links these have. A rule that blocks only a path says nothing about the
rest of its host.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.session import shared_dir, stored

#: Share of a host's score that its neighbours pass on.
DAMPING = 0.85
#: Rounds end when no score moves by more than this.
TOLERANCE = 1e-4
#: Surplus of distrust that blocks a host: what a host has of itself if half its pages are blocked.
MAX_DISTRUST = (1 - DAMPING) / 2
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add lower-cased ``host`` and ``path``; both are empty for NULL and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(address, pattern, 1), UPPER, LOWER),
                              "path": F.regexp_extract(address, pattern, 2)})


def matching_rule(rules: list[Rule]) -> Column:
    """``rule`` text, ``verdict`` and ``seed`` (the verdict it gives its host) of the longest rule
    that fits ``host`` and ``path``, else NULL."""
    def fits(rule: Rule) -> Column:
        host = F.col("host")
        return ((host == rule.host) | host.endswith("." + rule.host)) & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"),
                                    F.lit(r.verdict if r.verdict == "allow" or r.path == "/" else None).alias("seed"))) for r in ordered]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string,seed:string>"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Distinct links ``source, target`` between different hosts, from the pages' anchors."""
    targets = F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))))
    links = pages.where("host <> ''").select(F.col("host").alias("source"), targets.alias("target")).withColumn(
        "target", F.translate("target", UPPER, LOWER))
    return links.where("source <> target").distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: ``host, score`` from ``host, seed`` over ``source, target`` links.

    The score is the expected seed of the host where a random walk ends that starts at a host,
    follows links backwards with probability ``damping`` and stops otherwise or is lost where
    nothing links. It equals ``1 - damping`` of the host's own seed and ``damping`` of the mean score
    of the hosts that link to it. Changes shrink by the damping factor every round, so the rounds
    come to an end; each is checkpointed.
    """
    shared_dir(seeds.sparkSession)
    degree = links.groupBy("target").agg(F.count(F.lit(1)).alias("degree"))
    weighted = stored(links.join(degree, "target"))
    hosts = seeds.select("host", ((1 - damping) * F.col("seed")).alias("base"))
    scores, moved = hosts.withColumn("score", F.col("base")), tolerance + 1
    while moved > tolerance:
        given = weighted.join(scores, weighted.source == scores.host).groupBy(F.col("target").alias("host")).agg(
            F.sum(damping * F.col("score") / F.col("degree")).alias("given"))
        after = scores.join(given, "host", "left").select(
            "host", "base", (F.col("base") + F.coalesce("given", F.lit(0.0))).alias("score"), F.col("score").alias("last"))
        after = after.checkpoint()
        moved = after.agg(F.max(F.abs(F.col("score") - F.col("last")))).first()[0] or 0.0
        scores = after.drop("last")
    return scores.select("host", "score")


def host_verdicts(judged: DataFrame, html: str = "html") -> DataFrame:
    """``host, trust, distrust, blocked`` for every host, from pages with ``host`` and ``ruled``."""

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("ruled.seed") == verdict, 1.0).otherwise(0.0))

    hosts = stored(judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    links = host_links(judged, html)
    everyone = links.select(F.explode(F.array("source", "target")).alias("host")).unionByName(hosts.select("host")).distinct()
    known = stored(everyone.join(hosts, "host", "left").fillna(0.0))
    links = stored(links)
    trust = spread(known.select("host", F.col("allowed").alias("seed")), links)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = spread(known.select("host", F.col("blocked").alias("seed")), back)
    both = trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host")
    return both.withColumn("blocked", F.col("distrust") - F.col("trust") >= MAX_DISTRUST)


def with_url_verdict(pages: DataFrame, rules: list[Rule] | None = None, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page.

    The longest rule that fits decides; pages without one follow their host. Pages without a host
    form one host without links. Repeated rows are each judged, and columns of these names that
    the input already has are replaced.
    """
    judged = with_host_and_path(pages, url).withColumn("ruled", matching_rule(RULES if rules is None else rules))
    # Stored, so that the join below starts from plain tables and Spark can split a frequent host.
    hosts = stored(host_verdicts(judged, html).select("host", F.col("blocked").alias("host_blocked")))
    return judged.join(hosts, "host", "left").withColumns({
        "rule": F.col("ruled.rule"),
        "verdict": F.coalesce("ruled.verdict", F.when(F.col("host_blocked"), "block").otherwise("allow")),
    }).drop("ruled", "host_blocked")
