"""Allowing or blocking web pages by URL rules and by trust that spreads over links.

A short list of rules decides the pages it covers. For all other pages the
host decides: hosts whose pages are mostly allowed are trusted seeds, those
whose pages are mostly blocked distrusted ones. Trust follows links (a personalised PageRank), distrust
runs against them, from a blocked host to those that link to it. A host that
gathers more distrust than trust is blocked. Only built-in DataFrame
functions are used.

Scale: links are summed to one row for each pair of hosts before anything is
joined, and a step of the propagation moves one row for each such pair. A host
that holds most pages is one row in every step; only the last join meets its
pages, where adaptive execution splits it.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a host, ``/`` and the start of a path) that fits the host or a domain above it; or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n`` of links in ``html`` from one ``host`` to another."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = url_host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).otherwise(F.col("link")))
    links = links.withColumn("target", target).where("target <> '' and source <> '' and source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(seeds: DataFrame, links: DataFrame, steps: int, damping: float) -> DataFrame:
    """Personalised PageRank: ``kind``, ``host`` and ``mass`` after ``steps`` over ``kind``, ``source``, ``target``, ``share``."""
    start = seeds.withColumn("mass", F.col("mass") * (1 - damping))
    ranks = seeds
    for _ in range(steps):
        moved = ranks.withColumnRenamed("host", "source").join(links, ["kind", "source"])
        moved = moved.select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass"))
        ranks = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
    return ranks


def judge_pages(
    pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], steps: int = 8, damping: float = 0.85, blocked_above: float = 1.0
) -> DataFrame:
    """A verdict for every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or NULL), ``verdict`` (``allow`` or ``block``), and the host's ``trust``
    and ``distrust``, each summing to at most 1 over all hosts. Without a rule,
    a page is blocked if its host's distrust is over ``blocked_above`` times
    its trust; hosts that nothing reaches are allowed. A NULL or malformed URL
    has an empty host and path and is allowed; NULL html has no links;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allowed, *blocked]))
    per_host = judged.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if(F.col("rule").isin(*allowed)).alias("good"), F.count_if(F.col("rule").isin(*blocked)).alias("bad")
    )
    kind = F.when(2 * F.col("good") > F.col("n"), "trust").when(2 * F.col("bad") > F.col("n"), "distrust")
    seeds = per_host.select("host", kind.alias("kind")).where("kind is not null")
    totals = seeds.groupBy("kind").agg(F.count("*").alias("total"))  # two rows
    seeds = stored(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (1 / F.col("total")).alias("mass")), "trust-seeds")

    links = stored(host_links(pages.select(host.alias("host"), "html")), "host-links")
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n", F.lit("distrust").alias("kind"))
    both = links.withColumn("kind", F.lit("trust")).unionByName(against)
    out = both.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    both = stored(both.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("total")).alias("share")), "links")

    def mass(name: str) -> Column:
        return F.sum(F.when(F.col("kind") == name, F.col("mass")).otherwise(0.0)).alias(name)

    hosts = spread(seeds, both, steps, damping).groupBy(F.col("host").alias("_host")).agg(mass("trust"), mass("distrust"))
    judged = judged.join(hosts, F.col("host") == F.col("_host"), "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > blocked_above * F.col("trust"), "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(*allowed), "allow").when(F.col("rule").isin(*blocked), "block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "trust", "distrust")
