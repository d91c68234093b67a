"""Judging web addresses by rules and by the company their hosts keep.

Rules allow or block a host, or part of its paths.  Addresses that no rule
covers are judged by the link graph of hosts: trust starts at hosts with
allowed pages and follows links; distrust starts at hosts with blocked pages
and runs against them, as linking to bad hosts is a bad sign.  Both are
personalised PageRank.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.session import materialize

ROUNDS = 12
DAMPING = 0.85
#: Hosts with a larger share of distrust in what reaches them are blocked.
MOST_DISTRUST = 0.8


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host`` and its subdomains, where the
    path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with its port if it has one, and the
    path up to ``?`` or ``#``.  Both are empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(
        F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none.

    Every address is held against every rule, so this is for rule lists of up
    to a few hundred entries."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Links between hosts: ``src``, ``dst``, ``weight``.

    Absolute links of the pages' HTML count once each.  A subdomain and the
    domain above it, down to two labels, also link to each other, as they have
    one owner."""
    hrefs = F.regexp_extract_all(
        F.col(html), F.lit(r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(F.col(host).alias("src"), F.explode(hrefs).alias("dst")).select(
        "src", _ascii_lower(F.col("dst")).alias("dst")).groupBy("src", "dst").agg(
        F.count("*").cast("double").alias("weight"))
    labels = F.split("src", r"\.")
    # www.blog.example.com gives its own place 1 and that of blog.example.com, 2.
    places = F.when(F.size(labels) > 2, F.sequence(F.lit(1), F.size(labels) - 2))
    family = pages.select(F.col(host).alias("src")).distinct().select(
        labels.alias("labels"), F.explode(places).alias("at")).select(
        F.array_join(F.expr("slice(labels, at, size(labels))"), ".").alias("src"),
        F.array_join(F.expr("slice(labels, at + 1, size(labels))"), ".").alias("dst"),
        F.lit(1.0).alias("weight")).distinct()
    links = linked.union(family).union(family.select("dst", "src", "weight"))
    return links.where("src <> '' AND dst <> '' AND src <> dst").groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, least_rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of trust and, against the links, of distrust.

    ``links``: ``src``, ``dst``, ``weight``; ``seeds``: ``host``, ``trust``,
    ``distrust``, where the walks start.  Returns ``host``, ``trust``,
    ``distrust``.  What reaches a host without further links ends there.  The walk
    takes ``least_rounds`` steps, and more as long as it still reaches new hosts."""
    ways = links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src"), "weight"))
    out = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    ways = materialize(ways.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (DAMPING * F.col("weight") / F.col("total")).alias("share")), "ways")
    start = materialize(seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score"))
        .where("score > 0"), "seeds")
    again = start.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"))
    rank, reached, before = start, start.count(), 0
    for step in count():
        if step >= least_rounds and reached == before:
            break
        moved = ways.join(rank.select("kind", F.col("host").alias("src"), "score"),
                          ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        rank = materialize(moved.union(again).groupBy("kind", "host").agg(
            F.sum("score").alias("score")), "rank")
        reached, before = rank.count(), reached
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))),
                                 F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """Allow or block every page.

    Returns ``key``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and the host's ``distrust`` share.  A page without a rule is
    blocked if its host's share of distrust is over ``MOST_DISTRUST``; hosts that neither
    trust nor distrust reaches are allowed, and so are pages without a host.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"))
    placed = rows.select("key", host.alias("host"), path.alias("path"), "html")
    judged = materialize(placed.select(
        "key", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("by")),
        "judged")
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("by.verdict") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("by.verdict") == "block").cast("double").alias("distrust"))
    scores = propagate(host_links(placed), seeds)
    hosts = materialize(scores.select(
        "host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("share")), "hosts")
    return judged.join(hosts, "host", "left").select(
        F.col("key").alias(key), "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce(F.col("by.verdict"),
                   F.when(F.col("share") > MOST_DISTRUST, "block").otherwise("allow")
                   ).alias("verdict"), F.col("share").alias("distrust"))
