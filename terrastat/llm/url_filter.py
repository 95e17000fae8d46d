"""Judging web pages by address rules and by the company their hosts keep.

Pages that no rule covers take the verdict of their host. Trust spreads from
hosts with allowed pages along links (personalised PageRank); distrust spreads
from hosts with blocked pages against the links, to hosts that point at them.
A host with more distrust than trust is blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.session import checkpoint_root
from terrastat.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict on pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
ROUNDS_PER_CHECKPOINT = 4
LONGEST_HOST = 253  # characters of a name in the domain name system


def after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def ruling(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, or null; of equally long ones a blocking rule."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, from pages (host, html).

    Links come from href and src values with a host of their own. A host and the
    nearest domain above it that has pages also link with each other, so hosts
    without outside links still belong to their site. A suffix that many sites
    share, like co.uk, has no pages and links nobody.
    """
    addresses = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?(//[^"'\s>]+)"""), F.lit(1))
    outside = (pages.select(F.col("host").alias("source"), F.explode(addresses).alias("target"))
               .withColumn("target", host_of(F.concat(F.lit("x:"), "target"))))
    serving = pages.select("host").distinct()
    hosts = serving.unionByName(outside.select(F.col("target").alias("host"))).distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    within = (hosts.where((F.size(labels) > 2) & (F.length("host") <= LONGEST_HOST)).select("host", F.explode(above).alias("domain"))
              .join(serving.withColumnRenamed("host", "domain"), "domain").groupBy("host").agg(F.max_by("domain", F.length("domain")).alias("domain"))
              .select(F.inline(F.array(F.struct(F.col("host").alias("source"), F.col("domain").alias("target")),
                                       F.struct(F.col("domain").alias("source"), F.col("host").alias("target"))))))
    return (outside.unionByName(within).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 12) -> DataFrame:
    """(host, trust, distrust) by personalised PageRank.

    ``seeds`` (host, trust, distrust) is where each starts; trust follows the
    links, distrust runs against them. Both are measured in seeds, so one blocked
    page weighs as much as one allowed page. Hosts that neither reaches are absent.
    """
    checkpoint_root(links.sparkSession)
    ways = (links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("onward"), "weight")
            .unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("onward"), "weight")))
    total = ways.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    ways = ways.join(total, ["kind", "host"]).select("kind", "host", "onward", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    starts = seeds.unpivot("host", ["trust", "distrust"], "kind", "rank").where("rank > 0").select("kind", "host", "rank").checkpoint()
    ranks = starts
    for turn in range(1, rounds + 1):
        moved = (ranks.join(ways, ["kind", "host"])
                 .select("kind", F.col("onward").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")))
        ranks = (moved.unionByName(starts.withColumn("rank", F.col("rank") * (1 - damping)))
                 .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        if turn % ROUNDS_PER_CHECKPOINT == 0:
            ranks = ranks.checkpoint()
    rank = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*rank)


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, block_above: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    A page's longest fitting rule decides. Else its host is blocked if distrust
    is more than ``block_above`` of its trust and distrust together; hosts that
    neither reaches are allowed, as are null and relative urls (host and path
    empty). Repeated rows stay; other columns are ignored.
    """
    judged = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("ruling", ruling(rules, F.col("host"), F.col("path")))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("ruling.verdict") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("ruling.verdict") == "block").cast("double").alias("distrust"))
    hosts = spread(host_links(judged), seeds).select(
        "host", (F.col("distrust") > block_above * (F.col("trust") + F.col("distrust"))).alias("blocked"))
    return judged.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "ruling.rule",
        F.coalesce("ruling.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdicts on all pages by the standing rules and the link graph."""
    return judge_pages(read_table(spark, data_dir, "pages"))
