"""Judge web pages by address rules and by trust that flows along links between hosts.

Trusted hosts pass trust to the hosts they link to (personalised PageRank);
blocked hosts pass distrust to the hosts that link to them (the same on the
reversed links).  A host is blocked where its share of distrust exceeds a
threshold, whatever the number of its pages, and where most of its links lead to
blocked hosts in the end, so a few bad links among many do not block it.

A null address, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import stored

DAMPING = 0.85
#: Rounds end when scores change by less than this in all, of a sum of one.
TOLERANCE = 1e-4
MAX_ROUNDS = 50
#: A host is blocked from this share of distrust among its trust and distrust, and of links that lead to blocked hosts.
MAX_DISTRUST = 0.5


@dataclass(frozen=True)
class AddressRule:
    """Applies to a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    AddressRule("net", "/", "block"),
    AddressRule("example.net", "/en/", "allow"),
    AddressRule("example.com", "/de/", "block"),
    AddressRule("org", "/fr/", "allow"),
]


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark, hash or end."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[AddressRule]) -> Column:
    """The longest fitting rule as a struct (name, verdict), else null."""
    result = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        result = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(result)
    return result


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, n): links between different hosts, from pages with ``host`` and ``html``."""
    targets = F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?\s*((?:https?:)?//[^\"'\s>]+)"), F.lit(1))
    target = host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    return (pages.select("host", F.explode(targets).alias("url")).select(F.col("host").alias("src"), target.alias("dst"))
            .where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank (host, score) over ``links`` (src, dst, n) from ``seeds`` (host, weight).

    Scores of hosts without links return to the seeds; the sum stays one.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("score"))
    start = stored(seeds.groupBy("host").agg((F.sum("weight") / total).alias("share")), "host_scores")
    out = links.groupBy("src").agg(F.sum("n").alias("out"))
    shares = stored(links.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("part")), "host_links")
    scores = start.select("host", F.col("share").alias("score"))
    for _ in range(MAX_ROUNDS):
        moved = (shares.join(scores, shares["src"] == scores["host"])
                 .groupBy("dst").agg((damping * F.sum(F.col("score") * F.col("part"))).alias("score")))
        kept = 1 - (moved.agg(F.sum("score")).first()[0] or 0.0)
        new = (moved.select(F.col("dst").alias("host"), "score")
               .unionByName(start.select("host", (F.col("share") * kept).alias("score")))
               .groupBy("host").agg(F.sum("score").alias("score")))
        new = stored(new, "host_scores")
        change = new.join(scores.withColumnRenamed("score", "old"), "host", "full").agg(
            F.sum(F.abs(F.coalesce("score", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))).first()[0]
        scores = new
        if change < tolerance:
            break
    return scores


def exposure(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, exposure): how likely a walk along ``links`` (src, dst, n) reaches one of ``seeds`` (host), where it can."""
    start = stored(seeds.select("host").distinct().withColumn("exposure", F.lit(1.0)), "host_scores")
    out = links.groupBy("src").agg(F.sum("n").alias("out"))
    shares = stored(links.join(out, "src").join(start.select(F.col("host").alias("src")), "src", "left_anti")
                    .select("src", "dst", (F.col("n") / F.col("out")).alias("part")), "host_links")
    scores = start
    for _ in range(MAX_ROUNDS):
        moved = shares.join(scores, shares["dst"] == scores["host"]).groupBy("src").agg(
            F.sum(F.col("exposure") * F.col("part")).alias("exposure"))
        new = stored(moved.withColumnRenamed("src", "host").unionByName(start), "host_scores")
        change = new.join(scores.withColumnRenamed("exposure", "old"), "host", "left").agg(
            F.max(F.col("exposure") - F.coalesce("old", F.lit(0.0)))).first()[0] or 0.0
        scores = new
        if change < TOLERANCE:
            break
    return scores


def judge_hosts(hosts: DataFrame, links: DataFrame, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """(host, trust, distrust, exposure, verdict) from hosts with the numbers of their pages that rules ``allowed`` and ``blocked``.

    A host vouched for anywhere is a trusted seed; only one that a rule blocks
    as a whole (``blocked`` set to its pages) is a blocked seed.
    """
    trust = spread(links, hosts.where("allowed > 0").select("host", F.col("allowed").cast("double").alias("weight")))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(back, hosts.where("blocked > 0").select("host", F.col("blocked").cast("double").alias("weight")))
    both = (hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
            .join(distrust.withColumnRenamed("score", "distrust"), "host", "left")
            .join(exposure(links, hosts.where("blocked > 0")), "host", "left").na.fill(0.0, ["trust", "distrust", "exposure"]))
    bad = (F.col("exposure") >= max_distrust) & (F.col("distrust") > 0) & (F.col("distrust") >= max_distrust * (F.col("trust") + F.col("distrust")))
    return both.withColumn("verdict", F.when(bad, "block").otherwise("allow"))


def judge_pages(pages: DataFrame, rules: list[AddressRule] = RULES, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict): the longest fitting rule's verdict for each page, else its host's."""
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = stored(parts.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)), "pages")
    whole = rule_for(F.col("host"), F.lit("/"), rules)["verdict"] == "block"
    hosts = stored(judged.where("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("fit.verdict") == "allow", 1)).alias("allowed"), F.count("*").alias("n"))
        .select("host", "allowed", F.when(whole, F.col("n")).otherwise(0).alias("blocked")), "hosts")
    links = stored(host_links(pages.select(host_of(url).alias("host"), F.col(html_col).alias("html"))), "host_links")
    verdicts = judge_hosts(hosts, links).select("host", F.col("verdict").alias("by_host"))
    return judged.join(verdicts, "host", "left").select(
        "id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))
