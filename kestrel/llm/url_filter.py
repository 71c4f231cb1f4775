"""URL filter: host and path rules, then trust and distrust spread over links.

Rules judge the urls they fit. Every other url gets the verdict of its host:
personalised PageRank carries trust along the links from the hosts that rules
allow, and distrust against the links from the hosts that rules block, since
whoever links to a blocked host is suspect. A host is blocked if its distrust
exceeds its trust by the given factor.

Defined results for odd rows: a null url, or one without ``://``, has an empty
host and an empty path; no rule fits it and no link leaves or reaches it, so
it is allowed. Repeated pages count as often as they occur. Columns of the
input that bear the name of a result column are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.session import materialize, remove_own_folder

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits ``host``, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


#: Example rules: whole top-level domains, sections by language, and single pages.
RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits; null if none does."""
    chosen = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``src, dst, n``: the links between different hosts; relative links stay on a host."""
    links = pages.select(url_host(F.col(url)).alias("src"),
                         F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), 1)).alias("to"))
    links = links.withColumn("dst", url_host(
        F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))))
    return (links.where((F.col("dst") != "") & (F.col("src") != "") & (F.col("src") != F.col("dst")))
            .groupBy("src", "dst").agg(F.count("*").alias("n")))


def personalised_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-6) -> DataFrame:
    """``host, score``: what a walk from the seeds leaves at each host.

    ``edges`` has ``src, dst, n`` and ``seeds`` has ``host, weight``. The walk
    goes on until no score grows by more than ``tolerance`` of itself in a step.
    Thus it reaches every host that links lead to, and small scores far from the
    seeds are as exact as large ones. Each step is written to the shared folder, so a lost executor costs one
    step at most. Without edges the walk ends where it starts.
    """
    total = edges.groupBy("src").agg(F.sum("n").alias("total"))
    shares, shares_path = materialize(
        edges.join(total, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share")),
        "link-shares")
    start = F.col("weight") * (1 - damping)
    ranks, path = materialize(seeds.select("host", start.alias("score"), start.alias("gain")), "ranks")
    if shares.isEmpty():
        remove_own_folder(seeds.sparkSession, shares_path)
        return ranks.drop("gain")
    while not ranks.where(F.col("gain") > tolerance * F.col("score")).isEmpty():
        gain = F.col("gain") * F.col("share") * damping
        moved = (ranks.where("gain > 0").join(shares, ranks.host == shares.src)
                 .select(F.col("dst").alias("host"), gain.alias("score"), gain.alias("gain")))
        after, after_path = materialize(
            moved.unionByName(ranks.withColumn("gain", F.lit(0.0))).groupBy("host")
            .agg(F.sum("score").alias("score"), F.sum("gain").alias("gain")), "ranks")
        remove_own_folder(seeds.sparkSession, path)
        ranks, path = after, after_path
    remove_own_folder(seeds.sparkSession, shares_path)
    return ranks.drop("gain")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url",
               html: str = "html", factor: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to the pages."""
    pages = pages.drop("host", "path", "rule", "verdict", "trust", "distrust", "_rule")
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = (pages.withColumn("host", host).withColumn("path", path)
              .withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    hosts = (judged.where(F.col("host") != "").groupBy("host")
             .agg(F.count_if(F.col("_rule.verdict") == "allow").alias("allowed"),
                  F.count_if(F.col("_rule.verdict") == "block").alias("blocked"),
                  F.count("*").alias("n")))
    hosts, _ = materialize(hosts, "hosts")
    links, _ = materialize(host_links(pages, url, html), "links")
    seeds = lambda column: hosts.where(F.col(column) > 0).select(
        "host", (F.col(column) / F.col("n")).alias("weight"))
    trust = personalised_rank(links, seeds("allowed"))
    distrust = personalised_rank(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n"), seeds("blocked"))
    scores = (trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
              .unionByName(distrust.select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
              .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    by_host = F.when(F.col("distrust") > factor * F.col("trust"), "block").otherwise("allow")
    return (judged.join(scores, "host", "left")
            .withColumn("rule", F.col("_rule.name"))
            .withColumn("verdict", F.coalesce(F.col("_rule.verdict"), by_host))
            .drop("_rule"))
