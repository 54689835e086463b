"""Address filter: rules first, link-graph trust for the hosts that no rule settles.

A rule names a host and a path prefix and fits that host with its subdomains;
of several that fit, the longest wins. For the rest, trust flows from hosts of
allowed pages along links, and distrust from hosts of blocked pages against
them, as two personalised PageRanks over host edges in Spark. A page is blocked
if its host's distrust exceeds ``ratio`` times its trust. Edges are the
absolute links between hosts and those between a subdomain and its parent.

A null address, or one without ``://``, has an empty host and path, fits no
rule and is allowed. Repeated rows are judged row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.urls import host, lower_ascii, path

LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def with_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds host, path and the longest fitting rule (null if none fits)."""
    named = pages.withColumns({"host": host("url"), "path": path("url")})
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, prefix = rule.partition("/")
        own = (F.col("host") == name) | F.col("host").endswith(f".{name}")
        fits.append(F.when(own & F.col("path").startswith(f"/{prefix}"), rule))
    return named.withColumn("rule", F.coalesce(*fits, F.lit(None).cast("string")))


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)))).alias("target"))
    links = links.select("source", lower_ascii(F.col("target")).alias("target")).groupBy("source", "target").agg(F.count("*").alias("weight"))
    nested = (pages.select("host").distinct().select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("parent"))
              .where("parent != ''"))
    both = nested.select("host", "parent").union(nested.select("parent", "host")).withColumn("weight", F.lit(1).cast("long"))
    return (links.union(both).where("source != target and source != ''")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def host_trust(pages: DataFrame, verdicts: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """(host, trust, distrust) from pages (host, html) and the ruled pages' verdicts (host, verdict)."""
    edges = host_edges(pages)
    edges = edges.withColumn("kind", F.lit("allow")).union(
        edges.select("target", "source", "weight", F.lit("block"))).toDF("source", "target", "weight", "kind")
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    edges = stored(edges.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("total")).alias("share")),
                   "host-edges")
    seeds = verdicts.groupBy(F.col("verdict").alias("kind"), "host").agg(F.count("*").alias("n"))
    sums = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = stored(seeds.join(sums, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("score")), "host-seeds")
    ranks = seeds
    for _ in range(rounds):
        flow = (ranks.join(edges, (ranks.kind == edges.kind) & (ranks.host == edges.source))
                .select(edges.kind, F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score")))
        ranks = stored(flow.union(seeds.withColumn("score", (1 - damping) * F.col("score")))
                       .groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-ranks")
    return ranks.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(name)
                                       for kind, name in (("allow", "trust"), ("block", "distrust"))))


def judged_pages(pages: DataFrame, rules: dict[str, str], ratio: float = 2.0) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``rules`` maps ``host/path`` to allow or block."""
    named = with_rule(pages.select("page_id", "url", "html"), rules)
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    ruled = named.withColumn("verdict", by_rule)
    trust = host_trust(named.select("host", "html"), ruled.where("verdict is not null").select("host", "verdict"))
    blocked = trust.where(F.col("distrust") > ratio * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    return (ruled.drop("html", "url").join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")))
