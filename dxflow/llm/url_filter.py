"""Judge urls by rules and by the company their hosts keep.

Rules name hosts (with their subdomains) and path prefixes. Pages without a
rule are judged by the link graph: hosts with pages that a rule judges pass on
trust, by their share of allowed pages, along their links, and distrust, by
their share of blocked pages, back to the hosts that link to them (personalised
PageRank on host edges). A host and its parent domain count as linked to each
other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dxflow.llm.storage import free_names, stored

# (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.85
# A page without a rule is blocked if, among the hosts that its host keeps company
# with, the share of blocked pages exceeds that of allowed pages by more than this.
BLOCK_ABOVE = 0.2
# Scores have settled when none moves by more than this in STEPS steps.
SETTLED = 0.001
STEPS = 5
LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``;
    empty for null or without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (name, verdict), or null."""
    fitting = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(prefix), F.struct(F.lit(name + prefix).alias("name"), F.lit(verdict).alias("verdict")))
        for name, prefix, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<name: string, verdict: string>")


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts with their number, and one each way
    between a host and its parent domain. ``pages`` needs ``host`` and ``html``."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    links = links.groupBy("host", lower_ascii(F.col("to")).alias("to")).agg(F.count("*").alias("links"))
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("to"), F.lit(1).alias("links")).where("to <> ''")
    back = parents.select(F.col("to").alias("host"), F.col("host").alias("to"), "links")
    edges = links.union(parents).union(back).where("host <> '' AND to <> '' AND host <> to")
    return edges.groupBy("host", "to").agg(F.sum("links").alias("links"))


def propagated(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``score`` of every host that a seed reaches, from -1 (trusted) to 1
    (distrusted). ``seeds`` has ``host`` and its shares of allowed and blocked
    pages as ``trust`` and ``distrust``, one row per host.

    A host's distrust is the mean of the seeds' shares, weighted by how much of
    each seed reaches it; trust likewise. Steps are repeated until no further
    host is reached and the scores have settled.
    """
    edges = stored(edges, "host-edges")
    out = edges.groupBy("host").agg(F.sum("links").alias("out"))
    into = edges.groupBy("to").agg(F.sum("links").alias("into"))
    shares = edges.join(out, "host").join(into, "to")
    forward = shares.select("host", "to", (F.col("links") / F.col("out")).alias("ahead"), F.lit(0.0).alias("back"))
    backward = shares.select(F.col("to").alias("host"), F.col("host").alias("to"), F.lit(0.0), F.col("links") / F.col("into"))
    arcs = stored(forward.union(backward).groupBy("host", "to").agg(F.sum("ahead").alias("ahead"), F.sum("back").alias("back")), "host-arcs")
    # What flows along the links and back, and the weight it comes with.
    flows = {"trust": "ahead", "trust_weight": "ahead", "distrust": "back", "distrust_weight": "back"}
    weighted = seeds.withColumns({"trust_weight": F.lit(1.0), "distrust_weight": F.lit(1.0)})
    start = stored(weighted.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in flows]), "host-seeds")
    mean = lambda c: F.coalesce(F.try_divide(c, f"{c}_weight"), F.lit(0.0))
    state = start.withColumn("score", mean("distrust") - mean("trust"))
    while True:
        moved = state
        for _ in range(STEPS):
            moved = moved.join(arcs, "host").select(F.col("to").alias("host"), *[(F.col(c) * F.col(way) * DAMPING).alias(c) for c, way in flows.items()])
            moved = moved.union(start).groupBy("host").agg(*[F.sum(c).alias(c) for c in flows])
        moved = stored(moved.withColumn("score", mean("distrust") - mean("trust")), "host-trust")
        before = state.select("host", F.col("score").alias("before"))
        # A host that was not reached before counts as moved.
        unsettled = moved.join(before, "host", "left").where(F.col("before").isNull() | (F.abs(F.col("score") - F.col("before")) > SETTLED))
        state = moved
        if unsettled.isEmpty():
            return state.select("host", "score")


def judged(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``url`` and
    ``html``; columns of these names are replaced.

    A fitting rule decides. Any other page is blocked if its host's score is
    above ``BLOCK_ABOVE``. Urls without a host, and hosts that no host with
    judged pages reaches, are allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    located = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rule, score = free_names(pages, "rule", "score")
    ruled = located.withColumn(rule, matching_rule(F.col("host"), F.col("path")))
    share = lambda verdict: F.count_if(F.col(rule)["verdict"] == verdict) / F.count("*")
    seeds = ruled.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).where("trust + distrust > 0")
    scores = propagated(host_edges(located), seeds).where(F.col("score") > BLOCK_ABOVE).select("host", F.lit("block").alias(score))
    verdict = F.coalesce(F.col(rule)["verdict"], score, F.lit("allow"))
    return ruled.join(scores, "host", "left").withColumns({"rule": F.col(rule)["name"], "verdict": verdict}).drop(rule, score)


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict")
