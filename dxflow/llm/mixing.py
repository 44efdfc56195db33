"""Mix overlapping sources so that each reaches its target number of words.

Documents are first counted by the set of sources they belong to. A min-cost
flow routes words from these sets to the sources' targets; taking a text a
second or third time costs more than the first, so repetition is spread as
thinly as the targets allow. Documents are then picked by a seeded hash.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dxflow.llm.storage import free_names, stored

BUCKETS = 4096
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of the sizes by weight; no target exceeds ``repeats``
    times its size, and what is cut off is shared again among the others."""
    size, weight = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    target, fixed = np.zeros(len(size)), np.zeros(len(size), dtype=bool)
    while not fixed.all():
        free = ~fixed
        target[free] = (size.sum() - target[fixed].sum()) * weight[free] / weight[free].sum()
        above = free & (target > repeats * size)
        if not above.any():
            break
        target[above] = repeats * size[above]
        fixed |= above
    return target.tolist()


def route(sets: list[tuple[str, ...]], sizes: list[int], targets: dict[str, float], repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each set of sources, by successive shortest paths.

    Arcs: start to set (one per repetition, costing 0, 1, 2, ... a word), set
    to each of its sources, source to end (its target).
    """
    names = sorted(targets)
    end = 1 + len(sets) + len(names)
    arcs: list[tuple[int, int, float, float]] = []
    for k, (members, size) in enumerate(zip(sets, sizes, strict=True)):
        arcs += [(0, 1 + k, float(size), float(again)) for again in range(repeats)]
        arcs += [(1 + k, 1 + len(sets) + names.index(name), np.inf, 0.0) for name in members if name in targets]
    arcs += [(1 + len(sets) + k, end, targets[name], 0.0) for k, name in enumerate(names)]
    tail, head, room, cost = (np.array(x) for x in zip(*[a for u, v, c, w in arcs for a in ((u, v, c, w), (v, u, 0.0, -w))], strict=True))
    while True:
        distance, via = np.full(end + 1, np.inf), np.full(end + 1, -1)
        distance[0] = 0
        while True:
            open_arcs = np.flatnonzero(room > 1e-6)
            reach = distance[tail[open_arcs]] + cost[open_arcs]
            better = open_arcs[reach < distance[head[open_arcs]] - 1e-9]
            if not len(better):
                break
            order = better[np.argsort(-(distance[tail[better]] + cost[better]), kind="stable")]
            distance[head[order]] = distance[tail[order]] + cost[order]  # of several arcs into a node the cheapest is written last
            via[head[order]] = order
        if not np.isfinite(distance[end]):
            break
        path, node = [], end
        while node:
            path.append(via[node])
            node = tail[via[node]]
        amount = room[path].min()
        room[path] -= amount
        room[np.array(path) ^ 1] += amount
    # What flowed out of the start into each set is the room of the reversed arcs.
    first = tail == 0
    taken = np.zeros(end + 1)
    np.add.at(taken, head[first], room[np.flatnonzero(first) ^ 1])
    return taken[1 : 1 + len(sets)].tolist()


def mixed(docs: DataFrame, targets: dict[str, float], seed: int = 11) -> DataFrame:
    """Add ``taken``, the words the mix takes from each document, repeats counted.

    ``docs`` needs ``sources`` (array of source names, sorted), ``size`` (words)
    and ``doc_id``. Every document of a set is taken as many whole times as the
    set's share demands, and the rest comes from the documents with the smallest
    seeded hashes; the last of these is taken in part, so that the total is met
    to the word. Documents without a listed source or without words give 0.
    Sources are named by the caller, so their sets are few enough to be routed
    in one place; documents are never gathered.
    """
    place, bucket, earlier, whole, cut, left = helpers = free_names(docs, "place", "bucket", "earlier", "whole", "cut", "left")
    seeded = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumns({place: seeded, bucket: F.pmod(seeded, F.lit(BUCKETS)).cast("int")})
    counts = stored(docs.groupBy("sources", bucket).agg(F.sum("size").alias("words")), "mixing-counts")
    totals = counts.groupBy("sources").agg(F.sum("words").alias("words")).where("words > 0").orderBy("sources").collect()
    plan = []
    if totals:
        amounts = route([tuple(r.sources) for r in totals], [r.words for r in totals], targets)
        for row, amount in zip(totals, amounts, strict=True):
            times = min(int((amount + 0.5) // row.words), MAX_REPEATS)
            plan.append((list(row.sources), times, max(0, round(amount - times * row.words)) if times < MAX_REPEATS else 0))
    plan_rows = docs.sparkSession.createDataFrame(plan, "sources array<string>, times int, rest long")
    before = F.coalesce(F.sum("words").over(Window.partitionBy("sources").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The one bucket of each set within which the picking ends; a row per set.
    cuts = (
        counts.withColumn("before", before)
        .join(F.broadcast(plan_rows), "sources")
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("sources", F.col("times").alias(whole), F.col(bucket).alias(cut), (F.col("rest") - F.col("before")).alias(left))
    )
    above = Window.partitionBy("sources", bucket).orderBy(place, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ranked = docs.withColumn(earlier, F.coalesce(F.sum("size").over(above), F.lit(0)))
    part = F.when(F.col(bucket) < F.col(cut), F.col("size")).when(
        F.col(bucket) == F.col(cut), F.greatest(F.lit(0), F.least(F.col("size"), F.col(left) - F.col(earlier)))
    ).otherwise(0)
    taken = F.coalesce(F.col("size") * F.col(whole) + part, F.lit(0)).cast("long")
    joined = ranked.join(F.broadcast(cuts), "sources", "left").withColumn("taken", taken)
    return joined.drop(*helpers)


def source_targets(docs: DataFrame) -> DataFrame:
    """Per source (null last): words, weight (1, 2, 3, repeating by name) and target."""
    rows = docs.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    targets = capped_targets([r.source_size for r in rows], [k % 3 + 1 for k in range(len(rows))])
    return docs.sparkSession.createDataFrame(
        [(r.source, r.source_size, t) for r, t in zip(rows, targets, strict=True)], "source string, source_size long, target double"
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents, each of one source, to weighted targets; see ``mixed``.

    Adds ``size``, ``source_size``, ``target`` and ``taken`` to the documents;
    columns of these names are replaced. Documents without a source form a
    source of their own. Repeated rows are separate documents.
    """
    (given,) = free_names(docs, "sources")
    sized = docs.drop("size", "source_size", "target", "taken").withColumnRenamed("sources", given).withColumn("size", word_count(F.col("text")))
    goals = stored(source_targets(sized), "mixing-targets")
    label = F.coalesce(F.concat(F.lit("="), "source"), F.lit("none"))
    targets = {r.label: r.target for r in goals.select(label.alias("label"), "target").collect()}
    taken = mixed(sized.withColumn("sources", F.array(label)), targets)
    named = goals.select(F.array(label).alias("sources"), "source_size", "target")
    return taken.join(F.broadcast(named), "sources").drop("sources").withColumnRenamed(given, "sources")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "source", "text")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
