"""Group documents whose word shingles overlap by 80% or more, exactly.

A document is the set of its distinct runs of five words. Each set's shingles
are hashed into groups, and the numbers of shingles per group form a point.
Two sets can't share more shingles than the sum of the smaller coordinates of
their points, so a tree of points and their bounding boxes leaves few pairs
that may be similar. Sets that such pairs connect form a cell, and only there
texts are compared shingle by shingle.

To spread the trees over a cluster, points are first dealt to blocks that lose
no pair: two sets that overlap by 80% share one of the first fifth of their
shingles in any fixed order. The order puts shingles that are frequent in a
small sample last, which keeps shared passages from forming large blocks and
has no influence on the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from dxflow.llm.components import components
from dxflow.llm.storage import free_names, stored
from dxflow.llm.words import mix, shingles

SIMILAR_PERCENT = 80
COORDINATES = 256
LEAF = 16
BLOCK_SETS = 3000
SAMPLE_DOCS = 2000


def frequent_shingles(docs: DataFrame, share: float = 0.005) -> np.ndarray:
    """Shingles in at least ``share`` of a sample of ``SAMPLE_DOCS`` documents."""
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    texts = docs.select("doc_id", "text").where(F.length("text") < 50_000).join(F.broadcast(ids), "doc_id", "left_semi").limit(SAMPLE_DOCS)
    found = [shingles(row.text) for row in texts.select("text").collect()]
    if not found:
        return np.zeros(0, dtype=np.uint64)
    values, counts = np.unique(np.concatenate(found), return_counts=True)
    return values[counts >= max(3, share * len(found))]


def _point(values: np.ndarray) -> np.ndarray:
    """Number of shingles in each group, 255 at most."""
    return np.minimum(np.bincount((values >> np.uint64(56)).astype(np.int64), minlength=COORDINATES), 255).astype(np.uint8)


def _first_fifth(values: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles of which any similar set must have one."""
    if len(frequent) and len(values):
        common = frequent[np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)] == values
        values = np.concatenate([values[~common], values[common]])
    needed = -(-SIMILAR_PERCENT * len(values) // 100)
    return values[: len(values) - needed + 1]


def described(docs: DataFrame) -> DataFrame:
    """Per document: ``set_id`` (equal for equal shingle sets), ``n_shingles``,
    its ``point``, and ``first``, the shingles by which it is dealt to blocks."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "body": batch["body"],
                    "set_id": [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets],
                    "n_shingles": [len(s) for s in sets],
                    "point": [_point(s).tobytes() for s in sets],
                    "first": [_first_fifth(s, frequent.value).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("body"), "text")
    return texts.mapInPandas(describe, "doc_id long, body long, set_id long, n_shingles long, point binary, first array<long>")


def blocks(sets: DataFrame) -> DataFrame:
    """Sets with a common first shingle meet in the block of the smallest set
    that has it: ``block`` and ``set_id``."""
    tokens = sets.select("set_id", F.explode("first").alias("token"))
    token = Window.partitionBy("token")
    shared = tokens.withColumns({"block": F.min("set_id").over(token), "top": F.max("set_id").over(token)}).where("block <> top")
    return stored(shared.select("block", "set_id").distinct(), "blocks")


def tiles(members: DataFrame) -> DataFrame:
    """Cut blocks of more than ``BLOCK_SETS`` sets into chunks and let each pair
    of chunks meet in a ``tile``, so no task holds an unbounded group."""
    sizes = members.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.least(k, chunk) * F.col("chunks") + F.greatest(k, chunk))
    return members.join(sizes, "block").select("block", "set_id", F.explode(pairs).alias("tile"))


class PointTree:
    """Points in order of size, with a bounding box for every few of them."""

    def __init__(self, sizes: np.ndarray, points: np.ndarray) -> None:
        # What the groups above 255 hold beyond that is one more coordinate.
        rest = sizes - points.sum(axis=1, dtype=np.int64)
        self.sizes, self.points = sizes, np.column_stack([points, rest]).astype(np.int32)
        self.boxes = np.maximum.reduceat(self.points, np.arange(0, len(sizes), LEAF))

    def candidates(self, at: int) -> np.ndarray:
        """Earlier (not larger) sets that may be similar to the set ``at``."""
        first = np.searchsorted(self.sizes, -(-SIMILAR_PERCENT * self.sizes[at] // 100))
        if first >= at:
            return np.zeros(0, dtype=np.int64)
        leaves = np.arange(first // LEAF, (at - 1) // LEAF + 1)
        point, size = self.points[at], self.sizes[at]
        # Sizes a and b need 0.8 / 1.8 * (a + b) common shingles; no set in a leaf needs fewer than its smallest.
        least = self.sizes[np.maximum(leaves * LEAF, first)]
        reach = np.minimum(self.boxes[leaves], point).sum(axis=1)
        leaves = leaves[(100 + SIMILAR_PERCENT) * reach >= SIMILAR_PERCENT * (least + size)]
        near = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        near = near[(near >= first) & (near < at)]
        overlap = np.minimum(self.points[near], point).sum(axis=1)
        return near[(100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * (self.sizes[near] + size)]


def links_within(ids: np.ndarray, sizes: np.ndarray, points: np.ndarray, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a tile; without ``sets``, all that
    may be similar by their points. Pairs that earlier links already connect are
    not compared."""
    order = np.lexsort((ids, sizes))
    tree, group, links = PointTree(sizes[order], points[order]), np.arange(len(ids)), []
    for at in range(1, len(ids)):
        near = tree.candidates(at)
        while len(near := near[group[near] != group[at]]):
            other, near = near[-1], near[:-1]
            if sets is not None:
                one, two = sets[order[at]], sets[order[other]]
                common = np.isin(one, two, assume_unique=True).sum()
                if 100 * common < SIMILAR_PERCENT * (len(one) + len(two) - common):
                    continue
            links.append((int(ids[order[at]]), int(ids[order[other]])))
            group[group == group[other]] = group[at]
    return links


def _tile_links(rows: DataFrame) -> DataFrame:
    """``links_within`` for every tile of the rows, which have ``block``, ``tile``,
    ``set_id``, ``n_shingles``, ``point`` and perhaps ``text``."""
    keys = ["block", "tile"]
    compare = "text" in rows.columns

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _whole_groups(batches, keys):
            tile = tile.drop_duplicates("set_id")
            if len(tile) > 1:
                points = np.frombuffer(b"".join(tile["point"]), dtype=np.uint8).reshape(len(tile), COORDINATES)
                sets = [shingles(text) for text in tile["text"]] if compare else None
                links = links_within(tile["set_id"].to_numpy(), tile["n_shingles"].to_numpy(), points, sets)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(connect, "a long, b long")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into groups of equal keys; a group may span batches."""
    open_parts: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            part = batch.iloc[begin:end]
            if open_parts and (open_parts[0][keys].iloc[0] != part[keys].iloc[0]).any():
                yield pd.concat(open_parts) if len(open_parts) > 1 else open_parts[0]
                open_parts = []
            open_parts.append(part)
    if open_parts:
        yield pd.concat(open_parts)


def _rooted(docs: DataFrame) -> DataFrame:
    """Per document its id and key (``body``), number of shingles, and the root
    of its component; documents without shingles have none."""
    all_docs = stored(described(docs), "shingle-sets")
    one = F.min(F.struct("doc_id", "body", "n_shingles", "point", "first")).alias("one")
    sets = stored(all_docs.where("n_shingles > 0").groupBy("set_id").agg(one).select("set_id", "one.*"), "distinct-sets")
    points = sets.select("set_id", "n_shingles", "point")
    cells = components(_tile_links(tiles(blocks(sets)).join(points, "set_id")))
    cells = stored(tiles(cells.select(F.col("root").alias("block"), F.col("node").alias("set_id"))), "cells")
    # Only texts that may be similar to another are read again, each from one document.
    wanted = cells.join(sets.select("set_id", "n_shingles", "point", F.col("body").alias("_body")), "set_id")
    found = docs.select(F.xxhash64("doc_id", "text").alias("_body"), "text").join(wanted, "_body").drop("_body")
    roots = components(_tile_links(found))
    plain = all_docs.select("doc_id", "body", "set_id", "n_shingles")
    rooted = plain.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return rooted.select("doc_id", "body", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root"))


def grouped(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id among the documents it is linked with, directly or through others.

    Texts without words, and null texts, have no shingles and are linked with
    nothing. Documents with equal sets are linked. A null id is never the
    smallest, so a component of such documents alone has a null id. Repeated
    rows give repeated results.
    """
    rooted = _rooted(docs)
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labelled = rooted.join(smallest, "root", "left")
    return labelled.select("doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of every component, that with the smallest id, and all
    documents without words. Rows equal in id and text are kept once."""
    rooted = stored(_rooted(docs), "components")
    (key,) = free_names(docs, "body")
    one = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "body"))["body"].alias(key)
    kept = rooted.where("root IS NOT NULL").groupBy("root").agg(one).select(key).union(rooted.where("root IS NULL").select("body")).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return grouped(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
