"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``;
    null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 1500, max_chars: int = 100_000) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    The rows with the smallest id hashes are taken, so reruns agree. Labels
    other than 0 and 1, null ids, and texts that are null or longer than
    ``max_chars`` are left out; an id labelled both ways counts as 1.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    texts: list[str] = []
    values: list[int] = []
    for value in (0, 1):
        ids = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id")
        found = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(ids), "doc_id")
        rows = found.orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(per_class).select("text").collect()
        texts += [row.text for row in rows]
        values += [value] * len(rows)
    return texts, values
