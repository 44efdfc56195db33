"""Turn raw documents into a training mix: reject toxic texts, remove repeated
passages, keep one of near-duplicate documents, remove documents with benchmark
questions, and mix the sources to their target weights."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from dxflow.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from dxflow.llm.storage import free_names, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier does not hold to be toxic."""
    model = toxicity.fit_on_folds(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    (score,) = free_names(docs, "toxicity")
    return toxicity.scored(docs, model, score).where(F.col(score) < toxicity.REJECT_AT).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, without the passages that occurred before."""
    return line_dedup.deduplicated(docs).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that give no benchmark question away."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return decontamination.without_leaks(docs, benchmark)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with the words it takes of each."""
    return mixing.mix_documents(docs).where("taken > 0")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
