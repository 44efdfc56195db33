"""The language that a text is written in, learned from texts of known language.

A word that the model knows counts with the logarithm of its frequency in each
language. For an unseen word, the longest known character n-gram at each of its
places counts instead, shorter ones only where no longer one is known; their mean
stands for the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dxflow.llm.labelled import fold
from dxflow.llm.words import mix, spans

UNKNOWN = "und"
LONGEST_NGRAM = 5
KEPT_WORDS = 20_000
KEPT_NGRAMS = 20_000
_STEP = np.uint64(0x5851F42D4C957F2D)
_SLOT_BITS = 20


@cache
def _values() -> np.ndarray:
    """A random number for each code point that is a letter, 0 for all others."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return np.random.default_rng(7).integers(1, 2**64, len(letters), dtype=np.uint64) * letters


@cache
def _powers() -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << 12, _STEP))


def characters(text: str | None) -> np.ndarray:
    """A number for each character of the lower-cased text, with a blank at both
    ends; everything but letters is 0, a blank."""
    return _values()[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]


def word_keys(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word."""
    starts, ends = spans(chars != 0)
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    following = np.diff(np.append(starts, len(chars)))
    place = np.arange(starts[0], len(chars)) - np.repeat(starts, following)
    values = chars[starts[0] :] * _powers()[place % len(_powers())]
    return starts, ends, mix(np.add.reduceat(values, starts - starts[0]))


def ngram_keys(chars: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters from each place on. ``chars`` must go on
    that far."""
    key = np.full(len(places), length, dtype=np.uint64)
    for k in range(length):
        key = key * _STEP + chars[places + k]
    return mix(key)


@dataclass
class Frequencies:
    """Keys with the logarithm of their frequency in each language."""

    keys: np.ndarray
    logs: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for unknown ones. A few known keys that share
        their leading bits with another one count as unknown."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self._slots()[keys >> np.uint64(64 - _SLOT_BITS)]
        return np.where(self.keys[at] == keys, at, -1)

    def _slots(self) -> np.ndarray:
        if not hasattr(self, "_rows"):
            self._rows = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
            self._rows[self.keys >> np.uint64(64 - _SLOT_BITS)] = np.arange(len(self.keys))
        return self._rows


def _frequencies(keys: list[np.ndarray], kept: int) -> Frequencies:
    """The ``kept`` most frequent keys of each language; a key that a language
    lacks counts as seen half a time there."""
    counted = [np.unique(k, return_counts=True) for k in keys]
    chosen = [k[np.argsort(-n, kind="stable")[:kept]] for k, n in counted]
    known = np.unique(np.concatenate(chosen))
    logs = np.zeros((len(known), len(keys)), dtype=np.float32)
    for column, (key, count) in enumerate(counted):
        seen = np.full(len(known), 0.5)
        _, here, there = np.intersect1d(known, key, assume_unique=True, return_indices=True)
        seen[here] += count[there]
        logs[:, column] = np.log(seen / (count.sum() + 0.5 * len(known)))
    return Frequencies(known, logs)


@dataclass
class LanguageModel:
    """Languages in order, their word frequencies, and n-gram frequencies from
    the longest to single characters."""

    languages: list[str]
    words: Frequencies
    ngrams: list[Frequencies]

    def evidence(self, chars: np.ndarray) -> np.ndarray:
        """Log-likelihood of the text in each language."""
        starts, ends, keys = word_keys(chars)
        found = self.words.find(keys)
        total = self.words.logs[found[found >= 0]].sum(axis=0, dtype=np.float64)
        starts, ends = starts[found < 0] - 1, ends[found < 0]
        if not len(starts):
            return total
        # Places of the unseen words, each with the blank before it.
        length = ends - starts
        first = np.cumsum(length) - length
        places = np.repeat(starts - first, length) + np.arange(length.sum())
        chars = np.append(chars, np.zeros(len(self.ngrams), dtype=np.uint64))
        rows = np.full(len(places), -1)
        tables = np.zeros(len(places), dtype=np.int64)
        left = np.arange(len(places))
        for number, table in enumerate(self.ngrams):
            at = table.find(ngram_keys(chars, places[left], len(self.ngrams) - number))
            rows[left], tables[left] = at, number
            left = left[at < 0]
        share = np.repeat(1 / length, length)
        for number, table in enumerate(self.ngrams):
            here = (tables == number) & (rows >= 0)
            total += share[here] @ table.logs[rows[here]]
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, all languages being equally
        likely beforehand; ties go to the first. ``und`` and 0 without a letter, or
        when no language was learned."""
        chars = characters(text)
        if not self.languages or not chars.any():
            return UNKNOWN, 0.0
        evidence = self.evidence(chars)
        best = int(np.argmax(evidence))
        return self.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())


def fit(texts: list[str], languages: list[str], longest: int = LONGEST_NGRAM) -> LanguageModel:
    """Learn from texts and the language of each."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], Frequencies(np.zeros(0, np.uint64), np.zeros((0, 0))), [])
    joined = [characters(" ".join(t for t, other in zip(texts, languages, strict=True) if other == language)) for language in known]
    words = _frequencies([word_keys(chars)[2] for chars in joined], KEPT_WORDS)
    ngrams = []
    for length in range(longest, 0, -1):
        keys = []
        for chars in joined:
            # An n-gram may begin with the blank before its word and end with the one after it.
            chars = np.append(chars, np.zeros(length, dtype=np.uint64))
            letter = chars != 0
            places = np.arange(len(chars) - length)
            whole = letter[places] | letter[places + length - 1]
            for k in range(1, length - 1):
                whole &= letter[places + k]
            keys.append(ngram_keys(chars, places[whole], length))
        ngrams.append(_frequencies(keys, KEPT_NGRAMS))
    return LanguageModel(known, words, ngrams)


def fit_on_folds(docs: DataFrame, folds: int = 3, held_out: int = 1, per_language: int = 1000, max_chars: int = 20_000) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each language outside the
    held-out fold, those with the smallest id hashes. Texts without an id or a
    language and texts longer than ``max_chars`` are left out."""
    usable = docs.where((fold(F.col("doc_id"), folds) != held_out) & F.col("lang").isNotNull() & (F.length("text") <= max_chars))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Ids are ranked without their texts.
    places = usable.select("lang", "doc_id", F.row_number().over(order).alias("place"))
    chosen = places.where(F.col("place") <= per_language).select("lang", "doc_id").distinct()
    texts = usable.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = texts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).collect()
    return fit([row.text for row in rows], [row.lang for row in rows])


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language of every whole text as ``lang_pred`` with its probability
    as ``score``. Columns of these names are replaced."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score"])

    given = [F.col(f"`{name}`") for name in docs.columns if name not in ("lang_pred", "score")]
    found = docs.select(*given, identify(F.col("text")).alias("_found"))
    return found.select(*given, "_found.lang_pred", "_found.score")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and probability of every document. ``held_out`` marks the third of
    the ids that the model never learns from (false for a null id)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text", "lang")
    found = identified(docs.select("doc_id", "text"), fit_on_folds(docs))
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
