"""Find credentials in texts: known forms, and strings that look random.

Known forms are assignments such as ``password=...``, access key ids and long
hexadecimal runs. Further candidates (long strings with letters and digits)
are judged by the Shannon entropy of a window that slides over them: when it
moves by one character, only the counts of the character that leaves and of
the one that enters change. An allow-list suppresses well-known harmless
strings.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dxflow.llm.storage import free_names

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

WINDOW = 20
# Least entropy (bits a character) of a random string: hexadecimal, and letters and digits of any kind.
HEX_BITS = 3.0
MIXED_BITS = 3.8
ALLOWED = r"(?i)example|sample|placeholder|dummy|x{6}|0123456789|abcdefghij"

_KINDS = ("assign", "access", "hex", "entropy")
_RANDOM = _KINDS.index("entropy")
# Spans that are collected together, and characters that are judged together.
_GROUP = 256
_PIECE = 200
_SPANS = "array<struct<start: int, rank: int, end: int>>"
_costs = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 2)]
_STEPS = [b - a for a, b in zip(_costs, _costs[1:], strict=False)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, start: int, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Spans found while a number is carried over an array. ``step`` gives, for the
    number and an item, the next number, whether a span is found, and the span.

    Spans are collected in groups, as an array is copied whenever one is added."""
    none = F.array().cast(_SPANS)

    def add(state: Column, item: Column) -> Column:
        number, is_found, span = step(state["number"], item)
        found = F.when(is_found, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(number.alias("number"), found.alias("found"))

    def add_group(state: Column, group: Column) -> Column:
        done = F.aggregate(group, F.struct(state["number"].alias("number"), none.alias("found")), add)
        return _let(done, lambda d: F.struct(d["number"].alias("number"), F.array_append(state["groups"], d["found"]).alias("groups")))

    def grouped(whole: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_GROUP))
        return F.transform(firsts, lambda first: F.slice(whole, first, F.lit(_GROUP)))

    begin = F.struct(F.lit(start).alias("number"), F.array().cast(f"array<{_SPANS}>").alias("groups"))
    return F.flatten(F.aggregate(_let(items, grouped), begin, add_group)["groups"])


def _located(text: Column, pattern: str, matches: Column, rank: int, keep: Callable[[Column], Column]) -> Column:
    """Start and end (code points) of the matches that ``keep`` accepts, from
    the lengths of the matches and of the pieces between them."""

    def step(at: Column, item: Column) -> tuple[Column, Column, Column]:
        begin = at + F.length(item["piece"])
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return end, item["match"].isNotNull() & keep(item["match"]), span

    items = F.arrays_zip(F.split(text, pattern).alias("piece"), matches.alias("match"))
    return F.when(F.size(matches) > 0, _scan(items, 0, step)).otherwise(F.array().cast(_SPANS))


def _without_known(spans: Column) -> Column:
    """Sorted spans without the random-looking ones that overlap a known form: one
    that began before and still goes on, or, seen from the end, one that begins before
    they end."""

    def forward(reached: Column, span: Column) -> tuple[Column, Column, Column]:
        known = span["rank"] < _RANDOM
        return F.when(known, F.greatest(reached, span["end"])).otherwise(reached), known | (reached <= span["start"]), span

    def backward(following: Column, span: Column) -> tuple[Column, Column, Column]:
        known = span["rank"] < _RANDOM
        return F.when(known, span["start"]).otherwise(following), known | (following >= span["end"]), span

    return F.reverse(_scan(F.reverse(_scan(spans, 0, forward)), 2**31 - 1, backward))


def _count(char: Column, window: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def window_entropy(string: Column) -> Column:
    """Largest entropy, in bits a character, of any ``WINDOW`` consecutive
    characters; 0 for shorter strings.

    Long strings are judged in pieces, each with the beginning of the next one, since
    finding a character takes the longer the further back it stands."""

    def overlapping(pieces: Column) -> Column:
        following = lambda k: F.coalesce(F.substring(F.get(pieces, k + 1), 1, WINDOW - 1), F.lit(""))
        return F.transform(pieces, lambda piece, k: _piece_entropy(F.concat(piece, following(k))))

    pieces = F.regexp_extract_all(string, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))
    return F.coalesce(F.array_max(_let(pieces, overlapping)), F.lit(0.0))


def _piece_entropy(joined: Column) -> Column:
    return _let(joined, _slide)


def _slide(string: Column) -> Column:
    steps = F.array(*[F.lit(x) for x in _STEPS])
    begin = F.struct(F.lit(0.0).alias("cost"), F.lit(float(_costs[WINDOW])).alias("least"))

    def slide(state: Column, at: Column) -> Column:
        before = F.substring(string, F.greatest(at - WINDOW, F.lit(1)), F.least(at - 1, F.lit(WINDOW)))
        full = at > WINDOW
        leaving = F.when(full, F.get(steps, _count(F.substring(before, F.lit(1), F.lit(1)), before) - 1)).otherwise(0.0)
        rest = F.when(full, F.substring(before, F.lit(2), F.lit(WINDOW))).otherwise(before)
        cost = state["cost"] - leaving + F.get(steps, _count(F.substring(string, at, F.lit(1)), rest))
        return F.struct(cost.alias("cost"), F.when(at >= WINDOW, F.least(cost, state["least"])).otherwise(state["least"]).alias("least"))

    least = F.aggregate(F.sequence(F.lit(1), F.length(string)), begin, slide)["least"]
    return F.lit(math.log2(WINDOW)) - least / WINDOW


def looks_random(string: Column) -> Column:
    """Whether a candidate has letters and digits, is not allowed, holds no known form,
    and exceeds the entropy expected of its class of characters."""
    least = F.when(string.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
    # A string around a known form is listed as that form.
    new = ~string.rlike(HEX_RUN) & ~string.rlike(ACCESS_KEY)
    return string.rlike("[0-9]") & string.rlike("[A-Za-z]") & ~string.rlike(ALLOWED) & new & (window_entropy(string) >= least)


def with_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text: an array of (start, rank, end) in
    order, ``rank`` being the position in ``assign, access, hex, entropy``.

    Positions are code points, the end exclusive. Null and empty texts have
    none. Random-looking strings that touch a known form are not listed again.
    A column of the same name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = (ASSIGNMENT, ACCESS_KEY, HEX_RUN, CANDIDATE)
    names = free_names(docs, *[f"found{k}" for k in range(len(patterns))])
    found = docs.withColumns({names[k]: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in enumerate(patterns)})
    tests = (lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 8, lambda m: F.lit(True), lambda m: F.lit(True), looks_random)
    spans = [_located(text, p, F.col(names[k]), k, tests[k]) for k, p in enumerate(patterns)]
    return found.withColumn(column, _without_known(F.array_sort(F.concat(*spans)))).drop(*names)


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    docs = with_secrets(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")).select("doc_id", "secrets")
    ranks = F.col("secrets.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{_KINDS[k]}") for k in range(3)]
    known = _listed(F.filter("secrets", lambda s: s["rank"] < 3))
    return docs.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
