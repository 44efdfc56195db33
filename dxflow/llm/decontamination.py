"""Find benchmark questions in documents, also when their numbers, names or
units were changed.

Texts are reduced to templates: numbers, names and units become typed
placeholders. Hashes of template windows are joined between benchmark and
documents, and a match counts only where each changed value is changed in
the same way throughout (the slots are consistent). Windows are also joined by
their own words, and a verbatim copy counts whatever it consists of.

Most windows of a corpus occur in no benchmark, so the tasks that read the
documents first look each hash up in a bit map of fixed size. What passes is
joined with the benchmark's windows, a table as well. A larger benchmark lets
more windows pass by chance, which costs time but changes no result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType

from dxflow.llm.storage import stored
from dxflow.llm.words import as_bytes, hash_words, sequence_hashes, spans

WINDOW = 8
# An item is found if this share of its windows is, or so many in a row (20 words).
MIN_SHARE = 0.25
MIN_RUN = 13
# Part of an item counts from so many words on; fewer may be a common phrase.
MIN_WORDS = 13
# A shorter match, such as an answer of one word, gives no document away.
TELLING_WORDS = 8
MAP_BITS = 25
BATCH_ROWS = 50_000

# Units of measure and currency that are replaced by one placeholder.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound
pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years percent dollar dollars cent cents euro euros degrees celsius fahrenheit
""".split()

_SLOTS = _NUMBER, _NAME, _UNIT = tuple(np.uint64(x) for x in (101, 103, 107))
_KIND = np.zeros(256, dtype=np.uint8)  # 1 letter, 2 digit, 4 capital, 8 ends a sentence
_KIND[48:58] = 2
_KIND[65:91] = 1 | 4
_KIND[97:123] = 1
_KIND[128:] = 1
_KIND[[10, 33, 46, 58, 63]] = 8


def _split(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, their kinds, and start and hash of every run of letters and digits."""
    data = as_bytes(text)
    kind = _KIND[data]
    inside = (kind & 3) > 0
    starts = spans(inside)[0]
    return data, kind, starts, hash_words(data, starts, inside)


_UNIT_HASHES = np.sort(_split(" ".join(UNITS))[3])


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Template token and own hash of every word of the text.

    Words are runs of letters and digits. A word with a digit is a number; a
    capitalised word within a sentence is a name; listed units are units.
    """
    data, kind, starts, own = _split(text)
    if not len(own):
        return own, own
    tokens = own.copy()
    # What occurs in each word and in the gap behind it.
    around = np.bitwise_or.reduceat(kind, starts)
    first = data[starts]
    capital = ((kind[starts] & 4) > 0) | ((first == 0xC3) & (data[np.minimum(starts + 1, len(data) - 1)] <= 0x9E))
    capital[0] = False
    capital[1:] &= (around[:-1] & 8) == 0
    tokens[capital] = _NAME
    at = np.minimum(np.searchsorted(_UNIT_HASHES, own), len(_UNIT_HASHES) - 1)
    tokens[_UNIT_HASHES[at] == own] = _UNIT
    tokens[(around & 2) > 0] = _NUMBER
    return tokens, own


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every benchmark item: as templates, if at most half of their
    words are slots, and as written. An item shorter than the window is one
    window; items without words have none, and repeated rows count once."""
    item_id = benchmark.schema["item_id"].dataType.simpleString()
    columns = ["item", "item_id", "windows", "length", "position", "hash", "item_words", "slots"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tokens, own = template(batch["text"][row].as_py())
                if not (length := min(WINDOW, len(own))):
                    continue
                keys, written = sequence_hashes(tokens, length), sequence_hashes(own, length)
                slots = np.lib.stride_tricks.sliding_window_view(np.isin(tokens, _SLOTS), length)
                general, exact = np.flatnonzero(2 * slots.sum(axis=1) <= length), np.flatnonzero(written != keys)
                places = np.concatenate([general, exact])
                same = lambda name: batch[name].take(pa.array(np.full(len(places), row)))
                hashes = np.concatenate([keys[general], written[exact]]).view(np.int64)
                marks = (slots[places] << np.arange(length)).sum(axis=1)
                number = lambda value: pa.array(np.full(len(places), value))
                arrays = [same("item"), same("item_id"), number(len(keys)), number(length), pa.array(places), pa.array(hashes), _window_words(own, places, length), pa.array(marks)]
                yield pa.RecordBatch.from_arrays(arrays, columns)

    keyed = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    return keyed.mapInArrow(cut, f"item long, item_id {item_id}, windows long, length long, position long, hash long, item_words binary, slots long")


def _window_words(own: np.ndarray, places: np.ndarray, length: int) -> pa.Array:
    """The word hashes of each window, as bytes."""
    windows = np.lib.stride_tricks.sliding_window_view(own, length)
    return pa.array([windows[place].tobytes() for place in places], pa.binary())


def _document_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Windows of the documents whose hash may occur among the benchmark's."""
    value = F.col("hash").bitwiseAND((1 << MAP_BITS) - 1)
    # One row for each 32,768 bits, whatever the benchmark's size.
    parts = windows.groupBy(F.shiftright(value, 15).alias("part")).agg(
        F.bitmap_construct_agg(value.bitwiseAND((1 << 15) - 1)).alias("bits"), F.collect_set("length").alias("lengths")
    )
    bits, lengths = np.zeros((1 << (MAP_BITS - 15), 1 << 12), dtype=np.uint8), set()
    for part in parts.toLocalIterator():
        bits[part.part] = np.frombuffer(part.bits, dtype=np.uint8)
        lengths |= set(part.lengths)
    known = docs.sparkSession.sparkContext.broadcast((bits.ravel(), sorted(lengths)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lengths = known.value
        for batch in batches:
            found: list[list[pa.Array]] = []
            held = 0
            for row, text in enumerate(batch["text"]):
                tokens, own = template(text.as_py())
                for length in lengths:
                    written, keys = sequence_hashes(own, length), sequence_hashes(tokens, length)
                    for hashes, other in ((written, True), (keys, keys != written)):
                        low = (hashes & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
                        places = np.flatnonzero((bits[low >> 3] >> (low & 7).astype(np.uint8)) & other)
                        for begin in range(0, len(places), BATCH_ROWS):
                            some = places[begin : begin + BATCH_ROWS]
                            doc = batch["doc"].take(pa.array(np.full(len(some), row)))
                            found.append([doc, pa.array(some), pa.array(hashes[some].view(np.int64)), _window_words(own, some, length)])
                            held += len(some)
                            if held >= BATCH_ROWS:
                                yield _joined(found)
                                found, held = [], 0
            if found:
                yield _joined(found)

    return docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text").mapInArrow(look_up, "doc long, place long, hash long, words binary")


def _joined(parts: list[list[pa.Array]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.concat_arrays(column) for column in zip(*parts, strict=True)], ["doc", "place", "hash", "words"])


@F.pandas_udf(ArrayType(LongType()))
def _steady(alignments: pd.Series) -> pd.Series:
    """Of the windows matched at one alignment, the positions of those that are
    verbatim or whose slots keep to one replacement per value. Changed windows
    that are mostly slots don't count."""
    return pd.Series([_steady_positions(windows) for windows in alignments], dtype="object")


def _steady_positions(windows) -> list[int]:
    chosen: dict[int, int] = {}
    good = []
    for window in sorted(windows, key=lambda w: w["position"]):
        theirs, ours = np.frombuffer(window["item_words"], dtype=np.uint64), np.frombuffer(window["words"], dtype=np.uint64)
        pairs = {(int(theirs[k]), int(ours[k])) for k in range(len(theirs)) if window["slots"] >> k & 1}
        values = dict(pairs)
        steady = len(values) == len(pairs) and all(chosen.get(a, b) == b for a, b in pairs)
        if steady and 2 * int(window["slots"]).bit_count() <= len(theirs):
            chosen |= values
            good.append(window["position"])
        elif window["item_words"] == window["words"]:
            good.append(window["position"])
    return good


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in the documents' whole texts: ``doc`` (hash of the
    document's id and text), ``item_id``, ``share`` of the item's windows that
    occur verbatim or with consistent slots, and ``words``, how many of the
    item's words these cover.

    An item is found if all of it is, however short, or if at least
    ``MIN_WORDS`` words are that make up ``MIN_SHARE`` of its windows or
    ``MIN_RUN`` windows in a row. Null and empty texts match nothing. Rows
    equal in id and text give one result.
    """
    windows = stored(_item_windows(benchmark), "benchmark-windows")
    item = ["doc", "item", "item_id", "windows", "length"]
    window = F.struct("position", "words", "item_words", "slots")
    hits = _document_windows(docs, windows).join(windows, "hash")
    # An alignment has no more windows than the item, however often a document repeats it.
    aligned = hits.groupBy(*item, (F.col("place") - F.col("position")).alias("shift")).agg(F.collect_set(window).alias("found"))
    aligned = aligned.select(*item, F.array_sort(F.array_distinct(_steady("found"))).alias("good"))
    last = F.lit(MIN_RUN - 1)
    in_a_row = F.exists(F.transform("good", lambda p, k: F.get("good", k + last) - p), lambda d: F.coalesce(d == last, F.lit(False)))
    places = aligned.select(*item, in_a_row.alias("in_a_row"), F.explode("good").alias("position"))
    found = places.groupBy(*item).agg(F.collect_set("position").alias("good"), F.max("in_a_row").alias("in_a_row"))
    covered = F.array_distinct(F.flatten(F.transform("good", lambda p: F.sequence(p, p + F.col("length") - 1))))
    found = found.select("doc", "item_id", "in_a_row", (F.size("good") / F.col("windows")).alias("share"), F.size(covered).alias("words"))
    enough = (F.col("words") >= MIN_WORDS) & (F.col("in_a_row") | (F.col("share") >= MIN_SHARE))
    return stored(found.where(enough | (F.col("share") == 1)).drop("in_a_row"), "benchmark-matches")


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_matches") -> DataFrame:
    """Add to every document the benchmark items found in it (see ``matches``), as
    an array of (item_id, share, words) by item; empty where there are none. A
    column of the same name is replaced, all others are kept."""
    found = matches(docs, benchmark).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("item_id", "share", "words"))).alias("found"))
    given = docs.select(F.struct("*").alias("given"), F.xxhash64("doc_id", "text").alias("doc")).join(found, "doc", "left")
    kept = [F.col("given")[c].alias(c) for c in docs.columns if c != column]
    return given.select(*kept, F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias(column))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found with ``TELLING_WORDS``
    words or more, with all their columns."""
    telling = matches(docs, benchmark).where(F.col("words") >= TELLING_WORDS).select("doc").distinct()
    given = docs.select(F.struct("*").alias("given"), F.xxhash64("doc_id", "text").alias("doc"))
    return given.join(telling, "doc", "left_anti").select("given.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it, with the share
    of the item's windows that match and the number of its words they cover."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"))
    return ids.join(matches(docs, benchmark), "doc").select("doc_id", "item_id", "share", "words")
