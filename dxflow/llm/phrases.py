"""Fixed phrases of each language: word sequences that occur together far more
often than their parts would by chance.

Every word of a text is the start of a suffix, cut after the longest phrase
length. Suffixes are routed to tasks by their leading words (ranges of equal
size, so that a frequent first word is split by the words after it) and sorted
there by a three-way quicksort that looks at one word at a time. The suffixes that
agree in their first words end up in one partition, whose size is the phrase's
count. Partitions below the smallest count are given up at once, unless they reach
the edge of the task's range and may continue in the next task; such parts are
added up afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dxflow.llm.storage import stored

LEAST = 10
LONGEST = 3
TOP = 2000
COVERED_PERCENT = 50
# Text whose suffixes one task sorts, and text that a task reads before it
# adds up equal suffixes.
RANGE_BYTES = 8 << 20
BUFFER_BYTES = 8 << 20

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
# Ends every word of a suffix, so that all suffixes that begin with the same words
# follow each other in the order of their bytes. No word contains it.
_END = b"\t"
_SUFFIX_SCHEMA = "lang string, suffix binary, n long"


def _codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Number of each word in the order of their bytes, and the words in order."""
    coded = pc.dictionary_encode(words)
    ended = pc.binary_join_element_wise(coded.dictionary, b"", _END)
    order = pc.sort_indices(ended).to_numpy()
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return place[coded.indices.to_numpy()], ended.take(pa.array(order))


def _suffixes(lang: str, texts: list[bytes], longest: int) -> pa.Table:
    """The distinct suffixes of the texts in order, with their counts."""
    pieces = pa.array(b"\n".join(texts).translate(_PLAIN).split(b"\n"), pa.binary())
    split = pc.split_pattern(pieces, b" ")
    piece = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    codes, vocabulary = _codes(words.filter(pa.array(filled)))
    piece = piece[filled]
    columns = np.full((longest, len(codes)), -1, dtype=np.int32)
    for k in range(min(longest, len(codes))):
        same = piece[k:] == piece[: len(piece) - k]
        columns[k, : len(same)][same] = codes[k:][same]
    # As many words as fit are compared as one number.
    bits = (len(vocabulary) + 1).bit_length()
    packed = []
    for k, column in enumerate(columns):
        if k % (63 // bits) == 0:
            packed.append(np.zeros(len(codes), dtype=np.int64))
        packed[-1] = (packed[-1] << bits) + (column + 1)
    order = np.lexsort(packed[::-1]) if len(packed) > 1 else np.argsort(packed[0])
    new = np.ones(len(codes), dtype=bool)
    new[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in packed], axis=0)
    first = np.flatnonzero(new)
    columns = columns[:, order[first]]
    ended = [vocabulary.take(pa.array(column, mask=column < 0)) for column in columns]
    suffix = pc.binary_join_element_wise(*ended, b"", null_handling="skip")
    return pa.table({"lang": pa.repeat(lang, len(first)), "suffix": suffix, "n": pa.array(np.diff(np.append(first, len(codes))))})


def _read_suffixes(longest: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size >= BUFFER_BYTES:
                    for key, texts in waiting.items():
                        yield from _suffixes(key, texts, longest).to_batches(100_000)
                    waiting, size = {}, 0
        for key, texts in waiting.items():
            yield from _suffixes(key, texts, longest).to_batches(100_000)

    return read


def equal_partitions(keys: list[np.ndarray], weights: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort pointers to rows by ``keys`` with a multikey quicksort, and yield for
    each depth (number of leading keys) one pointer into every partition of equal
    rows and the partition's total weight.

    Negative keys end a row. Partitions lighter than ``least`` are left out and not
    sorted further, except those that hold the smallest or the greatest row. All
    partitions of a depth are split in the same numpy steps.
    """
    n = len(weights)
    order = np.arange(n)
    begin, end = np.array([0] * bool(n)), np.array([n] * bool(n))
    for depth, key in enumerate(keys, start=1):
        done_begin, done_end = [], []
        while len(begin):
            length = end - begin
            first = np.cumsum(length) - length
            at = np.repeat(begin - first, length) + np.arange(length.sum())
            rows = order[at]
            values = key[rows]
            samples = np.stack([values[first], values[first + length // 2], values[first + length - 1]])
            pivot = np.repeat(np.sort(samples, axis=0)[1], length)
            side = [values < pivot, values == pivot]
            less, equal = (np.add.reduceat(s.astype(np.int64), first) for s in side)
            weight = weights[rows]
            heavy = [np.add.reduceat(weight * s, first) for s in side]
            heavy.append(np.add.reduceat(weight, first) - heavy[0] - heavy[1])
            # Smaller rows move to the front of their partition, greater ones to its end.
            place = np.empty(len(rows), dtype=np.int64)
            offset = begin
            for inside, count in ((side[0], less), (side[1], equal), (~(side[0] | side[1]), length - less - equal)):
                place[inside] = np.repeat(offset - (np.cumsum(count) - count), count) + np.arange(count.sum())
                offset = offset + count
            order[place] = rows
            cuts = [begin, begin + less, begin + less + equal, end]
            kept = [(b < e) & ((w >= least) | (b == 0) | (e == n)) for b, e, w in zip(cuts, cuts[1:], heavy)]
            done_begin.append(cuts[1][kept[1]])
            done_end.append(cuts[2][kept[1]])
            begin = np.concatenate([cuts[0][kept[0]], cuts[2][kept[2]]])
            end = np.concatenate([cuts[1][kept[0]], cuts[3][kept[2]]])
        begin, end = np.concatenate(done_begin or [begin]), np.concatenate(done_end or [end])
        goes_on = key[order[begin]] >= 0
        begin, end = begin[goes_on], end[goes_on]
        if not len(begin):
            return
        totals = np.concatenate([[0], np.cumsum(weights[order])])
        yield depth, order[begin], totals[end] - totals[begin]


def _count_range(longest: int, least: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if not read:
            return
        rows = pa.Table.from_batches(read).combine_chunks()
        split = pc.split_pattern(rows["suffix"].chunk(0), _END)
        codes, _words = _codes(split.flatten())
        begin, length = split.offsets.to_numpy()[:-1], pc.list_value_length(split).to_numpy() - 1
        keys = [_codes(rows["lang"].chunk(0).cast(pa.binary()))[0]]
        keys += [np.where(k < length, codes[np.minimum(begin + k, len(codes) - 1)], -1) for k in range(longest)]
        for depth, pointer, total in equal_partitions(keys, rows["n"].to_numpy(), least):
            found = rows.take(pa.array(pointer))
            phrases = [b" ".join(suffix.split(_END)[: depth - 1]) for suffix in found["suffix"].to_pylist()]
            words = pa.repeat(pa.scalar(depth - 1, pa.int32()), len(pointer))
            columns = {"lang": found["lang"], "phrase": pa.array(phrases, pa.binary()), "words": words, "n": pa.array(total)}
            yield from pa.table(columns).to_batches()

    return count


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every phrase of up to ``longest`` words with at least ``least`` occurrences
    in its language: lang, phrase, words (their number) and n. The empty phrase has
    the number of all words. Null texts are empty, a null language is ``und``.

    One task sorts the suffixes of about ``range_bytes`` of text; larger executors
    can take more."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    suffixes = texts.mapInArrow(_read_suffixes(longest), _SUFFIX_SCHEMA)
    routed = suffixes.repartitionByRange(int(size // range_bytes) + 1, "lang", "suffix")
    parts = routed.mapInArrow(_count_range(longest, least), "lang string, phrase binary, words int, n long")
    whole = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return whole.where(F.col("n") >= least)


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Letters A to Z are lower-cased; phrases don't reach over ``.,;:!?`` or a line
    break. A phrase with ``a`` occurrences is cut in two parts with ``l`` and ``r``
    occurrences; of all cuts, the one with the lowest ``a * a / (l * r)`` (in
    millionths, rounded down; ties to the first) gives its score. Phrases that mostly
    occur inside one longer phrase, in ``covered_percent`` of the cases or more, are
    left out. Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    counts = stored(phrase_counts(docs, longest, least, range_bytes), "phrases")
    phrases = counts.where("words >= 2").withColumnRenamed("n", "a")
    part = counts.where("words >= 1").select("lang", F.col("phrase").alias("part"), F.col("n").cast("decimal(19,0)").alias("part_n"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    for side, words in (("l", F.col("k")), ("r", F.col("k") - F.col("words"))):
        cuts = cuts.withColumn("part", F.call_function("substring_index", "phrase", F.lit(" "), words))
        cuts = cuts.join(part, ["lang", "part"]).drop("part").withColumnRenamed("part_n", side)
    a = F.col("a").cast("decimal(19,0)")
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("top"), (F.col("l") * F.col("r")).alias("bottom"))
    cut = F.struct(F.expr("top div bottom").alias("score"), "k", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size), "
        "start -> array_join(slice(split(phrase, ' '), start + 1, size), ' '))))"
    )
    around = phrases.where("words >= 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
