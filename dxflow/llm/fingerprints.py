"""Compare versions of documents through invertible Bloom lookup sketches.

A sketch has a fixed number of cells. Each paragraph's digest is added to
three of them: a count, the exclusive or of the digests, and that of their
check values. Subtracting the sketches of two versions cancels the paragraphs
they share; cells that hold a single digest then give up the differing ones
one by one (peeling). Long paragraphs are cut after sentences, so that a change
within a text of one paragraph leaves the rest of it in common. Where the differences are too many for the sketch, the
digests are split by hash into parts with a sketch each, and a part that still
fails gets a larger one. The first sketch serves as the document's fingerprint.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from dxflow.llm.storage import stored

CELLS = 36
PEEL_STEPS = 12
PART_DIGESTS = 16
ROWS_PER_RANGE = 500
MOST_RANGES = 4900
# A paragraph is a line, cut at the first sentence end after every 120 characters.
PARAGRAPH = r"[^\n]{120}[^\n.!?。！？]*[.!?。！？]*|[^\n]+"


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's paragraphs; a text without any has
    that of an empty one."""
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda part: F.xxhash64(part)))
    return F.transform(F.array(found), lambda d: F.when(F.size(d) > 0, d).otherwise(F.array(F.xxhash64(F.lit("")))))[0]


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1))


def _cells_of(key: Column, size: int) -> Column:
    """The three cells of a digest, one in each third of the sketch."""
    third = size // 3
    place = F.xxhash64(key, F.lit(2))
    return F.array(*[F.pmod(F.shiftright(place, 20 * k), F.lit(third)).cast("int") + third * k for k in range(3)])


def sketch(keys: Column, size: int = CELLS) -> Column:
    """Array of ``size`` cells (count, key, check) holding the digests."""
    placed = F.transform(keys, lambda k: F.struct(k.alias("key"), _check(k).alias("check"), _cells_of(k, size).alias("cells")))

    def fill(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda cell: _sum(F.filter(items, lambda i: F.array_contains(i["cells"], cell))))

    return F.transform(F.array(placed), fill)[0]


def _sum(items: Column) -> Column:
    start = F.struct(F.lit(0).alias("count"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return F.aggregate(
        items,
        start,
        lambda cell, i: F.struct(
            (cell["count"] + 1).alias("count"), cell["key"].bitwiseXOR(i["key"]).alias("key"), cell["check"].bitwiseXOR(i["check"]).alias("check")
        ),
    )


def subtract(one: Column, other: Column) -> Column:
    """Cell by cell difference of two sketches of the same size."""
    return F.zip_with(
        one,
        other,
        lambda a, b: F.struct(
            (a["count"] - b["count"]).alias("count"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check")
        ),
    )


def peeled(difference: Column, size: int = CELLS) -> Column:
    """Number of digests in which two versions differ, or null if the sketch is
    too small to recover them all."""
    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["count"]) == 1) & (_check(c["key"]) == c["check"]))
        items = F.transform(F.array_distinct(single), lambda c: F.struct(c["count"].alias("count"), c["key"].alias("key"), c["check"].alias("check"), _cells_of(c["key"], size).alias("cells")))

        def without(items: Column) -> Column:
            cells = F.transform(state["cells"], lambda cell, at: F.aggregate(F.filter(items, lambda i: F.array_contains(i["cells"], at)), cell, _remove))
            return F.struct(cells.alias("cells"), (state["found"] + F.size(items)).alias("found"))

        # Once nothing can be peeled, the remaining steps leave the state as it is.
        return F.when(F.size(single) == 0, state).otherwise(F.transform(F.array(items), without)[0])

    end = F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_STEPS)), start, peel)
    return F.transform(F.array(end), lambda e: F.when(~F.exists(e["cells"], lambda c: (c["count"] != 0) | (c["key"] != 0)), e["found"]))[0]


def _remove(cell: Column, item: Column) -> Column:
    return F.struct(
        (cell["count"] - item["count"]).alias("count"), cell["key"].bitwiseXOR(item["key"]).alias("key"), cell["check"].bitwiseXOR(item["check"]).alias("check")
    )


def as_text(cells: Column) -> Column:
    """A sketch as text, equal for equal sketches."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws("", F.hex(c["count"]), F.lit("."), F.hex(c["key"]))), "-")


def _bounds_below(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are not above the value, looked up in two steps."""
    step = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[k : k + step] for k in range(0, len(bounds), step)]
    below = lambda sorted_values: F.size(F.filter(sorted_values, lambda b: b <= value))
    group = below(F.array([F.lit(g[0]).cast("long") for g in groups])) - 1
    inner = F.array([F.array([F.lit(b).cast("long") for b in g]) for g in groups])
    return F.when(group >= 0, group * step + below(F.get(inner, group))).otherwise(0)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next larger id; the
    last one gets the first one's. ``docs`` has ``doc_id`` and ``text``.

    Ids are cut into ranges at ids that occur. A document at a cut is also added
    to the end of the range before, so no range needs another and texts are
    shuffled once. Documents without an id come after all others, and rows of
    equal id in the order of their text's hash.
    """
    ranges = max(1, min(MOST_RANGES, docs.count() // ROWS_PER_RANGE))
    shares = [k / ranges for k in range(1, ranges)] or [0.0]
    cuts = docs.select(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, 10 * MOST_RANGES).alias("cuts")).first()
    bounds = [cuts.least, *sorted(set(cuts.cuts) - {cuts.least})] if cuts.least is not None else [0]
    place = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(_bounds_below(F.col("doc_id"), bounds))
    own = F.struct(place.alias("range"), F.lit(False).alias("extra"))
    before = F.struct(F.when(place == 1, len(bounds)).otherwise(place - 1).alias("range"), F.lit(True).alias("extra"))
    copies = F.when(F.col("doc_id").isin(bounds), F.array(own, before)).otherwise(F.array(own))
    dealt = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.explode(copies).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.extra", F.col("doc_id").isNull(), "doc_id", "hash")
    following = dealt.withColumn("next_text", F.lead("text").over(order)).where("NOT at.extra")
    return following.select("doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))


def common_share(count: Column, differ: Column) -> Column:
    """Share in common of two sets with ``count`` members together (common ones
    counted twice), of which ``differ`` occur in one only."""
    return (count - differ) / (count + differ)


def differences(pairs: DataFrame) -> DataFrame:
    """Number of digests that occur in only one of two versions, by parts.

    ``pairs`` has ``key`` and the versions' digests ``one`` and ``other``; the
    result has ``key`` and ``differ``. Equal keys must have equal digests. Parts
    hold few digests whatever the document's length.
    """
    parts = F.ceil((F.size("one") + F.size("other")) / PART_DIGESTS).cast("int")
    side = lambda name, first: F.transform(name, lambda k: F.struct(F.lit(first).alias("first"), k.alias("digest")))
    items = pairs.select("key", parts.alias("parts"), F.explode(F.concat(side("one", True), side("other", False))).alias("item"))
    split = items.groupBy("key", F.pmod(F.xxhash64("item.digest", F.lit(3)), F.col("parts")).alias("part")).agg(
        F.collect_set(F.when(F.col("item.first"), F.col("item.digest"))).alias("one"),
        F.collect_set(F.when(~F.col("item.first"), F.col("item.digest"))).alias("other"),
    )
    tries = [peeled(subtract(sketch(F.col("one"), size), sketch(F.col("other"), size)), size) for size in (CELLS, 4 * CELLS)]
    exact = F.size(F.array_except("one", "other")) + F.size(F.array_except("other", "one"))
    return split.select("key", F.coalesce(*tries, exact).alias("differ")).groupBy("key").agg(F.sum("differ").alias("differ"))


def compared(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited version has the start of the next document's text in place of its
    own last quarter. ``near_edited`` and ``near_next`` are the shares of distinct
    paragraphs that the text has in common with the edited text and with the next
    document's. Null texts count as empty, and an empty text is one empty
    paragraph. Repeated rows are separate documents.
    """
    texts = with_next(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring("next_text", F.lit(1), quarter))
    versions = texts.withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        digests(F.col("text")).alias("own"),
        digests(F.col("edited")).alias("changed"),
        digests(F.col("next_text")).alias("following"),
    )
    names = {"own": "fingerprint", "changed": "edited_fingerprint", "following": "next_fingerprint"}
    sketched = versions.withColumns({f"{name}_cells": sketch(F.col(name)) for name in names})
    pairs = {"near_edited": "changed", "near_next": "following"}
    first = {f"{near}_differ": peeled(subtract(F.col("own_cells"), F.col(f"{other}_cells"))) for near, other in pairs.items()}
    texts_of = {names[name]: as_text(F.col(f"{name}_cells")) for name in ("own", "changed")}
    tried = stored(sketched.withColumns(first | texts_of).drop(*[f"{name}_cells" for name in names]), "fingerprints")
    result = tried
    for near, other in pairs.items():
        key = F.xxhash64("own", other)
        failed = tried.where(F.col(f"{near}_differ").isNull()).select(key.alias("key"), F.col("own").alias("one"), F.col(other).alias("other"))
        larger = differences(failed).select(F.col("key").alias("_key"), F.col("differ").alias("_differ"))
        # Rows without a retry get keys of their own, which spread over the tasks as one null would not.
        retried = F.when(F.col(f"{near}_differ").isNull(), key).otherwise(F.xxhash64("doc_id", "edited_sha256"))
        result = result.withColumn("_retried", retried).join(larger, F.col("_retried") == F.col("_key"), "left")
        differ = F.coalesce(f"{near}_differ", "_differ")
        result = result.withColumn(near, common_share(F.size("own") + F.size(other), differ)).drop("_retried", "_key", "_differ")
    return result.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edit and with its successor."""
    return compared(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
