"""Remove passages of lines that occurred earlier in the corpus.

Runs of consecutive lines are found by winnowing: of all short runs (grams)
that start within a window, the one with the smallest hash is kept as a
fingerprint, so two texts that share a long enough passage always share a
fingerprint. Fingerprints and their surroundings, extended line by line to
both sides, are joined with their first occurrence, and every later
occurrence is deleted.

Lengths are counted in words, so one long line is a passage too: passages of
``2 * GRAM_WORDS`` words or more are always found whole, and nothing shorter
than ``GRAM_WORDS`` words is ever deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dxflow.llm.storage import free_names, stored

GRAM_WORDS = 25
# Lines to look back and ahead: every line looked at has at least one word.
REACH = 2 * GRAM_WORDS + 2


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: document key, position, hash, and the number of
    words before it. Rows equal in id and text count as one document."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("body"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "body", F.posexplode("lines").alias("pos", "line"))
    lines = lines.select("doc_id", "body", "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    lines = lines.where("words > 0").repartition("doc_id", "body").dropDuplicates(["doc_id", "body", "pos"])
    before = Window.partitionBy("doc_id", "body").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))


def _runs(lines: DataFrame) -> DataFrame:
    """Runs to look up, with a hash of their lines and the lines' positions.

    For each line: from this line to the end of its window's fingerprint, and
    from each fingerprint shortly before up to this line. A window that lies in
    a repeated passage picks the same fingerprint at every occurrence, so the
    first kind covers the passage up to its last fingerprint and the second
    kind the rest.
    """
    doc = Window.partitionBy("doc_id", "body").orderBy("start")
    ahead = doc.rangeBetween(0, GRAM_WORDS - 1)
    above, below = doc.rowsBetween(-REACH, 0), doc.rowsBetween(0, REACH)
    line = F.struct("hash", "pos")
    grams = (
        lines.withColumn("row", F.row_number().over(doc))
        .withColumns(
            {
                "last": F.max("row").over(ahead),
                "stop": F.max(F.col("start") + F.col("words")).over(ahead),
                "lines_above": F.collect_list(line).over(above),
                "lines_below": F.collect_list(line).over(below),
            }
        )
        .withColumn("gram_lines", F.slice("lines_below", 1, F.col("last") - F.col("row") + 1))
        .withColumn(
            "gram", F.when(F.col("stop") - F.col("start") >= GRAM_WORDS, F.xxhash64("gram_lines.hash"))
        )
        .drop("gram_lines")
    )
    picked = grams.withColumn("pick", F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "row", "last"))).over(ahead))
    picked = picked.withColumn("pick", F.struct("pick.row", "pick.last"))
    # The passage's last fingerprint may belong to any line that starts up to two gram lengths before, or to the line before those.
    recent = picked.withColumns(
        {
            "picks": F.collect_set("pick").over(doc.rangeBetween(-2 * GRAM_WORDS, 0)),
            "before": F.last("pick").over(doc.rangeBetween(Window.unboundedPreceding, -2 * GRAM_WORDS - 1)),
        }
    )
    down = F.slice("lines_below", 1, F.col("pick.last") - F.col("row") + 1)
    ended = F.filter(F.array_union("picks", F.array("before")), lambda p: p["last"] < F.col("row"))
    up = F.transform(ended, lambda p: F.slice("lines_above", p["row"] - F.col("row") - 1, F.col("row") - p["row"] + 1))
    runs = recent.select("doc_id", "body", F.explode(F.array_append(up, down)).alias("run")).where("run IS NOT NULL")
    return runs.select("doc_id", "body", F.xxhash64("run.hash").alias("hash"), F.col("run.pos").alias("places"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """Delete from every text the passages that occurred before, in an earlier
    document (by ``doc_id``, nulls last, then by text) or further up.

    All rows and columns are kept; ``text`` holds the remaining lines, ``n_chars``
    (where there is one) its new length, and ``removed_lines`` (replaced if it
    exists) how many went. A document that repeats earlier ones entirely ends up
    empty. Lines without words are kept, null texts stay null, and rows equal in
    id and text count as one document.
    """
    runs = stored(_runs(_lines(docs)), "line-runs")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "body", F.col("places")[0].alias("pos"))
    first = runs.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").select("hash", "first")
    repeated = runs.join(first, "hash").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "body", F.explode("places").alias("pos"))
    of_id, of_body, gone, key = free_names(docs, "id", "body", "gone", "key")
    places = repeated.groupBy(F.col("doc_id").alias(of_id), F.col("body").alias(of_body)).agg(F.array_sort(F.collect_set("pos")).alias(gone))
    columns = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(*columns, F.xxhash64("text").alias(key))
    joined = keyed.join(places, F.col("doc_id").eqNullSafe(F.col(of_id)) & (F.col(key) == F.col(of_body)), "left")
    count, all_lines = F.size(gone), F.split("text", "\n")
    # What lies between two deleted lines is kept in one piece.
    begin = lambda k: F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
    end = lambda k, lines: F.when(k == count, F.size(lines)).otherwise(F.get(gone, k))
    pieces = lambda lines: F.flatten(F.transform(F.sequence(F.lit(0), count), lambda k: F.slice(lines, begin(k) + 1, end(k, lines) - begin(k))))
    kept = F.transform(F.array(all_lines), pieces)[0]
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    result = joined.withColumn("text", text)
    if "n_chars" in columns:
        result = result.withColumn("n_chars", F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return result.select(*columns, F.coalesce(F.when(count >= 0, count), F.lit(0)).alias("removed_lines"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before it."""
    return deduplicated(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
