"""Write web pages to WARC archives and read them back.

Each page is a response whose body uses chunked transfer framing; long
responses are cut into segments (a first record and continuation records), and
a payload that an earlier page already has becomes a revisit record. Reading
groups the segments by the record they continue, puts them in order, checks
their total length and undoes the framing.
"""

from __future__ import annotations

import gzip
import io
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from dxflow.session import job_dir

CHUNK_CHARS = 4096
SEGMENT_CHARS = 16_384
LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
END = "\r\n"


def _cut(text: Column, size: int) -> Column:
    """Pieces of ``size`` characters; one empty piece for an empty text."""
    last = F.greatest(F.ceil(F.length(text) / size).cast("int") - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(text, k * size + 1, F.lit(size)))


def _header(*lines) -> Column:
    return F.concat(*[F.concat(*[part if isinstance(part, Column) else F.lit(part) for part in line], F.lit(END)) for line in lines], F.lit(END))


def archive_records(pages: DataFrame) -> DataFrame:
    """One WARC record per row in ``record``, without its closing blank lines.
    ``pages`` needs ``page_id`` and ``html``; null html is an empty payload."""
    rows = pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    first = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("times"))
    rows = rows.join(first.where("times > 1").select("digest", "original"), "digest", "left")
    revisit = F.coalesce(F.col("page_id").isNull() | (F.col("page_id") != F.col("original")), F.lit(False)) & F.col("original").isNotNull()
    framed = F.array_join(
        F.transform(F.filter(_cut(F.col("html"), CHUNK_CHARS), lambda c: c != ""), lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(END), c, F.lit(END))), ""
    )
    reply = ("HTTP/1.1 200 OK",), ("Content-Type: text/html; charset=utf-8",)
    whole = F.concat(_header(*reply, ("Transfer-Encoding: chunked",)), framed, F.lit("0" + END + END))
    known = _header(*reply, ("Content-Length: ", F.col("size").cast("string")))
    blocks = rows.withColumns({"revisit": revisit, "id": F.expr("uuid()")}).withColumn("block", F.when(F.col("revisit"), known).otherwise(whole))
    parts = blocks.select("*", F.posexplode(_cut(F.col("block"), SEGMENT_CHARS)).alias("part", "content"), F.octet_length("block").alias("total"))
    count = F.ceil(F.length("block") / SEGMENT_CHARS)
    number, page = F.col("part") + 1, F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    own_id = F.when(F.col("part") == 0, F.col("id")).otherwise(F.concat("id", F.lit("-"), number.cast("string")))
    kind = F.when(F.col("revisit"), "revisit").when(F.col("part") == 0, "response").otherwise("continuation")
    line = lambda condition, *parts: F.when(condition, F.concat(*parts, F.lit(END))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1" + END + "WARC-Type: "), kind, F.lit(END + "WARC-Record-ID: <urn:uuid:"), own_id, F.lit(">" + END),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(END),
        F.lit("WARC-Target-URI: urn:page:"), page, F.lit(END + "WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit(END),
        line(F.col("revisit"), F.lit("WARC-Refers-To-Target-URI: urn:page:"), F.col("original").cast("string")),
        line(count > 1, F.lit("WARC-Segment-Number: "), number.cast("string")),
        line(F.col("part") > 0, F.lit("WARC-Segment-Origin-ID: <urn:uuid:"), F.col("id"), F.lit(">")),
        line((count > 1) & (number == count), F.lit("WARC-Segment-Total-Length: "), F.col("total").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response" + END + "Content-Length: "), F.octet_length("content").cast("string"), F.lit(END + END), F.col("content"),
    )
    return parts.select(record.alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages as compressed archives of at most ``RECORDS_PER_FILE``
    records to a new folder. Two line ends close each record."""
    archive_records(pages).write.option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in small letters) and block of every record of an archive."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            continue
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(length := int(headers["content-length"]))
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, block


def payload(block: bytes) -> tuple[bytes, int]:
    """Body of an HTTP response with its framing undone, and the length that it
    has or, without a body, that its headers state."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, int(fields.get(b"content-length", len(body)))
    pieces, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            break
        pieces.append(body[stop + 2 : stop + 2 + size])
        at = stop + 2 + size + 2
    joined = b"".join(pieces)
    return joined, len(joined)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``page_id``, ``record_type``,
    ``refers_to``, ``stated_digest``, ``payload`` and ``payload_bytes``. A missing
    segment or a wrong total length is an error."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in records(content):
                    number = lambda name, h=headers: int(h[name]) if h.get(name) else None
                    page = lambda name, h=headers: int(h[name].rpartition(":")[2] or -1) if h.get(name, "").rpartition(":")[2] else None
                    rows.append(
                        (
                            headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                            headers["warc-type"],
                            page("warc-target-uri"),
                            page("warc-refers-to-target-uri"),
                            headers["warc-payload-digest"].rpartition(":")[2],
                            number("warc-segment-number") or 1,
                            # Only the last segment states it; -1 never fits, so that one must be there.
                            number("warc-segment-total-length") or (-1 if "warc-segment-number" in headers else None),
                            block,
                        )
                    )
                    size += len(block)
                    if size > 16_000_000:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInPandas(parse, "origin string, kind string, page_id long, refers_to long, digest string, number int, total long, block binary")
    segments = F.array_sort(F.collect_list(F.struct("number", "block")))
    first = lambda name: F.max(F.when(F.col("kind") != "continuation", F.col(name))).alias(name)
    joined = parts.groupBy("origin").agg(first("kind"), first("page_id"), first("refers_to"), first("digest"), F.max("total").alias("total"), segments.alias("segments"))

    @F.pandas_udf("payload binary, payload_bytes long")
    def restored(segments: pd.Series, totals: pd.Series) -> pd.DataFrame:
        found = []
        for parts, total in zip(segments, totals, strict=True):
            block = b"".join(part["block"] for part in parts)
            if [part["number"] for part in parts] != list(range(1, len(parts) + 1)) or (total == total and total is not None and int(total) != len(block)):
                raise ValueError("segments are missing or repeated")
            found.append(payload(block))
        return pd.DataFrame(found, columns=["payload", "payload_bytes"])

    read = joined.withColumn("restored", restored("segments", "total"))
    return read.select("page_id", F.col("kind").alias("record_type"), "refers_to", F.col("digest").alias("stated_digest"), "restored.*")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["origin", "kind", "page_id", "refers_to", "digest", "number", "total", "block"])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "total": "Int64"})


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold. The digest of a
    response is taken from the payload as read back."""
    path = job_dir(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "html"), path)
    digest = F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(F.sha2("payload", 256))
    return read_archives(spark, path).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
