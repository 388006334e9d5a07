"""Web pages to WARC archives without repeated payloads, and back.

Writing shuffles only headers: the digests that several pages share choose one
page to hold the payload, and all others become revisit records that refer to
it.  Records are written by Spark's text writer, so archives can lie in any
store that Spark writes to.  Reading parses each archive as a stream and joins
revisit records to their original responses.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, page_id bigint, url string, record_type string, refers_to_record string, "
           "payload_digest string, payload_bytes bigint, payload string")


def _record_id(key: Column) -> Column:
    h = F.md5(F.concat(F.lit("page "), F.coalesce(key.cast("string"), F.lit("without id"))))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null; line breaks can't leave the line."""
    value = F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` as gzipped WARC 1.1 files under ``path``.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with
    the largest id is a response, and so are its repeated rows; the others
    revisit it.  Null payloads are empty.  ``date`` is the capture time,
    ``yyyy-MM-ddTHH:mm:ssZ``.
    """
    html = F.coalesce(payload_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    originals = (rows.where(F.col("bytes") >= least_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint())
    small = originals.count() <= 500_000
    rows = rows.join(F.broadcast(originals) if small else originals, "digest", "left")
    revisit = F.coalesce(~F.col("original").eqNullSafe(F.col("page_id")) & F.col("original").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    rows = rows.withColumns({"revisit": revisit, "http": http}).withColumn(
        "block", F.when(F.col("revisit"), F.col("http")).otherwise(F.concat("http", "html")))
    only = lambda value: F.when(F.col("revisit"), value)
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<"), _record_id(F.col("page_id")), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", only(F.lit(PROFILE))),
        _header("WARC-Refers-To", only(F.concat(F.lit("<"), _record_id(F.col("original")), F.lit(">")))),
        _header("Page-ID", F.col("page_id")),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        _header("Content-Length", F.octet_length("block")),
        F.lit("\r\n"), F.col("block"))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive; header names in lower case."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _parse(batches: Iterator[pa.RecordBatch], schema: pa.Schema, payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                for h, block in records(stream):
                    payload = block.partition(b"\r\n\r\n")[2]
                    whole = h["warc-type"] != "revisit"
                    key = h.get("page-id")
                    rows.append((h["warc-record-id"].strip("<>"), int(key) if key else None, h.get("warc-target-uri"),
                                 h["warc-type"], h.get("warc-refers-to", "").strip("<>") or None,
                                 hashlib.sha1(payload).hexdigest() if whole else h["warc-payload-digest"].removeprefix("sha1:"),
                                 len(payload) if whole else None, payload.decode() if whole and payloads else None))
                    size += len(payload) * payloads + 300
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record under ``path``, revisit records resolved.

    A revisit gets the payload, its size and its digest from the original
    response, and ``refers_to``, that page's id.  Digests are computed from
    the payloads read, in lower-case hex.  A revisit whose original is not
    there has null size and payload.  Without ``payloads`` that column is null.
    """
    types = {"string": pa.string(), "bigint": pa.int64()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in RECORDS.split(", "))])
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
             .mapInArrow(partial(_parse, schema=schema, payloads=payloads), RECORDS))
    revisits = found.where("record_type = 'revisit'")
    wanted = revisits.select(F.col("refers_to_record").alias("record_id")).distinct()
    originals = (found.where("record_type = 'response'").join(wanted, "record_id", "left_semi")
                 .dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
                         F.col("payload_digest").alias("d"), F.col("payload_bytes").alias("b"), F.col("payload").alias("p")))
    resolved = revisits.join(originals, "refers_to_record", "left").select(
        "record_id", "page_id", "url", "record_type", "refers_to", F.coalesce("d", "payload_digest").alias("payload_digest"),
        F.col("b").alias("payload_bytes"), F.col("p").alias("payload"))
    return found.where("record_type = 'response'").select(
        "record_id", "page_id", "url", "record_type", F.lit(None).cast("bigint").alias("refers_to"), "payload_digest",
        "payload_bytes", "payload").unionByName(resolved)
