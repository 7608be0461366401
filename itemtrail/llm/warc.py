"""Web archives without repeated payloads.

Pages are written as WARC 1.1 records. Of pages with equal payloads one keeps
its payload; the others become ``revisit`` records that refer to it. Payload
digests are shuffled to find the copies, not the payloads' text compared.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Shorter payloads are always written whole: a reference would take as much room.
LEAST_BYTES = 1000
FILE_BYTES = 32 << 20
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = (
    "page_id string, record_type string, url string, payload_digest string, refers_to string, payload binary"
)


def _one_line(value: Column) -> Column:
    """Header values end at a line break, so breaks are written as in URLs."""
    return F.replace(F.replace(F.coalesce(value, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = LEAST_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest key is a ``response`` with the payload, the others are revisits. A null payload
    counts as empty, a null URL as an empty one. ``date`` is the time of all
    records, such as ``2024-01-31T00:00:00Z``. Pages that repeat the original's
    key and payload are all responses. Pages without a key are never referred to. No pages give a folder without records.
    """
    named = pages.select(
        F.col(key).alias("key"), _one_line(F.col(url)).alias("url"), F.coalesce(payload, F.lit("")).alias("payload")
    )
    heads = named.select("key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes"))
    originals = (
        heads.filter(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("key").alias("original"), F.min("key").alias("other"), F.count_if(F.col("key").isNull()).alias("unnamed"))
        .filter("original > other OR original IS NOT NULL AND unnamed > 0")
        .select("digest", "original")
    )
    crlf = "\r\n"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(crlf * 2),
    )  # the payload follows, but not in revisits
    revisit = F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat(
        F.lit(f"WARC/1.1{crlf}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{crlf}WARC-Record-ID: <{_ID}"), F.coalesce(F.col("key").cast("string"), F.lit("")),
        F.lit(f">{crlf}WARC-Date: {date}{crlf}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{crlf}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"{crlf}WARC-Profile: {_PROFILE}{crlf}WARC-Refers-To: <{_ID}"), F.col("original").cast("string"), F.lit(">")
        )).otherwise(""),
        F.lit(f"{crlf}Content-Type: application/http; msgtype=response{crlf}Content-Length: "),
        F.octet_length("block").cast("string"), F.lit(crlf * 2),
    )
    mean = named.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    records = (
        named.withColumn("digest", F.sha1("payload"))
        .join(originals, "digest", "left")
        .withColumn("block", block)
        .select(F.concat(header, F.col("block")).alias("value"))
    )
    # A record ends with two line breaks, which the text writer puts after each row.
    records.write.option("lineSep", crlf * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", max(1, int(file_bytes / (mean + 500)))
    ).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[str | None, str, str, str, str | None, bytes]]:
    """Page id (null if empty), type, URL, payload digest, referred page and payload of each record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content))
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        refers = fields.get("WARC-Refers-To")
        yield (
            fields["WARC-Record-ID"].strip("<>").removeprefix(_ID) or None, fields["WARC-Type"], fields["WARC-Target-URI"],
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), refers and refers.strip("<>").removeprefix(_ID),
            block.partition(b"\r\n\r\n")[2],
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in folder ``path``; a revisit's payload is empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _SCHEMA.split(", ")]
        kinds = [pa.string()] * 5 + [pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    size += len(record[-1])
                    if size > 4 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(scan, _SCHEMA)


def resolve_revisits(heads: DataFrame) -> DataFrame:
    """Give each revisit the size of the response it refers to, found by payload digest.

    ``heads`` holds ``page_id``, ``record_type``, ``payload_digest``,
    ``refers_to`` and ``payload_bytes`` of records. A revisit whose response is missing gets a null size.
    """
    found = heads.filter("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("full"))
    revisits = heads.filter("record_type = 'revisit'").join(found, "payload_digest", "left")
    return heads.filter("record_type = 'response'").unionByName(
        revisits.withColumn("payload_bytes", F.col("full")).drop("full")
    )
