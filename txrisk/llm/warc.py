"""Web archives: writing captures as WARC records, reading them and assembling captures.

A capture is one request to a site with what came back. An archive stores it as separate
records, a request, a response and metadata, in any order and even in different files. They
name each other in ``WARC-Concurrent-To``. Assembly joins records over these identifiers in
either direction and gives one nested row per capture.

A payload that equals another one is stored once: the other captures are revisit records
without a payload that refer to its response.

Defined cases: a null payload counts as empty; a response without request or metadata keeps
nulls there; requests and metadata without a response give no row; text between records that
isn't a record raises an error; an empty table writes archives without records, which read
as an empty table.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize

RECORD = ("record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
VERSION = b"WARC/1.1"
BATCH_BYTES = 4 << 20


def with_revisits(captures: DataFrame, least_bytes: int = 1000, id_col: str = "capture_id") -> DataFrame:
    """``captures`` with ``refers_to``: of captures with equal payloads of ``least_bytes`` or
    more, all but the one with the largest id refer to that one.

    Only ids and digests are grouped; the payloads are joined by id, which spreads copies.
    Rows that share an id are captures of their own: none refers to its own id, and each
    refers to an equal payload only.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload"))
    digests = captures.select(id_col, digest.alias("digest")).where("digest is not null").distinct()
    first = digests.groupBy("digest").agg(F.max(id_col).alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    revisits = (digests.join(first.where("copies > 1").drop("copies"), "digest")
                .where(F.col(id_col) != F.col("refers_to")).select(id_col, F.col("digest").alias("_digest"), "refers_to"))
    return captures.drop("refers_to").withColumn("_digest", digest).join(revisits, [id_col, "_digest"], "left").drop("_digest")


def record_id(capture_id: Column, kind: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), capture_id.cast("string"), F.lit(f":{kind}>"))


def _record(kind: Column, own_id: Column, headers: list[Column], content_type: str, block: Column) -> Column:
    """A record as text, without its last line feed. Null headers are left out."""
    head = F.concat_ws("\r\n", F.lit(VERSION.decode()), F.concat(F.lit("WARC-Type: "), kind),
                       F.concat(F.lit("WARC-Record-ID: "), own_id), *headers, F.lit(f"Content-Type: {content_type}"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_captures(captures: DataFrame, folder: str, most_records: int = 10_000) -> None:
    """Write ``capture_id, uri, date, request, payload, metadata, refers_to`` (texts) as
    gzip-compressed archives of at most ``most_records`` records in a new folder.

    Spark's text writer commits whole files, so a task that is run again leaves no half-written
    archive. It ends each record with the line feed that the format asks for.
    """
    name = lambda label, value: F.concat(F.lit(f"{label}: "), value)
    own, revisit = F.col("capture_id"), F.col("refers_to").isNotNull()
    payload = F.coalesce("payload", F.lit(""))
    common = [name("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")), name("WARC-Date", F.col("date"))]
    together = name("WARC-Concurrent-To", record_id(own, "response"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    response = _record(F.when(revisit, "revisit").otherwise("response"), record_id(own, "response"), [
        *common, name("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload))),
        name("WARC-Refers-To", record_id(F.col("refers_to"), "response")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    ], "application/http; msgtype=response", F.when(revisit, http).otherwise(F.concat(http, payload)))
    request = _record(F.lit("request"), record_id(own, "request"), [*common, together],
                      "application/http; msgtype=request", F.coalesce("request", F.lit("")))
    metadata = _record(F.lit("metadata"), record_id(own, "metadata"), [*common, together],
                       "application/warc-fields", F.coalesce("metadata", F.lit("")))
    (captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", most_records)
     .text(folder))


def records(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an open, uncompressed archive as values of ``RECORD``."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        fields: dict[str, list[str]] = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            key, _, value = line.partition(b":")
            fields.setdefault(key.decode().lower(), []).append(value.strip().decode(errors="replace"))
        block = archive.read(int(fields["content-length"][0]))
        get = lambda key: fields.get(key, [None])[0]
        kind, payload, digest, size = get("warc-type"), block, get("warc-payload-digest"), len(block)
        if kind in ("response", "revisit") and "application/http" in (get("content-type") or ""):
            head, _, payload = block.partition(b"\r\n\r\n")
            size = len(payload)
            if kind == "revisit":  # what it stands for is as long as its HTTP header says
                lengths = [x for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:")]
                payload, size = None, int(lengths[0].partition(b":")[2]) if lengths else None
        digest = digest.partition(":")[2] if payload is None and digest else hashlib.sha1(payload or b"").hexdigest()
        yield (get("warc-record-id"), kind, get("warc-target-uri"), get("warc-date"),
               fields.get("warc-concurrent-to", []), get("warc-refers-to"), digest, size, payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in a folder of archives, compressed or not, one row each. A task holds one
    archive's compressed bytes and a few megabytes of records."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    types = [pa.string()] * 4 + [pa.list_(pa.string())] + [pa.string()] * 2 + [pa.int64(), pa.binary()]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                packed = raw.getbuffer()[:2] == b"\x1f\x8b"
                rows, size = [], 0
                for row in records(gzip.open(raw) if packed else raw):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > BATCH_BYTES:
                        yield make(rows)
                        rows, size = [], 0
                if rows:
                    yield make(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parsed, RECORD)


def assemble_captures(found: DataFrame) -> DataFrame:
    """One row per response or revisit: its own fields, ``request`` and ``metadata``.

    ``request`` is the capture's request record, the one with the smallest id if there are
    several, and ``metadata`` is an array of its metadata payloads.

    ``found`` is read twice: once for the links and the small records, which are stored, and
    once for the payloads.
    """
    is_main = F.col("type").isin("response", "revisit")
    small = materialize(found.where(is_main | F.col("type").isin("request", "metadata")).select(
        "record_id", "type", "concurrent_to", F.when(~is_main, F.decode("payload", "UTF-8")).alias("text")))
    main, others = found.where(is_main), small.where(~is_main)
    named = others.select("record_id", F.explode("concurrent_to").alias("capture"))
    naming = small.where(is_main).select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))
    links = named.unionByName(naming).distinct()
    kept = F.struct("record_id", "text")
    parts = (others.join(links, "record_id").groupBy(F.col("capture").alias("record_id"))
             .agg(F.min(F.when(F.col("type") == "request", kept)).alias("request"),
                  F.sort_array(F.collect_set(F.when(F.col("type") == "metadata", kept))).alias("metadata")))
    return main.drop("concurrent_to").join(parts.withColumn("metadata", F.col("metadata.text")), "record_id", "left")
