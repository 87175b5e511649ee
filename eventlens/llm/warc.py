"""Web archives: write pages as WARC records and read them back in bounded chunks.

Writing uses Spark's text writer with the record separator of the format as line
end, so a lost executor or a repeated task leaves no half archive. Pages with the
same payload are stored once; later ones become ``revisit`` records that name the
first. Reading streams each archive and gives one row for each chunk of a payload,
with the digest of the payload so far, so a record of any size needs the memory of
one chunk, and its last chunk carries the digest of the whole.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_run_dir

_END = "\r\n\r\n"
_ID = "urn:page:"
CHUNKS = ("record_id string, record_type string, refers_to string, chunk_no int, data binary, "
          "end_byte long, digest string, last boolean")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five bytes at a time are eight digits of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0")
             for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of pages whose payloads are equal and hold ``least_bytes`` or more, the one with the
    smallest id is a ``response``, the others ``revisit`` it. A null payload is empty, a null
    url is an empty address, line breaks in a url are dropped. Pages without an id share one
    record id; they revisit the page with the smallest id, or are all responses if none has one.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
                        .alias("url"), html.alias("html"),
                        F.octet_length(html).cast("long").alias("size"),
                        payload_digest(html.cast("binary")).alias("digest"))
    shared = (pages.select("page_id", F.octet_length(html).cast("long").alias("size"),
                           payload_digest(html.cast("binary")).alias("digest"))
              .filter(F.col("size") >= least_bytes)
              .groupBy("digest", "size").agg(F.min("page_id").alias("first"),
                                             F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                          "Content-Length: "), "size", F.lit(_END))
    kind = F.when(revisit, F.concat(
        F.lit("revisit\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
              f"identical-payload-digest\r\nWARC-Refers-To: <{_ID}"), "first", F.lit(">"))
    ).otherwise(F.lit("response"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind,
        F.lit(f"\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length,
        F.lit(_END), http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    (rows.join(shared, ["digest", "size"], "left").select(record.alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _open(path: str) -> io.BufferedReader:
    from pyarrow import fs

    if path.startswith("file:"):
        store, inner = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        store, inner = fs.FileSystem.from_uri(path)
    return io.BufferedReader(store.open_input_stream(inner, compression="gzip"), 1 << 20)


def _fields(archive: io.BufferedReader) -> tuple[dict[bytes, bytes], int]:
    """The header fields up to an empty line, by lower-case name, and their length in bytes."""
    fields, size = {}, 0
    while line := archive.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        fields[name.lower()] = value.strip()
    return fields, size


def payload_chunks(archive: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for each record of one archive."""
    name = lambda field: field.strip(b"<>").decode() if field else None
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        head, _ = _fields(archive)
        kind, record = head[b"warc-type"].decode(), name(head.get(b"warc-record-id"))
        left, http = int(head[b"content-length"]), {}
        if left and head.get(b"content-type", b"").startswith(b"application/http"):
            http, size = _fields(archive)
            left -= size
            if left < 0:
                raise ValueError(f"the HTTP header of record {record} does not end within it")
        if kind == "revisit":
            while left:
                skipped = len(archive.read(min(left, chunk_bytes)))
                if not skipped:
                    raise ValueError(f"the archive ends within record {record}")
                left -= skipped
            size, digest = http.get(b"content-length"), head.get(b"warc-payload-digest")
            yield (record, kind, name(head.get(b"warc-refers-to")), 0, b"", size and int(size),
                   digest and digest.decode().removeprefix("sha1:"), True)
            continue
        digest, chunk, at = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = archive.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"the archive ends within record {record}")
            digest.update(data)
            left, at = left - len(data), at + len(data)
            yield (record, kind, None, chunk, data, at,
                   base64.b32encode(digest.digest()).decode(), not left)
            chunk += 1


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The chunk table (``CHUNKS``) of all archives below ``path``, one task for each archive.

    ``end_byte`` and ``digest`` cover the payload up to and with the chunk. An empty payload
    has one empty chunk. A revisit has one chunk without data, with the length and digest of
    the payload it stands for, null where the archive does not state them. The payload of a
    record that holds an HTTP message begins after the message's header; that of any other
    record, such as ``warcinfo``, is its whole block.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.string()), ("chunk_no", pa.int32()), ("data", pa.binary()),
                        ("end_byte", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
            schema=schema)
        for name in (p for b in batches for p in b.column(0).to_pylist()):
            with _open(name) as archive:
                for row in payload_chunks(archive, chunk_bytes):
                    rows.append(row)
                    size += len(row[4]) + 100
                    if size > 8 * chunk_bytes:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    return files.repartition(max(1, files.count())).mapInArrow(read, CHUNKS)


def page_of(record_id: str) -> Column:
    """The page id in a column of record ids that ``write_archives`` gave; null for others."""
    return F.regexp_extract(record_id, f"^{_ID}(-?[0-9]+)$", 1).try_cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and report each payload as found there."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return (read_archives(spark, path).filter("last")
            .select(page_of("record_id").alias("page_id"), F.col("end_byte").alias("payload_bytes"),
                    F.col("digest").alias("payload_digest"), "record_type",
                    page_of("refers_to").alias("refers_to")))
