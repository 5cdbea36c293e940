"""Web pages in WARC archives: written once with an index, read back by byte ranges.

Every task writes archives of gzip members, one per record, and returns an
index row for each: archive, offset, length, URL and digest.  The index is a
table of its own, so a reader selects records there first, sorts them by place
and fetches neighbours with one read.

Pages of equal payload are stored once; the others refer to that record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 256 << 20
#: Records less than this far apart are fetched with one read, up to READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Neighbouring records that one task reads; index rows are too small for Spark to tell the work behind them.
TASK_BYTES = 32 << 20
INDEX = "archive string, offset long, length long, url string, payload_digest string, page_id long, record_type string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add the digest and, for pages whose payload another page stores, that page's id.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` stores it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"), F.sha1(payload).alias("digest"))
    stored = (
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "original")
        .checkpoint()
    )
    refers = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return pages.join(stored, "digest", "left").withColumn("refers_to", refers).drop("original")


def encode_record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not compressed; a revisit has the HTTP head but no payload."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe="%/:=&?~#+!$,;'@()*[]")}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def decode_record(record: bytes) -> dict:
    """The fields of a record that ``encode_record`` made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    is_response = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives and their index under ``folder``.

    ``folder`` is a path or URI that every executor can write to.  Returns the
    index.  A task that runs again writes new archives; the index names only
    those of the attempt that counted.  Null html is an empty payload, a null
    URL is stored as ``about:blank``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(f"{root}/archives")
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    record = encode_record(row["page_id"], row["url"], row["html"], row["digest"], row["refers_to"], date)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    kind = "response" if row["refers_to"] is None else "revisit"
                    index.append((name, at, len(member), row["url"], row["digest"], row["page_id"], kind))
                    at += len(member)
                if index:
                    columns = zip(*index, strict=True)
                    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                    names = [column.split()[0] for column in INDEX.split(", ")]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        finally:
            if out is not None:
                out.close()

    with_originals(pages).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index``, any selection of rows of an index, names.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        source, opened = None, None
        for batch in batches:
            for archive, low, members in neighbours(batch.to_pylist()):
                if archive != opened:
                    if source is not None:
                        source.close()
                    source, opened = files.open_input_file(f"{root}/{archive}"), archive
                data = source.read_at(members[-1][0] + members[-1][1] - low, low)
                found = [decode_record(zlib.decompress(data[at - low : at - low + size], 31)) for at, size in members]
                yield pa.RecordBatch.from_pylist(found, schema)
        if source is not None:
            source.close()

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    places = index.select("archive", "offset", "length")
    part = F.floor(F.col("offset") / TASK_BYTES)
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + index.sparkSession.sparkContext.defaultParallelism
    return places.repartition(tasks, "archive", part).sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def neighbours(places: list[dict]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Join sorted places into reads: archive, first byte, and the members inside."""
    members: list[tuple[int, int]] = []
    archive, low, high = "", 0, 0
    for place in places:
        at, size = place["offset"], place["length"]
        if members and (place["archive"] != archive or at > high + GAP_BYTES or at + size > low + READ_BYTES):
            yield archive, low, members
            members = []
        if not members:
            archive, low = place["archive"], at
        members.append((at, size))
        high = at + size
    if members:
        yield archive, low, members
