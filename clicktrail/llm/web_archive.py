"""Web pages as WARC archives with an index, and reads of selected records through it.

Archives are written to and read from any file system that pyarrow knows.  The index, a
table of offset, length, URL and digest of every record, is written first to last by the
task that writes the archive, so a record counts only once its index row is committed;
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.storage import stored
from clicktrail.session import fresh_output_dir
from clicktrail.sources.tables import read_table

# Equal payloads of at least this many bytes are stored once and then referred to.
LEAST_REVISIT_BYTES = 1000
# A read takes neighbouring records together if less than this lies between them, up to
# this length, and one task reads this part of an archive.
GAP_BYTES, READ_BYTES, TASK_BYTES = 64 * 1024, 8 * 1024 * 1024, 64 * 1024 * 1024

_ID = re.compile(rb"<urn:page:(-?\d+)>")
INDEX = "archive string, offset bigint, length bigint, url string, digest string, record_type string"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", uri)))


def _record(page_id: int | None, url: str | None, html: str | None, target: int | None) -> tuple[bytes, str]:
    """One WARC record as a gzip member, and the payload's SHA-1."""
    payload = (html or "").encode()
    digest = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if target is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if target is None else 'revisit'}",
        f"WARC-Record-ID: {f'<urn:page:{page_id}>' if page_id is not None else uuid.uuid4().urn.join('<>')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if target is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{target}>")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1), digest.hexdigest()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write one archive per task, under a name no other attempt uses, and return its index."""
    system, path = _file_system(folder)
    archive, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
    try:
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{archive}", compression=None)
                record, digest = _record(page["page_id"], page["url"], page["html"], page["target"])
                out.write(record)
                kind = "response" if page["target"] is None else "revisit"
                rows.append((f"{folder}/{archive}", offset, len(record), page["url"], digest, kind))
                offset += len(record)
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            names = ["archive", "offset", "length", "url", "digest", "record_type"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
    finally:
        if out is not None:
            out.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record per row of ``pages`` (page_id, url, html) under ``folder``.

    The payload is the html in UTF-8, a null html being empty.  Of records with equal
    payloads of at least ``LEAST_REVISIT_BYTES``, the one with the largest page_id is a
    response and the others are revisits that refer to it; all other records are responses.
    Rows that share that largest id are all responses, as are all rows if no id is known.

    Returns the stored index: ``archive``, ``offset``, ``length``, ``url``, ``digest`` (SHA-1
    in hexadecimal) and ``record_type``.
    """
    pages = pages.select("page_id", "url", "html").withColumn("key", F.sha1(F.coalesce("html", F.lit(""))))
    large = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    repeated = large.groupBy("key").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    target = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    typed = pages.join(repeated.hint("shuffle_hash"), "key", "left").select("page_id", "url", "html", target.alias("target"))
    return stored(typed.mapInArrow(lambda batches: _write(batches, folder), INDEX), "warc_index")


def _spans(rows: list[dict]) -> Iterator[tuple[int, int, list[dict]]]:
    """Join sorted records of one archive into reads: begin, end and the records within."""
    group: list[dict] = []
    for row in rows:
        end = group[-1]["offset"] + group[-1]["length"] if group else 0
        if group and (row["offset"] - end > GAP_BYTES or row["offset"] + row["length"] - group[0]["offset"] > READ_BYTES):
            yield group[0]["offset"], end, group
            group = []
        group.append(row)
    if group:
        yield group[0]["offset"], group[-1]["offset"] + group[-1]["length"], group


def _parse(record: bytes) -> tuple:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = block[: int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:")).hex()
    own, other = _ID.match(fields[b"WARC-Record-ID"]), _ID.match(fields.get(b"WARC-Refers-To", b""))
    kind = fields[b"WARC-Type"].decode()
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields[b'WARC-Record-ID'].decode()}")
    return own and int(own[1]), kind, other and int(other[1]), size, digest, payload if kind == "response" else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        by_archive: dict[str, list[dict]] = {}
        for row in batch.to_pylist():
            by_archive.setdefault(row["archive"], []).append(row)
        for archive, rows in by_archive.items():
            system, path = _file_system(archive)
            with system.open_input_file(path) as file:
                for begin, end, group in _spans(rows):
                    data = file.read_at(end - begin, begin)
                    found = []
                    for row in group:
                        page_id, *rest = _parse(data[row["offset"] - begin :][: row["length"]])
                        found.append((page_id, row["url"], *rest))
                    columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that rows of an index name, checking every payload's digest.

    Index rows are dealt out in ranges of archive and offset, so neighbouring records come with
    one read.  The number of tasks follows the records' bytes, not those of the index, and is
    at least the number of cores.  Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``, which
    revisits do not carry.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    dealt = index.select("archive", "offset", "length", "url").repartitionByRange(tasks, "archive", "offset")
    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(_read, RECORDS)


def archived_pages_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read every record back through the index."""
    index = write_archives(read_table(spark, folder, "pages"), fresh_output_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
