"""Web archives (WARC 1.1, one gzip member per record) with an index beside them.

Writing gives one index row per record: file, offset, length, URL and payload digest.
Reading starts from the index: records are chosen there, their byte ranges are sorted,
and ranges that lie close together become one read, so that a few pages of a large
archive cost a few short reads.

A task that is repeated writes new files.  Only files named in the index count, and
Spark writes the index rows of each task once, so what a lost executor left behind is
never read.  Folders are opened through Arrow: local or shared paths, HDFS and object
stores."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import quoted, stored

FILE_BYTES = 1 << 30        # a task starts its next file beyond this size
GAP = 1 << 16               # unwanted bytes read over between two wanted records
READ_BYTES = 8 << 20        # bytes of one read
TASK_BYTES = 32 << 20       # bytes that one reading task fetches
PRINTABLE = "".join(map(chr, range(33, 127)))
INDEX = "file string, offset bigint, length bigint, url string, digest string, record_id string"
RECORD = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")


def name_of(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id or '', safe='')}>"


def id_of(name: str | None) -> str | None:
    return unquote(name[len("<urn:record:"):-1]) or None if name else None


def packed(record_id: str | None, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: str | None, date: str) -> bytes:
    """One compressed record: a revisit if it refers to another one, else a response.
    A revisit has the HTTP header without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to else http + (payload or b"")
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": name_of(record_id),
            "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http;msgtype=response"}
    if url:
        head["WARC-Target-URI"] = quote(url, safe=PRINTABLE)
    if refers_to:
        head |= {"WARC-Refers-To": name_of(refers_to),
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", mtime=0)


def parsed(record: bytes) -> tuple:
    """The RECORD columns of one compressed record.  Digest and size of a response are
    taken from its payload, those of a revisit from its header."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    if field["WARC-Type"] == "revisit":
        digest = base64.b32decode(field["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size, payload = int(http.rpartition(b"Content-Length: ")[2]), None
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    return (id_of(field["WARC-Record-ID"]), field["WARC-Type"], field.get("WARC-Target-URI"),
            id_of(field.get("WARC-Refers-To")), digest, size, payload)


def batch_of(rows: list, ddl: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(f.strip().split() for f in ddl.split(",")))
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[t]) for column, t in zip(zip(*rows), types)], names=list(names))


def write_archives(pages: DataFrame, path: str, least: int = 1000, date: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` into archives under ``path``; returns the
    index, stored under ``path`` too.

    Of rows with equal payloads of at least ``least`` bytes, that with the largest id
    is written in full and the others as revisits of it; rows that repeat this id are
    written in full.  A null payload is an empty one, rows without an id or URL are
    written without it, and an empty table gives an empty index.  Other columns are
    ignored.  ``date`` is the capture time of all records (ISO 8601), by default now."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(quoted(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(quoted(id_col).alias("id"), quoted(url_col).cast("string").alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("bigint").alias("size"), F.sha1(payload).alias("digest"))
    full = stored(rows.filter(F.col("size") >= least).groupBy("digest").agg(
        F.max("id").alias("full"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    told = rows.join(full, "digest", "left").withColumn(
        "refers_to", F.when((F.col("size") >= least) & ~F.col("id").eqNullSafe(F.col("full")), F.col("full")))
    told = told.select(F.col("id").cast("string"), "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                       "size", "digest", F.col("refers_to").cast("string"))

    def write(batches):
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out, offset = None, 0
        for batch in batches:
            index = []
            for record_id, url, payload, size, digest, refers_to in zip(*(c for c in batch.columns)):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                record = packed(record_id.as_py(), url.as_py(), payload.as_py(), size.as_py(), digest.as_py(),
                                refers_to.as_py(), date)
                out.write(record)
                index.append((name, offset, len(record), url.as_py(), digest.as_py(), record_id.as_py()))
                offset += len(record)
            if index:
                yield batch_of(index, INDEX)
        if out:
            out.close()

    found = told.mapInArrow(write, INDEX)
    found.write.parquet(f"{path}/index")
    return found.sparkSession.read.schema(found.schema).parquet(f"{path}/index")


def read_archives(index: DataFrame, path: str) -> DataFrame:
    """The RECORD columns of the records that ``index`` names, a selection of the rows
    that write_archives gave for ``path``.  A revisit has no payload of its own."""
    total = index.agg(F.sum("length")).first()[0] or 0
    ranges = index.select("file", "offset", "length").repartitionByRange(
        max(1, math.ceil(total / TASK_BYTES)), "file", "offset").sortWithinPartitions("file", "offset")

    def reads(batches):
        """(file, [(offset, length), ...]) of records that are fetched together."""
        held, last = [], None
        for batch in batches:
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (name != last or offset - sum(held[-1]) > GAP or offset + length - held[0][0] > READ_BYTES):
                    yield last, held
                    held = []
                held.append((offset, length))
                last = name
        if held:
            yield last, held

    def fetch(batches):
        store, folder = fs.FileSystem.from_uri(path)
        file, opened = None, None
        for name, wanted in reads(batches):
            if name != opened:
                if file:
                    file.close()
                file, opened = store.open_input_file(f"{folder}/{name}"), name
            start = wanted[0][0]
            data = file.read_at(sum(wanted[-1]) - start, start)
            rows, size = [], 0
            for offset, length in wanted:
                rows.append(parsed(data[offset - start:offset - start + length]))
                size += len(rows[-1][-1] or b"")
                if size > READ_BYTES:
                    yield batch_of(rows, RECORD)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows, RECORD)
        if file:
            file.close()

    return ranges.mapInArrow(fetch, RECORD)
