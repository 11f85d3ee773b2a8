"""Web archives without repeated payloads: revisit records refer to one response.

Headers (id, URL, payload digest and length) are shuffled and grouped by payload digest; of equal
payloads the row with the smallest id is written as a response, the others as revisit
records that name it and carry no payload.  Short payloads are always written.  Each
task writes one `.warc.gz` file, a gzip member per record, with fresh WARC headers.

A null payload is an empty one.  A null URL is replaced by the record's own URI.  Rows
that repeat the smallest id are responses too, and rows with null ids are only merged
into groups that have an id.  An empty table gives no archives.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhire.llm.common import read_table
from tallyhire.sources.workspace import materialize, new_run_dir

#: Payloads of fewer bytes are not worth a reference.
SHORTEST_REVISIT = 100
RECORD_URI = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                     shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """Rows to archive: `id`, `url`, `payload`, `digest`, `size` and, for revisits, the response's `first` id and URL."""
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    records = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_order"), F.col(url_col).alias("url"),
                           payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = (records.where(F.col("size") >= shortest).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min(F.when(F.col("_order").isNotNull(), F.struct("_order", "id", "url"))).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    # stored, so that the join knows its size and moves payloads only if the repeated ones are too many to send around
    first = materialize(first, new_run_dir(pages.sparkSession, "repeated-payloads"))
    own = F.col("first").isNull() | F.col("_order").eqNullSafe(F.col("first._order"))
    return (records.join(first, (F.col("digest") == F.col("_digest")) & (F.col("size") >= shortest), "left")
            .select("id", "url", F.when(own, F.col("payload")).alias("payload"), "digest", "size",
                    F.when(~own, F.col("first.id")).alias("first_id"), F.when(~own, F.col("first.url")).alias("first_url")))


def _uri(url: str | None, record: str | None) -> str:
    return quote(url, safe=_URI_CHARACTERS) if url else f"{RECORD_URI}{record or ''}"


def warc_record(date: str, id: str | None, url: str | None, payload: bytes | None, digest: str, size: int,
                first_id: str | None, first_url: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if first_id else 'response'}", f"WARC-Record-ID: <{RECORD_URI}{id or ''}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {_uri(url, id)}", f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first_id:
        header += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD_URI}{first_id}>",
                   f"WARC-Refers-To-Target-URI: {_uri(first_url, first_id)}", f"WARC-Refers-To-Date: {date}"]
    return "\r\n".join(header).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write what `resolve_revisits` returns as archives under `folder`; returns their names and record counts.

    A task that runs again, after an executor is lost, replaces its file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, n, sink = f"pages-{TaskContext.get().partitionId():06d}.warc.gz", 0, None
        part = f"{root}/{name}.{uuid.uuid4().hex}.part"
        for batch in batches:
            sink = sink or system.open_output_stream(part, compression=None)
            for row in batch.to_pylist():
                sink.write(_gzip_member(warc_record(date, **row)))
                n += 1
        if sink:
            sink.close()
            system.move(part, f"{root}/{name}")
            yield pa.record_batch({"name": pa.array([name]), "records": pa.array([n], pa.int64())})

    schema, files = "name string, records long", f"{folder}/files"
    records.mapInArrow(write, schema).write.parquet(files)
    return records.sparkSession.read.schema(schema).parquet(files)


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzipped archive."""
    with gzip.GzipFile(fileobj=source) as lines:
        while line := lines.readline():
            if line.startswith(b"WARC/"):
                header = {}
                while (line := lines.readline()) not in (b"\r\n", b""):
                    key, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
                    header[key] = value
                yield header, lines.read(int(header["Content-Length"]))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Per record of the archives: `id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`."""
    def parse(name: str) -> Iterator[tuple]:
        system, root = fs.FileSystem.from_uri(folder)
        with system.open_input_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as source:
            for header, block in read_records(source):
                http, _, payload = block.partition(b"\r\n\r\n")
                record_id = lambda field: header.get(field, "")[len(RECORD_URI) + 1:-1] or None
                if header["WARC-Type"] == "response":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size, digest = int(http.rpartition(b"Content-Length: ")[2]), header["WARC-Payload-Digest"].removeprefix("sha256:")
                yield record_id("WARC-Record-ID"), size, digest, header["WARC-Type"], record_id("WARC-Refers-To"), header["WARC-Target-URI"]

    names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    types = [pa.string(), pa.int64(), *[pa.string()] * 4]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = list(parse(name))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # one task per archive
    return (files.select("name").repartition(max(1, files.count()))
            .mapInArrow(read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return each page's record as read back from the archives."""
    pages = read_table(spark, folder, "pages")
    out = new_run_dir(spark, "archives")
    if "://" not in out:
        out = f"file://{out}"
    key = pages.schema["page_id"].dataType
    read = read_archives(write_archives(resolve_revisits(pages), out), out)
    return read.select(F.col("id").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast(key).alias("refers_to"), "url")
