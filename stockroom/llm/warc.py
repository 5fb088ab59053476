"""Web pages as WARC archives, written and read in parallel.

Records are sorted by page and cut into parts. Where the cuts lie depends only on
the pages: a sample is picked by a hash of page_id, and its sizes say which pages
bound equal shares of the bytes. So the same pages and settings give the same
archives byte for byte, however Spark splits the work and however often a task is
run again. Within a part, a new file starts when the compressed one has reached a
size. Headers and digests are made anew from the payload. A page whose payload an
earlier page has is written as a revisit of that page, without the payload.

A file is written under a temporary name and renamed when complete. It counts
only once the manifest lists it, which is written after all tasks have ended.
Readers start from the manifest, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read
from stockroom.session import run_dir, saved

FILE_BYTES = 1 << 30
PART_BYTES = 1 << 30  # of payload in each part, less if that gives fewer than LEAST_PARTS
LEAST_PARTS = 32
PART_SAMPLE = 100  # pages for each part whose sizes set the cuts
COMPRESSION = 4  # gzip level
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records bigint, bytes bigint, first_page bigint, last_page bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", COMPRESSION, mtime=0)


def _page_record(page: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    fields = [("WARC-Record-ID", f"<urn:page:{page}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    fields += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("Content-Type", "application/http;msgtype=response")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if original is None:
        return _record("response", fields, http + payload)
    return _record("revisit", [*fields, ("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{original}>")], http)


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, done, out = None, [], None

        def close() -> None:
            out.close()
            store.move(temporary, f"{root}/{done[-1]['file']}")

        originals: dict[tuple, int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                page = row["page_id"]
                if row["part"] != part:
                    if out is not None:
                        close()
                    part, files, out = row["part"], 0, None
                if row["original"] is not None:  # stands before the page that it is about
                    originals = {k: v for k, v in originals.items() if k[0] == page}
                    originals[page, row["number"]] = row["original"]
                    continue
                if out is None:
                    name = f"pages-{part:05d}-{files:05d}.warc.gz"
                    files += 1
                    done.append({"file": name, "records": 0, "bytes": 0, "first_page": page, "last_page": page})
                    temporary = f"{root}/_{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                payload = (row["html"] or "").encode("utf-8")
                record = _page_record(page, row["url"], payload, originals.get((page, sha1(payload).hexdigest())), date)
                out.write(record)
                now = done[-1]
                now["records"], now["bytes"], now["last_page"] = now["records"] + 1, now["bytes"] + len(record), page
                if now["bytes"] >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return write


def part_of(numbers: DataFrame) -> Column:
    """The part of a page, from page_id and size of all pages: shares of about equal bytes."""
    n, total = numbers.agg(F.count(F.lit(1)), F.sum("size")).first()
    parts = max(LEAST_PARTS, -(-(total or 0) // PART_BYTES))
    share = min(1 << 20, -(-parts * PART_SAMPLE * (1 << 20) // max(1, n)))
    sample = numbers.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < share).select("page_id", "size").toPandas()
    sample = sample.groupby("page_id")["size"].sum() + 1  # by page_id
    cuts = np.unique(sample.index[np.searchsorted(sample.cumsum(), np.arange(1, parts) * sample.sum() / parts)]) if len(sample) else []

    @F.pandas_udf("int")
    def part(pages: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, pages, "right"))

    return part("page_id")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) into
    ``folder``, a new folder or URI that all executors reach, and return the
    manifest kept at ``folder``/manifest.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest page_id is a response and the others revisit it. NULL and empty
    pages have an empty payload; a NULL url leaves out the target. Rows without
    page_id are not written. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    numbers = saved(pages.select("page_id", F.sha1(payload).alias("number"), F.octet_length(payload).alias("size")), "archives")
    part = part_of(numbers)
    numbers = numbers.where(F.col("size") >= least_bytes)
    originals = numbers.groupBy("number").agg(F.min("page_id").alias("original"))
    repeats = numbers.join(originals, "number").where("page_id > original")
    # One shuffle moves the pages: what is known of a repeat travels as a row of its own.
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("string").alias("number"), F.lit(None).cast("bigint").alias("original")).union(
        repeats.select("page_id", F.lit(None), F.lit(None), "number", "original")
    )
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    manifest = (
        rows.withColumn("part", part).repartition("part").sortWithinPartitions("part", "page_id", F.col("original").isNull(), "number", F.sha1("html"), "url")
        .mapInArrow(_writer(folder, file_bytes, date), MANIFEST)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _reader(folder: str):
    page = lambda uri: int(uri.removeprefix("<urn:page:").removesuffix(">"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for fields, block in parse_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    own = fields["warc-payload-digest"].removeprefix("sha1:")
                    visited = fields.get("warc-refers-to")
                    if visited is None and digest(payload) != own or f"sha1:{digest(block)}" != fields["warc-block-digest"]:
                        raise ValueError(f"{name}: damaged record {fields['warc-record-id']}")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
                    rows.append({
                        "page_id": page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "payload_bytes": size,
                        "payload_digest": own, "record_type": fields["warc-type"],
                        "refers_to": visited and page(visited), "payload": None if visited else payload,
                    })
                    held += len(block)
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return load


SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives that the manifest in ``folder`` lists, their
    digests checked. Revisits have the size and digest of the full payload, and
    ``refers_to`` names the page that holds it."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = manifest.count()
    return manifest.select("file").repartition(max(1, files), "file").mapInArrow(_reader(folder), RECORDS)


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records as read back."""
    folder = run_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), folder)
    return read_archives(spark, folder).drop("payload", "url")
