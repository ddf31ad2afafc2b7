"""Web archives (WARC 1.1) written and read as Spark jobs.

Pages are written as gzip members, one for each record, into one archive per
task. Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` the one
with the smallest ``page_id`` is the response; the others are revisits that refer
to it. Reading gives a table of chunks, not of records: every row has the record's
number, the chunk's number, at most ``CHUNK_BYTES`` of payload, and the payload's
length and SHA-256 up to there. No payload is held in memory whole when read, and
the last chunk's digest is the record's.

Archives carry unique names, and only those that finished tasks report count, so
what a lost executor leaves behind is never read. The folder may be anywhere that
both Spark and pyarrow can reach.

Odd input: a null payload is an empty response; null URLs become ``about:blank``
and characters that a header cannot carry are percent-encoded; a page repeated
under one ``page_id`` gives a record each time; an empty table gives no archives
and no rows; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.common import map_texts, stored, table
from churnlift.session import fresh_path

MIN_REVISIT_BYTES = 100
CHUNK_BYTES = 1 << 20

MANIFEST_SCHEMA = "archive string, records long"
CHUNK_SCHEMA = ("archive string, record_no long, page_id long, record_type string, refers_to long, chunk_no int, "
                "payload_bytes long, payload_digest string, is_last boolean, data binary")

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """pyarrow's file system for a path as Spark writes it (``file:/x``, ``/x``, ``hdfs://...``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record_roles(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: null for responses, the response's
    ``page_id`` for revisits."""
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    first = (pages.where(F.octet_length(payload) >= MIN_REVISIT_BYTES)
             .groupBy(F.sha2(payload, 256).alias("payload_digest"))
             .agg(F.min("page_id").alias("first_page"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    joined = digested.join(first, "payload_digest", "left")
    return joined.withColumn("refers_to", F.expr("nullif(first_page, page_id)")).drop("first_page")


def _write_record(sink: BinaryIO, page: tuple, written_at: str) -> None:
    refers_to = None if pd.isna(page.refers_to) else int(page.refers_to)
    payload = (page.html or "").encode("utf-8", "surrogatepass") if refers_to is None else b""
    url = quote(page.url, safe="%/:?#[]@!$&'()*+,;=~") if page.url else "about:blank"
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{page.page_id}>", f"WARC-Target-URI: {url}", f"WARC-Date: {written_at}",
               f"WARC-Payload-Digest: sha256:{page.payload_digest}", "Content-Type: application/http;msgtype=response",
               f"Content-Length: {len(_HTTP) + len(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=4, mtime=0) as member:
        member.write("\r\n".join(headers).encode() + b"\r\n\r\n" + _HTTP)
        member.write(payload)
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one archive per task under ``folder``; returns the finished archives."""
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as sink:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    _write_record(sink, page, written_at)
                    records += 1
        yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [records]})

    return stored(map_texts(record_roles(pages), write, MANIFEST_SCHEMA), "archive-manifest")


def _headers(source: BinaryIO) -> dict[str, str]:
    """The next record's headers, empty at the end of the archive."""
    line = source.readline()
    while line == b"\r\n":
        line = source.readline()
    headers = {}
    while line not in (b"", b"\r\n"):
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        headers[name.lower()] = value
        line = source.readline()
    return headers


def _page_number(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn and urn != "<urn:page:None>" else None


def _chunks(path: str, with_data: bool) -> Iterator[tuple]:
    """The chunk rows of one archive, in order."""
    files, name = _open_folder(path)
    with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
        record_no = 0
        while headers := _headers(source):
            left = int(headers["content-length"])
            line = b""
            while line != b"\r\n":
                line = source.readline()
                left -= len(line)
            digest, size, chunk_no = hashlib.sha256(), 0, 0
            while left or not chunk_no:
                data = source.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"{path} ends within record {record_no}")
                left -= len(data)
                size += len(data)
                digest.update(data)
                yield (path, record_no, _page_number(headers["warc-record-id"]), headers["warc-type"],
                       _page_number(headers.get("warc-refers-to")), chunk_no, size, digest.hexdigest(), left == 0,
                       data if with_data else None)
                chunk_no += 1
            record_no += 1


def read_chunks(manifest: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of all archives in ``manifest``; ``with_data=False`` leaves
    the payload bytes out but still reads and digests them."""
    columns = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]
    rows_at_once = 16 if with_data else 4096

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                rows = []
                for row in _chunks(path, with_data):
                    rows.append(row)
                    if len(rows) == rows_at_once:
                        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64", "page_id": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64", "page_id": "Int64"})

    # With a stated number, adaptive execution doesn't merge the few short rows into one task that reads every archive.
    return manifest.repartition(max(1, manifest.count()), "archive").mapInPandas(read, CHUNK_SCHEMA)


def archived_records(manifest: DataFrame) -> DataFrame:
    """One row per record, its length and digest taken from the payload as read;
    a revisit has those of the response it refers to."""
    records = stored(read_chunks(manifest, with_data=False).where("is_last").drop("data", "chunk_no", "is_last"), "archive-records")
    targets = records.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    # A page written twice under one number is one target.
    responses = (records.where("record_type = 'response'").join(targets, "page_id", "left_semi")
                 .groupBy(F.col("page_id").alias("refers_to"))
                 .agg(F.max_by("payload_bytes", "record_no").alias("full_bytes"),
                      F.max_by("payload_digest", "record_no").alias("full_digest")))
    full = records.join(responses, "refers_to", "left")
    return full.select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
                       F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a data set in the shared work folder and read them back."""
    return archived_records(write_archives(table(spark, folder, "pages"), fresh_path(spark, "archives")))
