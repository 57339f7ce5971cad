"""WARC archives: writing pages with repeated payloads stored once, and reading them back.

Each record is a gzip member of its own, so an archive can be read from any
record on.  The reader is sequential: it inflates one member at a time, takes the
block's size from Content-Length and checks the payload's digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm import files
from courtlake.llm.blocks import dealt, stored, text_blocks
from courtlake.llm.exact_dedup import mark_copies
from courtlake.sources import storage

READ_BYTES = 1 << 18
BATCH_RECORDS = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": page_uri(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def fields(lines: bytes) -> dict[str, str]:
    """The named fields below a start line."""
    return {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def members(source: BinaryIO) -> Iterator[bytes]:
    """Inflates the gzip members of a stream one after another, reading ahead by one buffer at most."""
    ahead = source.read(READ_BYTES)
    while ahead:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not ahead:
                raise EOFError("the archive ends within a record")
            parts.append(inflate.decompress(ahead))
            ahead = inflate.unused_data or source.read(READ_BYTES)
        yield b"".join(parts)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order.  Raises ValueError where a record is
    framed wrongly or its payload doesn't match its digest."""
    for member in members(source):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = fields(head)
        size = int(headers["Content-Length"])
        if not head.startswith(b"WARC/") or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is framed wrongly")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        if headers["WARC-Type"] == "response" and f"sha1:{digest(payload)}" != headers["WARC-Payload-Digest"]:
            raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
        yield Record(headers, fields(http), payload)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to one archive per task; returns their paths (``file``).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id is a response and the others are revisits of it.  A null html
    counts as empty.  Rows that repeat a page_id and html, and rows without a
    page_id, are responses each.  A retried task writes under a new name, and only
    archives of finished tasks are returned.
    """
    copies = mark_copies(pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text")))
    revisits = stored(copies.where("not kept and doc_id is not null").select(
        F.col("doc_id").alias("page_id"), F.col("text_sha256").alias("sha256"), F.col("keep_id").alias("refers_to"))
        .distinct(), "revisits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, empty = f"{folder}/{uuid.uuid4().hex}.warc.gz", True
        for rows in text_blocks(batches, "html"):
            out = files.create(name) if empty else out
            empty = False
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in rows.columns)):
                payload = html.encode()
                out.write(record(page_id, url, payload, refers_to if len(payload) >= least_bytes else None, date))
        if not empty:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file"])

    html = F.coalesce("html", F.lit(""))
    rows = (pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha2(html, 256).alias("sha256"))
            .join(revisits.hint("shuffle_hash"), ["page_id", "sha256"], "left"))
    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(run, "file string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives in column ``file``: page_id, payload_bytes
    and payload_digest of the full payload, record_type, refers_to."""
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name in rows.column("file").to_pylist():
                with files.read(name) as source:
                    for some in batched(read_records(source), BATCH_RECORDS):
                        found = [(page_of(r.headers["WARC-Record-ID"]), int(r.http["Content-Length"]),
                                  r.headers["WARC-Payload-Digest"].removeprefix("sha1:"), r.headers["WARC-Type"],
                                  page_of(r.headers.get("WARC-Refers-To"))) for r in some]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                            ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return dealt(paths.select("file"), "file").mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, date: str) -> DataFrame:
    """Writes ``pages`` to new archives in the shared folder and reads them back."""
    return read_archives(write_archives(pages, storage.fresh_folder(pages.sparkSession, "warc"), date))
