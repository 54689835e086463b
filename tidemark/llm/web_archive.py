"""Web archives: written as one stream per file, then normalised to one gzip member per record.

A whole-file gzip stream cannot be entered in the middle. The normaliser
inflates each file once, writes every record as a member of its own, and
returns an index with each member's offset. On the way, records whose payload
equals that of a page with a smaller id become revisits without a body.

Files are written under a temporary name and moved, so a repeated task replaces
its own file. All files lie in a new folder below the shared checkpoint folder
and are reached with ``pyarrow.fs``. A null page is an empty payload. Of equal
payloads with equal ids the first in file order is the response; null ids come
last. Empty input gives no files.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.session import job_folder

LEVEL = 1
DATE = "1970-01-01T00:00:00Z"


def opened(path: str) -> BinaryIO:
    system, own = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    return system.open_input_file(own)


@contextmanager
def created(path: str) -> Iterator[BinaryIO]:
    """A new file that appears under its name once it is complete."""
    system, own = fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    system.create_dir(own.rpartition("/")[0])
    attempt = f"{own}.{TaskContext.get().taskAttemptId()}"
    with system.open_output_stream(attempt) as stream:
        yield stream
    system.move(attempt, own)


def record(kind: str, page: str, url: str, digest: str, payload: bytes, size: int, refers_to: str | None = None) -> bytes:
    """One archive record; a revisit keeps the response's head, with the full payload's size, and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": DATE,
            "WARC-Target-URI": url.encode("unicode_escape").decode(), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in (head | {
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def next_record(stream: BinaryIO) -> tuple[dict[str, str], dict[str, str], bytes] | None:
    """Record head, HTTP head and payload of the next record of an inflated stream."""
    if not stream.readline():
        return None

    def head(source: BinaryIO) -> dict[str, str]:
        lines = iter(lambda: source.readline().decode().rstrip("\r\n"), "")
        return dict(line.partition(": ")[::2] for line in lines)

    own = head(stream)
    block = stream.read(int(own["Content-Length"]))
    stream.read(4)
    http, _, payload = block.partition(b"\r\n\r\n")
    return own, dict(line.partition(": ")[::2] for line in http.decode().split("\r\n")[1:]), payload


def page_of(urn: str | None) -> int | None:
    number = urn and urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one gzip stream; returns (file, place, page_id, digest) of every record."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        path, place = f"{folder}/streams/{TaskContext.get().partitionId():06}.warc.gz", 0
        with created(path) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL, mtime=0) as out:
            batch = first
            while batch is not None:
                digests = []
                for page, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                    payload = (html.as_py() or "").encode()
                    digests.append(b32encode(sha1(payload).digest()).decode())
                    number = "" if page.as_py() is None else str(page.as_py())
                    out.write(record("response", number, url.as_py() or "", digests[-1], payload, len(payload)))
                yield pa.record_batch([pa.array([path] * len(batch)), pa.array(range(place, place + len(batch)), pa.int64()),
                                       batch["page_id"], pa.array(digests)], ["file", "place", "page_id", "digest"])
                place += len(batch)
                batch = next(batches, None)
    return pages.select("page_id", "url", "html").mapInArrow(write, "file string, place long, page_id long, digest string")


def with_originals(records: DataFrame) -> DataFrame:
    """Adds to each record of a repeated payload the page that holds it (revisit is false for that page's own record)."""
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "file", "place")
    first = (records.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("digest", "first"))
    same = (F.col("first.file") == F.col("file")) & (F.col("first.place") == F.col("place"))
    return records.join(first, "digest", "left").select(
        "file", "place", F.coalesce(~same, F.lit(False)).alias("revisit"), F.col("first.page_id").alias("original"))


def normalised(records: DataFrame, streams: int) -> DataFrame:
    """Rewrite each stream with one member per record, about one stream per task; returns the index (file, start, size) in file order."""
    def rewrite(rows: Iterator[tuple], stream: BinaryIO, out: BinaryIO) -> Iterator[tuple[int, int]]:
        start = 0
        for revisit, original in rows:
            own, _, payload = next_record(stream)
            refers = ("" if original is None else str(original)) if revisit else None
            member = gzip.compress(record(
                "revisit" if revisit else "response", own["WARC-Record-ID"][10:-1], own["WARC-Target-URI"].encode().decode("unicode_escape"),
                own["WARC-Payload-Digest"][5:], payload, len(payload), refers), LEVEL, mtime=0)
            out.write(member)
            yield start, len(member)
            start += len(member)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("file", "revisit", "original"))))
        for file, group in groupby(rows, lambda row: row[0]):
            path = file.replace("/streams/", "/records/")
            with opened(file) as raw, gzip.GzipFile(fileobj=raw) as stream, created(path) as out:
                places = list(rewrite((row[1:] for row in group), stream, out))
            yield pa.record_batch([pa.array([path] * len(places)), pa.array([s for s, _ in places], pa.int64()),
                                   pa.array([n for _, n in places], pa.int64())], ["file", "start", "size"])
    return records.repartitionByRange(streams, "file").sortWithinPartitions("file", "place").mapInArrow(read, "file string, start long, size long")


def read_records(index: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every indexed record, each inflated by itself.

    A response whose payload differs from its stated size or digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from io import BytesIO

        path, file = None, None
        for batch in batches:
            out = []
            for own, start, size in zip(*(batch[c].to_pylist() for c in ("file", "start", "size"))):
                if own != path:
                    path, file = own, opened(own)
                file.seek(start)
                head, http, payload = next_record(BytesIO(zlib.decompress(file.read(size), 31)))
                stated = int(http["Content-Length"]), head["WARC-Payload-Digest"][5:]
                if head["WARC-Type"] == "response" and stated != (len(payload), b32encode(sha1(payload).digest()).decode()):
                    raise ValueError(f"damaged payload in {own} at byte {start}")
                out.append((page_of(head["WARC-Record-ID"]), *stated,
                            head["WARC-Type"], page_of(head.get("WARC-Refers-To"))))
            kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()
            columns = zip(*out) if out else [[]] * 5
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)],
                                  ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return index.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to normalised archives and return their index, which is kept beside them."""
    folder = job_folder(pages.sparkSession, "archives")
    records = stored(write_streams(pages, folder), "archive-records")
    streams = records.select("file").distinct().count()
    return stored(normalised(with_originals(records), max(1, streams)), "archive-index")
