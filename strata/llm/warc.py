"""Writing pages as WARC archives and reading archives back in splits.

An archive is a row of gzip members, one for each record. A reader's task gets a range of bytes.
It looks for the first gzip magic number in it whose member begins with a WARC header, and reads
all records that start inside its range, the last one to its end. So each record is read once,
and one large archive keeps many tasks busy.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, join_by_size

#: Payloads shorter than this are always stored.
LEAST_REVISIT = 1000
SPLIT_BYTES = 16 << 20
#: Tasks that read archives at most; beyond it, each reads several splits.
MOST_TASKS = 10_000
MAGIC = b"\x1f\x8b\x08"
_PIECE = 1 << 16

RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, level: int = 4) -> bytes:
    """A gzip member with a `response` record, or a `revisit` without payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append("WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(member: bytes) -> Record:
    """The record of an unpacked gzip member."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if revisit else hashlib.sha1(payload).hexdigest()
    size = int(_fields(http)["content-length"]) if revisit else len(payload)
    return Record(_page(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _page(fields.get("warc-refers-to")), size, digest, None if revisit else payload)


class _Bytes:
    """A file's bytes from a position on, read in steps."""

    def __init__(self, file, start: int, step: int):
        self.file, self.start, self.step, self.data = file, start, step, b""
        self.more()

    def more(self) -> bool:
        new = self.file.read_at(self.step, self.start + len(self.data))
        self.data += new
        return bool(new)

    def member(self, at: int, most: int | None = None) -> tuple[bytes, int]:
        """The gzip member at a place, unpacked, and where it ends; `most` stops after so many bytes."""
        unpack, out, size = zlib.decompressobj(31), [], 0
        while not unpack.eof and (most is None or size < most):
            piece = memoryview(self.data)[at : at + _PIECE]
            if not len(piece):
                piece.release()
                if not self.more():
                    raise EOFError("an archive ends within a record")
                continue
            out.append(unpack.decompress(piece))
            size += len(out[-1])
            at += len(piece)
        return b"".join(out), at - len(unpack.unused_data)


def read_range(file, start: int, stop: int) -> Iterator[Record]:
    """The records of an archive whose first byte lies in start..stop (stop excluded)."""
    data = _Bytes(file, start, stop - start + _PIECE)
    at = -1
    while (at := data.data.find(MAGIC, at + 1)) >= 0 and at < stop - start:
        try:
            if data.member(at, 8)[0][:7] == b"WARC/1.":
                break
        except (zlib.error, EOFError):
            continue
    while 0 <= at < stop - start and (at < len(data.data) or data.more()):
        member, at = data.member(at)
        yield parse_record(member)


def mark_revisits(pages: DataFrame, id_column: str = "page_id", payload_column: str = "html") -> DataFrame:
    """(id, url, payload, digest, refers_to): refers_to is the page that stores an equal payload.

    Of pages with equal payloads of at least 1000 bytes, that with the largest id stores it.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    equal = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n"))
    marked = join_by_size(rows, cut(equal.where("n > 1").drop("n")), ["digest"], "left")
    return marked.select("id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))


def _write(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An attempt that is lost leaves a file that no written row names.
        store, path = fs.FileSystem.from_uri(folder)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
                    size += file.write(record_bytes(*(v.as_py() for v in row), date))
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["archive", "size"])

    return run


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", payload_column: str = "html") -> DataFrame:
    """Write one record for each page into archives below a folder on shared storage: (archive, size).

    `folder` is a path or an address that pyarrow's file systems open. A NULL payload is empty;
    pages may lack an id or a url. Rows with the same id and payload are stored as often as they occur.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut(mark_revisits(pages, id_column, payload_column).mapInArrow(_write(folder, date), "archive string, size bigint"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = [kinds[c.split()[1]] for c in RECORDS.split(", ")]

    def pack(records: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*records), kinds)], names)

    for batch in batches:
        for split in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(split["archive"])
            records, size = [], 0
            with store.open_input_file(path) as file:
                for record in read_range(file, split["start"], split["stop"]):
                    records.append(record)
                    size += len(record.payload or b"")
                    if size > SPLIT_BYTES or len(records) == 4096:
                        yield pack(records)
                        records, size = [], 0
            if records:
                yield pack(records)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives (archive, size), as a table of pages.

    A revisit has a NULL payload; `refers_to` names the page that stores it, and size and digest
    are those of the full payload. Spaces and control characters of a url are percent-encoded.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("size > 0").select("archive", "size", start.alias("start"))
    stop = F.least(F.col("start") + split_bytes, F.col("size")).alias("stop")
    # A fixed number of tasks: by their few bytes, adaptive execution would put all splits into one.
    tasks = min(max(splits.count(), 1), MOST_TASKS)
    return splits.select("archive", "start", stop).repartition(tasks, "archive", "start").mapInArrow(_read, RECORDS)
