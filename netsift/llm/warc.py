"""WARC archives of web pages: a writer that stores equal payloads once, and a
reader that splits files at any byte.

Every record is a gzip member of its own. Tasks read byte ranges of the files:
each looks for the magic bytes of a member from its first byte on, takes a place
for a member only if a record header can be decoded there, and owns the records
that start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm.frames import utf8

# Smaller payloads are stored every time.
REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:%s>"


def _location(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of ``pages`` (page_id, url, html).

    Of equal payloads of REVISIT_BYTES or more, the one with the largest page_id
    is stored and refers_to is null; the others refer to it.
    """
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(stored, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when((F.length("payload") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("stored_id")),
               F.col("stored_id")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    # A header value is one line.
    target = "".join((url or "").splitlines())
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_ID % ('' if page_id is None else page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_ID % refers_to}", f"WARC-Profile: {_REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to one archive per task in ``folder``.

    Returns (path, bytes) of the archives once they are written. A file gets
    its name only when it is complete, and a repeated task replaces it.
    """
    def write(batches):
        part = TaskContext.get().partitionId()
        files, top = _location(folder)
        files.create_dir(top, recursive=True)
        path, draft = f"{top}/part-{part:06d}.warc.gz", f"{top}/.{uuid.uuid4().hex}"
        size = 0
        with files.open_output_stream(draft) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    size += out.write(record_bytes(*row))
        files.move(draft, path)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/part-{part:06d}.warc.gz"], "bytes": [size]})

    written = mark_revisits(pages).select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "path string, bytes bigint").collect()
    return pages.sparkSession.createDataFrame(written, "path string, bytes bigint")


class _Window:
    """A file read forwards, with the bytes from ``start`` on at hand."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        read = self.file.read(READ_BYTES)
        self.data += read
        return bool(read)

    def drop(self, n: int) -> None:
        self.data, self.start = self.data[n:], self.start + n


def _inflate(window: _Window) -> bytes | None:
    """The record in the member at the window's start, which then moves past it; None if there is none."""
    unpacker, at, parts, size = zlib.decompressobj(31), 0, [], 0
    while not unpacker.eof:
        if at == len(window.data) and not window.more():
            return None
        try:
            part = unpacker.decompress(window.data[at:at + READ_BYTES])
        except zlib.error:
            return None
        at = min(at + READ_BYTES, len(window.data))
        if size < 5 <= size + len(part) and not b"".join([*parts, part]).startswith(b"WARC/"):
            return None
        parts.append(part)
        size += len(part)
    window.drop(at - len(unpacker.unused_data))
    record = b"".join(parts)
    return record if record.startswith(b"WARC/") else None


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """The records whose members start in [start, end) of ``file``."""
    window = _Window(file, start)
    while window.start < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.drop(max(len(window.data) - len(MAGIC) + 1, 0))
            if not window.more():
                return
            continue
        window.drop(found)
        if window.start >= end:
            return
        at, held = window.start, window.data
        record = _inflate(window)
        if record is None:  # these bytes stood inside a member
            window.data = window.data or held
            window.drop(1)
        elif at < end:
            yield record


def parse_record(record: bytes) -> dict:
    """page_id, url, payload, payload_bytes, payload_digest, record_type and refers_to of a record.

    Length and digest are those of the payload as read. Only a revisit, which has no
    payload of its own, takes them from its headers.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    if fields["WARC-Type"] == "revisit":
        length = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
        size, payload = int(length.split(b": ")[1]), None
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload": payload,
            "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To"))}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """One row per record of ``archives`` (path, bytes); tasks read ``split_bytes`` each.

    Returns page_id, url, payload (null for a revisit, or if not asked for),
    payload_bytes, payload_digest (SHA-1 in hex), record_type and refers_to.
    """
    def read(batches):
        for batch in batches:
            for path, start, end in zip(*(batch[c].to_pylist() for c in ("path", "start", "end"))):
                files, inner = _location(path)
                with files.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in records_in(file, start, end):
                        row = parse_record(record)
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row["payload"] or b"") + 200
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    ranges = archives.where("bytes > 0").select("path", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + split_bytes)
    # A task for each range, however few rows name them.
    splits = archives.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    return ranges.repartition(int(splits), "path", "start").mapInArrow(
        read, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint")


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and list the records that read back.

    A null html is an empty payload. Rows that repeat a stored page_id and its
    payload are all responses.
    """
    return read_archives(write_archives(pages, folder), with_payload=False).drop("url", "payload")
