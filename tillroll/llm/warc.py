"""Web archives (WARC): a writer and a splittable reader, both run by tasks.

Every record is one gzip member, so an archive can be read from the middle. A
reading task scans a byte range for the gzip magic, checks each candidate by
decoding its first bytes, and owns the records that start inside its range, to
their end, even where that lies beyond. Every record so has exactly one owner.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
#: Bytes a task reads at a time.
READ_BYTES = 1 << 16
#: An empty gzip member; readers see no data in it.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as text: a response with its payload, or a revisit that
    names the record holding an equal payload and keeps only the headers."""
    name = f"urn:x-page:{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:x-page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(data: bytes, level: int) -> bytes:
    """A gzip member without its last byte, which is zero (it is the top byte
    of the length). Longer data gets an empty member behind it to keep that so."""
    packer = zlib.compressobj(level, wbits=31)
    member = packer.compress(data) + packer.flush()
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 4, date: str | None = None) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``).

    The payload is the html in UTF-8 (null: empty). Of records with equal
    payloads of at least ``min_revisit_bytes`` bytes, that with the smallest
    ``page_id`` is a response and the others revisit it. Spark's text writer
    commits the files, so they may go to any file system it knows and a task
    that is run twice leaves one copy: records are written as lines that end
    in the zero byte with which every gzip member ends anyway.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"))
    keys = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(first.drop("n"), "digest").where("page_id > refers_to").distinct()
    linked = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (record(*(x.as_py() for x in row), date) for row in zip(*batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array([_member(r, level) for r in records], pa.binary())], ["member"])

    members = linked.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


class _Source:
    """Sequential reading of a file from an offset, with a look at what follows."""

    def __init__(self, path: str, start: int):
        system, name = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
        self.file = system.open_input_file(name)
        self.file.seek(start)
        self.at, self.held = start, b""

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.held += data
        return bool(data)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]


def _starts_record(source: _Source) -> bool:
    """Whether the candidate at the front decodes to the start of a record."""
    while len(source.held) < 4096 and source.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(source.held[:4096], 7) == b"WARC/1."
    except zlib.error:
        return False


def members(path: str, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in bytes ``start`` to ``end``."""
    source = _Source(path, start)
    with source.file:
        while source.at < end:
            found = source.held.find(MAGIC)
            if found < 0:
                source.skip(max(0, len(source.held) - len(MAGIC) + 1))
                if not source.more():
                    return
                continue
            source.skip(found)
            if source.at >= end:
                return
            if not _starts_record(source):
                source.skip(1)
                continue
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                parts.append(unpacker.decompress(source.held))
                source.skip(len(source.held) - len(unpacker.unused_data))
                if not unpacker.eof and not source.more():
                    raise ValueError(f"{path}: the record before byte {source.at} is cut off")
            yield b"".join(parts)


def parse(data: bytes) -> dict:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


RECORDS = pa.schema(
    [(n, pa.string()) for n in ("record_type", "record_id", "refers_to", "target_uri")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, split_bytes: int = 16 << 20) -> DataFrame:
    """Records of all archives in ``folder``, read by byte ranges.

    For a revisit, length and digest are those of the payload it stands for.
    Other record types come back with what their headers hold. Without any
    record the result is empty.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    schema = RECORDS if with_payload else RECORDS.remove(len(RECORDS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for data in members(path, start, start + split_bytes):
                    rows.append(parse(data))
                    size += len(data)
                    if not with_payload:
                        del rows[-1]["payload"]
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary' if f.type == pa.binary() else 'string'}" for f in schema)
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, types)


def archive_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives and list what they hold.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    as read back, one row per input row (repeated rows too). ``folder``
    defaults to a new one under the shared checkpoint folder.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    write_archives(pages, folder, min_revisit_bytes)
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)").alias
    return read_archives(pages.sparkSession, folder, with_payload=False).select(
        page("record_id")("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to")("refers_to")
    )
