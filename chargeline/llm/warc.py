"""Web archives: WARC records compressed one by one with a Zstandard dictionary.

Each task writes one archive file.  It trains a dictionary on its first records and
puts it into a skippable frame at the head of the file, so any record can be read
alone with what the file itself holds.  Every record is a frame of its own.

Records with equal payloads are archived once: the page with the least id is the
response, the others are ``revisit`` records that refer to it.  Payloads shorter than
``MIN_SHARED_BYTES`` are always archived in full.

Files are written by Spark's text sink, so its commit protocol keeps those of failed
or repeated attempts out, on every file system that Spark writes to.  The sink's line
separator is an empty skippable frame, which readers of the format pass over.

Edge cases: a NULL payload is empty; pages with equal payload and equal least id are
all responses; NULL ids come last, so a payload that only NULL ids hold has no
revisits.  A very large record adds only its start to the training.  Records too few or
too unlike to train on share the start of the first ones as their dictionary.  An empty
table gives an archive without records.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
# Dictionary size, the bytes it is trained on, and how much of one record these may hold.
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 2 << 20
RECORD_SAMPLE_BYTES = 128 << 10
LEVEL = 6
# Skippable frames: one number marks a dictionary; the empty one separates records.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
READ_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, "
    "payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, refers_to`` (NULL for responses).

    The payload of revisits is NULL.  Only the least id of each shared payload is
    joined back, and Spark splits a payload that fills much of the table.
    """
    records = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("_html")).select(
        "page_id",
        "url",
        F.encode("_html", "UTF-8").alias("payload"),
        F.octet_length("_html").cast("long").alias("payload_bytes"),
        F.sha2("_html", 256).alias("payload_digest"),
    )
    first = (
        records.where(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1")
        .select("payload_digest", "_first")
    )
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return records.join(first, "payload_digest", "left").select(
        "page_id",
        "url",
        F.when(~revisit, F.col("payload")).alias("payload"),
        "payload_bytes",
        "payload_digest",
        F.when(revisit, F.col("_first")).alias("refers_to"),
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _record(row: dict, archived_at: str) -> bytes:
    """One WARC record, headers and block."""
    page_id, refers_to, digest = row["page_id"], row["refers_to"], row["payload_digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id, digest)}",
        f"WARC-Date: {archived_at}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", row["url"]))
    if page_id is not None:
        headers.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(refers_to, digest)}",
            f"Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the sample; for few or unlike records, the start of the sample itself."""
    size = min(DICTIONARY_BYTES, sum(map(len, sample)) // 8)
    try:
        return zstandard.train_dictionary(size, sample, k=256, d=8, level=LEVEL)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[:size], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then every record."""
    first, held = [], 0
    for record in records:
        first.append(record)
        held += min(len(record), RECORD_SAMPLE_BYTES)
        if held >= TRAINING_BYTES:
            break
    if not first:
        return
    dictionary = _dictionary([record[:RECORD_SAMPLE_BYTES] for record in first])
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, first)
    yield from map(compressor.compress, records)


def write_archives(pages: DataFrame, path: str, archived_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as archives below ``path``, one file per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(row, archived_at) for batch in batches for part in _small(batch) for row in part.to_pylist())
        for frame in _frames(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], names=["frame"])

    frames = with_revisits(pages).mapInArrow(run, "frame BINARY")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _small(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, from its headers alone."""
    (magic,) = struct.unpack_from("<I", data, at)
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        return at + 8 + struct.unpack_from("<I", data, at + 4)[0]
    checksum = data[at + 4] & 4
    at += zstandard.frame_header_size(data[at : at + 18])
    last = 0
    while not last:
        header = int.from_bytes(data[at : at + 3], "little")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + (4 if checksum else 0)


def archive_records(content: bytes) -> Iterator[bytes]:
    """The records of one archive file, in order."""
    data, at = memoryview(content), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(data):
        end = _frame_end(data, at)
        (magic,) = struct.unpack_from("<I", data, at)
        if magic == DICTIONARY_MAGIC:
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8 : end])))
        elif magic == zstandard.MAGIC_NUMBER:
            yield decompressor.decompress(data[at:end])
        at = end


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]) if revisit else len(body),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest(),
        "payload": None if revisit else body,
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``.  Size and digest of responses are computed from the payload read.

    An archive is read by one task, which holds the compressed file and a few records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in archive_records(content.as_py()):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > TRAINING_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema(
        [("page_id", number), ("url", text), ("record_type", text), ("refers_to", number), ("payload_bytes", number)]
        + [("payload_digest", text), ("payload", pa.binary())]
    )
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, READ_SCHEMA)
