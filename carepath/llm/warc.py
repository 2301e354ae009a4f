"""WARC archives of web pages, each record compressed on its own with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, so it can be read without any
other file. A dictionary is trained on payloads of its own archive. Equal payloads are archived
once; further pages with the payload become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.tables import text_chunks

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that carries the archive's dictionary
ARCHIVE_SUFFIX = ".warc.zst"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_urn(page_id: int | None) -> str:
    """A record id that holds the page id: a version 8 UUID with its bits split around the marks.

    Without a page id it is a random UUID, which has version 4.
    """
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    high, low = divmod(page_id & 0xFFFFFFFFFFFFFFFF, 1 << 32)
    return f"<urn:uuid:{uuid.UUID(int=high << 96 | 0x8 << 76 | 0x2 << 62 | low)}>"


def page_of_urn(urn: str) -> int | None:
    name = uuid.UUID(urn.strip("<>"))
    if name.version == 4:
        return None
    bits = name.int
    page = bits >> 96 << 32 | bits & 0xFFFFFFFF
    return page - (1 << 64) if page >> 63 else page


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` names another page.

    The HTTP header in front of the payload states its full length in both kinds.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_urn(page_id),
        "WARC-Date": date,
        # A line break would end the header field.
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Refers-To": record_urn(refers_to) if revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP header and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def write_archive(out: BinaryIO, records: Iterable[bytes]) -> None:
    """Write the dictionary frame and then every record as a frame of its own.

    The first records, up to ``SAMPLE_BYTES``, train the dictionary; too few of them leave it empty.
    """
    records = iter(records)
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [r[:1 << 17] for r in held])
    except zstandard.ZstdError:
        trained = zstandard.ZstdCompressionDict(b"")
    content = trained.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained if content else None)
    for record in chain(held, records):
        out.write(packer.compress(record))


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """The records of an archive, read as a stream with the dictionary in front of it."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    content = source.read(size)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)
    rest = b""
    while rest or (rest := source.read(1 << 20)):
        frame = unpacker.decompressobj()
        pieces = [frame.decompress(rest)]
        while not frame.eof:
            more = source.read(1 << 20)
            if not more:
                raise ValueError("the archive ends inside a record")
            pieces.append(frame.decompress(more))
        rest = frame.unused_data
        yield b"".join(pieces)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of an archive folder: a local path, or a ``file``, ``hdfs``, ``s3``, ``s3a``,
    ``s3n``, ``gs`` or ``abfss`` address."""
    if ":/" not in uri:
        uri = f"file://{uri}"
    # Spark's names of S3 stores, which the Arrow file systems know under one name.
    return fs.FileSystem.from_uri("s3" + uri[3:] if uri.startswith(("s3a:", "s3n:")) else uri)


def archive_pages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  least_bytes: int = 0) -> DataFrame:
    """Write the pages as archives into the new ``folder`` and return ``path``, ``records``, ``bytes``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is the response and the others revisit it; null html
    is an empty payload. Ids are unique; a repeated row gives a repeated record. Pages without an id can't be referred to and are always responses. Each task
    writes one archive under a name of its own attempt and the result names only finished archives, so a
    task that runs twice does no harm. ``folder`` must be shared by all executors.
    """
    rows = pages.select(
        "page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    digests = rows.select(F.sha1("payload").alias("digest"), "page_id", F.octet_length("payload").alias("size"))
    shared = (digests.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.withColumn("digest", F.sha1("payload")).join(shared, "digest", "left").select(
        "page_id", "url", "payload",
        F.when((F.col("response") != F.col("page_id")) & (F.octet_length("payload") >= least_bytes),
               F.col("response")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}{ARCHIVE_SUFFIX}"
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for part in text_chunks(batches, "payload"):
                for row in part.to_pylist():
                    count += 1
                    yield format_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)

        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            write_archive(out, records())
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]})

    return rows.mapInArrow(write, "path string, records long, bytes long")


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Every record of the archives named in the ``path`` column.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (both of the full payload) and ``payload`` (null for a revisit). A response whose
    payload does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = open_store(uri)
                with store.open_input_stream(path, compression=None) as source:
                    yield from _batches(map(_row, read_archive(source)))

    return archives.select("path").mapInArrow(read, _SCHEMA)


_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _row(record: bytes) -> dict:
    fields, http, payload = parse_record(record)
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    length = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return {"page_id": page_of_urn(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_digest": digest,
            "refers_to": page_of_urn(fields["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(length.split(b": ")[1]), "payload": None if revisit else payload}


def _batches(rows: Iterator[dict], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len(row["payload"] or b"")
        if size >= most:
            yield pa.RecordBatch.from_pylist(held, _ARROW)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, _ARROW)
