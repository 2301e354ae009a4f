"""Token ids of documents in binary files from which single documents can be read.

A file holds the ids of its documents as little-endian 32-bit numbers, each document in a Zstandard frame
of its own (very long ones in several). A last frame lists the documents, and a seek table at the end, in
the public seekable Zstandard format, gives the size and checksum of every frame. So a reader fetches the
table and decompresses only the documents it wants, while any Zstandard tool can still unpack the file.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm.bpe import BpeModel, WordMemory
from carepath.llm.tables import shuffle_partitions, text_chunks, whole_text
from carepath.llm.token_counts import find_words
from carepath.llm.warc import open_store

SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80  # says that the seek table has checksums
FRAME_BYTES = 1 << 28  # ids of longer documents go on in a further frame
FILE_SUFFIX = ".ids.zst"
LEVEL = 3
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("frame", "<i8"), ("size", "<i8")])


class LibraryEncoder:
    """Encodes texts as the tokenizers library does, every distinct part between spaces once per task.

    Parts in Latin letters, for which all versions of Unicode agree, are merged in bulk; the library itself
    encodes all others and the vocabulary's special strings.
    """

    _plain = re.compile(r"[^<\u0250-\U0010ffff]*")

    def __init__(self, specification: str, model: BpeModel):
        self.specification, self.model = specification, model
        self.words: dict[str, bytes] = {}
        self.memory = WordMemory(str, self._ids)

    @cached_property
    def library(self) -> Tokenizer:
        """Loaded only by tasks that need it, as that takes as long as encoding some megabytes."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        library = Tokenizer.from_str(self.specification)
        library.no_truncation()
        library.no_padding()
        return library

    def _ids(self, parts: list[str]) -> Iterator[bytes]:
        plain = list(filter(self._plain.fullmatch, parts))
        if len(plain) == len(parts):
            return self.model.encode_words(list(map(find_words, parts)), self.words)
        found = dict(zip(plain, self.model.encode_words(list(map(find_words, plain)), self.words)))
        rest = [part for part in parts if part not in found]
        found.update((part, np.array(e.ids, "<u4").tobytes()) for part, e in
                     zip(rest, self.library.encode_batch(rest, add_special_tokens=False)))
        return map(found.__getitem__, parts)

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(parts) for parts in self.memory.look_up(texts)]


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def write_token_file(out: BinaryIO, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents, given by id and the bytes of their token ids; returns how many documents and ids."""
    packer = zstandard.ZstdCompressor(level=LEVEL)
    entries, listed, size = array("I"), array("q"), 0

    def add(data: bytes) -> None:
        frame = packer.compress(data)
        out.write(frame)
        entries.extend((len(frame), len(data), _checksum(data)))

    for doc_id, ids in documents:
        listed.extend((doc_id or 0, doc_id is not None, len(entries) // 3, len(ids)))
        size += len(ids)
        for start in range(0, max(len(ids), 1), FRAME_BYTES):
            add(ids[start:start + FRAME_BYTES])
    add(listed.tobytes())
    out.write(struct.pack("<II", SEEK_TABLE_MAGIC, 4 * len(entries) + 9) + entries.tobytes())
    out.write(struct.pack("<IBI", len(entries) // 3, CHECKSUMS, SEEKABLE_MAGIC))
    return len(listed) // 4, size // 4


class TokenFile:
    """Reads the documents of an open token file, which must allow seeking."""

    def __init__(self, source: BinaryIO):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        frames, kind, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or kind != CHECKSUMS:
            raise ValueError("this is no token file with a seek table")
        source.seek(end - 9 - frames * _ENTRY.itemsize)
        self.frames = np.frombuffer(source.read(frames * _ENTRY.itemsize), _ENTRY)
        self.places = np.cumsum(self.frames["packed"], dtype=np.int64) - self.frames["packed"]
        self.listed = np.frombuffer(self._frame(frames - 1), _DOCUMENT)

    def _frame(self, number: int) -> bytes:
        if self.source.tell() != self.places[number]:
            self.source.seek(int(self.places[number]))
        entry = self.frames[number]
        data = zstandard.ZstdDecompressor().decompress(self.source.read(int(entry["packed"])), int(entry["size"]))
        if len(data) != entry["size"] or _checksum(data) != entry["checksum"]:
            raise ValueError(f"frame {number} is damaged")
        return data

    def __len__(self) -> int:
        return len(self.listed)

    def document(self, number: int) -> tuple[int | None, bytes]:
        """Id of the document at this place of the file, and the bytes of its token ids."""
        row = self.listed[number]
        last = int(row["frame"]) + max(-(-int(row["size"]) // FRAME_BYTES), 1)
        ids = b"".join(map(self._frame, range(int(row["frame"]), last)))
        return (int(row["doc_id"]) if row["known"] else None), ids

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of the documents with this id; no other document is decompressed."""
        places = np.flatnonzero((self.listed["doc_id"] == doc_id) & (self.listed["known"] == 1))
        return [np.frombuffer(self.document(int(i))[1], "<u4") for i in places]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None,
                      text_col: str = "text") -> DataFrame:
    """Encode ``docs`` and write their token ids into the new ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a lower-casing BPE file with word ends, which the driver reads. ``end_id`` is put after every
    document. Null text counts as empty; documents without an id come first, and those that share one stand
    side by side in the order of their texts. Each part of the order becomes one file under a name of its
    own attempt. Returns ``part``, ``path``, ``documents`` and ``ids`` of the finished files, so write the
    result once and read it from there. ``folder`` must be shared by all executors.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast((file.read(), vars(BpeModel.from_file(tokenizer))))
    end = b"" if end_id is None else struct.pack("<I", end_id)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
            .repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = text_chunks(batches)
        first = next(parts, None)
        if first is None:
            return
        context = TaskContext.get()
        specification, fields = shared.value
        encoder = LibraryEncoder(specification, BpeModel(**fields))

        def documents() -> Iterator[tuple[int | None, bytes]]:
            part = first
            while part is not None:
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    yield doc_id, ids + end
                part = next(parts, None)

        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}{FILE_SUFFIX}"
        with store.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20) as out:
            count, ids = write_token_file(out, documents())
        yield pa.RecordBatch.from_pydict({"part": [context.partitionId()], "path": [f"{folder}/{name}"],
                                          "documents": [count], "ids": [ids]})

    return rows.mapInArrow(write, "part long, path string, documents long, ids long")


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the files listed in ``files``: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of token ids before the document, over all files in their order; ``ids`` are the
    bytes of its little-endian 32-bit ids. Damaged frames are an error.
    """
    # One row for each file, so the running total is small work.
    before = F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).cast("long").alias("start"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in (tuple(row.values()) for batch in batches for row in batch.to_pylist()):
            store, name = open_store(path)
            with store.open_input_file(name) as source:
                tokens, held, size = TokenFile(source), [], 0
                for number in range(len(tokens)):
                    doc_id, ids = tokens.document(number)
                    held.append((doc_id, start, ids))
                    start += len(ids) // 4
                    size += 40 + len(ids)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    parts = shuffle_partitions(files.sparkSession)
    return placed.repartition(parts, "path").mapInArrow(read, "doc_id long, start long, ids binary")
