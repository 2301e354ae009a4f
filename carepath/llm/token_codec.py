"""Encoding texts to byte-level BPE token ids and decoding the ids again."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from carepath.llm.bpe import BpeModel, SpecialSplitter, WordMemory
from carepath.llm.tables import text_chunks, whole_text

# How byte-level vocabularies of this family cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Encodes texts of one task."""

    def __init__(self, model: BpeModel):
        self.model = model
        self.special = SpecialSplitter(model.special)
        self.memory = WordMemory(regex.compile(WORDS).findall, partial(model.encode_words, known={}))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        pieces, owners = self.special.split(texts)
        ids = [np.int32(self.model.special[p]).tobytes() if special else None for p, special in pieces]
        plain = [i for i, found in enumerate(ids) if found is None]
        for i, parts in zip(plain, self.memory.look_up([pieces[i][0] for i in plain])):
            ids[i] = b"".join(parts)
        return [np.frombuffer(b"".join(ids[a:b]), np.int32) for a, b in owners]


def encode_texts(docs: DataFrame, tokenizer: str, carry: list[str], text_col: str = "text") -> DataFrame:
    """The ``carry`` columns and ``ids``, the token ids of the whole text.

    ``tokenizer`` is the path of a byte-level BPE file, which the driver reads and sends to the tasks
    (its size is that of the vocabulary). Null and empty texts have no ids. Special strings of the
    vocabulary inside a text become their special ids. ``carry`` has no column ``ids``.
    """
    model = docs.sparkSession.sparkContext.broadcast(vars(BpeModel.from_file(tokenizer)))
    schema = docs.select(*carry).schema.add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(BpeModel(**model.value))
        for part in text_chunks(batches):
            ids = encoder.encode(part.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*part.column("carried").flatten(),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                names=[*carry, "ids"])

    return docs.select(F.struct(*carry).alias("carried"), whole_text(text_col).alias("text")).mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, tokenizer: str, carry: list[str]) -> DataFrame:
    """The ``carry`` columns and ``decoded``, the text that the ``ids`` column stands for.

    Bytes that form no valid UTF-8, as at a cut inside a character, become U+FFFD. Null ids give null.
    """
    model = tokens.sparkSession.sparkContext.broadcast(vars(BpeModel.from_file(tokenizer)))
    schema = tokens.select(*carry).schema.add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = model.value["pieces"]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else
                         b"".join(map(piece.get, ids.values.to_numpy().tolist(), repeat(b"")))
                         .decode("utf-8", "replace") for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carry), pa.array(texts, pa.string())],
                    names=[*carry, "decoded"])

    return tokens.select(*carry, "ids").mapInArrow(decode, schema)
