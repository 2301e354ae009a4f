"""Token counts of whole texts without encoding most of their words.

Once per vocabulary, every string that stands for a complete word is merged on its own; those that
end as one token are whole tokens. A word of a text that is one of them counts one, and only the
other words go through merging.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.bpe import BpeModel, SpecialSplitter, WordMemory
from carepath.llm.tables import text_chunks, whole_text

# Words of a lower-cased text; white space separates them and belongs to none.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def normalise(text: str) -> str:
    """Composed characters in lower case, each character by itself (no final sigma)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def find_words(text: str) -> list[str]:
    word = normalise(text).lstrip(" ")
    return [word] if word.isalpha() else WORDS.findall(word)


def whole_tokens(model: BpeModel) -> frozenset[str]:
    """Vocabulary strings that, as a word of their own, encode as exactly one token."""
    ends = set(model.last.tolist()) | set(model.merged.tolist())
    words = [piece for i, piece in model.pieces.items() if i in ends and piece]
    _, counts = model.merge(words)
    found = (w for w, n in zip(words, counts.tolist()) if n == 1)
    return frozenset(w.decode() for w in found if w.decode("utf-8", "ignore").encode() == w)


class Counter:
    """Counts the tokens of texts in one task."""

    def __init__(self, model: BpeModel, whole: frozenset[str]):
        self.model, self.whole = model, whole
        self.special = SpecialSplitter(model.special)
        self.memory = WordMemory(find_words, self._counts)

    def _counts(self, parts: list[list[str]]) -> Iterator[int]:
        rest = list(set().union(*parts).difference(self.whole))
        _, counts = self.model.merge([w.encode() for w in rest])
        merged = dict(zip(rest, counts.tolist()))
        return (sum(merged.get(w, 1) for w in part) for part in parts)

    def count(self, texts: list[str]) -> list[int]:
        pieces, owners = self.special.split(texts)
        counts = [1] * len(pieces)
        plain = [i for i, (_, special) in enumerate(pieces) if not special]
        for i, parts in zip(plain, self.memory.look_up([pieces[i][0] for i in plain])):
            counts[i] = sum(parts)
        return [sum(counts[a:b]) for a, b in owners]


def count_tokens(docs: DataFrame, tokenizer: str, carry: list[str], text_col: str = "text") -> DataFrame:
    """The ``carry`` columns and ``n_tokens``, the number of tokens of the whole text.

    ``tokenizer`` is the path of a lower-casing BPE file with word ends; the driver reads it and sends
    the tables to the tasks. Null and empty texts have no tokens; a special string inside a text is
    one token. ``carry`` has no column ``n_tokens``. Case and composition follow Python's Unicode
    version: a character newer than it, or changed since, can count otherwise than in a library built
    with another version.
    """
    model = BpeModel.from_file(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((vars(model), whole_tokens(model)))
    schema = docs.select(*carry).schema.add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, whole = shared.value
        counter = Counter(BpeModel(**fields), whole)
        for part in text_chunks(batches):
            counts = counter.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*part.column("carried").flatten(), pa.array(counts, pa.int64())],
                                             names=[*carry, "n_tokens"])

    return docs.select(F.struct(*carry).alias("carried"), whole_text(text_col).alias("text")).mapInArrow(count, schema)
