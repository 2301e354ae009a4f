"""Benchmark decontamination: documents that contain a test item with a few of its characters edited.

An item with an error budget of k edits is split into k + 1 pieces; wherever the item occurs within
its budget, one piece is there unchanged. All pieces are searched at once, and each hit is verified
with Myers' bit-parallel edit distance, first for the piece with its neighbour and then for ever
larger parts of the item, so that chance hits end early. Any n neighbouring pieces of a true
occurrence that hold its unchanged piece at some level have at most n - 1 edits, which makes the
early ends safe.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.tables import text_chunks

ERROR_SHARE = 0.08
# Characters of test items that are searched in one pass over the documents.
BLOCK_CHARACTERS = 8 << 20


def normalise(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def best_distance(pattern_masks: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between a pattern and any part of ``text`` (Myers 1999).

    ``pattern_masks`` has for each character the bits of its places in the pattern.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best = full, 0, length, length
    mask = pattern_masks.get
    for char in text:
        equal = mask(char, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (~(horizontal | plus) & full), plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up = up << 1 & full
        plus, minus = (down << 1 & full) | (~(vertical | up) & full), up & vertical
    return best


@dataclass(frozen=True)
class Part:
    """Characters ``start`` to ``end`` of an item, made of ``pieces`` pieces."""

    start: int
    end: int
    pieces: int
    masks: dict[str, int]

    @classmethod
    def of(cls, text: str, start: int, end: int, pieces: int) -> Part:
        masks: dict[str, int] = {}
        for i, char in enumerate(text[start:end]):
            masks[char] = masks.get(char, 0) | 1 << i
        return cls(start, end, pieces, masks)

    def distance(self, text: str, origin: int) -> int:
        """Edits of this part in ``text`` if the item starts about at ``origin``."""
        slack = self.pieces - 1
        near = text[max(origin + self.start - slack, 0):max(origin + self.end + slack, 0)]
        return best_distance(self.masks, self.end - self.start, near)


def split_item(text: str, edits: int) -> list[tuple[int, int, list[Part]]]:
    """Start and end of each of ``edits + 1`` pieces, and the parts that enclose it, smallest first."""
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    found: list[tuple[int, int, list[Part]]] = []

    def halve(first: int, last: int, around: list[Part]) -> None:
        if last - first == 1:
            found.append((cuts[first], cuts[last], around))
            return
        middle = (first + last) // 2
        inner = [Part.of(text, cuts[first], cuts[last], last - first), *around]
        halve(first, middle, inner)
        halve(middle, last, inner)

    halve(0, edits + 1, [])
    return found


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether the part of ``text`` neither starts nor ends inside a word."""
    return not (text[max(start - 1, 0):start].isalnum() and text[start].isalnum()
                or text[end:end + 1].isalnum() and text[end - 1].isalnum())


class ItemSearch:
    """All pieces of a block of test items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list] = {}
        for item, text in items:
            for start, end, parts in split_item(text, int(len(text) * error_share)):
                places.setdefault(text[start:end], []).append((item, end, parts))
        for piece, where in places.items():
            self.pieces.add_word(piece, where)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items within their error budget in the normalised ``text``, with the edits where first found."""
        found: dict[int, int] = {}
        if not len(self.pieces):
            return found
        for last, where in self.pieces.iter(text):
            for item, end, parts in where:
                if item in found or not parts and not stands_alone(text, last + 1 - end, last + 1):
                    continue
                edits = 0
                for part in parts:
                    edits = part.distance(text, last + 1 - end)
                    if edits >= part.pieces:
                        break
                else:
                    found[item] = edits
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of about ``BLOCK_CHARACTERS``, one block on the driver at a time."""
    held, size = [], 0
    for row in items.toLocalIterator():
        text = normalise(row.text or "")
        if text:
            held.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield held
            held, size = [], 0
    yield held


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every test item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Case and white space
    don't count. An item is found if at most ``error_share`` of its characters are edited; ``edits`` is
    their number at the first place found. Items too short for an edit must not start or end inside a
    word, so that ``not`` is not found in ``nothing``. Items and documents that are null or blank match nothing. Items are searched
    in blocks of bounded size, each against all documents; repeated documents give repeated rows.
    """
    schema = "doc_id long, item_id long, edits int"
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    results = []
    for block in _blocks(items.select("item_id", "text")):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemSearch(shared.value, error_share)
            for part in text_chunks(batches):
                found = [(doc, item, edits)
                         for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                         for item, edits in finder.find(normalise(text)).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in found], kind)
                     for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "edits"])

        results.append(rows.mapInArrow(search, schema))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``docs`` without the documents that contain a test item; columns stay as they are.

    Documents are told apart by id and text, so missing and shared ids do no harm.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    leaks = find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), items, error_share)
    leaks = leaks.select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)
