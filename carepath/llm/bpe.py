"""Byte-pair encoding in numpy: many words are merged together, round by round.

The symbols of all words lie in one flat array. In each round every word finds its lowest-ranked
adjacent pair by binary search over the sorted pair keys of the merge table and merges all of that
pair's occurrences; words without a known pair are finished.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import regex

_NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for code points from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class BpeModel:
    """Merge table and vocabulary of a byte-level BPE tokenizer file.

    ``pairs`` are sorted keys (left id, right id in one number) with ``ranks`` and ``merged`` ids
    beside them. ``first`` and ``last`` are the ids of single bytes inside and at the end of a word.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pieces: dict[int, bytes]
    special: dict[str, int]
    word_end: str

    @classmethod
    def from_file(cls, path: str) -> BpeModel:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, word_end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        chars = byte_characters()
        octet = {c: b for b, c in chars.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(octet[c] for c in (t.removesuffix(word_end) if word_end else t))
                  for t, i in vocab.items() if t not in special}
        return cls(keys[order], order.astype(np.int64), merged[order],
                   np.array([vocab[chars[b]] for b in range(256)], np.int64),
                   np.array([vocab[chars[b] + word_end] for b in range(256)], np.int64),
                   pieces | {i: t.encode() for t, i in special.items()}, special, word_end)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair, by binary search over the sorted keys."""
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == keys, self.ranks[at], _NO_PAIR), self.merged[at]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word.

        Words are byte strings; an empty one has no ids.
        """
        counts = np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        text = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.first[text], np.cumsum(sizes)[sizes > 0] - 1
        symbols[ends] = self.last[text[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks, merged = np.full(len(text), _NO_PAIR), np.zeros(len(text), np.int64)
        fresh = np.ones(len(text), bool)
        done_symbols, done_words = [], []
        while len(symbols):
            look = np.flatnonzero(fresh[:-1] & (word[:-1] == word[1:]))
            ranks[fresh] = _NO_PAIR
            ranks[look], merged[look] = self._look_up(symbols[look], symbols[look + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(word)]))
            keep = lowest != _NO_PAIR
            done_symbols.append(symbols[~keep])
            done_words.append(word[~keep])
            hits = np.flatnonzero(keep & (ranks == lowest))
            # Of overlapping pairs, as in a run of one letter, every second one merges.
            runs = np.r_[True, np.diff(hits) != 1][:len(hits)]
            hits = hits[(hits - np.maximum.accumulate(np.where(runs, hits, 0))) % 2 == 0]
            symbols[hits] = merged[hits]
            fresh[:] = False
            fresh[hits] = fresh[np.maximum(hits, 1) - 1] = True
            keep[hits + 1] = False
            symbols, word, ranks, merged, fresh = (x[keep] for x in (symbols, word, ranks, merged, fresh))
        if done_words:
            symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
            symbols = symbols[np.argsort(word, kind="stable")]
            counts += np.bincount(word, minlength=len(words))
        return symbols.astype(np.int32), counts

    def encode_words(self, parts: list[list[str]], known: dict[str, bytes], most: int = 500_000) -> Iterator[bytes]:
        """The ids of each list of words as bytes; words that are not ``known`` yet are merged and added to it."""
        if len(known) > most:
            known.clear()
        words = list(set().union(*parts).difference(known))
        ids, counts = self.merge([w.encode() for w in words])
        flat, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        known.update((w, flat[a:b]) for w, a, b in zip(words, [0, *ends], ends))
        return (known[part[0]] if len(part) == 1 else b"".join(map(known.__getitem__, part)) for part in parts)


class SpecialSplitter:
    """Cuts a text at the special strings of a vocabulary."""

    def __init__(self, special: dict[str, int]):
        strings = sorted(special, key=len, reverse=True)
        self.strings = special
        self.pattern = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None

    def split(self, texts: list[str]) -> tuple[list[tuple[str, bool]], list[tuple[int, int]]]:
        """All pieces, each with whether it is a special string, and the range of pieces of each text."""
        pieces, owners = [], []
        for text in texts:
            start = len(pieces)
            if self.pattern is None or not any(s in text for s in self.strings):
                pieces.append((text, False))
            else:
                pieces.extend((p, p in self.strings) for p in self.pattern.split(text) if p)
            owners.append((start, len(pieces)))
        return pieces, owners


class WordMemory:
    """Values of the space-separated parts of texts, worked out once per task and distinct part.

    A word never reaches over a space between two characters that are not white space, so a text can
    be cut there and handled part by part. ``find`` cuts a part into words, and ``value`` turns the
    words of each new part into what is remembered. The memory starts anew beyond ``most`` parts.
    """

    _cut = regex.compile(r"(?<=\S) (?=\S)")

    def __init__(self, find, value, most: int = 500_000):
        self.find, self.value, self.most = find, value, most
        self.known: dict = {}
        self.blank: set = set()  # parts that are empty or have white space at an end

    def look_up(self, texts: list[str]) -> list[Iterable]:
        """For every text the remembered values of its parts, in order."""
        if len(self.known) > self.most:
            self.known, self.blank = {}, set()
        parts = [self._first_apart(text.split(" ")) for text in texts]
        new = set().union(*parts).difference(self.known)
        self.blank.update(filter(self._has_blank_end, new))
        uneven = [i for i, part in enumerate(parts) if not self.blank.isdisjoint(part)] if self.blank else []
        for i in uneven:
            parts[i] = self._first_apart(self._cut.split(texts[i]))
        more = set().union(*(parts[i] for i in uneven)).difference(self.known)
        self.blank.update(filter(self._has_blank_end, more))
        new = list(new | more)
        self.known.update(zip(new, self.value([
            self.find(part[0] if isinstance(part, tuple) else " " + part) for part in new])))
        return [map(self.known.__getitem__, p) for p in parts]

    @staticmethod
    def _has_blank_end(part: str | tuple[str]) -> bool:
        text = part if isinstance(part, str) else part[0]
        return not text or text.strip() != text

    @staticmethod
    def _first_apart(parts: list) -> list:
        parts[0] = (parts[0],)  # the only part without a space before it
        return parts
