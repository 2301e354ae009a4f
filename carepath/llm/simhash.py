"""SimHash near-duplicates: fingerprints of word shingles, linked through a Gray-order index.

Fingerprints that differ in at most ``distance`` bits agree in one of ``distance + 1`` blocks of
bits, so each fingerprint is sent to one part of the index per block. Within a part, fingerprints
lie in Gray order, where neighbours share most bits. Upper nodes hold the bits that all fingerprints
below them share; a search adds up the differences on its way down and leaves a whole group as soon
as they exceed the distance, or when the group already belongs to the searcher's component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepath.llm.components import connected_components, unite
from carepath.llm.tables import shuffle_partitions, text_chunks, written

HASH_SEED = 42
FANOUT = 8
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_PLACES = np.arange(8) * 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half of the shingle hashes have it set.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else (words,)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(run), HASH_SEED) for run in runs], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8) + _PLACES
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``bits`` (the fingerprint as a signed long) and the ``carry`` columns of every row.

    Null text counts as empty.
    """
    schema = StructType().add("id", "long").add("bits", "long")
    for field in docs.select(*carry).schema:
        schema.add(field)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            found = np.array([simhash(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(found.view(np.int64)), *(part.column(c) for c in carry)], names=schema.names)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col(id_col).cast("long").alias("id"), text, *carry).mapInArrow(measure, schema)


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints of one part, grouped by key and in Gray order, under nodes of shared bits.

    Level 0 nodes are the fingerprints themselves; a node above stands for up to ``FANOUT`` nodes
    below it. ``fixed`` are the bits on which all fingerprints of a node agree and ``pattern`` their
    values. Only fingerprints of one key are compared.
    """

    def __init__(self, keys: np.ndarray, bits: np.ndarray, distance: int):
        self.order = np.lexsort((gray_rank(bits), keys))
        self.bits, keys = bits[self.order], keys[self.order]
        self.distance = distance
        n = len(bits)
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[edges, n])
        self.first, self.last = np.repeat(edges, sizes), np.repeat(edges + sizes - 1, sizes)
        self.label = np.arange(n)
        ones, zeros = self.bits, ~self.bits
        self.levels = [(np.full(n, _ALL), self.bits)]
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            self.levels.append((ones | zeros, ones))

    def link(self) -> np.ndarray:
        """Label every fingerprint with the smallest position in its component of this part.

        Searches start with few fingerprints and go on with ever more at a time, so that the members
        of a large group are united early and later searches pass by it.
        """
        n, start, size = len(self.bits), 0, 4
        turns = np.random.default_rng(0).permutation(n)
        while start < n:
            self._search(np.sort(turns[start:start + size]))
            start, size = start + size, min(2 * size, 1 << 15)
        return self.label

    def _search(self, who: np.ndarray) -> None:
        spans = self._uniform_labels()
        top = len(self.levels) - 1
        width = FANOUT ** top
        # A key's fingerprints lie side by side; the highest level has one node.
        nodes, seen, known = np.zeros(len(who), np.int64), np.zeros(len(who), np.int64), np.zeros(len(who), np.uint64)
        for level in range(top, -1, -1):
            fixed, pattern = self.levels[level]
            fresh = fixed[nodes] & ~known
            seen = seen + np.bitwise_count((self.bits[who] ^ pattern[nodes]) & fresh)
            low, high = spans[level]
            own = self.label[who]
            keep = (seen <= self.distance) & ~((low[nodes] == own) & (high[nodes] == own))
            keep &= (nodes * width <= self.last[who]) & ((nodes + 1) * width > self.first[who])
            who, nodes, seen = who[keep], nodes[keep], seen[keep]
            known = fixed[nodes]
            if level:
                width //= FANOUT
                who, seen, known = (np.repeat(x, FANOUT) for x in (who, seen, known))
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = nodes < len(self.levels[level - 1][0])
                who, nodes, seen, known = who[real], nodes[real], seen[real], known[real]
        unite(self.label, who, nodes)

    def _uniform_labels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Smallest and largest label below every node; equal ones mean one component."""
        spans = [(self.label, self.label)]
        for _ in self.levels[1:]:
            low, high = spans[-1]
            starts = np.arange(0, len(low), FANOUT)
            spans.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))
        return spans


def _block_keys(bits: Column, start: int, width: int, pieces: int, tag: Column | None = None) -> Column:
    """Hashes of ``pieces`` nearly equal blocks of ``width`` bits from bit ``start`` on."""
    cuts = [start + width * i // pieces for i in range(pieces + 1)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        block = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << min(high - low, 63)) - 1))
        keys.append(F.xxhash64(*([tag] if tag is not None else []), F.lit(low), block))
    return F.array(*keys)


def near_fingerprint_links(nodes: DataFrame, distance: int = 3, hot: int = 1 << 18) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``bits`` differ in at most ``distance`` bits.

    ``nodes`` holds distinct fingerprints. The links of one index part form stars, so their number
    stays in proportion to the fingerprints. A block value that more than ``hot`` fingerprints share
    is divided again: two close fingerprints must also agree in one of ``distance + 1`` pieces of
    all their bits rotated by half a block.
    """
    pieces = distance + 1
    spread = nodes.select("node", "bits", F.explode(_block_keys(F.col("bits"), 0, 64, pieces)).alias("key"))
    many = spread.groupBy("key").count().where(F.col("count") > hot).select("key")
    if not many.isEmpty():
        half = 32 // pieces
        turned = F.shiftleft("bits", half).bitwiseOR(F.shiftrightunsigned("bits", 64 - half))
        crowded = spread.join(many, "key", "left_semi").select(
            "node", "bits", F.explode(_block_keys(turned, 0, 64, pieces, F.col("key"))).alias("key"))
        spread = spread.join(many, "key", "left_anti").unionByName(crowded)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        node, bits, key = (table.column(c).to_numpy() for c in ("node", "bits", "key"))
        index = GrayIndex(key, bits.view(np.uint64), distance)
        root, node = index.link(), node[index.order]
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])],
                                         names=["a", "b"])

    parts = shuffle_partitions(nodes.sparkSession)
    return spread.repartition(parts, "key").mapInArrow(search, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id``, ``bits`` and ``component_id`` of every row of ``docs``.

    Rows link if their fingerprints differ in at most ``distance`` bits; ``component_id`` is the
    smallest id reachable over links, the row's own if it has none. Equal texts share a fingerprint,
    which enters the index once. Rows without an id link with nothing and get no component; repeated
    rows get equal results.
    """
    rows = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = written(rows.where("id IS NOT NULL").groupBy("bits").agg(F.min("id").alias("node")), "nodes")
    merged = connected_components(near_fingerprint_links(nodes, distance))
    named = nodes.join(merged, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return (rows.join(named, "bits", "left")
            .select("id", "bits", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each SimHash group, one that has the smallest ``doc_id``.

    Columns stay as they are. Rows without a ``doc_id`` stay. Different texts under one ``doc_id`` are
    judged each by itself.
    """
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    rows = written(fingerprints(keyed, shingle, carry=("_text_hash",)), "fingerprints").where("id IS NOT NULL")
    rows = rows.select(F.col("id").alias("doc_id"), "_text_hash", "bits")
    # An id can stand on several fingerprints, so these are linked by their own bits.
    nodes = written(rows.groupBy(F.col("bits").alias("node")).agg(F.min(F.struct("doc_id", "_text_hash")).alias("first")),
                    "nodes")
    merged = connected_components(near_fingerprint_links(nodes.select("node", F.col("node").alias("bits")), distance))
    chosen = (nodes.join(merged, "node", "left").groupBy(F.coalesce("component", "node"))
              .agg(F.min("first").alias("first")).select("first.*"))
    key = ["doc_id", "_text_hash"]
    texts = written(rows.groupBy(*key).count(), "texts")
    kept = keyed.join(texts.join(chosen, key, "left_anti"), key, "left_anti")
    repeated = texts.where("count > 1")
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(
            kept.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(*docs.columns)
