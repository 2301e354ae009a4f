"""Sharding: documents go to shards of nearly equal bytes, with equal texts side by side.

Texts are ordered by a hash. A size-weighted sample of the hashes gives quantile boundaries that cut
the order into many ranges; the exact bytes of every range are counted, and overfull ranges are cut
again. Groups of equal texts that are themselves larger than a range are taken out first. Ranges and
groups are then packed into shards, largest first, so only a table of ranges reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carepath.llm.tables import whole_text, written

RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 2_000_000
SAMPLES_PER_RANGE = 16


def _sampled_splitters(rows: DataFrame, total: int, ranges: int, turn: int) -> np.ndarray:
    """Quantiles of ``key`` from a sample that takes each row with a chance in proportion to its size."""
    chance = F.col("size") * (SAMPLES_PER_RANGE * ranges / max(total, 1))
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit(turn)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(draw < chance).select("key").toArrow().column("key").to_numpy()
    return np.unique(np.quantile(sample, np.arange(1, ranges) / ranges, method="nearest")) if len(sample) else sample


def _with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Adds ``part``, the number of the range that holds ``key``; splitters begin their range."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(splitters, batch.column("key").to_numpy(), side="right")
            yield batch.append_column("part", pa.array(part.astype(np.int64)))

    return rows.mapInArrow(place, StructType([*rows.schema, StructField("part", LongType())]))


def _size_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def pack(sizes: list[tuple[int, int]], shards: int) -> list[int]:
    """Shard of each item of (bytes, rows), largest first into the shard with the fewest bytes so far."""
    held, out = [(0, 0, s) for s in range(shards)], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][0], -sizes[i][1], i)):
        size, count, shard = min(held)
        held[held.index((size, count, shard))] = (size + sizes[i][0], count + sizes[i][1], shard)
        out[i] = shard
    return out


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``docs`` has ``doc_id`` and ``text``. ``size`` is the text's UTF-8 bytes plus 1, with null text as
    empty. Shards get nearly equal total sizes. Equal texts share a shard, unless together they exceed a
    shard's fair part; then they are divided. ``slot`` numbers the rows of a shard from 0 without gaps.
    Repeated rows are separate documents.
    """
    text = whole_text()
    rows = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    whole = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count("*").alias("rows")).first()
    ranges = max(RANGES_PER_SHARD * shards, whole.rows // ROWS_PER_RANGE)
    most = max(whole.bytes // ranges, 1)

    # At most ``ranges`` groups of equal texts can be larger than ``most``.
    groups = _size_by(rows, "key").where(F.col("bytes") > most).collect()
    pieces = {g.key: -(-g.bytes // most) for g in groups}
    few = [F.lit(g.key) for g in groups]
    is_large = F.col("key").isin(few) if few else F.lit(False)
    rest = rows.where(~is_large)
    splitters = _sampled_splitters(rest, whole.bytes, ranges, 0)
    for turn in range(1, 20):
        parts = {r.part: r for r in _size_by(_with_range(rest, splitters), "part").collect()}
        overfull = [p for p, r in parts.items() if r.bytes > 2 * most]
        if not overfull:
            break
        inside = _with_range(rest, splitters).where(F.col("part").isin(overfull)).drop("part")
        size = sum(parts[p].bytes for p in overfull)
        splitters = np.union1d(splitters, _sampled_splitters(inside, size, 2 * -(-size // most), turn))

    # A large group is cut by document; its cuts stay in one shard while the group fits there.
    own = F.create_map(*[x for k, n in pieces.items() for x in (F.lit(k), F.lit(n))]) if pieces else None
    ranged = _with_range(rest, splitters).withColumn("cut", F.lit(0).cast("long"))
    if own is not None:
        order = {k: -1 - i for i, k in enumerate(pieces)}
        number = F.create_map(*[x for k, n in order.items() for x in (F.lit(k), F.lit(n).cast("long"))])
        ranged = ranged.union(rows.where(is_large).select(
            "*", number[F.col("key")].alias("part"),
            F.pmod(F.xxhash64("doc_id"), own[F.col("key")]).cast("long").alias("cut")))
    placed = written(ranged, "ranges")
    cuts = sorted(_size_by(placed, "part", "cut").collect(), key=lambda r: (r.part, r.cut))
    units: dict[tuple[int, int], list[int]] = {}
    together = {p: sum(r.bytes for r in cuts if r.part == p) <= whole.bytes / shards for p in {r.part for r in cuts if r.part < 0}}
    for i, r in enumerate(cuts):
        units.setdefault((r.part, 0 if together.get(r.part, True) else r.cut), []).append(i)
    chosen = pack([(sum(cuts[i].bytes for i in unit), sum(cuts[i].rows for i in unit)) for unit in units.values()], shards)
    filled, table = [0] * shards, []
    for shard, unit in zip(chosen, units.values()):
        for i in unit:
            table.append((cuts[i].part, cuts[i].cut, shard, filled[shard]))
            filled[shard] += cuts[i].rows
    offsets = docs.sparkSession.createDataFrame(table, "part long, cut long, shard int, first long")
    place = F.row_number().over(Window.partitionBy("part", "cut").orderBy("key", "doc_id")) - 1
    return (placed.withColumn("place", place).join(offsets, ["part", "cut"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))
