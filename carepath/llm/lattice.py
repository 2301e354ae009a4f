"""Embedding near-copies by E8 lattice hashing.

In each table random projections take a vector to a few points of eight dimensions, and the nearest
points of the E8 lattice together name its cell. Every vector also visits the neighbouring cells closest
to it. Vectors that meet in a cell are compared by cosine in double precision, so that only true links
count. A cell is named by more points the more vectors there are, which keeps it small, and so many
tables are used that vectors just above the least cosine still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.components import connected_components, unite
from carepath.llm.tables import grouped, shuffle_partitions, written

VISITS = 4  # neighbouring cells that a vector visits in each table
MISSED = 3e-5  # share of pairs at the least cosine that may meet in no table
HOT_CELL = 4096  # members of a cell that are compared in one piece of work
# Rough microseconds to send one visit of a cell, to fetch its vector, and to compare two vectors.
_SEND, _FETCH, _COMPARE = 2.0, 5.0, 0.03
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to a point's neighbours."""
    pairs = [(i, j, a, b) for i, j in combinations(range(8), 2) for a, b in product((1.0, -1.0), repeat=2)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0])
    return np.concatenate([whole, halves])


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest integer point with an even coordinate sum."""
    point = np.rint(x)
    rest, rows = x - point, np.arange(len(x))
    worst = np.abs(rest).argmax(1)
    odd = point.sum(1) % 2 != 0
    point[rows, worst] += odd * np.where(rest[rows, worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: an even integer point, or one shifted by a half everywhere."""
    a, b = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((np.square(x - a).sum(1) <= np.square(x - b).sum(1))[:, None], a, b)


def _largest(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` largest values of each row, and these values; it clears them in ``values``."""
    rows = np.arange(len(values))
    places, found = np.zeros((len(values), count), np.int64), np.zeros((len(values), count))
    for i in range(count):
        places[:, i] = values.argmax(1)
        found[:, i] = values[rows, places[:, i]]
        values[rows, places[:, i]] = -np.inf
    return places, found


@dataclass(frozen=True)
class Index:
    """Shape of the cells: lattice points that name one, tables, visited cells, and cells per unit of length."""

    points: int
    tables: int
    visits: int
    fineness: float


def cell_keys(x: np.ndarray, visits: int) -> np.ndarray:
    """The own cell and then the visited ones of each row of ``x`` (rows, points, 8).

    A visited cell has one of the lattice points replaced by one of its closest neighbours.
    """
    rows, points, _ = x.shape
    roots, own, names, gains = lattice_roots(), np.zeros(rows, np.uint64), [], []
    for i in range(points):
        home = nearest_point(x[:, i])
        gain = (x[:, i] - home) @ roots.T
        closest, most = _largest(gain, visits)
        key = np.full((rows, 1 + visits), np.uint64(i + 1))
        near = np.concatenate([home[:, None], home[:, None] + roots[closest]], axis=1)
        for axis in range(8):
            key = (key ^ (2 * near[..., axis]).astype(np.int64).view(np.uint64)) * _MIX
            key ^= key >> np.uint64(31)
        own += key[:, 0]
        names.append(key[:, 1:] - key[:, :1])
        gains.append(most)
    best, _ = _largest(np.concatenate(gains, axis=1), visits)
    return np.concatenate([own[:, None], own[:, None] + np.take_along_axis(np.concatenate(names, axis=1), best, 1)], axis=1)


def cells(unit: np.ndarray, index: Index, first: int = 0, last: int | None = None) -> np.ndarray:
    """Cell keys of each unit vector in the tables ``first`` to ``last`` (rows, tables, own and visited ones)."""
    width, last = unit.shape[1], index.tables if last is None else min(last, index.tables)
    keys = np.zeros((len(unit), last - first, 1 + index.visits), np.uint64)
    for t in range(first, last):
        # Projections depend only on the table and the length of the vectors.
        sight = np.random.default_rng((t, width)).normal(size=(width, 8 * index.points)) * index.fineness
        x = np.round(unit @ sight, 9)  # the same cell whatever rows are projected together
        keys[:, t - first] = (cell_keys(x.reshape(-1, index.points, 8), index.visits) ^ np.uint64(t * 1_000_003 + width)) * _MIX
    return keys


@cache
def _meeting_odds(points: int, visits: int, fineness: float, cosine: float) -> float:
    """Chance that two vectors of the given cosine meet in one table.

    After a random projection both are normally distributed with that correlation, whatever the data, so
    drawn points tell the chance.
    """
    x, y = np.random.default_rng(0).normal(size=(2, 3000, points, 8))
    y = cosine * x + math.sqrt(max(1 - cosine ** 2, 0)) * y
    a, b = (cell_keys(z * fineness, visits) for z in (x, y))
    return float(((a == b[:, :1]).any(1) | (b == a[:, :1]).any(1)).mean())


@cache
def _chance_odds(fineness: float) -> float:
    """Chance that two unrelated vectors have the same lattice point."""
    points = nearest_point(np.random.default_rng(0).normal(size=(30_000, 8)) * fineness)
    _, sizes = np.unique(points, axis=0, return_counts=True)
    return float((sizes * (sizes - 1.0)).sum() / (30_000 * 29_999.0))


def choose_index(vectors: int, cosine: float, visits: int = VISITS, missed: float = MISSED) -> Index:
    """The cheapest index for so many vectors that misses at most a share ``missed`` of the pairs at ``cosine``."""
    best = None
    for points, fineness in product((1, 2, 3, 4), (0.4, 0.5, 0.6, 0.7)):
        meet = _meeting_odds(points, visits, fineness, cosine)
        if not meet:
            continue
        tables = 1 if meet >= 1 else math.ceil(math.log(missed) / math.log(1 - meet))
        owners = _chance_odds(fineness) ** points * vectors
        cost = tables * ((1 + visits) * (_SEND + _FETCH * min(2 * owners, 1)) + (1 + 2 * visits) * owners * _COMPARE)
        if best is None or cost < best[0]:
            best = cost, Index(points, tables, visits, fineness)
    return best[1]


def _first_meetings(unit: np.ndarray, a: np.ndarray, b: np.ndarray, meeting: np.ndarray, index: Index) -> np.ndarray:
    """Which pairs of rows ``a`` and ``b`` don't also meet earlier than in ``meeting``.

    ``a`` has the smaller id. A meeting is three times its table plus its way: 0 in their common own cell,
    1 with b visiting a, 2 with a visiting b. Close vectors meet soon, so few tables are looked at.
    """
    left = np.arange(len(a))
    new = np.zeros(len(a), bool)
    for start in range(0, index.tables, 4):
        both, place = np.unique(np.r_[a[left], b[left]], return_inverse=True)
        keys = cells(unit[both], index, start, start + 4)
        x, y = keys[place[:len(left)]], keys[place[len(left):]]
        ways = np.stack([x[:, :, 0] == y[:, :, 0],
                         (y[:, :, 1:] == x[:, :, :1]).any(2), (x[:, :, 1:] == y[:, :, :1]).any(2)], axis=2)
        ways = ways.reshape(len(left), -1)
        met = ways.any(1)
        new[left[met]] = ways[met].argmax(1) + 3 * start == meeting[left[met]]
        left = left[~met]
        if not len(left):
            break
    return new


def _unit(vectors: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all of one length."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(batch.column("v"))
    for length in pc.unique(lengths):
        yield batch.filter(pc.equal(lengths, length))


def _compare(rows: dict[str, np.ndarray], unit: np.ndarray, least: float, index: Index) -> Iterator[tuple]:
    """Index pairs of rows that link in their cell and have not met before."""
    owners = np.flatnonzero(rows["visit"] == 0)
    for start in range(0, len(owners), 512):
        own = owners[start:start + 512]
        i, j = np.nonzero(unit[own] @ unit.T >= least)
        i = own[i]
        node, visit, lane = rows["node"], rows["visit"], rows["lane"]
        keep = (rows["work"][i] == rows["work"][j]) & (node[i] != node[j]) & ((visit[j] > 0) | (node[i] < node[j]))
        # In a divided cell, two lanes meet to compare across; each lane compares within by itself.
        keep &= (lane[i] != lane[j]) | (rows["alone"][i] == 1)
        i, j = i[keep], j[keep]
        for at in range(0, len(i), 8192):
            p, q = i[at:at + 8192], j[at:at + 8192]
            swap = node[p] > node[q]
            way = np.where(visit[q] == 0, 0, np.where(swap, 2, 1))
            fresh = _first_meetings(unit, np.where(swap, q, p), np.where(swap, p, q), 3 * rows["table"][p] + way, index)
            yield p[fresh], q[fresh]


def near_vectors(vectors: DataFrame, cosine: float = 0.9, index: Index | None = None,
                 hot_cell: int = HOT_CELL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``. Two rows link if their cosine is at least ``cosine``
    and they meet in a cell. ``n_links`` counts the linked other rows, ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the row that has it. Vectors that are null, empty or zero
    or have null or non-finite components, and rows without an id, link with nothing; only vectors of
    one length are compared. Equal vectors enter the index once with their number. ``index`` is chosen by
    the number of different vectors if it is not given. Ids are unique; rows that share one are each counted
    as a vector and each get their own result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"))
    limit = F.lit(float("inf"))
    sound = F.coalesce(F.col("vec_id").isNotNull() & (F.size("v") > 0)
                       & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
                       & F.exists("v", lambda c: c != 0), F.lit(False))
    nodes = written(rows.where(sound).groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")),
                    "vectors")
    index = index or choose_index(nodes.count(), cosine)
    visits = index.visits

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch):
                keys = cells(_unit(part.column("v")), index).reshape(part.num_rows, -1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array(list(keys), pa.list_(pa.int64()))], names=["node", "cells"])

    placed = written(nodes.mapInArrow(place, "node long, cells array<long>"), "cells")
    spread = placed.select("node", F.posexplode("cells").alias("at", "cell")).select(
        "node", "cell", F.floor(F.col("at") / (1 + visits)).cast("int").alias("table"),
        (F.col("at") % (1 + visits)).cast("int").alias("visit"))
    # Only cells with an owner and company can give links; crowded ones are divided into lanes.
    sizes = (spread.groupBy("cell").agg(F.count("*").alias("members"), F.count_if(F.col("visit") == 0).alias("owners"))
             .where((F.col("members") > 1) & (F.col("owners") > 0))
             .select("cell", F.ceil(F.col("members") / hot_cell).cast("int").alias("lanes")))
    lane = F.pmod(F.xxhash64("node"), F.col("lanes")).cast("int")
    met = (spread.join(sizes, "cell").withColumn("lane", lane)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
           .select("node", "table", "visit", "lane", (F.col("lane") == F.col("other")).cast("int").alias("alone"),
                   F.xxhash64("cell", F.least("lane", "other"), F.greatest("lane", "other")).alias("work")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for many in grouped(batches, "work", 256):
            for part in _by_length(many):
                columns = {c: part.column(c).to_numpy() for c in part.schema.names if c != "v"}
                node, n = columns["node"], columns["n"]
                links, label = np.zeros(len(node), np.int64), np.arange(len(node))
                for i, j in _compare(columns, _unit(part.column("v")), cosine, index):
                    links += np.bincount(i, n[j], len(node)).astype(np.int64)
                    links += np.bincount(j, n[i], len(node)).astype(np.int64)
                    unite(label, i, j)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (node[some], links[some], node[label[some]])], names=["node", "links", "peer"])

    parts = shuffle_partitions(spark)
    linked = written(met.join(nodes, "node").repartition(parts, "work").sortWithinPartitions("work")
                     .mapInArrow(link, "node long, links long, peer long"), "vector-links")
    merged = connected_components(linked.select("node", "peer"))
    found = nodes.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(merged, "node", "left")
    found = found.select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    key = F.when(sound, F.col("v"))
    return (rows.withColumn("v", key).join(found, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
