"""Centroid clustering of integer vectors with a vector-approximation file.

Beside every vector stands its approximation: one cell of few bits for each dimension. In each round
lookup tables tell, for each centroid, dimension and cell, the least and most that the dimension can add
to the distance. Summed over the dimensions they bound the distance to every centroid, and only where
these intervals overlap is the full vector read. All arithmetic is exact, so the result depends neither on
the approximation nor on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.tables import written

SCALE = 256  # parts of a unit that vectors are rounded down to
MOST = 1 << 27  # larger components count as this one, so that squared distances fit a long
CELL_BITS = 6
SAMPLE = 20_000  # vectors that set the borders of the cells; these only decide how often vectors are read
_ROWS = 4096


def whole_vectors(vectors: DataFrame, length: int, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components in whole parts of ``1 / scale``, rounded down.

    Only vectors of the given length without null and non-finite components are kept.
    """
    limit = F.lit(float("inf"))
    sound = (F.size("embedding") == length) & F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < limit))
    part = F.transform("embedding", lambda c: F.greatest(F.lit(-MOST), F.least(
        F.lit(MOST), F.floor(F.greatest(F.lit(-1.0 * MOST), F.least(F.lit(1.0 * MOST), c.cast("double") * scale))))).cast("int"))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), part.alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def cell_borders(rows: DataFrame, width: int, bits: int) -> np.ndarray:
    """For each dimension the borders of equally filled cells, from the least to the largest component."""
    low, high, count = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v")), F.count("*")).first()
    some = rows.sample(min(1.0, SAMPLE / count), seed=0).select("v").limit(2 * SAMPLE).toArrow().column("v").combine_chunks()
    inner = np.linspace(0, 1, (1 << bits) + 1)[1:-1]
    cuts = np.floor(np.quantile(_matrix(some, width), inner, axis=0)).T if len(some) else np.full((width, len(inner)), low)
    return np.concatenate([np.full((width, 1), low), cuts, np.full((width, 1), high)], axis=1).astype(np.int64)


def distance_tables(borders: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and most that each dimension and cell adds to the distance to every centroid (dimensions, cells, centroids).

    All distances are taken relative to that to the centroids' middle, which changes no comparison and
    makes the intervals much narrower.
    """
    middle = centroids.sum(0) // len(centroids)

    def added(x: np.ndarray) -> np.ndarray:
        return (x[:, :, None] - centroids.T[:, None]) ** 2 - (x[:, :, None] - middle[:, None, None]) ** 2

    left, right = added(borders[:, :-1]), added(borders[:, 1:])
    return np.minimum(left, right), np.maximum(left, right)


def nearest(codes: np.ndarray, v: np.ndarray, tables: tuple, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector (ties: the smaller), its squared distance, and how many
    distances were worked out from full vectors to decide it."""
    least, most = (np.zeros((len(codes), len(centroids)), np.int64) for _ in range(2))
    for d in range(codes.shape[1]):
        least += tables[0][d][codes[:, d]]
        most += tables[1][d][codes[:, d]]
    close = least <= most.min(1, keepdims=True)
    several = close.sum(1) > 1
    cluster = close.argmax(1)
    i, j = np.nonzero(close & several[:, None])
    far = np.full(close.shape, np.iinfo(np.int64).max)
    for at in range(0, len(i), 1 << 16):
        a, b = i[at:at + (1 << 16)], j[at:at + (1 << 16)]
        far[a, b] = np.square(v[a] - centroids[b]).sum(1)
    cluster[several] = far[several].argmin(1)
    return cluster, np.square(v - centroids[cluster]).sum(1), len(i)


def first_centroids(rows: DataFrame, count: int, salt: str) -> np.ndarray:
    """The ``count`` vectors whose salted ids have the smallest SHA-256, in that order."""
    name = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.v for r in rows.select(name.alias("name"), "v").orderBy("name", "v").limit(count).collect()], np.int64)


def cluster_vectors(vectors: DataFrame, length: int, centroids: int = 40, rounds: int = 5, salt: str = "2",
                    scale: int = SCALE, bits: int = CELL_BITS) -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of moving the centroids to the means of their vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``whole_vectors`` says which rows are kept and how they
    are rounded. Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``, the digest of the
    final centroid's components. Fewer vectors than ``centroids`` give as many clusters as there are
    vectors; an empty table gives no rows. Every row counts, also if it repeats another or has no id.
    Only sums of clusters and the centroids reach the driver.
    """
    rows = whole_vectors(vectors, length, scale)
    middle = first_centroids(rows, centroids, salt)
    kinds = "vec_id long, cluster int, distance long"
    if not len(middle):
        return rows.select("vec_id").where("false").selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    borders = cell_borders(rows, length, bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("v"), length)
            codes = np.stack([np.searchsorted(borders[d, 1:-1], v[:, d], side="right") for d in range(length)], 1)
            cells = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(length), len(v), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), cells.cast(pa.binary())],
                                             names=["vec_id", "v", "cells"])

    placed = written(rows.mapInArrow(approximate, "vec_id long, v array<int>, cells binary"), "approximated-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple]:
        tables = distance_tables(borders, centres)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                codes = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(-1, length)
                v = _matrix(part.column("v"), length)
                yield part, v, *nearest(codes, v, tables, centres)[:2]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres=middle) -> Iterator[pa.RecordBatch]:
            """For each cluster of a task the number of its vectors and their sum, one row for each dimension."""
            sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
            for _, v, cluster, _ in assigned(batches, centres):
                np.add.at(sums, cluster, v)
                counts += np.bincount(cluster, minlength=len(centres))
            own = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, length)), pa.array(np.tile(np.arange(length), len(own))),
                 pa.array(sums[own].ravel()), pa.array(np.repeat(counts[own], length))],
                names=["cluster", "dimension", "total", "n"])

        moved = middle.copy()
        sums = placed.select("v", "cells").mapInArrow(add_up, "cluster long, dimension long, total long, n long")
        for row in sums.groupBy("cluster", "dimension").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
            moved[row.cluster, row.dimension] = int(row.total) // row.n
        middle = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, middle):
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    found = written(placed.mapInArrow(assign, kinds), "clustered-vectors")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle.tolist()]
    totals = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = found.sparkSession.createDataFrame(
        [(c, total, sum(totals.values()), digests[c]) for c, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid, so it is small whatever the data.
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
