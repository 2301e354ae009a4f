"""Clustering against a plain version of the same rounds. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from carepath.llm.centroids import cluster_vectors


def clusters_by_hand(rows: list[tuple], count: int, rounds: int) -> dict[int, tuple]:
    points = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:count]]

    def assign() -> dict[int, tuple[int, int]]:
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres)) for i, p in points.items()}

    for _ in range(rounds):
        near = assign()
        for k in range(len(centres)):
            own = [points[i] for i, (_, j) in near.items() if j == k]
            if own:
                centres[k] = [sum(c) // len(own) for c in zip(*own)]
    near = assign()
    total = sum(d for d, _ in near.values())
    return {i: (k, d, sum(e for e, j in near.values() if j == k), total,
                hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, (d, k) in near.items()}


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(250, 8)), np.round(rng.normal(size=(100, 8))), np.ones((40, 8)), [[1e5] + [0] * 7]])
    rows = list(enumerate(x.tolist()))
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 8), (1003, [1.0] * 7 + [None]), (1004, [1.0] * 9),
           (1005, [float("inf")] * 8)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster string").repartition(5)
    for count, rounds in ((7, 5), (500, 1), (1, 0)):
        got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table, 8, count, rounds).collect()}
        assert got == clusters_by_hand(rows, count, rounds)


def test_no_vectors_and_huge_components(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert cluster_vectors(table.where("false"), 2).count() == 0
    assert cluster_vectors(table, 2, centroids=1, rounds=2).count() == 2
