"""Connected components of a link table, by repeated contraction towards well-ranked neighbours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.tables import written


def _rank(node: Column, turn: int) -> Column:
    """Node order of one turn: by id first, which settles stars at once, then by alternating hashes."""
    return F.struct((F.lit(0).cast("long") if turn == 0 else F.xxhash64(node, F.lit(turn))).alias("h"),
                    node.alias("node"))


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of positions ``a`` and ``b`` in place.

    ``label`` names for each position the smallest position of its component.
    """
    while len(a):
        x, y = label[a], label[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := label[label], label):
            label[:] = further


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of long node ids; nulls and self links are ignored, and repeated links
    are harmless. In each turn every node moves to the best-ranked node among itself and its
    neighbours, and links are renamed accordingly; random ranks make the graph shrink by a constant
    factor whatever its shape. All tables stay distributed; a node with very many links only adds to
    aggregates and to joins that adaptive execution can split.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(a.alias("u"), b.alias("v")).where("u <> v")
    edges = written(links.union(links.select("v", "u")).distinct(), "links")
    hops: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(hops)
        hop = written(edges.groupBy("u").agg(F.min(_rank(F.col("v"), turn)).alias("b"))
                      .select("u", F.least("b", _rank(F.col("u"), turn))["node"].alias("to")), "hops")
        left, right = hop.toDF("u", "a"), hop.toDF("v", "b")
        edges = written(edges.join(left, "u").join(right, "v").where("a <> b")
                        .select(F.col("a").alias("u"), F.col("b").alias("v")).distinct(), "links")
        hops.append(hop)
    if not hops:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = hops.pop()
    for hop in reversed(hops):
        later = roots.toDF("to", "end")
        roots = hop.join(later, "to", "left").select("u", F.coalesce("end", "to").alias("to"))
    roots = written(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("u").alias("component"))
    return roots.join(smallest, "to").select(F.col("u").alias("node"), "component")
