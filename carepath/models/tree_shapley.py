"""Exact Shapley values of saved forest and boosting models.

The players are the source columns of the feature table. A column outside the coalition is unknown,
and a tree then follows both branches of its splits in the proportions of the training rows. A leaf is
reached in the proportion ``prod(met or share)`` over the columns on its path, so a column's Shapley
value is the integral over t in [0, 1] of a polynomial, which Gauss-Legendre points integrate exactly:

    value * (met_i - share_i) * integral of prod over j != i of ((1 - t) * share_j + t * met_j)

No background rows and no sampling are involved. The values of a row add up to the model's output minus
``expected_output``. The output is the mean leaf probability for forests and the margin
(``rawPrediction[1]``) for boosting, both before prior correction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from carepath.models.encoding import source_of
from carepath.session import scratch_path


@dataclass
class Leaf:
    value: float                # contribution to the output of a row that ends here
    columns: list[int]          # source columns tested on the path
    shares: np.ndarray          # per column: share of training rows that pass its tests
    tests: list[list[tuple]]    # per column: (slot, threshold or left categories, goes left)


def ensemble_leaves(spark: SparkSession, classifier, column_of: list[int]) -> list[Leaf]:
    """Leaves of a fitted forest or boosting classifier, read from its saved form.

    ``column_of`` gives the source column of each vector slot. The model's size is bounded by its
    number of trees and depth, so its nodes fit on the driver.
    """
    path = scratch_path(spark, "trees")
    classifier.write().save(path)
    forest = "RandomForest" in type(classifier).__name__
    weights = dict(enumerate(classifier.treeWeights))
    total = sum(weights.values()) if forest else 1.0
    trees: dict[int, dict] = {}
    for row in spark.read.parquet(f"{path}/data").collect():
        trees.setdefault(row[0], {})[row[1]["id"]] = row[1]

    leaves = []
    for number, nodes in trees.items():
        waiting = [(nodes[0], {}, {})]
        while waiting:
            node, shares, tests = waiting.pop()
            if node["leftChild"] < 0:
                stats = node["impurityStats"]
                output = stats[1] / sum(stats) if forest else node["prediction"]
                leaves.append(Leaf(output * weights[number] / total, list(shares),
                                   np.array(list(shares.values())), list(tests.values())))
                continue
            split = node["split"]
            slot, column = split["featureIndex"], column_of[split["featureIndex"]]
            rule = split["leftCategoriesOrThreshold"]
            rule = rule[0] if split["numCategories"] < 0 else tuple(rule)
            for child, left in ((nodes[node["leftChild"]], True), (nodes[node["rightChild"]], False)):
                share = shares.get(column, 1.0) * child["rawCount"] / node["rawCount"]
                waiting.append((child, {**shares, column: share},
                                {**tests, column: [*tests.get(column, []), (slot, rule, left)]}))
    return leaves


def expected_output(leaves: list[Leaf]) -> float:
    """The output when every column is unknown."""
    return float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))


def _passes(x: np.ndarray, tests: list[tuple]) -> np.ndarray:
    met = np.ones(len(x), bool)
    for slot, rule, left in tests:
        goes_left = np.isin(x[:, slot], rule) if isinstance(rule, tuple) else x[:, slot] <= rule
        met &= goes_left == left
    return met


def shapley_values(x: np.ndarray, leaves: list[Leaf], n_columns: int) -> np.ndarray:
    """One row of source-column values per row of encoded vectors ``x``."""
    out = np.zeros((len(x), n_columns))
    for leaf in leaves:
        depth = len(leaf.columns)
        if not depth or not len(x):
            continue
        met = np.stack([_passes(x, tests) for tests in leaf.tests], axis=1)
        # Rows that pass the same tests share their values.
        _, first, back = np.unique(met @ (1 << np.arange(depth)), return_index=True, return_inverse=True)
        met = met[first].astype(float)
        points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
        t = ((points + 1) / 2)[:, None, None]
        factors = (1 - t) * leaf.shares + t * met
        others = factors.prod(axis=2, keepdims=True) / factors
        values = leaf.value * (met - leaf.shares) * np.tensordot(weights / 2, others, axes=1)
        out[:, leaf.columns] += values[back]
    return out


def tree_attributions(spark: SparkSession, classifier, encoded: DataFrame, names: list[str],
                      model_name: str) -> DataFrame:
    """Per row of ``encoded`` and source column: hadm_id, model, feature and attribution."""
    sources = list(dict.fromkeys(source_of(n) for n in names))
    leaves = ensemble_leaves(spark, classifier, [sources.index(source_of(n)) for n in names])

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = shapley_values(np.stack(batch["x"].to_numpy()), leaves, len(sources))
                yield pd.DataFrame({"hadm_id": np.repeat(batch["hadm_id"].to_numpy(), len(sources)),
                                    "model": model_name, "feature": sources * len(batch),
                                    "attribution": values.ravel()})

    return encoded.select("hadm_id", vector_to_array("features").alias("x")).mapInPandas(
        explain, "hadm_id bigint, model string, feature string, attribution double")
