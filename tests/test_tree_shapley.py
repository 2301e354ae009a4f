"""Tree attributions against the definition of the Shapley value, and repeatable forests."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from carepath.models import encoding, training, tree_shapley
from carepath.models.tree_shapley import Leaf
from carepath.plans import modeling
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    return modeling.prepare(spark, data_dir("sf0.01"))


def toy_tree() -> list[Leaf]:
    """x0 <= 1 (60%) ? (x1 in {1} (25%) ? 4 : 1) : (x2 <= 0 (50%) ? (x0 <= 2 (30%) ? -2 : 0.5) : 3)"""
    a, b, c = 0, 1, 2
    return [Leaf(4.0, [a, b], np.array([0.6, 0.25]), [[(0, 1.0, True)], [(1, (1.0,), True)]]),
            Leaf(1.0, [a, b], np.array([0.6, 0.75]), [[(0, 1.0, True)], [(1, (1.0,), False)]]),
            Leaf(-2.0, [a, c], np.array([0.4 * 0.3, 0.5]), [[(0, 1.0, False), (0, 2.0, True)], [(2, 0.0, True)]]),
            Leaf(0.5, [a, c], np.array([0.4 * 0.7, 0.5]), [[(0, 1.0, False), (0, 2.0, False)], [(2, 0.0, True)]]),
            Leaf(3.0, [a, c], np.array([0.4, 0.5]), [[(0, 1.0, False)], [(2, 0.0, False)]])]


def output_knowing(x, leaves, known) -> float:
    total = 0.0
    for leaf in leaves:
        for column, share, tests in zip(leaf.columns, leaf.shares, leaf.tests):
            if column not in known:
                continue
            total_met = all((x[s] in r if isinstance(r, tuple) else x[s] <= r) == left for s, r, left in tests)
            leaf = Leaf(leaf.value * total_met / share, leaf.columns, leaf.shares, leaf.tests)
        total += leaf.value * leaf.shares.prod()
    return total


def test_toy_tree_matches_the_definition():
    leaves, rows = toy_tree(), np.array([[0, 1, 0], [0, 0, 5], [1.5, 1, 0], [3, 0, 0], [3, 1, 1.0]])
    got = tree_shapley.shapley_values(rows, leaves, 3)
    for x, values in zip(rows, got):
        for i in range(3):
            others, want = [j for j in range(3) if j != i], 0.0
            for size in range(3):
                for known in combinations(others, size):
                    weight = factorial(size) * factorial(2 - size) / factorial(3)
                    want += weight * (output_knowing(x, leaves, {*known, i}) - output_knowing(x, leaves, known))
            assert values[i] == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_attributions_add_up_to_the_output(spark, prepared, name):
    model = training.fit(name, prepared.part("train"))
    names, test = encoding.feature_names(prepared.encoded), prepared.part("test")
    sources = list(dict.fromkeys(encoding.source_of(n) for n in names))
    leaves = tree_shapley.ensemble_leaves(spark, model, [sources.index(encoding.source_of(n)) for n in names])
    base = tree_shapley.expected_output(leaves)
    parts = tree_shapley.tree_attributions(spark, model, test, names, name)
    sums = {r["hadm_id"]: r["s"] for r in parts.groupBy("hadm_id").agg(F.sum("attribution").alias("s")).collect()}
    column = "probability" if name == "random_forest" else "rawPrediction"
    outputs = model.transform(test).select("hadm_id", vector_to_array(column)[1].alias("y")).collect()
    assert outputs and len(sums) == len(outputs)
    for row in outputs:
        assert base + sums[row["hadm_id"]] == pytest.approx(row["y"], abs=1e-6)


def test_forest_does_not_depend_on_the_layout_of_its_rows(prepared):
    train, test = prepared.part("train"), prepared.part("test")
    scores = [dict(training.score(training.fit("random_forest", rows), test, "f").select("hadm_id", "probability").collect())
              for rows in (train.coalesce(1), train.repartition(7, "days_since_last_discharge"))]
    assert scores[0] and scores[0] == scores[1]


def test_saved_model_gives_the_reported_probabilities(spark, prepared):
    from carepath.session import scratch_path
    folder = scratch_path(spark, "saved")
    modeling.save_model(spark, prepared, "gradient_boosting", folder)
    model, odds = modeling.load_model(spark, folder)
    rows = prepared.rows.where(F.col("split") == "test")
    loaded = dict(training.score(model, rows, "g", odds).select("hadm_id", "probability").collect())
    fitted = training.fit("gradient_boosting", prepared.part("train"))
    assert loaded == dict(training.score(fitted, prepared.part("test"), "g", prepared.odds)
                          .select("hadm_id", "probability").collect())
