"""Laws of the modelling jobs on the sf0.01 tables, and the AUC against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from carepath.models import calibration, encoding, explain, metrics, splits, training
from carepath.plans import modeling
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    return modeling.prepare(spark, data_dir("sf0.01"))


def test_split_is_by_patient_and_stable(spark):
    folder = data_dir("sf0.01")
    a = modeling.patient_level_split(spark, folder)
    rows = a.collect()
    per_subject = {}
    for r in rows:
        per_subject.setdefault(r["subject_id"], set()).add(r["split"])
    assert all(len(v) == 1 for v in per_subject.values())
    again = sorted(modeling.patient_level_split(spark, folder).repartition(5).collect())
    assert sorted(rows) == again


def test_split_shares_with_many_patients(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "subject_id")
    counts = {r["split"]: r["count"] for r in splits.patient_split(df).groupBy("split").count().collect()}
    assert all(counts[s] >= 0.10 * 20000 for s in ("train", "calibration", "test"))
    folds = {r["fold"]: r["count"] for r in splits.cv_folds(df).groupBy("fold").count().collect()}
    assert sorted(folds) == [0, 1, 2, 3, 4]
    assert all(0.15 * 20000 <= n <= 0.25 * 20000 for n in folds.values())


def test_class_weights_balance(spark):
    w = modeling.class_weights(spark, data_dir("sf0.01")).collect()
    products = [r["n"] * r["weight"] for r in w]
    assert math.isclose(products[0], products[-1])
    train = modeling.cv_fold_assignment(spark, data_dir("sf0.01")).count()
    assert sum(r["n"] for r in w) == train


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_grouped_auc_matches_brute_force(spark):
    rnd = random.Random(1)
    rows = [("a" if i % 3 else "b", round(rnd.random(), 2), rnd.randint(0, 1)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, probability double, readmitted_30d int")
    got = {r["g"]: r["auc"] for r in metrics.grouped_auc(df, ["g"]).collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(brute_auc([(s, y) for gg, s, y in rows if gg == g]))
    one_class = spark.createDataFrame([("c", 0.3, 1), ("c", 0.4, 1)], "g string, probability double, readmitted_30d int")
    assert metrics.grouped_auc(one_class, ["g"]).first()["auc"] is None


def test_models_give_probabilities(prepared):
    test = prepared.part("test")
    n_test = test.count()
    for name in training.MODELS:
        clf = training.fit(name, prepared.part("train"))
        s = training.score(clf, test, name, prepared.odds)
        vals = [r["probability"] for r in s.collect()]
        assert len(vals) == n_test and all(0.0 <= v <= 1.0 for v in vals)


def test_calibration_laws(prepared):
    clf = training.fit("gradient_boosting", prepared.part("train"))
    calib = training.score(clf, prepared.part("calibration"), "gradient_boosting", prepared.odds)
    test = training.score(clf, prepared.part("test"), "gradient_boosting", prepared.odds)
    iso = calibration.fit_isotonic(calib)
    on_calib = calibration.apply_isotonic(iso, calib).agg(
        F.avg("calibrated").alias("c"), F.avg("readmitted_30d").alias("y")).first()
    assert on_calib["c"] == pytest.approx(on_calib["y"])
    for fitted, apply in ((iso, calibration.apply_isotonic), (calibration.fit_platt(calib), calibration.apply_platt)):
        pairs = sorted((r["probability"], r["calibrated"]) for r in apply(fitted, test).collect())
        cal = [c for _, c in pairs]
        assert all(0.0 <= c <= 1.0 for c in cal)
        assert cal == sorted(cal) or cal == sorted(cal, reverse=True)


def test_linear_attributions_add_up(prepared):
    lr = training.fit("logistic_regression", prepared.part("train"))
    names = encoding.feature_names(prepared.encoded)
    means = explain.training_means(prepared.part("train"))
    contrib, baseline = explain.linear_attributions(lr, prepared.part("test"), means, names, prepared.odds)
    sums = {r["hadm_id"]: r["s"] for r in contrib.groupBy("hadm_id").agg(F.sum("contribution").alias("s")).collect()}
    probs = {r["hadm_id"]: r["probability"] for r in
             training.score(lr, prepared.part("test"), "logistic_regression", prepared.odds).collect()}
    for h, p in probs.items():
        assert baseline + sums[h] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
    imp = explain.feature_importance(contrib).collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))
    assert all(r["importance"] >= 0 for r in imp)


def test_reliability_bins_cover_all(prepared, spark):
    scores = spark.createDataFrame([("m", x / 100, x % 2) for x in range(101)],
                                   "model string, probability double, readmitted_30d int")
    bins = metrics.reliability_bins(scores, ["model"]).collect()
    assert sum(b["n"] for b in bins) == 101
    assert all(b["bin"] / 10 <= b["mean_predicted"] <= (b["bin"] + 1) / 10 for b in bins)
