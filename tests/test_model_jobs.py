"""Held-out quality and cross-job laws of the model jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carepath.models import metrics, training
from carepath.plans import modeling
from carepath.plans import features as fp
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def big(spark):
    return modeling.prepare(spark, data_dir("sf0.1"))


def test_models_beat_chance_and_base_rate_on_held_out_stays(big):
    train_rate = big.part("train").agg(F.avg("readmitted_30d")).first()[0]
    test = big.part("test")
    base = test.agg(F.avg((F.col("readmitted_30d") - F.lit(train_rate)) ** 2)).first()[0]
    for name in training.MODELS:
        clf = training.fit(name, big.part("train"))
        m = metrics.summary_metrics(training.score(clf, test, name, big.odds), ["model"]).first()
        assert m["auc"] > 0.5, name
        assert m["brier"] < base, name


def test_comparison_subgroups_and_calibration_agree(spark):
    folder = data_dir("sf0.01")
    comp = {r["model"]: r for r in modeling.model_comparison(spark, folder).collect()}
    assert set(comp) == set(training.MODELS)
    assert len({r["n_test"] for r in comp.values()}) == 1
    assert all(0 <= r["auc"] <= 1 and 0 <= r["brier"] <= 1 for r in comp.values())
    sub = modeling.subgroup_error_report(spark, folder).collect()
    for r in sub:
        if r["dimension"] == "all":
            c = comp[r["model"]]
            assert r["n"] == c["n_test"] and r["brier"] == pytest.approx(c["brier"])
            assert r["auc"] == pytest.approx(c["auc"])
        assert r["small"] == (r["n"] < 50)
    for model in training.MODELS:
        for dim in ("race", "gender", "age_band"):
            assert sum(r["n"] for r in sub if r["model"] == model and r["dimension"] == dim) == comp[model]["n_test"]
    cal = modeling.calibration_comparison(spark, folder).collect()
    for model in training.MODELS:
        rows = {r["method"]: r for r in cal if r["model"] == model}
        assert set(rows) == {"uncalibrated", "platt", "isotonic"}
        assert len({r["n"] for r in rows.values()}) == 1
        assert rows["uncalibrated"]["brier"] == pytest.approx(comp[model]["brier"])


def test_feature_sets_are_compared_on_the_same_stays(spark):
    folder = data_dir("sf0.01")
    rows = {(r["model"], r["feature_set"]): r for r in modeling.feature_set_comparison(spark, folder).collect()}
    assert set(rows) == {(m, s) for m in training.MODELS for s in ("base", "extended")}
    assert len({(r["n_test"], round(r["positive_rate"], 12)) for r in rows.values()}) == 1
    for r in modeling.model_comparison(spark, folder).collect():
        same = rows[r["model"], "base"]
        assert same["auc"] == pytest.approx(r["auc"]) and same["brier"] == pytest.approx(r["brier"])


def test_cross_validated_selection_chooses_one_setting_per_model(spark):
    rows = modeling.cross_validated_model_selection(spark, data_dir("sf0.01")).collect()
    for model in training.MODELS:
        mine = [r for r in rows if r["model"] == model]
        assert len(mine) == len(training.SETTING_GRID[model])
        assert sum(r["chosen"] for r in mine) == 1
        best = max(mine, key=lambda r: (r["mean_auc"] if r["mean_auc"] is not None else -1))
        assert best["chosen"]
        assert all(0 <= r["mean_auc"] <= 1 for r in mine)


def test_batch_scoring_from_saved_model(spark):
    folder = data_dir("sf0.01")
    model_dir = tempfile.mkdtemp(prefix="risk-model-")
    out = tempfile.mkdtemp(prefix="risk-out-") + "/risk"
    risk = modeling.batch_risk_scoring(spark, folder, model_dir, out)
    rows = {r["hadm_id"]: r for r in risk.collect()}
    cohort_ids = {r["hadm_id"] for r in fp.cohort_of(spark, folder).select("hadm_id").collect()}
    assert set(rows) == cohort_ids
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows.values())
    feats = fp.build_features(spark, folder)
    some = feats.where(F.col("hadm_id") % 3 == 0)
    again = {r["hadm_id"]: r["risk"] for r in modeling.score_risk(spark, some, model_dir).collect()}
    assert again and all(rows[h]["risk"] == pytest.approx(v) for h, v in again.items())


def test_feature_encoding_vectors(spark):
    enc = modeling.feature_encoding(spark, data_dir("sf0.01")).collect()
    assert len({len(r["features"]) for r in enc}) == 1
    assert {r["split"] for r in enc} <= {"train", "calibration", "test"}


def test_training_is_repeatable(spark):
    folder = data_dir("sf0.01")
    first = sorted(modeling.train_random_forest(spark, folder).collect())
    second = sorted(modeling.train_random_forest(spark, folder).collect())
    assert [r["hadm_id"] for r in first] == [r["hadm_id"] for r in second]
    assert all(a["probability"] == pytest.approx(b["probability"], abs=1e-12) for a, b in zip(first, second))
    split = {r["hadm_id"]: r["split"] for r in modeling.patient_level_split(spark, folder).collect()}
    assert all(split[r["hadm_id"]] == "test" for r in first)
