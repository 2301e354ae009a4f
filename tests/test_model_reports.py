"""Laws between the model reports of one data folder: calibration, attributions, periods, capacity and worklist."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.models import training
from carepath.plans import modeling
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module", autouse=True)
def prepared_once(spark, folder):
    """Build the features and fit the three models once for all tests of this module."""
    prepared = modeling.prepare(spark, folder)
    fitted = modeling._fitted(prepared)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modeling, "prepare", lambda *_: prepared)
        patch.setattr(modeling, "_fitted", lambda p, names=training.MODELS: {n: fitted[n] for n in names})
        yield


@pytest.fixture(scope="module")
def comparison(spark, folder) -> dict:
    return {r["model"]: r for r in modeling.model_comparison(spark, folder).collect()}


@pytest.fixture(scope="module")
def stays(spark, folder) -> dict:
    """Label of every test stay."""
    rows = modeling.feature_encoding(spark, folder).where(F.col("split") == "test").collect()
    return {r["hadm_id"]: r["readmitted_30d"] for r in rows}


@pytest.mark.parametrize("job", [modeling.train_logistic_regression, modeling.train_gradient_boosting])
def test_trained_models_score_every_test_stay(spark, folder, comparison, stays, job):
    rows = job(spark, folder).collect()
    assert {r["hadm_id"] for r in rows} == set(stays) and len(rows) == len(stays)
    brier = sum((r["probability"] - stays[r["hadm_id"]]) ** 2 for r in rows) / len(rows)
    assert brier == pytest.approx(comparison[rows[0]["model"]]["brier"])


def test_reliability_bins_hold_all_test_stays(spark, folder, comparison):
    sums = defaultdict(lambda: [0, 0.0])
    for r in modeling.reliability_bins(spark, folder).collect():
        assert r["bin"] / 10 - 1e-9 <= r["mean_predicted"] <= (r["bin"] + 1) / 10 + 1e-9
        sums[r["model"]][0] += r["n"]
        sums[r["model"]][1] += r["n"] * r["observed_rate"]
    for model, c in comparison.items():
        assert sums[model] == [c["n_test"], pytest.approx(c["n_test"] * c["positive_rate"])]


@pytest.mark.parametrize("job", [modeling.platt_calibration, modeling.isotonic_calibration])
def test_calibration_keeps_the_order_of_risks(spark, folder, stays, job):
    rows = sorted(job(spark, folder).collect(), key=lambda r: r["raw"])
    assert {r["hadm_id"] for r in rows} == set(stays)
    assert all(0 <= r["calibrated"] <= 1 for r in rows)
    calibrated = [r["calibrated"] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(calibrated, calibrated[1:])) or calibrated == sorted(calibrated, reverse=True)


def test_importance_is_the_mean_size_of_attributions(spark, folder, stays):
    sizes, seen = defaultdict(float), set()
    for r in modeling.linear_attributions(spark, folder).collect():
        sizes[r["feature"]] += abs(r["contribution"]) / len(stays)
        seen.add(r["hadm_id"])
    assert seen == set(stays)
    ranked = modeling.global_feature_importance(spark, folder).orderBy("rank").collect()
    values = [r["importance"] for r in ranked]
    assert values == sorted(values, reverse=True)
    assert sum(values) == pytest.approx(sum(sizes.values()))


def test_periods_and_groups_add_up(spark, folder, comparison):
    for rows, keys in ((modeling.model_performance_by_period(spark, folder).collect(), []),
                       (modeling.subgroup_calibration(spark, folder).collect(), ["method", "dimension"])):
        sums = defaultdict(int)
        for r in rows:
            sums[(r["model"], *(r[k] for k in keys))] += r["n"]
        assert len(sums) == (36 if keys else 3) and all(n == comparison[key[0]]["n_test"] for key, n in sums.items())


def test_capacity_report_reaches_everybody_at_last(spark, folder, comparison):
    rows = defaultdict(list)
    for r in modeling.intervention_capacity_report(spark, folder).orderBy("top_percent").collect():
        rows[r["model"]].append(r)
    assert set(rows) == set(training.MODELS)
    for model, report in rows.items():
        assert [r["top_percent"] for r in report] == list(range(10, 101, 10))
        assert all(a["n_reached"] <= b["n_reached"] and a["threshold"] >= b["threshold"] for a, b in zip(report, report[1:]))
        assert report[-1]["n_flagged"] == comparison[model]["n_test"] and report[-1]["recall"] == 1
        assert report[-1]["precision"] == pytest.approx(comparison[model]["positive_rate"])


def test_worklist_has_every_discharge_once(spark, folder):
    rows = modeling.care_team_worklist(spark, folder).collect()
    encoded = modeling.feature_encoding(spark, folder).count()
    assert len({r["hadm_id"] for r in rows}) == len(rows) == encoded
    assert all(0 <= r["risk"] <= 1 and len(r["reasons"]) <= 3 for r in rows) and any(r["reasons"] for r in rows)


def test_intervals_and_slices_agree_with_the_subgroup_report(spark, folder):
    groups = {(r["model"], r["dimension"], r["value"]): r for r in modeling.subgroup_error_report(spark, folder).collect()}
    rows = modeling.subgroup_metric_intervals(spark, folder, n_redraws=100).collect()
    assert len(rows) == 2 * len(groups)
    for r in rows:
        value = groups[r["model"], r["dimension"], r["value"]][r["metric"]]
        assert r["estimate"] == (None if value is None else pytest.approx(value, abs=1e-9))
        assert r["estimate"] is r["lower"] is r["upper"] is None or 0 <= r["lower"] <= r["upper"] <= 1
    singles = modeling.model_failure_slices(spark, folder).where("feature_2 IS NULL AND feature_1 IN ('race', 'gender')").collect()
    assert singles
    for r in singles:
        g = groups[r["model"], r["feature_1"], r["value_1"]]
        assert (r["n"], r["brier"], r["mean_predicted"]) == (g["n"], pytest.approx(g["brier"]), pytest.approx(g["mean_predicted"]))
