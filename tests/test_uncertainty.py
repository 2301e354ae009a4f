"""Intervals of model metrics and slices of failing predictions against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.models.intervals import metric_intervals, patient_counts
from carepath.models.slices import failure_slices


def scored_stays(spark, n=600):
    rng = np.random.default_rng(5)
    rows = [("all" if i % 2 else None, int(rng.integers(0, 90)), float(rng.integers(0, 25)) / 25, int(rng.random() < 0.3)) for i in range(n)]
    rows += [("one patient", 7, p, y) for p, y in ((0.2, 0), (0.7, 1), (0.7, 0), (0.4, 1))]
    rows += [("one label", p, 0.1 * p, 0) for p in range(5)]
    return rows, spark.createDataFrame(rows, "value string, subject_id long, probability double, readmitted_30d int")


def test_intervals_equal_redrawing_each_patient(spark):
    rows, table = scored_stays(spark)
    hashed = {r[0]: r[1] for r in table.select("subject_id", F.xxhash64("subject_id", F.lit(3))).distinct().collect()}
    counts = dict(zip(hashed, patient_counts(np.array(list(hashed.values())), np.arange(201))))
    got = {(r["value"], r["metric"]): r for r in metric_intervals(table, ["value"], seed=3, n_redraws=200).collect()}
    assert len(got) == 8
    for value in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == value]
        score, label = np.array([r[2] for r in own]), np.array([r[3] for r in own])
        weights = np.array([counts[r[1]] for r in own])
        wins = (score[:, None] > score[None, :]) + 0.5 * (score[:, None] == score[None, :])
        aucs, briers = [], []
        for w in weights.T:
            pairs = np.outer(w * (label == 1), w * (label == 0))
            aucs.append((pairs * wins).sum() / pairs.sum() if pairs.sum() else np.nan)
            briers.append((w * (score - label) ** 2).sum() / w.sum() if w.sum() else np.nan)
        for metric, values in (("auc", aucs), ("brier", briers)):
            r, redrawn = got[value, metric], np.array(values[1:])
            if np.isnan(values[0]):
                assert r["estimate"] is r["lower"] is r["upper"] is None
                continue
            low, high = np.percentile(redrawn[~np.isnan(redrawn)], [2.5, 97.5])
            assert (r["estimate"], r["lower"], r["upper"]) == pytest.approx((values[0], low, high), abs=1e-9)
    for metric in ("auc", "brier"):
        r = got["one patient", metric]
        assert r["lower"] == r["upper"] == r["estimate"]


def test_intervals_do_not_depend_on_partitions_or_batches(spark):
    _, table = scored_stays(spark)
    first = sorted(metric_intervals(table.coalesce(1), ["value"], n_redraws=50).collect(), key=str)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(metric_intervals(table.repartition(5), ["value"], n_redraws=50).collect(), key=str) == first
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_patients_count_once_on_average():
    counts = patient_counts(np.arange(2000) * 7919, np.arange(1, 101))
    assert counts.mean() == pytest.approx(1, abs=0.01) and counts.var() == pytest.approx(1, abs=0.02)


def test_slices_equal_filtering_by_hand(spark):
    rng = np.random.default_rng(1)
    stays = [(i, [None, "F", "M"][i % 3], [True, False, None][int(rng.integers(3))],
              None if i % 11 == 0 else float(rng.integers(9)), int(rng.random() < 0.4)) for i in range(200)]
    features = spark.createDataFrame(stays, "hadm_id long, gender string, on_insulin boolean, glucose_last double, readmitted_30d int")
    chance = {(i, m): float(rng.random()) for i in range(200) for m in ("a", "b")}
    scored = spark.createDataFrame([(i, m, p, stays[i][4]) for (i, m), p in chance.items()],
                                   "hadm_id long, model string, probability double, readmitted_30d int")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in failure_slices(scored, features, ["a", "b"]).collect()}
    known = sorted(s[3] for s in stays if s[3] is not None)
    median = known[(len(known) + 1) // 2 - 1]
    values = {s[0]: {"gender": s[1], "glucose_last": None if s[3] is None else "low" if s[3] <= median else "high",
                     "on_insulin": None if s[2] is None else str(s[2]).lower()} for s in stays}
    names, slices = ["gender", "glucose_last", "on_insulin"], {}
    for i, v in values.items():
        for k, a in enumerate(names):
            slices.setdefault((a, v[a], None, None), []).append(i)
            for b in names[k + 1:]:
                slices.setdefault((a, v[a], b, v[b]), []).append(i)
    want = {s: ids for s, ids in slices.items() if len(ids) >= 10}
    assert {k[1:] for k in got} == set(want) and len(got) == 2 * len(want) and len(want) < len(slices)
    for (model, *s), (n, observed, predicted, gap, brier) in got.items():
        ids = want[tuple(s)]
        y, p = np.array([stays[i][4] for i in ids]), np.array([chance[i, model] for i in ids])
        assert n == len(ids)
        assert (observed, predicted, gap, brier) == pytest.approx((y.mean(), p.mean(), y.mean() - p.mean(), ((p - y) ** 2).mean()))
