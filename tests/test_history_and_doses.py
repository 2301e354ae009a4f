"""Results worked out by hand on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from carepath.operators import labs, medications, reports, utilization
from carepath.models import metrics


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hour) + dt.timedelta(days=d - 1)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_earlier_emergency_visits_overlap_and_leave_out_the_own_visit(spark):
    admissions = spark.createDataFrame(
        [(1, 10, day(1, 5)), (1, 11, day(3, 1)),   # 11 registers before 10's stay is over
         (1, 12, None), (1, 13, day(9, 6)), (1, 14, day(9, 6)), (2, 20, day(1))],
        "subject_id long, hadm_id long, edregtime timestamp_ntz")
    stays = spark.createDataFrame(
        [(1, 10, day(1, 8)), (1, 11, day(3, 4)), (1, 12, day(3, 1)), (1, 13, day(9, 7)), (1, 14, day(9, 8)),
         (2, 20, day(1)), (3, 30, day(2))], "subject_id long, hadm_id long, admittime timestamp_ntz")
    got = rows_by(utilization.prior_emergency_use(admissions, stays), "hadm_id")
    found = {h: (r["prior_emergency_count"], r["days_since_last_emergency"]) for (h,), r in got.items()}
    assert found == {10: (0, None), 11: (1, 1),
                     12: (1, 1),            # a visit at the admit time itself is not earlier
                     13: (3, 0), 14: (3, 0),  # two visits share a time; each counts for the other
                     20: (0, None), 30: (0, None)}


def test_dose_changes_within_class_and_unit(spark):
    orders = spark.createDataFrame(
        [(1, "Insulin", day(1), "10", "UNIT"), (1, "INSULIN Glargine", day(1), " 12.5 ", "UNIT"),
         (1, "insulin", day(3), "8", "UNIT"), (1, "insulin", day(4), "2-4", "UNIT"), (1, "insulin", day(4), "5\n", "UNIT"),
         (1, "insulin", day(2), "3", "mL"), (1, "GlyBURIDE-MetFORMIN", day(2), "500", "mg"),
         (1, "metformin", day(5), "850", "mg"), (1, "insulin", None, "9", "UNIT"), (2, "metformin", day(1), "1", "mg"),
         (1, None, day(1), "1", "mg")],
        "hadm_id long, drug string, starttime timestamp_ntz, dose_val_rx string, dose_unit_rx string")
    stays = spark.createDataFrame([(1,)], "hadm_id long")
    got = medications.medication_dose_changes(orders, stays)
    assert {tuple(r) for r in got.collect()} == {
        (1, "insulin", "UNIT", 12.5, 8.0, "down"), (1, "insulin", "mL", 3.0, 3.0, "steady"),
        (1, "metformin", "mg", 500.0, 850.0, "up"), (1, "sulfonylurea", "mg", 500.0, 500.0, "steady")}


def test_unit_audit_counts_each_result_once(spark):
    own = spark.createDataFrame([(1, 7, "mg/dL"), (1, 7, "mg/dL"), (2, 7, "mg/dl"), (3, 8, None)],
                                "labevent_id long, itemid long, valueuom string")
    sent = spark.createDataFrame([(1, 7, "mg/dl"), (2, 7, "mg/dL"), (3, 7, ""), (4, 7, None)],
                                 "result_id long, itemid long, valueuom string")
    got = rows_by(labs.lab_unit_audit(own, sent), "itemid")
    assert got == {
        (7,): {"itemid": 7, "n_results": 6, "n_without_unit": 1, "units": ["", "mg/dL", "mg/dl"],
               "main_unit": "mg/dL", "n_other_unit": 3},
        (8,): {"itemid": 8, "n_results": 1, "n_without_unit": 1, "units": [], "main_unit": None, "n_other_unit": 0}}


def test_readmission_rate_grows_with_the_horizon(spark):
    cohort = spark.createDataFrame([("A", 5), ("A", 31), ("B", None), ("B", -1)],
                                   "admission_type string, days_to_next_admission long")
    got = rows_by(reports.readmission_rate_by_horizon(cohort), "dimension", "value", "horizon_days")
    reached = {k: (r["n_admissions"], r["n_readmitted"]) for k, r in got.items()}
    assert reached == {
        ("all", None, 7): (4, 2), ("all", None, 30): (4, 2), ("all", None, 90): (4, 3),
        ("admission_type", "A", 7): (2, 1), ("admission_type", "A", 30): (2, 1), ("admission_type", "A", 90): (2, 2),
        ("admission_type", "B", 7): (2, 1), ("admission_type", "B", 30): (2, 1), ("admission_type", "B", 90): (2, 1)}


def test_feature_shift_between_coding_versions(spark):
    features = spark.createDataFrame([(1, 1.0, True), (2, 3.0, True), (3, 5.0, True), (4, None, True), (5, 99.0, False)],
                                     "hadm_id long, age double, flag boolean")
    coding = spark.createDataFrame([(1, "icd9"), (2, "icd9"), (3, "icd10"), (4, "icd10"), (5, "mixed")],
                                   "hadm_id long, coding string")
    got = rows_by(reports.feature_shift_by_coding_version(features, coding, ["age", "flag"]), "feature")
    age = got["age",]
    assert (age["missing_icd9"], age["missing_icd10"], age["mean_icd9"], age["mean_icd10"]) == (0.0, 0.5, 2.0, 5.0)
    assert age["shift"] == pytest.approx(3 / 0.5 ** 0.5)
    assert got["flag",]["mean_icd9"] == 1.0 and got["flag",]["shift"] is None


def test_capacity_report_flags_the_riskiest_first(spark):
    scores = spark.createDataFrame([("m", i, p, y) for i, p, y in
                                    [(1, 0.9, 0), (2, 0.9, 1), (3, 0.4, 1), (4, 0.1, 0), (5, 0.05, 0)]],
                                   "model string, hadm_id long, probability double, readmitted_30d int")
    got = rows_by(metrics.reach_by_capacity(scores), "top_percent")
    assert [(got[p,]["n_flagged"], got[p,]["threshold"], got[p,]["n_reached"], got[p,]["recall"])
            for p in (10, 20, 30, 60, 100)] == [(1, 0.9, 0, 0.0), (1, 0.9, 0, 0.0), (2, 0.9, 1, 0.5),
                                                (3, 0.4, 2, 1.0), (5, 0.05, 2, 1.0)]
