"""Outside labs, readmission curves and episodes, worked out by hand on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from carepath.operators import episodes, outside_labs, survival


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2150, 1, 1, hour) + dt.timedelta(days=d - 1)


def test_outside_results_serve_overlapping_stays_in_one_unit(spark):
    stays = spark.createDataFrame(
        [(1, 10, day(5)), (1, 11, day(40)), (1, 12, None), (2, 20, day(5)), (3, 30, day(5))],
        "subject_id long, hadm_id long, dischtime timestamp_ntz")
    own = spark.createDataFrame(
        [(10, 50931, day(4), 150.0), (10, 52569, day(6), 999.0), (11, 50912, day(39), 1.5), (None, 50931, day(5), 1.0)],
        "hadm_id long, itemid long, charttime timestamp_ntz, valuenum double")
    sent = [(1, 50931, day(4), 10.0, " MMOL/L "), (1, 50931, day(3), 400.0, "mg/dL"), (1, 50931, day(30), 10.0, "mmol/L"),
            (1, 50931, day(30), 10.0, "mmol/L"), (1, 50931, day(31), 10.0, "g/L"), (1, 50931, day(31), 10.0, None),
            (1, 50912, day(39), 88.4, "µmol/L"), (1, 50912, day(5), 176.8, "μmol/l"), (1, 50912, day(5), 1.0, "MG/DL"),
            (2, 50852, day(-90), 53.0, "mmol/mol"), (3, 50852, day(6), 7.0, "%"), (4, 50852, day(1), 7.0, "%")]
    feed = spark.createDataFrame(sent, "subject_id long, itemid long, charttime timestamp_ntz, valuenum double, valueuom string")
    got = {(r.hadm_id, r.analyte): (r.value, r.charttime, r.source)
           for r in outside_labs.last_values_everywhere(own, feed, stays).collect()}
    assert got == {
        (10, "glucose"): (150.0, day(4), "hospital"),           # a tie in time goes to the hospital
        (10, "creatinine"): (2.0, day(5), "outside"),           # of one time, the highest in one unit
        (11, "glucose"): (pytest.approx(180.16), day(30), "outside"),
        (11, "creatinine"): (1.5, day(39), "hospital"),
        (20, "hba1c"): (pytest.approx(0.09148 * 53 + 2.152), day(-90), "outside")}
    block = {r.hadm_id: r.asDict() for r in outside_labs.as_feature_block(
        outside_labs.last_values_everywhere(own, feed, stays)).collect()}
    assert block[11]["creatinine_last"] == 1.5 and block[11]["hba1c_last"] is None


def test_curve_counts_stays_only_while_followed(spark):
    # Data end on day 100. Returns on days 2 and 5; follow-up ends on days 3 (death), 5 and 90.
    stays = [(1, 1, day(10), day(12)), (2, 2, day(10), day(15)), (3, 3, day(10), None), (4, 4, day(95), None),
             (5, 5, day(10), None), (6, 6, None, None)]
    cohort = spark.createDataFrame(
        [(s, h, d, n, None, None, None) for s, h, d, n in stays],
        "subject_id long, hadm_id long, dischtime timestamp_ntz, next_admittime timestamp_ntz, race string, "
        "insurance string, admission_type string")
    patients = spark.createDataFrame([(s, "F" if s < 3 else "M", 50, day(13).date() if s == 3 else None) for s in range(1, 6)],
                                     "subject_id long, gender string, anchor_age int, dod date")
    admissions = spark.createDataFrame([(day(1),), (day(100, 8),)], "admittime timestamp_ntz")
    rows = survival.readmission_curves(cohort, patients, admissions).collect()
    curve = {(r.dimension, r.value, r.day): (r.n_at_risk, r.n_events, r.not_readmitted) for r in rows}
    assert curve[("all", None, 2)] == (5, 1, pytest.approx(0.8))
    assert curve[("all", None, 5)] == (3, 1, pytest.approx(0.8 * 2 / 3))
    assert curve[("gender", "F", 5)] == (1, 1, 0.0)
    assert not any(r.value == "M" for r in rows) and len(rows) == 2 * 6


def test_transfers_join_one_episode(spark):
    rows = [  # patient, stay, admitted, discharged, location
        (1, 1, day(1), day(20), "HOME"), (1, 2, day(3), day(4), None), (1, 3, day(20, 9), day(22), "HOME"),
        (1, 4, day(23), day(25), "HOME"), (1, 5, day(60), None, "HOME"), (1, 6, day(60, 5), day(50), "HOME"),
        (2, 7, day(1), day(2), "HOME"), (2, 8, day(2, 9), day(3), "Hospice"), (3, 9, day(1), day(2), "HOME")]
    admissions = spark.createDataFrame(
        [(s, h, a, d, None, 0, loc) for s, h, a, d, loc in rows],
        "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz, "
        "hospital_expire_flag int, discharge_location string")
    diagnoses = spark.createDataFrame([(1, 3, "E119", 10), (1, 3, "E119", 10), (1, 4, "25000", 9), (1, 6, "E119", 10),
                                       (2, 7, "E119", 10), (3, 9, "I10", 10)],
                                      "subject_id long, hadm_id long, icd_code string, icd_version int")
    got = {tuple(r) for r in episodes.episodes_of_care(admissions, diagnoses).collect()}
    assert got == {(1, 1, 3, day(1).date(), day(22).date(), 1, 1), (4, 1, 1, day(23).date(), day(25).date(), 35, 0),
                   (5, 1, 2, day(60).date(), day(60).date(), None, 0)}
