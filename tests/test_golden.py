"""Hand-derived expectations on the small invented tables of ``tests/golden.py``."""

from __future__ import annotations

import pytest

from carepath.operators import cohort as C
from carepath.operators import codes, features, labs, medications
from carepath.operators.utilization import prior_utilization
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


@pytest.fixture(scope="module")
def coh(t):
    return C.cohort(t["admissions"], t["diagnoses_icd"]).cache()


def by_id(df, key="hadm_id"):
    return {r[key]: r for r in df.collect()}


def test_cohort_rows_and_labels(coh):
    rows = by_id(coh)
    assert sorted(rows) == [101, 102, 103, 201, 203, 301, 302, 303]
    expect = {101: (30, 1), 102: (31, 0), 103: (None, 0), 201: (149, 0), 203: (None, 0),
              301: (-2, 1), 302: (0, 1), 303: (None, 0)}
    for h, (days, label) in expect.items():
        assert (rows[h]["days_to_next_admission"], rows[h]["readmitted_30d"]) == (days, label), h
    assert rows[101]["next_admittime"] == golden.ts("02-04", "23:30")
    assert rows[201]["next_admittime"] == golden.ts("06-01", "08:00")


def test_cohort_columns_and_order(t):
    ordered = C.build_cohort(t["admissions"], t["diagnoses_icd"])
    assert ordered.columns == C.COHORT_COLUMNS
    assert [r["hadm_id"] for r in ordered.collect()] == [101, 102, 103, 201, 203, 301, 302, 303]
    types = dict(ordered.dtypes)
    assert types["days_to_next_admission"] == "bigint" and types["readmitted_30d"] == "int"
    assert types["admittime"] == "timestamp_ntz"


def test_raw_code_rule(t):
    pairs = {(r["subject_id"], r["hadm_id"]) for r in C.diagnosis_code_match(t["diagnoses_icd"]).collect()}
    assert (5, 501) not in pairs           # lower case, out of range and wrong version
    assert (2, 202) not in pairs and (2, 201) in pairs and (1, 103) in pairs and (2, 203) in pairs


def test_summary_and_locations(coh, t):
    s = C.cohort_summary(coh).first()
    assert (s["admissions"], s["patients"]) == (8, 3)
    assert s["readmission_rate"] == pytest.approx(0.375)
    counts = {r["discharge_location"]: r["n"] for r in C.discharge_location_counts(t["admissions"]).collect()}
    assert counts == {"HOME": 9, "DIED": 1, "Hospice": 1, "REHAB": 1, None: 1}


def test_options(t):
    allc = by_id(C.cohort(t["admissions"], t["diagnoses_icd"], next_from="all"))
    assert (allc[201]["days_to_next_admission"], allc[201]["readmitted_30d"]) == (7, 1)
    assert (allc[203]["days_to_next_admission"], allc[203]["readmitted_30d"]) == (6, 1)
    strict = by_id(C.cohort(t["admissions"], t["diagnoses_icd"], keep_unknown_location=False))
    assert 102 not in strict
    assert (strict[101]["days_to_next_admission"], strict[101]["readmitted_30d"]) == (67, 0)


def test_horizons_are_monotone(coh):
    rows = C.readmission_labels(coh, (7, 30, 90)).collect()
    by = {}
    for r in rows:
        by.setdefault(r["hadm_id"], {})[r["horizon_days"]] = r["readmitted"]
    assert by[101] == {7: 0, 30: 1, 90: 1}
    assert by[102] == {7: 0, 30: 0, 90: 1}
    assert all(v[7] <= v[30] <= v[90] for v in by.values())


def test_prior_utilization(coh, t):
    rows = by_id(prior_utilization(t["admissions"], coh))
    expect = {101: (0, None), 102: (1, 30), 103: (2, 30), 201: (0, None), 203: (2, 139),
              301: (0, None), 302: (0, None), 303: (2, 0)}
    for h, v in expect.items():
        assert (rows[h]["prior_admission_count"], rows[h]["days_since_last_discharge"]) == v, h


def test_codes_and_flags(coh, t):
    best = by_id(codes.crosswalk_best_match(t["gem"]), "icd9cm")
    assert best["4280"]["icd10cm"] == "I509" and best["25040"]["icd10cm"] == "E1122"
    translated = codes.translate_codes(t["diagnoses_icd"], coh, codes.crosswalk_best_match(t["gem"]))
    audit = codes.unmapped_code_audit(translated).first()
    assert audit["unmapped_rows"] == 1
    flags = by_id(codes.comorbidity_flags(translated, t["comorbidity_map"], golden.CATEGORIES))
    want = {101: (True, True, False, False), 102: (True, True, False, False), 103: (False, True, False, False),
            203: (False, True, False, False), 301: (False, True, False, False), 303: (False, False, False, False)}
    for h, v in want.items():
        r = flags[h]
        assert (r["elix_chf"], r["elix_dm"], r["elix_htn"], r["elix_renal"]) == v, h
    assert 201 not in flags


def test_labs_and_medications(coh, t):
    last = by_id(labs.last_lab_values(t["labevents"], coh))
    assert (last[101]["hba1c_last"], last[101]["glucose_last"], last[101]["creatinine_last"]) == (None, 140.0, None)
    assert (last[102]["hba1c_last"], last[102]["glucose_last"], last[102]["creatinine_last"]) == (8.1, None, 1.4)
    assert 103 not in last
    meds = by_id(medications.medication_features(t["prescriptions"], coh))
    r = meds[101]
    assert (r["n_distinct_medications"], r["on_insulin"], r["on_metformin"], r["on_sulfonylurea"]) == (3, True, True, True)
    r = meds[102]
    assert (r["n_distinct_medications"], r["on_insulin"], r["on_metformin"], r["on_sulfonylurea"]) == (1, False, False, False)
    r = meds[103]
    assert (r["n_distinct_medications"], r["on_insulin"], r["on_metformin"], r["on_sulfonylurea"]) == (0, None, None, None)


def test_feature_table(coh, t):
    f = features.build_features(coh, t["admissions"], t["diagnoses_icd"], t["patients"], t["labevents"],
                                t["prescriptions"], t["gem"], t["comorbidity_map"], golden.CATEGORIES)
    assert len(f.columns) == 21 + 4
    assert f.columns == features.feature_columns(golden.CATEGORIES)
    rows = by_id(f)
    assert len(rows) == 8
    assert rows[201]["elix_chf"] is None and rows[201]["on_insulin"] is None
    assert rows[201]["prior_admission_count"] == 0 and rows[201]["gender"] == "M"
    assert rows[301]["gender"] is None and rows[301]["anchor_age"] is None
    assert rows[303]["elix_dm"] is False
    profile = features.null_rate_profile(f).collect()
    assert len(profile) == 10 and profile[0]["n_rows"] == 8 and profile[0]["n_columns"] == 25
    rates = [r["null_rate"] for r in profile]
    assert rates == sorted(rates, reverse=True)


def test_empty_inputs_keep_schema(spark, t):
    empty_adm = t["admissions"].limit(0)
    coh = C.cohort(empty_adm, t["diagnoses_icd"])
    assert coh.count() == 0 and coh.columns == C.COHORT_COLUMNS
    s = C.cohort_summary(coh).first()
    assert (s["admissions"], s["patients"], s["readmission_rate"]) == (0, 0, None)


def test_equal_admit_times_order_by_stay_id(spark):
    # Made-up stays: two with the same admit time, then a third.
    from carepath.sources.schemas import declared_schema
    t0 = golden.ts("03-01", "08:00")
    rows = [(7, 702, t0, golden.ts("03-02", "08:00"), None, 0, "HOME", "URGENT", "W", "M"),
            (7, 701, t0, golden.ts("03-03", "08:00"), None, 0, "HOME", "URGENT", "W", "M"),
            (7, 703, golden.ts("03-20", "08:00"), golden.ts("03-21", "08:00"), None, 0, "HOME", "URGENT", "W", "M")]
    adm = spark.createDataFrame(rows, declared_schema("admissions"))
    dx = spark.createDataFrame([(7, h, 1, "E119", 10) for h in (701, 702, 703)], declared_schema("diagnoses_icd"))
    got = by_id(C.cohort(adm, dx))
    assert got[701]["next_admittime"] == t0                       # 701 < 702: 702 follows it
    assert got[701]["days_to_next_admission"] == -2 and got[701]["readmitted_30d"] == 1
    assert got[702]["next_admittime"] == golden.ts("03-20", "08:00")
    assert got[702]["days_to_next_admission"] == 18
    assert got[703]["next_admittime"] is None and got[703]["readmitted_30d"] == 0


def test_equal_chart_times_take_the_highest_value(spark, coh):
    from carepath.sources.schemas import declared_schema
    t1 = golden.ts("01-04", "06:00")
    labs = spark.createDataFrame(
        [(1, 1, 101, 1, 50931, t1, t1, None, 150.0), (2, 1, 101, 2, 52569, t1, t1, None, 160.0),
         (3, 1, 101, 3, 50931, golden.ts("01-03", "06:00"), t1, None, 400.0),
         (3, 1, 101, 3, 50931, golden.ts("01-03", "06:00"), t1, None, 400.0)],
        declared_schema("labevents", ["labevent_id", "subject_id", "hadm_id", "specimen_id", "itemid",
                                      "charttime", "storetime", "value", "valuenum"]))
    last = by_id(labs_last(labs, coh))
    assert last[101]["glucose_last"] == 160.0


def labs_last(lab_rows, cohort_df):
    return labs.last_lab_values(lab_rows.select("hadm_id", "itemid", "charttime", "valuenum"), cohort_df)


def test_features_when_no_code_translates(spark, coh, t):
    # Made-up crosswalk without any of the cohort's version 9 codes, and a map no code reaches.
    from carepath.sources.schemas import declared_schema
    gem = spark.createDataFrame([("99999", "Z999", "0")], declared_schema("gem"))
    cmap = spark.createDataFrame([("Q999", "CHF")], declared_schema("comorbidity_map"))
    dx9 = t["diagnoses_icd"].where("icd_version = 9")
    f = features.build_features(coh, t["admissions"], dx9, t["patients"], t["labevents"],
                                t["prescriptions"], gem, cmap, golden.CATEGORIES)
    assert f.columns == features.feature_columns(golden.CATEGORIES)
    rows = f.collect()
    assert len(rows) == 8 and all(r["elix_chf"] is None for r in rows)


def test_flow_counts(spark):
    t = golden.tables(spark)
    rows = {r.step: r.n for r in C.cohort_flow_counts(t["admissions"], t["diagnoses_icd"]).collect()}
    # Stays 202 and 501 have no diabetes code, 204 and 601 count as deaths, 401 ended in a hospice.
    assert rows == {"all_admissions": 13, "diabetic": 11, "excluded_death": 2, "excluded_location": 1, "cohort": 8,
                    "readmitted_30d": 3}
