"""Refreshing the feature table equals a full rebuild, on small tables worked out by hand."""

from __future__ import annotations

import tempfile

from carepath.operators.cohort import cohort
from carepath.operators.features import build_features
from carepath.operators.refresh import affected_stays, refresh_feature_table
from carepath.sources import materialize
from tests import golden

NAMES = ("admissions", "diagnoses_icd", "patients", "labevents", "prescriptions", "gem", "comorbidity_map")


def features_of(tables):
    return materialize(build_features(materialize(cohort(tables["admissions"], tables["diagnoses_icd"]), "cohort"),
                                      *(tables[name] for name in NAMES), golden.CATEGORIES), "features")


def test_refresh_equals_a_full_rebuild(spark):
    tables = golden.tables(spark)
    new = {"admissions": tables["admissions"].where("hadm_id IN (103, 601)"),
           "labevents": tables["labevents"].where("hadm_id = 101 AND charttime >= '2150-01-05'"),
           "prescriptions": tables["prescriptions"].where("hadm_id = 101")}
    before = features_of(tables | {"admissions": tables["admissions"].where("hadm_id NOT IN (103, 601)"),
                                   "labevents": tables["labevents"].where("labevent_id NOT IN (1, 2)"),
                                   "prescriptions": tables["prescriptions"].where("hadm_id <> 101")})
    path = tempfile.mkdtemp(prefix="refreshed-")
    changes = {r.hadm_id: (r.change, r.changed_columns) for r in refresh_feature_table(before, tables, new, path, golden.CATEGORIES).collect()}
    after = features_of(tables)
    assert sorted(map(str, spark.read.parquet(path).select(*after.columns).collect())) == sorted(map(str, after.collect()))
    assert changes == {
        103: ("added", []),
        101: ("changed", ["glucose_last", "n_distinct_medications", "on_insulin", "on_metformin", "on_sulfonylurea"]),
        102: ("changed", ["days_to_next_admission", "next_admittime"])}
    again = refresh_feature_table(spark.read.parquet(path), tables, new, tempfile.mkdtemp(prefix="refreshed-"), golden.CATEGORIES)
    assert again.count() == 0


def test_only_stays_with_new_records_are_computed_again(spark):
    tables = golden.tables(spark)
    before = features_of(tables)
    stays, replaced = affected_stays(before, tables, {"prescriptions": tables["prescriptions"].where("hadm_id = 102")})
    assert [r.hadm_id for r in stays.collect()] == [r.hadm_id for r in replaced.collect()] == [102]
    stays, _ = affected_stays(before, tables, {"diagnoses_icd": tables["diagnoses_icd"].where("hadm_id = 201")})
    assert {r.hadm_id for r in stays.collect()} == {201, 203}
    assert affected_stays(before, tables, {})[0].isEmpty()
