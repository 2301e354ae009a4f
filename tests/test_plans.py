"""Plan shape: no cartesian or nested-loop joins, no Python evaluation in the data jobs, one scan of
the lab table per job, and filters and column pruning that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from carepath.plans import cohort, features, reports
from carepath.sources import sinks
from tests.helpers import data_dir

JOBS = [getattr(m, n) for m in (cohort, features, reports) for n in dir(m)
        if n.upper() + "_SQL" in dir(m) and callable(getattr(m, n)) and n not in ("load_hosp_tables",)]
JOBS += [cohort.build_cohort, cohort.cohort_all_cause_next, features.build_features, features.prior_utilization,
         features.medication_features, reports.lab_value_quantiles, reports.lab_patient_reach, reports.worst_lab_values]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_joins_or_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


@pytest.mark.parametrize("job", [features.last_lab_values, features.build_features, reports.lab_summary_stats,
                                 reports.duplicate_row_audit])
def test_one_lab_scan(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    scans = re.findall(r"Location: \w+ \[[^\]]*labevents\.parquet\]", text)
    assert len(scans) == 1, scans


def test_lab_filters_and_pruning_reach_the_scan(spark):
    text = plan_text(features.last_lab_values(spark, data_dir("sf0.01")))
    block = text[text.index("Scan parquet"):]
    lab_scan = [b for b in text.split("\n\n") if "labevents.parquet" in b][0]
    assert "PushedFilters" in lab_scan and "In(itemid" in lab_scan and "IsNotNull(valuenum)" in lab_scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", lab_scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["charttime", "hadm_id", "itemid", "valuenum"]
    assert block


def test_diabetes_rule_reaches_the_scan(spark):
    text = plan_text(cohort.diagnosis_code_match(spark, data_dir("sf0.01")))
    dx_scan = [b for b in text.split("\n\n") if "diagnoses_icd.parquet" in b][0]
    assert "StringStartsWith(icd_code,250)" in dx_scan or "Or(" in dx_scan


@pytest.mark.parametrize("job", [reports.lab_summary_stats, reports.lab_value_quantiles,
                                 reports.lab_trajectory_features])
def test_analyte_items_reach_the_lab_scan(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    lab_scan = [b for b in text.split("\n\n") if "labevents.parquet" in b][0]
    assert "In(itemid" in lab_scan and "IsNotNull(valuenum)" in lab_scan


@pytest.mark.parametrize("job", [features.prior_utilization, reports.readmission_rate_by_prior_admissions,
                                 reports.readmission_chains])
def test_sweeps_read_their_sources_once(spark, job, monkeypatch):
    plans, write = [], sinks.write_parquet

    def recording(df, path):
        plans.append(plan_text(df))
        return write(df, path)

    monkeypatch.setattr(sinks, "write_parquet", recording)
    plans.append(plan_text(job(spark, data_dir("sf0.01"))))
    scans = re.findall(r"Location: \w+ \[[^\]]*/(\w+)\.parquet\]", "\n".join(plans))
    assert scans.count("diagnoses_icd") == 1 and scans.count("admissions") <= 2, scans
