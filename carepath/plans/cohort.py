"""Cohort jobs over a data folder, with DuckDB statements of the same results for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import cohort as ops
from carepath.session import scratch_path
from carepath.sources import open_tables, read_parquet, write_parquet


def _cohort_inputs(spark: SparkSession, data_dir: str):
    t = open_tables(spark, data_dir)
    return (t.table("admissions", ops.ADMISSION_COLUMNS),
            t.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"]))


def build_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetic admissions that did not end in death or hospice, labelled with 30-day return."""
    return ops.build_cohort(*_cohort_inputs(spark, data_dir))


def diagnosis_code_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (patient, stay) pairs carrying a diabetes code by the raw code rule."""
    t = open_tables(spark, data_dir)
    return ops.diagnosis_code_match(t.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"]))


def cohort_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission columns of every stay whose (patient, stay) pair carries a diabetes code."""
    return ops.cohort_admissions(*_cohort_inputs(spark, data_dir))


def eligible_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetic stays left after removing deaths and discharges to hospice."""
    return ops.eligible_admissions(ops.cohort_admissions(*_cohort_inputs(spark, data_dir)))


def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible stay with the admit time of the patient's next eligible stay."""
    eligible = ops.eligible_admissions(ops.cohort_admissions(*_cohort_inputs(spark, data_dir)))
    return ops.next_admission(eligible).select("subject_id", "hadm_id", "admittime", "next_admittime")


def readmission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap and inclusive readmission label of every cohort stay at 7, 30 and 90 days."""
    return ops.readmission_labels(ops.cohort(*_cohort_inputs(spark, data_dir)))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, distinct patients and 30-day readmission rate (one row)."""
    return ops.cohort_summary(ops.cohort(*_cohort_inputs(spark, data_dir)))


def cohort_all_cause_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort with return counted to the patient's next admission of any kind."""
    return ops.build_cohort(*_cohort_inputs(spark, data_dir), next_from="all")


def cohort_strict_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort when stays with an unknown discharge location are also excluded."""
    return ops.build_cohort(*_cohort_inputs(spark, data_dir), keep_unknown_location=False)


def discharge_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per stored discharge location, to check the exclusion patterns."""
    t = open_tables(spark, data_dir)
    return ops.discharge_location_counts(t.table("admissions", ["discharge_location"]))


def cohort_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition from all admissions to the labelled cohort, one row per step."""
    return ops.cohort_flow_counts(*_cohort_inputs(spark, data_dir))


def cohort_parquet_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cohort as Parquet (replacing earlier output) and read the folder back."""
    path = out_path or scratch_path(spark, "cohort")
    write_parquet(build_cohort(spark, data_dir), path)
    return read_parquet(spark, path)


# DuckDB statement of the same result, over views named like the tables.
DISCHARGE_LOCATION_COUNTS_SQL = """
SELECT discharge_location, count(*) AS n FROM admissions GROUP BY discharge_location
"""
