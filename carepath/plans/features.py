"""Feature jobs over a data folder, with DuckDB statements of the same results for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import codes, cohort as cohort_ops, features as feat, labs, medications, utilization
from carepath.operators.demographics import demographic_features as _demographics
from carepath.session import scratch_path
from carepath.sources import materialize, open_tables, read_parquet, write_parquet


def cohort_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled cohort (unordered) of a data folder, the input of the label-based reports.

    Labels use the eligible stays twice, so these are written first and the sources are read once.
    """
    eligible = cohort_ops.eligible_admissions(cohort_ops.cohort_admissions(*_cohort_inputs(spark, data_dir)))
    return cohort_ops.label_cohort(cohort_ops.next_admission(materialize(eligible, "eligible")))


def stays_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's stays (same rows as the labelled cohort) without the labels.

    Blocks that only need a stay's ids and times use this: it is a filtered scan and a semi join,
    without the per-patient ordering the labels need.
    """
    return cohort_ops.eligible_admissions(cohort_ops.cohort_admissions(*_cohort_inputs(spark, data_dir))).select(
        "subject_id", "hadm_id", "admittime", "dischtime")


def _translated(spark, data_dir):
    t = open_tables(spark, data_dir)
    return codes.translate_codes(t.table("diagnoses_icd", ["hadm_id", "icd_code", "icd_version"]),
                                 stays_of(spark, data_dir), codes.crosswalk_best_match(t.gem))


def crosswalk_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version 10 target per version 9 code, exact matches before approximate."""
    return codes.crosswalk_best_match(open_tables(spark, data_dir).gem)


def translate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 10 code of every diagnosis row of a cohort stay."""
    return _translated(spark, data_dir)


def unmapped_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort diagnosis rows, and those without a version 10 code."""
    return codes.unmapped_code_audit(_translated(spark, data_dir))


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay, one flag per comorbidity category from its own codes."""
    return codes.comorbidity_flags(_translated(spark, data_dir), open_tables(spark, data_dir).comorbidity_map)


def comorbidity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of comorbidity categories flagged per cohort stay."""
    return codes.comorbidity_count(comorbidity_flags(spark, data_dir))


def last_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last HbA1c, glucose and creatinine charted at or before discharge, per cohort stay."""
    t = open_tables(spark, data_dir)
    return labs.last_lab_values(t.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"]),
                                stays_of(spark, data_dir))


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drugs and insulin / metformin / sulfonylurea flags per cohort stay."""
    t = open_tables(spark, data_dir)
    return medications.medication_features(t.table("prescriptions", ["hadm_id", "drug"]),
                                           stays_of(spark, data_dir))


def prior_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier stays of the patient and whole days since the latest ended, per cohort stay."""
    t = open_tables(spark, data_dir)
    return utilization.prior_utilization(
        t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]),
        materialize(stays_of(spark, data_dir), "stays"))


def prior_emergency_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier emergency visits of the patient and whole days since the latest, per cohort stay."""
    t = open_tables(spark, data_dir)
    return utilization.prior_emergency_use(t.table("admissions", ["subject_id", "hadm_id", "edregtime"]),
                                           materialize(stays_of(spark, data_dir), "stays"))


def medication_dose_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether diabetes drug doses went up, down or stayed steady during each cohort stay."""
    orders = open_tables(spark, data_dir).table(
        "prescriptions", ["hadm_id", "drug", "starttime", "dose_val_rx", "dose_unit_rx"])
    return medications.medication_dose_changes(orders, stays_of(spark, data_dir))


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and anchor age per cohort stay whose patient is known."""
    return _demographics(open_tables(spark, data_dir).patients, stays_of(spark, data_dir))


def features_from_cohort(spark: SparkSession, data_dir: str, cohort_df: DataFrame,
                         gem_path: str | None = None) -> DataFrame:
    """The feature table for a given cohort frame (usually read back from its Parquet)."""
    t = open_tables(spark, data_dir, **({"gem": gem_path} if gem_path else {}))
    return feat.build_features(
        cohort_df, t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]),
        t.table("diagnoses_icd", ["hadm_id", "icd_code", "icd_version"]), t.patients,
        t.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"]),
        t.table("prescriptions", ["hadm_id", "drug"]), t.gem, t.comorbidity_map)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One modelling row per cohort stay; the cohort is written as Parquet and read back first."""
    path = scratch_path(spark, "cohort")
    write_parquet(cohort_ops.build_cohort(*_cohort_inputs(spark, data_dir)), path)
    return features_from_cohort(spark, data_dir, read_parquet(spark, path))


def _cohort_inputs(spark, data_dir):
    t = open_tables(spark, data_dir)
    return (t.table("admissions", cohort_ops.ADMISSION_COLUMNS),
            t.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"]))


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten feature-table columns with the highest NULL share, with the table size."""
    return feat.null_rate_profile(build_features(spark, data_dir))


# DuckDB statements of the same results, over views named like the tables.
COHORT = "cohort"  # a view of the cohort table that build_cohort writes

CROSSWALK_BEST_MATCH_SQL = """
SELECT icd9cm, icd10cm, approximate FROM (
  SELECT regexp_replace(icd9cm, '^\\s+|\\s+$', '', 'g') AS icd9cm,
         regexp_replace(icd10cm, '^\\s+|\\s+$', '', 'g') AS icd10cm, approximate,
         row_number() OVER (PARTITION BY regexp_replace(icd9cm, '^\\s+|\\s+$', '', 'g')
                            ORDER BY approximate NULLS LAST,
                                     regexp_replace(icd10cm, '^\\s+|\\s+$', '', 'g')) AS rn
  FROM gem) g
WHERE rn = 1
"""

TRANSLATE_CODES_SQL = f"""
WITH best AS ({CROSSWALK_BEST_MATCH_SQL}),
dx AS (
  SELECT d.hadm_id, d.icd_code, d.icd_version,
         replace(upper(regexp_replace(d.icd_code, '^\\s+|\\s+$', '', 'g')), '.', '') AS norm
  FROM diagnoses_icd d WHERE d.hadm_id IN (SELECT hadm_id FROM {COHORT} c))
SELECT dx.hadm_id, dx.icd_code, dx.icd_version,
       CASE WHEN dx.icd_version = 10 THEN dx.norm ELSE best.icd10cm END AS icd10_code
FROM dx LEFT JOIN best ON dx.norm = best.icd9cm
"""

UNMAPPED_CODE_AUDIT_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE icd10_code IS NULL) AS unmapped_rows
FROM ({TRANSLATE_CODES_SQL}) t
"""


def comorbidity_flags_sql(categories: list[str]) -> str:
    """DuckDB statement of the comorbidity flags for the given categories."""
    flags = ",\n".join(
        f"  coalesce(bool_or(m.category = '{c}'), false) AS elix_{c.lower()}" for c in sorted(categories))
    return f"""
SELECT t.hadm_id,
{flags}
FROM ({TRANSLATE_CODES_SQL}) t
LEFT JOIN (SELECT DISTINCT icd10_code, category FROM comorbidity_map) m ON t.icd10_code = m.icd10_code
WHERE t.icd10_code IS NOT NULL
GROUP BY t.hadm_id
"""


def _cats():
    from carepath.functions.concepts import COMORBIDITY_CATEGORIES
    return COMORBIDITY_CATEGORIES


COMORBIDITY_FLAGS_SQL = comorbidity_flags_sql(_cats())

COMORBIDITY_COUNT_SQL = f"""
SELECT hadm_id, CAST({' + '.join(f'CAST(elix_{c.lower()} AS INTEGER)' for c in _cats())} AS INTEGER)
       AS n_comorbidities
FROM ({COMORBIDITY_FLAGS_SQL}) f
"""

LAST_LAB_VALUES_SQL = f"""
WITH cand AS (
  SELECT l.hadm_id,
         CASE WHEN l.itemid = 50852 THEN 'hba1c'
              WHEN l.itemid IN (50931, 52569) THEN 'glucose'
              WHEN l.itemid IN (50912, 52546) THEN 'creatinine' END AS analyte,
         l.charttime, l.valuenum
  FROM labevents l JOIN {COHORT} c ON l.hadm_id = c.hadm_id
  WHERE l.itemid IN (50852, 50931, 52569, 50912, 52546) AND l.valuenum IS NOT NULL
    AND l.charttime <= c.dischtime),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hadm_id, analyte
                               ORDER BY charttime DESC, valuenum DESC) AS rn FROM cand)
SELECT hadm_id,
       max(valuenum) FILTER (WHERE analyte = 'hba1c') AS hba1c_last,
       max(valuenum) FILTER (WHERE analyte = 'glucose') AS glucose_last,
       max(valuenum) FILTER (WHERE analyte = 'creatinine') AS creatinine_last
FROM ranked WHERE rn = 1 GROUP BY hadm_id
"""

DEMOGRAPHIC_FEATURES_SQL = f"""
SELECT c.hadm_id, p.gender, p.anchor_age FROM {COHORT} c JOIN patients p ON c.subject_id = p.subject_id
"""
