"""Report and audit jobs over a data folder, with DuckDB statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.concepts import COMORBIDITY_CATEGORIES
from carepath.models.encoding import EXCLUDED
from carepath.operators import audits, codes, labs, medications, reports
from carepath.operators import drug_names, patterns, schema_checks, stay_audits
from carepath.operators.utilization import prior_utilization
from carepath.plans import features as fp
from carepath.session import scratch_path
from carepath.sources import materialize, open_tables, read_raw

COHORT = fp.COHORT
DX_COLUMNS = ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"]


def readmission_rate_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and readmission rate by race, insurance, admission type, gender and age band."""
    return reports.readmission_rate_by_subgroup(fp.cohort_of(spark, data_dir),
                                                open_tables(spark, data_dir).patients)


def readmission_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate within 7, 30 and 90 days, overall and by admission type."""
    return reports.readmission_rate_by_horizon(fp.cohort_of(spark, data_dir))


def feature_shift_by_coding_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model input differs between stays coded in version 9 and in version 10."""
    features = fp.build_features(spark, data_dir)
    inputs = [c for c, kind in features.dtypes if c not in EXCLUDED and kind != "string"]
    coding = reports.stay_coding(
        open_tables(spark, data_dir).table("diagnoses_icd", ["hadm_id", "icd_version"]), features)
    return reports.feature_shift_by_coding_version(features, coding, inputs)


def lab_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored units of each lab item and how many results use another than its most common one."""
    t = open_tables(spark, data_dir)
    return labs.lab_unit_audit(t.table("labevents", ["labevent_id", "itemid", "valueuom"]),
                               t.table("lab_feed", ["result_id", "itemid", "valueuom"]))


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of cohort stays each readmitted into the next within 30 days."""
    return reports.readmission_chains(materialize(fp.cohort_of(spark, data_dir), "cohort"))


def days_to_readmission_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmitted cohort stays per calendar-day gap."""
    return reports.days_to_readmission_histogram(fp.cohort_of(spark, data_dir))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: stays, span of care, cohort stays, readmissions and in-hospital death."""
    t = open_tables(spark, data_dir)
    return reports.patient_timeline(t.admissions, fp.cohort_of(spark, data_dir), t.patients)


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty drug names prescribed in the most cohort stays."""
    t = open_tables(spark, data_dir)
    return medications.top_drugs(t.table("prescriptions", ["hadm_id", "drug"]), fp.stays_of(spark, data_dir))


def readmission_rate_by_prior_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate of cohort stays by number of earlier stays."""
    t = open_tables(spark, data_dir)
    c = materialize(fp.cohort_of(spark, data_dir), "cohort")
    prior = prior_utilization(t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]), c)
    return reports.readmission_rate_by_prior_admissions(c, prior)


def _items(t):
    return labs.resolve_analytes(t.d_labitems)


def lab_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each key analyte over all results, for range review."""
    t = open_tables(spark, data_dir)
    return labs.lab_value_quantiles(t.table("labevents", ["labevent_id", "itemid", "valuenum"]), _items(t))


def lab_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab item, rows and an estimate of distinct patients tested."""
    t = open_tables(spark, data_dir)
    return labs.lab_patient_reach(t.table("labevents", ["itemid", "subject_id"]))


def primary_diagnosis_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-system group of each cohort stay's primary diagnosis."""
    t = open_tables(spark, data_dir)
    return reports.primary_diagnosis_group(t.table("diagnoses_icd", DX_COLUMNS), fp.stays_of(spark, data_dir))


def readmission_rate_by_diagnosis_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate of cohort stays by primary-diagnosis group."""
    t = open_tables(spark, data_dir)
    c = fp.cohort_of(spark, data_dir)
    groups = reports.primary_diagnosis_group(t.table("diagnoses_icd", DX_COLUMNS), c)
    return reports.readmission_rate_by_diagnosis_group(c, groups)


def lab_item_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab dictionary joined to results: measurements, values, stays and patients per item."""
    t = open_tables(spark, data_dir)
    return labs.lab_item_usage(t.labevents, t.d_labitems)


def diagnosis_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned diagnosis code in use with its dictionary title and frequency."""
    t = open_tables(spark, data_dir)
    return codes.diagnosis_title_lookup(t.table("diagnoses_icd", DX_COLUMNS), t.d_icd_diagnoses)


def lab_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay and analyte: count, min, max, mean, first, last and change during the stay."""
    t = open_tables(spark, data_dir)
    return labs.lab_summary_stats(t.labevents, fp.stays_of(spark, data_dir), _items(t))


def worst_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay, the worst value of each key analyte during the stay."""
    return labs.worst_lab_values(lab_summary_stats(spark, data_dir))


def comorbidity_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays with each comorbidity category, their share and readmission rate."""
    return reports.comorbidity_prevalence(fp.cohort_of(spark, data_dir), fp.comorbidity_flags(spark, data_dir))


def comorbidity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comorbidities that many cohort stays have together, against chance, with their readmission rates."""
    return patterns.comorbidity_patterns(fp.cohort_of(spark, data_dir), fp.comorbidity_flags(spark, data_dir))


def lab_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort stays with a last HbA1c, glucose and creatinine value."""
    return reports.lab_coverage_report(fp.cohort_of(spark, data_dir), fp.last_lab_values(spark, data_dir))


def icd_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays coded only in version 9, only in version 10, or in both."""
    t = open_tables(spark, data_dir)
    return reports.icd_version_mix(t.table("diagnoses_icd", DX_COLUMNS), fp.stays_of(spark, data_dir))


def medication_class_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays given each diabetes drug class and their readmission rates."""
    return reports.medication_class_prevalence(fp.cohort_of(spark, data_dir),
                                               fp.medication_features(spark, data_dir))


def drug_name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug text in use with the medicine it names, so that a medicine is counted once."""
    return drug_names.drug_name_spellings(open_tables(spark, data_dir).table("prescriptions", ["drug"]))


def admissions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions failing a usability rule, one row per failed rule."""
    return audits.admissions_quarantine(open_tables(spark, data_dir).admissions)


def _raw(spark, data_dir, name):
    return read_raw(spark, data_dir, name)[0]


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated rows in each clinical table and the crosswalk."""
    names = ["admissions", "patients", "diagnoses_icd", "labevents", "prescriptions", "gem"]
    return audits.duplicate_row_audit({n: _raw(spark, data_dir, n) for n in names})


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows naming no known stay, another patient's stay, or no stay."""
    t = open_tables(spark, data_dir)
    return audits.orphan_reference_audit(
        t.table("admissions", ["subject_id", "hadm_id"]), t.patients,
        t.table("diagnoses_icd", ["subject_id", "hadm_id"]), t.table("labevents", ["subject_id", "hadm_id"]),
        t.table("prescriptions", ["subject_id", "hadm_id"]))


def lab_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab item, results charted outside their stay or stored late."""
    t = open_tables(spark, data_dir)
    return labs.lab_timing_audit(t.labevents, t.admissions)


def diagnosis_code_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coding version, untidy codes and diabetes matches the raw rule loses."""
    return audits.diagnosis_code_format_audit(open_tables(spark, data_dir).table("diagnoses_icd", DX_COLUMNS))


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 9 codes in use that translate exactly, approximately or not at all."""
    t = open_tables(spark, data_dir)
    return codes.crosswalk_coverage(t.table("diagnoses_icd", DX_COLUMNS), codes.crosswalk_best_match(t.gem))


def source_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, declared type and NULL count of every required source column."""
    return schema_checks.source_schema_report(spark, data_dir)


def load_hosp_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed Parquet copies of the source tables, with rows read per table."""
    return schema_checks.load_hosp_tables(spark, data_dir, out_dir or scratch_path(spark, "typed"))


# DuckDB statements of the same results, over views named like the tables.
_RATE = "count(*) AS n_admissions, count(*) FILTER (WHERE readmitted_30d = 1) AS n_readmitted, " \
        "(count(*) FILTER (WHERE readmitted_30d = 1))::DOUBLE / count(*) AS rate"
AGE_BAND = ("CASE WHEN p.anchor_age <= 44 THEN '<45' WHEN p.anchor_age <= 64 THEN '45-64' "
             "WHEN p.anchor_age <= 74 THEN '65-74' WHEN p.anchor_age >= 75 THEN '75+' END")

READMISSION_RATE_BY_SUBGROUP_SQL = f"""
WITH r AS (SELECT c.*, p.gender, {AGE_BAND} AS age_band
           FROM {COHORT} c LEFT JOIN patients p ON c.subject_id = p.subject_id)
SELECT 'race' AS dimension, race AS value, {_RATE} FROM r GROUP BY race
UNION ALL SELECT 'insurance', insurance, {_RATE} FROM r GROUP BY insurance
UNION ALL SELECT 'admission_type', admission_type, {_RATE} FROM r GROUP BY admission_type
UNION ALL SELECT 'gender', gender, {_RATE} FROM r GROUP BY gender
UNION ALL SELECT 'age_band', age_band, {_RATE} FROM r GROUP BY age_band
UNION ALL SELECT 'all', NULL, {_RATE} FROM r
"""

DAYS_TO_READMISSION_HISTOGRAM_SQL = f"""
SELECT days_to_next_admission AS days, count(*) AS n FROM {COHORT} c
WHERE readmitted_30d = 1 GROUP BY days_to_next_admission
"""

READMISSION_CHAINS_SQL = f"""
WITH o AS (
  SELECT *, lag(readmitted_30d) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS prev_label
  FROM {COHORT} c),
s AS (
  SELECT *, sum(CASE WHEN prev_label = 1 THEN 0 ELSE 1 END)
              OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_no
  FROM o)
SELECT subject_id, arg_min(hadm_id, (admittime, hadm_id)) AS first_hadm_id,
       arg_max(hadm_id, (admittime, hadm_id)) AS last_hadm_id, count(*) AS n_stays,
       min(admittime) AS first_admittime, arg_max_null(dischtime, (admittime, hadm_id)) AS last_dischtime
FROM s GROUP BY subject_id, chain_no HAVING count(*) >= 2
"""

PATIENT_TIMELINE_SQL = f"""
WITH a AS (SELECT subject_id, count(*) AS n_admissions, min(admittime) AS first_admittime,
                  max(dischtime) AS last_dischtime,
                  coalesce(bool_or(hospital_expire_flag = 1), false) AS died_in_hospital
           FROM admissions GROUP BY subject_id),
c AS (SELECT subject_id, count(*) AS n_cohort_stays,
             count(*) FILTER (WHERE readmitted_30d = 1) AS n_readmissions FROM {COHORT} x GROUP BY subject_id)
SELECT a.subject_id, a.n_admissions, a.first_admittime, a.last_dischtime,
       coalesce(c.n_cohort_stays, 0) AS n_cohort_stays, coalesce(c.n_readmissions, 0) AS n_readmissions,
       a.died_in_hospital, a.subject_id IN (SELECT subject_id FROM patients) AS in_patients
FROM a LEFT JOIN c ON a.subject_id = c.subject_id
"""

TOP_DRUGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_admissions DESC, drug) AS INTEGER) AS rank, drug, n_admissions
FROM (SELECT drug, count(DISTINCT hadm_id) AS n_admissions FROM prescriptions
      WHERE drug IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM {COHORT} c) GROUP BY drug) d
ORDER BY n_admissions DESC, drug LIMIT 20
"""

READMISSION_RATE_BY_PRIOR_ADMISSIONS_SQL = f"""
SELECT CASE WHEN u.prior_admission_count >= 5 THEN '5+' ELSE CAST(u.prior_admission_count AS VARCHAR) END
         AS prior_band, {_RATE}
FROM {COHORT} c JOIN prior_utilization u ON c.hadm_id = u.hadm_id
GROUP BY 1
"""

_NORM = "replace(upper(regexp_replace(icd_code, '^\\s+|\\s+$', '', 'g')), '.', '')"

PRIMARY_DIAGNOSIS_GROUP_SQL = f"""
WITH dx AS (
  SELECT hadm_id, seq_num, {_NORM} AS code, icd_version FROM diagnoses_icd
  WHERE icd_code IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM {COHORT} c)),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hadm_id ORDER BY seq_num, code) AS rn FROM dx)
      WHERE rn = 1),
g AS (SELECT p.*, CASE WHEN regexp_matches(substr(code, 1, 1), '^[0-9]$')
                       THEN TRY_CAST(substr(code, 1, 3) AS INTEGER) END AS num,
             substr(code, 1, 3) AS f3 FROM p)
SELECT c.hadm_id, g.code AS icd_code, g.icd_version,
  CASE
    WHEN g.icd_version = 9 AND (g.num BETWEEN 390 AND 459 OR g.num = 785) THEN 'circulatory'
    WHEN g.icd_version = 9 AND (g.num BETWEEN 460 AND 519 OR g.num = 786) THEN 'respiratory'
    WHEN g.icd_version = 9 AND (g.num BETWEEN 520 AND 579 OR g.num = 787) THEN 'digestive'
    WHEN g.icd_version = 9 AND g.num = 250 THEN 'diabetes'
    WHEN g.icd_version = 9 AND g.num BETWEEN 800 AND 999 THEN 'injury'
    WHEN g.icd_version = 9 AND g.num BETWEEN 710 AND 739 THEN 'musculoskeletal'
    WHEN g.icd_version = 9 AND (g.num BETWEEN 580 AND 629 OR g.num = 788) THEN 'genitourinary'
    WHEN g.icd_version = 9 AND g.num BETWEEN 140 AND 239 THEN 'neoplasms'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'I00' AND 'I99' THEN 'circulatory'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'J00' AND 'J99' THEN 'respiratory'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'K00' AND 'K95' THEN 'digestive'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'E08' AND 'E13' THEN 'diabetes'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'S00' AND 'T88' THEN 'injury'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'M00' AND 'M99' THEN 'musculoskeletal'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'N00' AND 'N99' THEN 'genitourinary'
    WHEN g.icd_version = 10 AND g.f3 BETWEEN 'C00' AND 'D49' THEN 'neoplasms'
    ELSE 'other' END AS diagnosis_group
FROM {COHORT} c LEFT JOIN g ON c.hadm_id = g.hadm_id
"""

READMISSION_RATE_BY_DIAGNOSIS_GROUP_SQL = f"""
SELECT g.diagnosis_group, {_RATE}
FROM {COHORT} c JOIN ({PRIMARY_DIAGNOSIS_GROUP_SQL}) g ON c.hadm_id = g.hadm_id
GROUP BY g.diagnosis_group
"""

LAB_ITEM_USAGE_SQL = """
WITH once AS (SELECT DISTINCT ON (labevent_id) labevent_id, itemid, hadm_id, subject_id, valuenum FROM labevents),
u AS (SELECT itemid, count(*) AS n_events, count(valuenum) AS n_with_value,
             count(DISTINCT hadm_id) AS n_admissions, count(DISTINCT subject_id) AS n_patients
      FROM once GROUP BY itemid)
SELECT coalesce(d.itemid, u.itemid) AS itemid, d.label, d.fluid, d.category,
       coalesce(u.n_events, 0) AS n_events, coalesce(u.n_with_value, 0) AS n_with_value,
       coalesce(u.n_admissions, 0) AS n_admissions, coalesce(u.n_patients, 0) AS n_patients
FROM d_labitems d FULL JOIN u ON d.itemid = u.itemid
"""

DIAGNOSIS_TITLE_LOOKUP_SQL = f"""
WITH used AS (SELECT {_NORM} AS icd_code, icd_version, count(*) AS n_rows,
                     count(DISTINCT hadm_id) AS n_admissions
              FROM diagnoses_icd WHERE icd_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT ON (icd_code, icd_version) icd_code, icd_version, long_title FROM d_icd_diagnoses)
SELECT u.icd_code, u.icd_version, t.long_title, u.n_rows, u.n_admissions
FROM used u LEFT JOIN t ON u.icd_code = t.icd_code AND u.icd_version = t.icd_version
"""

_ITEMS = """(SELECT * FROM (VALUES (50852, 'hba1c'), (50931, 'glucose'), (52569, 'glucose'),
                                  (50912, 'creatinine'), (52546, 'creatinine')) v(itemid, analyte)
            UNION SELECT itemid, CASE label WHEN 'Urea Nitrogen' THEN 'bun' WHEN 'Hemoglobin' THEN 'hemoglobin'
                                            WHEN 'Sodium' THEN 'sodium' WHEN 'Potassium' THEN 'potassium' END
                  FROM d_labitems WHERE label IN ('Urea Nitrogen', 'Hemoglobin', 'Sodium', 'Potassium'))"""

LAB_SUMMARY_STATS_SQL = f"""
WITH cand AS (
  SELECT DISTINCT l.labevent_id, l.hadm_id, i.analyte, l.charttime, l.valuenum
  FROM labevents l JOIN {_ITEMS} i ON l.itemid = i.itemid JOIN {COHORT} c ON l.hadm_id = c.hadm_id
  WHERE l.valuenum IS NOT NULL AND l.charttime BETWEEN c.admittime AND c.dischtime)
SELECT hadm_id, analyte, count(*) AS n_values, min(valuenum) AS min_value, max(valuenum) AS max_value,
       avg(valuenum) AS mean_value, arg_min(valuenum, (charttime, valuenum)) AS first_value,
       arg_max(valuenum, (charttime, valuenum)) AS last_value,
       arg_max(valuenum, (charttime, valuenum)) - arg_min(valuenum, (charttime, valuenum)) AS delta_value
FROM cand GROUP BY hadm_id, analyte
"""

COMORBIDITY_PREVALENCE_SQL = f"""
WITH r AS (SELECT c.hadm_id, c.readmitted_30d, f.* EXCLUDE (hadm_id)
           FROM {COHORT} c LEFT JOIN ({fp.COMORBIDITY_FLAGS_SQL}) f ON c.hadm_id = f.hadm_id)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS category, count(*) FILTER (WHERE elix_{c.lower()}) AS n_admissions, "
    f"(count(*) FILTER (WHERE elix_{c.lower()}))::DOUBLE / count(*) AS share, "
    f"avg(readmitted_30d) FILTER (WHERE elix_{c.lower()}) AS readmission_rate FROM r"
    for c in COMORBIDITY_CATEGORIES)

LAB_COVERAGE_REPORT_SQL = f"""
WITH r AS (SELECT c.hadm_id, l.* EXCLUDE (hadm_id) FROM {COHORT} c LEFT JOIN ({fp.LAST_LAB_VALUES_SQL}) l
           ON c.hadm_id = l.hadm_id)
SELECT 'hba1c' AS analyte, count(hba1c_last) AS n_with_value, count(*) AS n_cohort,
       count(hba1c_last)::DOUBLE / nullif(count(*), 0) AS share FROM r
UNION ALL SELECT 'glucose', count(glucose_last), count(*), count(glucose_last)::DOUBLE / nullif(count(*), 0) FROM r
UNION ALL SELECT 'creatinine', count(creatinine_last), count(*),
                 count(creatinine_last)::DOUBLE / nullif(count(*), 0) FROM r
"""

ICD_VERSION_MIX_SQL = f"""
WITH s AS (SELECT d.hadm_id, CASE WHEN bool_and(coalesce(d.icd_version = 9, false)) THEN 'icd9'
                                  WHEN bool_and(coalesce(d.icd_version = 10, false)) THEN 'icd10'
                                  ELSE 'mixed' END AS coding
           FROM diagnoses_icd d WHERE d.hadm_id IN (SELECT hadm_id FROM {COHORT} c) GROUP BY d.hadm_id)
SELECT coding, count(*) AS n_admissions, count(*)::DOUBLE / (SELECT count(*) FROM {COHORT} x) AS share
FROM s GROUP BY coding
"""

MEDICATION_CLASS_PREVALENCE_SQL = f"""
WITH r AS (SELECT c.hadm_id, c.readmitted_30d, m.on_insulin, m.on_metformin, m.on_sulfonylurea
           FROM {COHORT} c LEFT JOIN medication_features m ON c.hadm_id = m.hadm_id)
SELECT 'insulin' AS drug_class, count(*) FILTER (WHERE on_insulin) AS n_admissions,
       (count(*) FILTER (WHERE on_insulin))::DOUBLE / count(*) AS share,
       avg(readmitted_30d) FILTER (WHERE on_insulin) AS readmission_rate FROM r
UNION ALL SELECT 'metformin', count(*) FILTER (WHERE on_metformin),
       (count(*) FILTER (WHERE on_metformin))::DOUBLE / count(*),
       avg(readmitted_30d) FILTER (WHERE on_metformin) FROM r
UNION ALL SELECT 'sulfonylurea', count(*) FILTER (WHERE on_sulfonylurea),
       (count(*) FILTER (WHERE on_sulfonylurea))::DOUBLE / count(*),
       avg(readmitted_30d) FILTER (WHERE on_sulfonylurea) FROM r
"""

ADMISSIONS_QUARANTINE_SQL = """
SELECT hadm_id, subject_id, 'open_stay' AS reason FROM admissions WHERE dischtime IS NULL
UNION ALL SELECT hadm_id, subject_id, 'negative_stay' FROM admissions WHERE dischtime < admittime
UNION ALL SELECT hadm_id, subject_id, 'missing_expire_flag' FROM admissions WHERE hospital_expire_flag IS NULL
"""

DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["admissions", "patients", "diagnoses_icd", "labevents", "prescriptions", "gem"])

ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}.unknown_stay' AS check_name, count(*) AS n_rows FROM {t} x "
     f"WHERE x.hadm_id IS NOT NULL AND x.hadm_id NOT IN (SELECT hadm_id FROM admissions)"
     for t in ["diagnoses_icd", "labevents", "prescriptions"]]
    + [f"SELECT '{t}.subject_mismatch', count(*) FROM {t} x JOIN admissions a ON x.hadm_id = a.hadm_id "
       f"WHERE x.subject_id IS DISTINCT FROM a.subject_id" for t in ["diagnoses_icd", "labevents", "prescriptions"]]
    + ["SELECT 'labevents.no_stay', count(*) FROM labevents WHERE hadm_id IS NULL",
       "SELECT 'prescriptions.no_stay', count(*) FROM prescriptions WHERE hadm_id IS NULL",
       "SELECT 'admissions.unknown_patient', count(*) FROM admissions "
       "WHERE subject_id NOT IN (SELECT subject_id FROM patients)"])

LAB_TIMING_AUDIT_SQL = """
SELECT l.itemid, count(*) AS n_rows,
       count(*) FILTER (WHERE l.charttime < a.admittime) AS n_before_admit,
       count(*) FILTER (WHERE l.charttime > a.dischtime) AS n_after_discharge,
       count(*) FILTER (WHERE l.storetime > l.charttime + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (WHERE l.storetime IS NULL) AS n_no_storetime
FROM labevents l JOIN admissions a ON l.hadm_id = a.hadm_id
GROUP BY l.itemid
"""

_RAW_RULE = ("((icd_version = 9 AND {c} LIKE '250%') OR "
             "(icd_version = 10 AND substr({c}, 1, 3) BETWEEN 'E08' AND 'E13'))")

DIAGNOSIS_CODE_FORMAT_AUDIT_SQL = f"""
SELECT icd_version, count(*) AS n_rows, count(*) FILTER (WHERE icd_code IS NULL) AS n_null_code,
       count(*) FILTER (WHERE icd_code <> regexp_replace(icd_code, '^\\s+|\\s+$', '', 'g')) AS n_padded,
       count(*) FILTER (WHERE contains(icd_code, '.')) AS n_dotted,
       count(*) FILTER (WHERE regexp_matches(icd_code, '\\p{{Ll}}')) AS n_lowercase,
       count(*) FILTER (WHERE {_RAW_RULE.format(c='icd_code')}) AS n_match_raw,
       count(*) FILTER (WHERE {_RAW_RULE.format(c=_NORM)}) AS n_match_normalised
FROM diagnoses_icd GROUP BY icd_version
"""

CROSSWALK_COVERAGE_SQL = f"""
WITH codes AS (SELECT {_NORM} AS icd9cm, count(*) AS n_rows FROM diagnoses_icd
               WHERE icd_version = 9 AND icd_code IS NOT NULL GROUP BY 1),
o AS (SELECT c.icd9cm, c.n_rows, CASE WHEN b.icd9cm IS NULL THEN 'unmapped'
                                      WHEN b.approximate = '0' THEN 'exact' ELSE 'approximate' END AS outcome
      FROM codes c LEFT JOIN ({fp.CROSSWALK_BEST_MATCH_SQL}) b ON c.icd9cm = b.icd9cm)
SELECT outcome, count(*) AS n_codes, sum(n_rows) AS n_rows FROM o GROUP BY outcome
"""

LOAD_HOSP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in schema_checks.HOSP_TABLES)


# Added audits of stay timing and lab values.


def stay_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive stays that overlap, share an admit time or return on the discharge day."""
    t = open_tables(spark, data_dir)
    return stay_audits.stay_overlap_audit(t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]))


def readmission_label_censoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort stays whose follow-up ends within 30 days of the last admission in the data."""
    t = open_tables(spark, data_dir)
    # One value: the latest admit time, the end of what the data can show.
    end = t.table("admissions", ["admittime"]).agg(F.max("admittime")).first()[0]
    return stay_audits.readmission_label_censoring(fp.cohort_of(spark, data_dir), F.lit(end and end.isoformat(sep=" ")).cast("timestamp_ntz"))


def readmission_label_with_censoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort stay with its 30-day label status, marking stays whose follow-up is too short."""
    t = open_tables(spark, data_dir)
    # One value: the latest admit time, the end of what the data can show.
    end = t.table("admissions", ["admittime"]).agg(F.max("admittime")).first()[0]
    return stay_audits.readmission_label_with_censoring(fp.cohort_of(spark, data_dir), F.lit(end and end.isoformat(sep=" ")).cast("timestamp_ntz"))


def lab_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab item, the approximate median and values over ten times it or negative."""
    t = open_tables(spark, data_dir)
    return stay_audits.lab_value_outliers(t.table("labevents", ["labevent_id", "itemid", "valuenum"]))


def lab_trajectory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort stay and key analyte, slope of values per day over the stay and last / first value."""
    t = open_tables(spark, data_dir)
    return labs.lab_trajectories(t.labevents, fp.stays_of(spark, data_dir), _items(t))


LAB_TRAJECTORY_FEATURES_SQL = f"""
WITH cand AS (
  SELECT DISTINCT l.labevent_id, l.hadm_id, i.analyte, l.charttime, l.valuenum, c.admittime
  FROM labevents l JOIN {_ITEMS} i ON l.itemid = i.itemid JOIN {COHORT} c ON l.hadm_id = c.hadm_id
  WHERE l.valuenum IS NOT NULL AND l.charttime BETWEEN c.admittime AND c.dischtime)
SELECT hadm_id, analyte, count(*) AS n_values,
       CASE WHEN count(DISTINCT charttime) >= 2
            THEN regr_slope(valuenum, date_diff('second', admittime, charttime) / 86400.0) END AS slope_per_day,
       CASE WHEN arg_min(valuenum, (charttime, valuenum)) <> 0
            THEN arg_max(valuenum, (charttime, valuenum)) / arg_min(valuenum, (charttime, valuenum)) END
         AS last_to_first
FROM cand GROUP BY hadm_id, analyte
"""


READMISSION_LABEL_WITH_CENSORING_SQL = f"""
SELECT hadm_id, subject_id, dischtime, readmitted_30d,
       date_diff('day', CAST(dischtime AS DATE), CAST((SELECT max(admittime) FROM admissions) AS DATE))
         AS follow_up_days,
       CASE WHEN readmitted_30d = 1 THEN 'readmitted'
            WHEN dischtime IS NULL
              OR date_diff('day', CAST(dischtime AS DATE), CAST((SELECT max(admittime) FROM admissions) AS DATE)) < 30
            THEN 'censored' ELSE 'not_readmitted' END AS label_status
FROM {COHORT} c
"""


STAY_OVERLAP_AUDIT_SQL = """
WITH p AS (SELECT subject_id, admittime, dischtime,
                  lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS nxt
           FROM admissions),
k AS (SELECT subject_id, 'overlap' AS kind FROM p WHERE nxt < dischtime
      UNION ALL SELECT subject_id, 'same_admittime' FROM p WHERE nxt = admittime
      UNION ALL SELECT subject_id, 'same_day_return' FROM p
                WHERE date_diff('day', CAST(dischtime AS DATE), CAST(nxt AS DATE)) = 0)
SELECT kind, count(*) AS n_pairs, count(DISTINCT subject_id) AS n_patients FROM k GROUP BY kind
"""

READMISSION_LABEL_CENSORING_SQL = f"""
SELECT hadm_id, subject_id, dischtime,
       date_diff('day', CAST(dischtime AS DATE), CAST((SELECT max(admittime) FROM admissions) AS DATE))
         AS follow_up_days
FROM {COHORT} c
WHERE readmitted_30d = 0 AND dischtime IS NOT NULL
  AND date_diff('day', CAST(dischtime AS DATE), CAST((SELECT max(admittime) FROM admissions) AS DATE)) < 30
"""
