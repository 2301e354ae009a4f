"""Jobs on follow-up and outside care over a data folder, with DuckDB statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.operators import episodes, features as feat, outside_labs, survival
from carepath.operators.cohort import ADMISSION_COLUMNS
from carepath.plans import features as fp
from carepath.plans.reports import AGE_BAND
from carepath.session import scratch_path
from carepath.sources import materialize, open_tables, write_parquet


def features_with_outside_labs(spark: SparkSession, data_dir: str, features_path: str | None = None) -> DataFrame:
    """Last HbA1c, glucose and creatinine of every cohort stay from hospital and outside laboratories.

    The feature table with these values in place of the hospital's own is written to ``features_path``
    (default: a new table in the work folder).
    """
    t = open_tables(spark, data_dir)
    cohort_df = materialize(fp.cohort_of(spark, data_dir), "cohort")
    results = t.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"])
    values = materialize(outside_labs.last_values_everywhere(
        results, t.table("lab_feed", ["subject_id", "itemid", "charttime", "valuenum", "valueuom"]), cohort_df), "last-values")
    blocks = feat.feature_blocks(
        cohort_df, t.table("admissions", ["subject_id", "hadm_id", "admittime", "dischtime"]),
        t.table("diagnoses_icd", ["hadm_id", "icd_code", "icd_version"]), t.patients, results,
        t.table("prescriptions", ["hadm_id", "drug"]), t.gem, t.comorbidity_map)
    table = feat.assemble_features(cohort_df, blocks | {"labs": outside_labs.as_feature_block(values)})
    write_parquet(table, features_path or scratch_path(spark, "features-with-outside-labs"))
    return values


def time_to_readmission_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharges not yet readmitted by each day, per patient group, with censored follow-up."""
    t = open_tables(spark, data_dir)
    return survival.readmission_curves(
        fp.cohort_of(spark, data_dir), t.table("patients", ["subject_id", "gender", "anchor_age", "dod"]),
        t.table("admissions", ["admittime"]))


def episodes_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping and same-day stays merged into episodes, labelled with return to the next episode."""
    t = open_tables(spark, data_dir)
    return episodes.episodes_of_care(
        materialize(t.table("admissions", ADMISSION_COLUMNS), "admissions"),
        t.table("diagnoses_icd", ["subject_id", "hadm_id", "icd_code", "icd_version"]))


# DuckDB statements of the same results, over views named like the tables.
FEATURES_WITH_OUTSIDE_LABS_SQL = f"""
WITH items(itemid, analyte) AS (VALUES (50852, 'hba1c'), (50931, 'glucose'), (52569, 'glucose'),
                                       (50912, 'creatinine'), (52546, 'creatinine')),
sent AS (
  SELECT subject_id, analyte, charttime, valuenum AS v,
         translate(lower(regexp_replace(valueuom, '^\\s+|\\s+$', '', 'g')), 'µμ', 'uu') AS unit
  FROM lab_feed JOIN items USING (itemid) WHERE valuenum IS NOT NULL),
outside AS (
  SELECT subject_id, analyte, charttime, CASE
    WHEN analyte = 'hba1c' AND unit = '%' OR analyte <> 'hba1c' AND unit = 'mg/dl' THEN v
    WHEN analyte = 'hba1c' AND unit = 'mmol/mol' THEN 0.09148::DOUBLE * v + 2.152::DOUBLE
    WHEN analyte = 'glucose' AND unit = 'mmol/l' THEN 18.016::DOUBLE * v
    WHEN analyte = 'creatinine' AND unit = 'umol/l' THEN v / 88.4::DOUBLE END AS value
  FROM sent),
candidates AS (
  SELECT c.hadm_id, analyte, l.charttime, l.valuenum AS value, 'hospital' AS source
  FROM {fp.COHORT} c JOIN labevents l ON l.hadm_id = c.hadm_id AND l.charttime <= c.dischtime JOIN items USING (itemid)
  WHERE l.valuenum IS NOT NULL
  UNION ALL
  SELECT c.hadm_id, analyte, o.charttime, value, 'outside'
  FROM {fp.COHORT} c JOIN outside o ON o.subject_id = c.subject_id AND o.charttime <= c.dischtime
  WHERE value IS NOT NULL)
SELECT hadm_id, analyte, value, charttime, source FROM candidates
QUALIFY row_number() OVER (PARTITION BY hadm_id, analyte ORDER BY charttime DESC, source, value DESC) = 1
"""

TIME_TO_READMISSION_CURVES_SQL = f"""
WITH stays AS (
  SELECT c.*, p.gender, {AGE_BAND} AS age_band,
         next_admittime IS NOT NULL AS returned,
         greatest(0, CASE WHEN next_admittime IS NOT NULL THEN days_to_next_admission
           ELSE date_diff('day', dischtime::DATE, least(coalesce(p.dod, DATE '9999-01-01'),
                (SELECT max(admittime)::DATE FROM admissions))) END) AS day
  FROM {fp.COHORT} c LEFT JOIN patients p USING (subject_id) WHERE dischtime IS NOT NULL),
groups AS (
  SELECT 'race' AS dimension, race AS value, returned, day FROM stays UNION ALL
  SELECT 'insurance', insurance, returned, day FROM stays UNION ALL
  SELECT 'admission_type', admission_type, returned, day FROM stays UNION ALL
  SELECT 'gender', gender, returned, day FROM stays UNION ALL
  SELECT 'age_band', age_band, returned, day FROM stays UNION ALL
  SELECT 'all', NULL, returned, day FROM stays),
days AS (SELECT dimension, value, day, count(*) AS n, count(*) FILTER (WHERE returned) AS n_events
         FROM groups GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY dimension, value ORDER BY day DESC) AS n_at_risk FROM days)
SELECT dimension, value, day::BIGINT AS day, n_at_risk::BIGINT AS n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY dimension, value ORDER BY day) AS not_readmitted
FROM risk QUALIFY n_events > 0
"""

EPISODES_OF_CARE_SQL = """
WITH RECURSIVE stays AS (
  SELECT *, admittime::DATE AS a, CASE WHEN dischtime >= admittime THEN dischtime::DATE ELSE admittime::DATE END AS b
  FROM admissions),
linked AS (  -- every stay with all stays of its episode
  SELECT hadm_id, hadm_id AS other, subject_id, a, b FROM stays
  UNION
  SELECT l.hadm_id, s.hadm_id, s.subject_id, s.a, s.b FROM linked l JOIN stays s
  ON s.subject_id = l.subject_id AND s.a <= l.b AND l.a <= s.b),
named AS (SELECT hadm_id, min(other) AS episode FROM linked GROUP BY hadm_id),
coded AS (SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE icd_version = 9 AND icd_code LIKE '250%'
          OR icd_version = 10 AND substr(icd_code, 1, 3) BETWEEN 'E08' AND 'E13'),
episodes AS (
  SELECT s.subject_id, arg_min(s.hadm_id, (s.admittime, s.hadm_id)) AS first_hadm_id, count(*) AS n_stays,
         min(a) AS start_date, max(b) AS end_date
  FROM stays s JOIN named USING (hadm_id) LEFT JOIN coded c ON c.subject_id = s.subject_id AND c.hadm_id = s.hadm_id
  GROUP BY s.subject_id, episode
  HAVING bool_or(c.hadm_id IS NOT NULL) AND bool_and(
    deathtime IS NULL AND coalesce(hospital_expire_flag, 1) = 0
    AND NOT contains(upper(coalesce(discharge_location, '')), 'HOSPICE')
    AND NOT contains(upper(coalesce(discharge_location, '')), 'DIED'))),
gaps AS (SELECT *, date_diff('day', end_date, lead(start_date) OVER (PARTITION BY subject_id ORDER BY start_date)) AS days
         FROM episodes)
SELECT first_hadm_id, subject_id, n_stays, start_date, end_date, days AS days_to_next_episode,
       CASE WHEN days <= 30 THEN 1 ELSE 0 END AS readmitted_30d
FROM gaps
"""
