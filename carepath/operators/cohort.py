"""The labelled cohort: diabetic admissions that did not end in death or hospice, each labelled
with return to another such admission within a horizon (30 days by default).

Steps, each its own function so reports can reuse them:
    diagnosis_code_match -> cohort_admissions -> eligible_admissions -> next_admission -> label
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import diabetes_code_rule
from carepath.functions.time import calendar_days
from carepath.operators.sequence import next_in_order

ADMISSION_COLUMNS = ["subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                     "hospital_expire_flag", "discharge_location", "admission_type", "race",
                     "insurance"]
COHORT_COLUMNS = ["subject_id", "hadm_id", "admittime", "dischtime", "admission_type", "race",
                  "insurance", "next_admittime", "days_to_next_admission", "readmitted_30d"]

# Discharge locations containing any of these (after upper-casing) end a stay in death or hospice.
EXCLUDED_LOCATION_TERMS = ("HOSPICE", "DIED")
DEFAULT_HORIZON_DAYS = 30


def diagnosis_code_match(diagnoses: DataFrame) -> DataFrame:
    """Distinct (subject_id, hadm_id) pairs with at least one diabetes code by the raw rule."""
    return (diagnoses.where(diabetes_code_rule("icd_code", "icd_version"))
            .select("subject_id", "hadm_id").distinct())


def cohort_admissions(admissions: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Admission columns of every admission whose (patient, stay) pair carries a diabetes code."""
    matched = diagnosis_code_match(diagnoses)
    return admissions.select(*ADMISSION_COLUMNS).join(matched, ["subject_id", "hadm_id"], "left_semi")


def death_or_expire():
    """Stay ended in death: a death time, or an expire flag other than 0 (NULL counts)."""
    return F.col("deathtime").isNotNull() | ~F.coalesce(F.col("hospital_expire_flag") == 0, F.lit(False))


def excluded_location(terms=EXCLUDED_LOCATION_TERMS):
    """Upper-cased discharge location (NULL read as '') contains an excluded term."""
    loc = F.upper(F.coalesce(F.col("discharge_location"), F.lit("")))
    hit = F.lit(False)
    for term in terms:
        hit = hit | loc.contains(term)
    return hit


def eligible_admissions(cohort_adm: DataFrame, keep_unknown_location: bool = True,
                        terms=EXCLUDED_LOCATION_TERMS) -> DataFrame:
    """Drop stays that ended in death or discharge to hospice; optionally unknown locations too."""
    keep = ~death_or_expire() & ~excluded_location(terms)
    if not keep_unknown_location:
        keep = keep & F.col("discharge_location").isNotNull()
    return cohort_adm.where(keep)


def next_admission(eligible: DataFrame, all_admissions: DataFrame | None = None) -> DataFrame:
    """Add next_admittime: admit time of the patient's next stay in (admittime, hadm_id) order.

    By default the next stay is taken among ``eligible`` itself (the next eligible diabetic stay).
    With ``all_admissions`` it is the next stay among all admissions of the patient.
    """
    if all_admissions is None:
        nxt = next_in_order(eligible, "subject_id", "admittime", "hadm_id", ["admittime"])
        return nxt
    every = all_admissions.select("subject_id", "hadm_id", "admittime")
    nxt = next_in_order(every, "subject_id", "admittime", "hadm_id", ["admittime"])
    return eligible.join(nxt.select("hadm_id", "next_admittime"), "hadm_id", "left").select(
        *eligible.columns, "next_admittime")


def readmission_flag(days_col: str = "days_to_next_admission", horizon_days: int = DEFAULT_HORIZON_DAYS):
    """1 when the gap is known and at most the horizon (inclusive), else 0; never NULL."""
    return F.when(F.col(days_col) <= F.lit(horizon_days), 1).otherwise(0).cast("int")


def label_cohort(with_next: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Add days_to_next_admission (calendar days) and readmitted_30d; keep the 10 cohort columns."""
    labelled = (with_next
                .withColumn("days_to_next_admission", calendar_days("dischtime", "next_admittime"))
                .withColumn("readmitted_30d", readmission_flag("days_to_next_admission", horizon_days)))
    return labelled.select(*COHORT_COLUMNS)


def cohort(admissions: DataFrame, diagnoses: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS,
           keep_unknown_location: bool = True, next_from: str = "eligible") -> DataFrame:
    """The labelled cohort, unordered (the form other jobs build on).

    ``next_from='eligible'`` counts a return only to another eligible diabetic stay;
    ``next_from='all'`` counts any next admission of the patient.
    """
    if next_from not in ("eligible", "all"):
        raise ValueError("next_from must be 'eligible' or 'all'")
    eligible = eligible_admissions(cohort_admissions(admissions, diagnoses), keep_unknown_location)
    with_next = next_admission(eligible, admissions if next_from == "all" else None)
    return label_cohort(with_next, horizon_days)


def build_cohort(admissions: DataFrame, diagnoses: DataFrame, **options) -> DataFrame:
    """The labelled cohort ordered by subject_id, admittime (hadm_id breaks ties)."""
    return cohort(admissions, diagnoses, **options).orderBy("subject_id", "admittime", "hadm_id")


def readmission_labels(cohort_df: DataFrame, horizons=(7, 30, 90)) -> DataFrame:
    """One row per stay and horizon: the gap and the inclusive label at that horizon."""
    h = F.explode(F.array(*[F.lit(int(x)) for x in horizons])).alias("horizon_days")
    rows = cohort_df.select("hadm_id", "days_to_next_admission", h)
    return rows.select(
        "hadm_id", F.col("horizon_days").cast("int").alias("horizon_days"), "days_to_next_admission",
        F.when(F.col("days_to_next_admission") <= F.col("horizon_days"), 1).otherwise(0)
        .cast("int").alias("readmitted"))


def cohort_summary(cohort_df: DataFrame) -> DataFrame:
    """One row: admissions, distinct patients and mean 30-day label (NULL for an empty cohort)."""
    return cohort_df.agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions"),
        F.count_distinct("subject_id").cast("bigint").alias("patients"),
        F.avg(F.col("readmitted_30d").cast("double")).alias("readmission_rate"))


def discharge_location_counts(admissions: DataFrame) -> DataFrame:
    """Admissions per stored discharge location (NULL its own group), most frequent first."""
    return (admissions.groupBy("discharge_location").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.col("discharge_location").asc_nulls_last()))


def cohort_flow_counts(admissions: DataFrame, diagnoses: DataFrame,
                       horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Attrition from all admissions to the labelled cohort, one row per step.

    Steps are counted in one pass over the diabetic admissions plus one over the cohort, so the
    whole report is two aggregations.
    """
    total = admissions.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("step_order"),
                                                                  F.lit("all_admissions").alias("step"), "n")
    diabetic = cohort_admissions(admissions, diagnoses)
    dead = death_or_expire()
    loc = excluded_location()
    steps = diabetic.agg(
        F.count(F.lit(1)).alias("diabetic"),
        F.count_if(dead).alias("excluded_death"),
        F.count_if(~dead & loc).alias("excluded_location"))
    lab = cohort(admissions, diagnoses, horizon_days).agg(
        F.count(F.lit(1)).alias("cohort"),
        F.count_if(F.col("readmitted_30d") == 1).alias("readmitted_30d"))
    names = ["diabetic", "excluded_death", "excluded_location"]
    stacked = steps.select(F.explode(F.array(*[
        F.struct(F.lit(i + 2).alias("step_order"), F.lit(n).alias("step"), F.col(n).alias("n"))
        for i, n in enumerate(names)])).alias("s")).select("s.*")
    stacked2 = lab.select(F.explode(F.array(
        F.struct(F.lit(5).alias("step_order"), F.lit("cohort").alias("step"), F.col("cohort").alias("n")),
        F.struct(F.lit(6).alias("step_order"), F.lit("readmitted_30d").alias("step"),
                 F.col("readmitted_30d").alias("n")))).alias("s")).select("s.*")
    return (total.unionByName(stacked).unionByName(stacked2)
            .select(F.col("step_order").cast("int"), "step", F.col("n").cast("bigint")))
