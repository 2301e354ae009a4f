"""Cohort analytics: readmission rates by group, chains, timelines and prevalence tables.

Reports that need one row per (dimension, value) or per category are computed with a single
grouped aggregation over exploded or conditional columns, so each costs one shuffle at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.codes import normalise_code
from carepath.functions.concepts import (COMORBIDITY_CATEGORIES, DRUG_CLASSES, ICD9_GROUPS,
                                         ICD10_GROUPS, LAST_LAB_ANALYTES, age_band)
from carepath.operators.codes import flag_column
from carepath.operators.sequence import next_in_order, running_totals


def _rate_columns(label: str = "readmitted_30d") -> list[Column]:
    return [F.count(F.lit(1)).alias("n_admissions"),
            F.count_if(F.col(label) == 1).alias("n_readmitted")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", (F.col("n_readmitted") / F.col("n_admissions")).cast("double"))


def _stack(pairs: list[tuple[str, Column]]) -> Column:
    """Explode a list of (dimension name, value column) into one struct row per dimension."""
    return F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), v.cast("string").alias("value"))
                               for d, v in pairs]))


def with_patient(cohort_df: DataFrame, patients: DataFrame) -> DataFrame:
    """Cohort rows with gender, anchor_age and age_band of their patient (NULL if unknown)."""
    p = patients.select("subject_id", "gender", "anchor_age")
    return (cohort_df.join(p, "subject_id", "left")
            .withColumn("age_band", age_band("anchor_age")))


def subgroup_rows(cohort_df: DataFrame, patients: DataFrame, carry: list[str]) -> DataFrame:
    """Every stay once per dimension (race, insurance, admission type, gender, age band and 'all', whose
    value is NULL), with the ``carry`` columns."""
    dims = [(d, F.col(d)) for d in ("race", "insurance", "admission_type", "gender", "age_band")]
    rows = with_patient(cohort_df, patients).select(*carry, _stack([*dims, ("all", F.lit(None))]).alias("d"))
    return rows.select("d.*", *carry)


def readmission_rate_by_subgroup(cohort_df: DataFrame, patients: DataFrame) -> DataFrame:
    """Cohort size and 30-day readmission rate per value of race, insurance, admission type,
    gender and age band, plus an overall row ('all', NULL)."""
    exploded = subgroup_rows(cohort_df, patients, ["readmitted_30d"])
    return _with_rate(exploded.groupBy("dimension", "value").agg(*_rate_columns()))


def readmission_rate_by_horizon(cohort_df: DataFrame, horizons=(7, 30, 90)) -> DataFrame:
    """Cohort size and readmission rate at each horizon, overall ('all', NULL) and per admission type."""
    rows = cohort_df.select("days_to_next_admission", _stack(
        [("admission_type", F.col("admission_type")), ("all", F.lit(None))]).alias("d"))
    counts = rows.groupBy("d.dimension", "d.value").agg(
        F.count(F.lit(1)).alias("n_admissions"),
        F.array(*[F.struct(F.lit(h).alias("horizon_days"),
                           F.count_if(F.col("days_to_next_admission") <= h).alias("n_readmitted"))
                  for h in horizons]).alias("h"))
    out = counts.select("dimension", "value", "n_admissions", F.explode("h").alias("h"))
    return _with_rate(out.select("dimension", "value", "h.horizon_days", "n_admissions", "h.n_readmitted"))


def readmission_rate_by(cohort_df: DataFrame, key: str, key_col: Column) -> DataFrame:
    return _with_rate(cohort_df.withColumn(key, key_col).groupBy(key).agg(*_rate_columns()))


def prior_band(count_col: str = "prior_admission_count") -> Column:
    c = F.col(count_col)
    return F.when(c >= 5, F.lit("5+")).otherwise(c.cast("string"))


def readmission_rate_by_prior_admissions(cohort_df: DataFrame, prior: DataFrame) -> DataFrame:
    rows = cohort_df.join(prior.select("hadm_id", "prior_admission_count"), "hadm_id", "left")
    return readmission_rate_by(rows, "prior_band", prior_band())


def days_to_readmission_histogram(cohort_df: DataFrame) -> DataFrame:
    """Stays per calendar-day gap, over readmitted stays (gap may be zero or negative)."""
    return (cohort_df.where(F.col("readmitted_30d") == 1)
            .groupBy(F.col("days_to_next_admission").alias("days"))
            .agg(F.count(F.lit(1)).alias("n")))


def readmission_chains(cohort_df: DataFrame) -> DataFrame:
    """Maximal runs of cohort stays where each stay is readmitted into the next one.

    A stay starts a chain unless the stay before it (in (admittime, hadm_id) order) was labelled
    readmitted; each stay's chain is the latest start at or before it, found with a running
    maximum per patient. Chains of two or more stays are reported.
    """
    base = cohort_df.select("subject_id", "hadm_id", "admittime", "dischtime", "readmitted_30d")
    linked = next_in_order(base, "subject_id", "admittime", "hadm_id", ["hadm_id"])
    targets = (linked.where((F.col("readmitted_30d") == 1) & F.col("next_hadm_id").isNotNull())
               .select(F.col("next_hadm_id").alias("hadm_id"), F.lit(True).alias("_linked")))
    marked = base.join(targets, "hadm_id", "left")
    start_key = F.when(F.col("_linked").isNull(), F.struct("admittime", "hadm_id"))
    swept = running_totals(marked, "subject_id", [F.col("admittime"), F.col("hadm_id")],
                           "admittime", maxes={"_start": start_key})
    chains = swept.groupBy("subject_id", F.col("_start.hadm_id").alias("first_hadm_id")).agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.min("admittime").alias("first_admittime"),
        F.max(F.struct("admittime", "hadm_id", "dischtime")).alias("_last"))
    return chains.where(F.col("n_stays") >= 2).select(
        "subject_id", "first_hadm_id", F.col("_last.hadm_id").alias("last_hadm_id"),
        F.col("n_stays").cast("bigint"), "first_admittime",
        F.col("_last.dischtime").alias("last_dischtime"))


def patient_timeline(admissions: DataFrame, cohort_df: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient in admissions: stays, span of care, cohort stays, readmissions, in-hospital
    death and whether the patient row exists."""
    adm = admissions.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_admissions"), F.min("admittime").alias("first_admittime"),
        F.max("dischtime").alias("last_dischtime"),
        F.coalesce(F.bool_or(F.col("hospital_expire_flag") == 1), F.lit(False)).alias("died_in_hospital"))
    coh = cohort_df.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_cohort_stays"),
        F.count_if(F.col("readmitted_30d") == 1).alias("n_readmissions"))
    known = patients.select("subject_id").distinct().withColumn("_known", F.lit(True))
    out = adm.join(coh, "subject_id", "left").join(known, "subject_id", "left")
    return out.select(
        "subject_id", "n_admissions", "first_admittime", "last_dischtime",
        F.coalesce("n_cohort_stays", F.lit(0)).cast("bigint").alias("n_cohort_stays"),
        F.coalesce("n_readmissions", F.lit(0)).cast("bigint").alias("n_readmissions"),
        "died_in_hospital", F.coalesce("_known", F.lit(False)).alias("in_patients"))


def diagnosis_group(code: Column, version: Column) -> Column:
    """Body-system group of a normalised code under its version; 'other' when none applies."""
    first3 = F.substring(code, 1, 3)
    num = F.when(F.substring(code, 1, 1).rlike("^[0-9]$"), first3.try_cast("int"))
    expr = None
    for name, ranges in ICD9_GROUPS:
        cond = None
        for lo, hi in ranges:
            c = num.between(lo, hi)
            cond = c if cond is None else cond | c
        cond = (version == 9) & cond
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for name, lo, hi in ICD10_GROUPS:
        expr = expr.when((version == 10) & first3.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit("other"))


def primary_diagnosis_group(diagnoses: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Per cohort stay: the primary diagnosis (non-NULL code with the smallest seq_num, ties by
    the smallest normalised code) and its body-system group."""
    dx = (diagnoses.where(F.col("icd_code").isNotNull())
          .join(cohort_df.select("hadm_id"), "hadm_id", "left_semi")
          .select("hadm_id", "seq_num", normalise_code("icd_code").alias("code"), "icd_version"))
    first = dx.groupBy("hadm_id").agg(F.min(F.struct(
        F.col("seq_num").isNull().alias("_no_seq"), "seq_num", "code", "icd_version")).alias("p"))
    out = cohort_df.select("hadm_id").join(first, "hadm_id", "left")
    code, version = F.col("p.code"), F.col("p.icd_version")
    return out.select("hadm_id", code.alias("icd_code"), version.alias("icd_version"),
                      F.coalesce(diagnosis_group(code, version), F.lit("other")).alias("diagnosis_group"))


def readmission_rate_by_diagnosis_group(cohort_df: DataFrame, groups: DataFrame) -> DataFrame:
    rows = cohort_df.join(groups.select("hadm_id", "diagnosis_group"), "hadm_id", "left")
    return _with_rate(rows.groupBy("diagnosis_group").agg(*_rate_columns()))


def _share_rows(agg_row: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Unpivot one aggregate row with columns n_<name>, r_<name> and _total into one row per name."""
    stacked = agg_row.select("_total", F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), F.col(f"n_{n}").alias("n_admissions"),
                 F.col(f"r_{n}").alias("_readmitted")) for n in names])).alias("s"))
    return stacked.select(
        F.col(f"s.{key}").alias(key), F.col("s.n_admissions").cast("bigint").alias("n_admissions"),
        F.try_divide(F.col("s.n_admissions").cast("double"), F.col("_total")).alias("share"),
        F.try_divide(F.col("s._readmitted").cast("double"), F.col("s.n_admissions")).alias("readmission_rate"))


def comorbidity_prevalence(cohort_df: DataFrame, flags: DataFrame,
                           categories: list[str] | None = None) -> DataFrame:
    """Per comorbidity category: cohort stays flagged, their share of all cohort stays and their
    readmission rate (NULL when none)."""
    cats = sorted(categories or COMORBIDITY_CATEGORIES)
    rows = cohort_df.select("hadm_id", "readmitted_30d").join(flags, "hadm_id", "left")
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in cats:
        f = F.coalesce(F.col(flag_column(c)), F.lit(False))
        aggs += [F.count_if(f).alias(f"n_{c}"),
                 F.sum(F.when(f, F.col("readmitted_30d"))).alias(f"r_{c}")]
    return _share_rows(rows.agg(*aggs), "category", cats)


def medication_class_prevalence(cohort_df: DataFrame, meds: DataFrame,
                                classes: dict | None = None) -> DataFrame:
    names = list(classes or DRUG_CLASSES)
    rows = cohort_df.select("hadm_id", "readmitted_30d").join(meds, "hadm_id", "left")
    aggs = [F.count(F.lit(1)).alias("_total")]
    for n in names:
        f = F.coalesce(F.col(f"on_{n}"), F.lit(False))
        aggs += [F.count_if(f).alias(f"n_{n}"), F.sum(F.when(f, F.col("readmitted_30d"))).alias(f"r_{n}")]
    return _share_rows(rows.agg(*aggs), "drug_class", names)


def lab_coverage_report(cohort_df: DataFrame, last_labs: DataFrame,
                        analytes: dict | None = None) -> DataFrame:
    names = list(analytes or LAST_LAB_ANALYTES)
    rows = cohort_df.select("hadm_id").join(last_labs, "hadm_id", "left")
    counted = rows.agg(F.count(F.lit(1)).alias("n_cohort"),
                       *[F.count(F.col(f"{a}_last")).alias(a) for a in names])
    stacked = counted.select("n_cohort", F.explode(F.array(*[
        F.struct(F.lit(a).alias("analyte"), F.col(a).alias("n")) for a in names])).alias("s"))
    return stacked.select(F.col("s.analyte").alias("analyte"),
                          F.col("s.n").cast("bigint").alias("n_with_value"),
                          F.col("n_cohort").cast("bigint").alias("n_cohort"),
                          F.try_divide(F.col("s.n").cast("double"), F.col("n_cohort")).alias("share"))


def stay_coding(diagnoses: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Per cohort stay, its coding: 'icd9' or 'icd10' if all its diagnosis rows agree, else 'mixed'."""
    dx = diagnoses.select("hadm_id", "icd_version").join(cohort_df.select("hadm_id"), "hadm_id", "left_semi")
    per_stay = dx.groupBy("hadm_id").agg(
        F.bool_and(F.coalesce(F.col("icd_version") == 9, F.lit(False))).alias("all9"),
        F.bool_and(F.coalesce(F.col("icd_version") == 10, F.lit(False))).alias("all10"))
    rows = cohort_df.select("hadm_id").join(per_stay, "hadm_id", "left")
    coding = (F.when(F.col("all9"), "icd9").when(F.col("all10"), "icd10").otherwise("mixed"))
    return rows.select("hadm_id", coding.alias("coding"))


def icd_version_mix(diagnoses: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Cohort stays coded only in version 9, only in 10, or in both (by all their rows)."""
    counted = stay_coding(diagnoses, cohort_df).groupBy("coding").agg(F.count(F.lit(1)).alias("n_admissions"))
    # At most three rows remain, so the total over all of them is a tiny single-task window.
    total = F.sum("n_admissions").over(Window.partitionBy())
    return counted.select("coding", "n_admissions",
                          F.try_divide(F.col("n_admissions").cast("double"), total).alias("share"))


def feature_shift_by_coding_version(features: DataFrame, coding: DataFrame, inputs: list[str]) -> DataFrame:
    """Per input column: NULL share and mean in version 9 and in version 10 stays, and their
    standardised difference (version 10 minus 9, over the root mean variance; NULL when neither class
    varies). Stays with mixed coding are left out."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                                 for c in inputs]))
    rows = (features.join(coding.where(F.col("coding") != "mixed"), "hadm_id")
            .select("coding", values.alias("v")).select("coding", "v.*"))
    varies = F.min("x") < F.max("x")
    stats = rows.groupBy("feature", "coding").agg(
        F.avg(F.col("x").isNull().cast("double")).alias("missing"), F.avg("x").alias("mean"),
        F.when(varies, F.var_pop("x")).otherwise(0.0).alias("variance"))

    def of(version: str, column: str) -> Column:
        return F.max(F.when(F.col("coding") == version, F.col(column)))

    wide = stats.groupBy("feature").agg(*[of(v, c).alias(f"{c}_{v}") for c in ("missing", "mean", "variance")
                                          for v in ("icd9", "icd10")])
    spread = F.sqrt((F.col("variance_icd9") + F.col("variance_icd10")) / 2)
    # One row per input, also when no stay is left to compare.
    names = features.sparkSession.createDataFrame([(c,) for c in inputs], "feature string")
    return names.join(wide, "feature", "left").select(
        "feature", "missing_icd9", "missing_icd10", "mean_icd9", "mean_icd10",
        F.try_divide(F.col("mean_icd10") - F.col("mean_icd9"), spread).alias("shift"))
