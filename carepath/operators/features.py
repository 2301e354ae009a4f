"""The feature table: one modelling row per cohort stay, and its null-rate profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.concepts import COMORBIDITY_CATEGORIES, LABELLED_ANALYTES, LAST_LAB_ANALYTES
from carepath.operators.codes import (comorbidity_flags, crosswalk_best_match, flag_column,
                                      translate_codes)
from carepath.operators.cohort import COHORT_COLUMNS
from carepath.operators.demographics import demographic_features
from carepath.operators.labs import last_lab_values
from carepath.operators.medications import medication_features
from carepath.operators.utilization import prior_utilization

MEDICATION_COLUMNS = ["n_distinct_medications", "on_insulin", "on_metformin", "on_sulfonylurea"]
UTILIZATION_COLUMNS = ["prior_admission_count", "days_since_last_discharge"]
DEMOGRAPHIC_COLUMNS = ["gender", "anchor_age"]
LAB_SUMMARIES = ["min_value", "max_value", "mean_value", "delta_value"]


def feature_columns(categories: list[str] | None = None, analytes: dict | None = None) -> list[str]:
    cats = sorted(categories or COMORBIDITY_CATEGORIES)
    labs = [f"{a}_last" for a in (analytes or LAST_LAB_ANALYTES)]
    return (COHORT_COLUMNS + [flag_column(c) for c in cats] + labs + MEDICATION_COLUMNS
            + UTILIZATION_COLUMNS + DEMOGRAPHIC_COLUMNS)


def feature_blocks(cohort_df: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                   patients: DataFrame, labevents: DataFrame, prescriptions: DataFrame,
                   gem: DataFrame, comorbidity_map: DataFrame,
                   categories: list[str] | None = None) -> dict[str, DataFrame]:
    """The five per-stay blocks, each keyed by hadm_id with at most one row per stay."""
    translated = translate_codes(diagnoses, cohort_df, crosswalk_best_match(gem))
    return {
        "comorbidity": comorbidity_flags(translated, comorbidity_map, categories),
        "labs": last_lab_values(labevents, cohort_df),
        "medications": medication_features(prescriptions, cohort_df),
        "utilization": prior_utilization(admissions, cohort_df),
        "demographics": demographic_features(patients, cohort_df),
    }


def assemble_features(cohort_df: DataFrame, blocks: dict[str, DataFrame],
                      categories: list[str] | None = None) -> DataFrame:
    """Left-join the blocks to the cohort on hadm_id, in block order; a stay missing from a block
    gets NULL there, except prior_admission_count, which is always set."""
    out = cohort_df
    for name in ["comorbidity", "labs", "medications", "utilization", "demographics"]:
        out = out.join(blocks[name], "hadm_id", "left")
    out = out.withColumn("prior_admission_count",
                         F.coalesce(F.col("prior_admission_count"), F.lit(0)).cast("bigint"))
    return out.select(*feature_columns(categories))


def build_features(cohort_df: DataFrame, admissions: DataFrame, diagnoses: DataFrame,
                   patients: DataFrame, labevents: DataFrame, prescriptions: DataFrame,
                   gem: DataFrame, comorbidity_map: DataFrame,
                   categories: list[str] | None = None) -> DataFrame:
    blocks = feature_blocks(cohort_df, admissions, diagnoses, patients, labevents, prescriptions,
                            gem, comorbidity_map, categories)
    return assemble_features(cohort_df, blocks, categories)


def extend_features(features: DataFrame, lab_stats: DataFrame, groups: DataFrame, emergency: DataFrame) -> DataFrame:
    """The feature table with each analyte's summaries over the stay, the primary diagnosis group and
    earlier emergency use. Every stay is kept; what a stay lacks is NULL."""
    summaries = [F.max(F.when(F.col("analyte") == a, F.col(s))).alias(f"{a}_{s}")
                 for a in [*LAST_LAB_ANALYTES, *LABELLED_ANALYTES] for s in LAB_SUMMARIES]
    return (features.join(lab_stats.groupBy("hadm_id").agg(*summaries), "hadm_id", "left")
            .join(groups.select("hadm_id", "diagnosis_group"), "hadm_id", "left")
            .join(emergency, "hadm_id", "left"))


def null_rate_profile(features: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` columns with the highest share of NULLs (ties by name), with table size.

    One aggregation computes every column's NULL count; the per-column rows come from an
    unpivot of that single row.
    """
    cols = features.columns
    counts = features.agg(F.count(F.lit(1)).alias("_n"),
                          *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("s"))
    rates = stacked.where(F.col("_n") > 0).select(
        F.col("s.column_name").alias("column_name"),
        (F.col("s.nulls") / F.col("_n")).cast("double").alias("null_rate"),
        F.col("_n").cast("bigint").alias("n_rows"), F.lit(len(cols)).cast("int").alias("n_columns"))
    return rates.orderBy(F.desc("null_rate"), F.asc("column_name")).limit(top)
