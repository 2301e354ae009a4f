"""Medication features and reports from free-text drug names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.concepts import DRUG_CLASSES, drug_class_match


def medication_features(prescriptions: DataFrame, cohort_df: DataFrame,
                        classes: dict | None = None) -> DataFrame:
    """Per cohort stay with prescriptions: distinct drug strings (exact, case-sensitive) and one
    flag per drug class, tested row by row on the lower-cased name. A flag is NULL when every
    drug of the stay is NULL, false when none qualifies."""
    classes = classes or DRUG_CLASSES
    rx = prescriptions.select("hadm_id", "drug").join(cohort_df.select("hadm_id"), "hadm_id", "left_semi")
    aggs = [F.count_distinct("drug").alias("n_distinct_medications")]
    aggs += [F.bool_or(drug_class_match("drug", spec["include"], spec["exclude"])).alias(f"on_{name}")
             for name, spec in classes.items()]
    return rx.groupBy("hadm_id").agg(*aggs)


def medication_dose_changes(prescriptions: DataFrame, cohort_df: DataFrame,
                            classes: dict | None = None) -> DataFrame:
    """Per cohort stay, drug class and dose unit: the highest dose at the earliest and at the latest
    start time, and whether it went up, down or stayed steady. Only doses written as one plain number
    count; ranges and other text are left out, and units are never converted."""
    classes = classes or DRUG_CLASSES
    dose = F.trim("dose_val_rx")
    matched = F.array(*[F.when(drug_class_match("drug", spec["include"], spec["exclude"]), F.lit(name))
                        for name, spec in classes.items()])
    orders = (prescriptions.where(F.col("starttime").isNotNull() & F.col("dose_unit_rx").isNotNull()
                                  & dose.rlike(r"^[0-9]+(\.[0-9]+)?\z"))
              .join(cohort_df.select("hadm_id"), "hadm_id", "left_semi")
              .select("hadm_id", "starttime", F.col("dose_unit_rx").alias("dose_unit"),
                      dose.try_cast("double").alias("dose"), F.explode(matched).alias("drug_class"))
              .where(F.col("drug_class").isNotNull()))
    ends = orders.groupBy("hadm_id", "drug_class", "dose_unit").agg(
        F.min(F.struct("starttime", (-F.col("dose")).alias("dose"))).alias("_first"),
        F.max(F.struct("starttime", "dose")).alias("_last"))
    first, last = -F.col("_first.dose"), F.col("_last.dose")
    return ends.select("hadm_id", "drug_class", "dose_unit", first.alias("first_dose"), last.alias("last_dose"),
                       F.when(last > first, "up").when(last < first, "down").otherwise("steady").alias("change"))


def top_drugs(prescriptions: DataFrame, cohort_df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` drug strings prescribed in the most cohort stays, ties by drug (binary order)."""
    rx = (prescriptions.where(F.col("drug").isNotNull()).select("hadm_id", "drug")
          .join(cohort_df.select("hadm_id"), "hadm_id", "left_semi"))
    # Distinct (drug, stay) pairs first, then a plain count: both steps combine map-side.
    counts = rx.distinct().groupBy("drug").agg(F.count(F.lit(1)).alias("n_admissions"))
    top = counts.orderBy(F.desc("n_admissions"), F.asc("drug")).limit(k)
    w = Window.orderBy(F.desc("n_admissions"), F.asc("drug"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "drug", "n_admissions")
