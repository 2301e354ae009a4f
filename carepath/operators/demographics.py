"""Demographic features copied from the patient row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def demographic_features(patients: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """Gender and anchor age (age in the anchor year, not at admission) per cohort stay whose
    patient is known; stays of unknown patients have no row."""
    return (cohort_df.select("hadm_id", "subject_id")
            .join(patients.select("subject_id", "gender", "anchor_age"), "subject_id", "inner")
            .select("hadm_id", "gender", "anchor_age"))
