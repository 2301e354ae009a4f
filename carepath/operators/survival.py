"""Time to readmission with censored follow-up: the product-limit estimate per patient group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.time import calendar_days
from carepath.operators.reports import subgroup_rows


def followed_stays(cohort_df: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Cohort stays with a discharge time, each with ``day`` and whether the patient ``returned`` on it.

    A stay without a return was followed until the patient's death or the latest admission in the data.
    """
    data_end = F.lit(admissions.agg(F.to_date(F.max("admittime"))).first()[0]).cast("date")
    rows = cohort_df.where("dischtime IS NOT NULL").join(patients.select("subject_id", "dod"), "subject_id", "left")
    returned = F.col("next_admittime").isNotNull()
    followed = F.datediff(F.least("dod", data_end), F.to_date("dischtime")).cast("long")
    day = F.when(returned, calendar_days("dischtime", "next_admittime")).otherwise(followed)
    return rows.select(*cohort_df.columns, returned.alias("returned"), F.greatest(day, F.lit(0).cast("long")).alias("day"))


def readmission_curves(cohort_df: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Share of discharges not yet readmitted after each day with a return, per patient group.

    Stays are first counted per group and day, so the ordered part works on one row per day.
    """
    stays = followed_stays(cohort_df, patients, admissions)
    daily = subgroup_rows(stays, patients, ["returned", "day"]).groupBy("dimension", "value", "day").agg(
        F.count("*").alias("n"), F.count_if("returned").alias("n_events"))
    group = Window.partitionBy("dimension", "value")
    from_day = group.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_day = group.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("n_at_risk", F.sum("n").over(from_day))
            .withColumn("not_readmitted", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(to_day))
            .where("n_events > 0").select("dimension", "value", "day", "n_at_risk", "n_events", "not_readmitted"))
