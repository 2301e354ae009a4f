"""Audits of stay timing that bear on the readmission label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.time import calendar_days
from carepath.operators.labs import distinct_lab_events
from carepath.operators.sequence import next_in_order


def stay_overlap_audit(admissions: DataFrame) -> DataFrame:
    """Consecutive stays of a patient (admittime, hadm_id order) that the label treats as
    immediate returns: the next stay starts before this one ends ('overlap'), at the same admit
    time ('same_admittime'), or on the calendar day of discharge ('same_day_return'). One row
    per kind: pairs and distinct patients. A pair can count under several kinds."""
    stays = admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    pairs = next_in_order(stays, "subject_id", "admittime", "hadm_id", ["admittime"]).where(
        F.col("next_admittime").isNotNull())
    kinds = F.filter(F.array(
        F.when(F.col("next_admittime") < F.col("dischtime"), F.lit("overlap")),
        F.when(F.col("next_admittime") == F.col("admittime"), F.lit("same_admittime")),
        F.when(calendar_days("dischtime", "next_admittime") == 0, F.lit("same_day_return"))),
        lambda k: k.isNotNull())
    flagged = pairs.select("subject_id", F.explode(kinds).alias("kind"))
    return flagged.groupBy("kind").agg(F.count(F.lit(1)).alias("n_pairs"),
                                       F.count_distinct("subject_id").alias("n_patients"))


def readmission_label_censoring(cohort_df: DataFrame, data_end, horizon_days: int = 30) -> DataFrame:
    """Cohort stays labelled 0 whose follow-up to the end of the data (``data_end``, a timestamp
    literal or column) is shorter than the horizon, so a return could not have been seen."""
    follow = calendar_days(F.col("dischtime"), data_end)
    return (cohort_df.where((F.col("readmitted_30d") == 0) & F.col("dischtime").isNotNull())
            .select("hadm_id", "subject_id", "dischtime", follow.alias("follow_up_days"))
            .where(F.col("follow_up_days") < horizon_days))


def lab_value_outliers(labevents: DataFrame, factor: float = 10.0, accuracy: int = 10000) -> DataFrame:
    """Per lab item: results with a value (each labevent_id once), the approximate median, and
    how many values exceed ``factor`` times the median or are negative. Medians come from merged
    quantile sketches; the second pass compares every value with its item's median."""
    vals = distinct_lab_events(
        labevents.where(F.col("valuenum").isNotNull()).select("labevent_id", "itemid", "valuenum"))
    med = vals.groupBy("itemid").agg(F.percentile_approx("valuenum", 0.5, accuracy).alias("median"),
                                     F.count(F.lit(1)).alias("n_values"))
    joined = vals.join(med, "itemid")
    counts = joined.groupBy("itemid").agg(
        F.count_if((F.col("median") > 0) & (F.col("valuenum") > F.col("median") * factor)).alias("n_over_factor"),
        F.count_if(F.col("valuenum") < 0).alias("n_negative"))
    return med.join(counts, "itemid").select("itemid", "n_values", "median", "n_over_factor", "n_negative")


def readmission_label_with_censoring(cohort_df: DataFrame, data_end, horizon_days: int = 30) -> DataFrame:
    """Every cohort stay with label_status: 'readmitted' (label 1), 'censored' (label 0 but the
    follow-up to ``data_end`` is shorter than the horizon, or unknown because dischtime is NULL),
    or 'not_readmitted'; follow_up_days is the calendar-day follow-up."""
    follow = calendar_days(F.col("dischtime"), data_end)
    status = (F.when(F.col("readmitted_30d") == 1, F.lit("readmitted"))
              .when(F.col("dischtime").isNull() | (follow < horizon_days), F.lit("censored"))
              .otherwise(F.lit("not_readmitted")))
    return cohort_df.select("hadm_id", "subject_id", "dischtime", "readmitted_30d",
                            follow.alias("follow_up_days"), status.alias("label_status"))
