"""Episodes of care: stays of a patient that share a calendar date, as after a transfer, taken as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.cohort import (DEFAULT_HORIZON_DAYS, death_or_expire, diagnosis_code_match, excluded_location,
                                       readmission_flag)
from carepath.operators.sequence import next_in_order, running_totals


def merged_stays(admissions: DataFrame) -> DataFrame:
    """``admissions`` with the dates each stay covers, and ``episode``, its number within the patient.

    In order of first dates, an episode ends with the stay after which no earlier one reaches the next.
    """
    first = F.to_date("admittime")
    last = F.when(F.col("dischtime") >= F.col("admittime"), F.to_date("dischtime")).otherwise(first)
    rows = admissions.withColumns({"first_date": first, "last_date": last})
    order = [F.col("first_date"), F.col("hadm_id")]
    reached = running_totals(rows, "subject_id", order, "first_date", maxes={"reached": F.col("last_date")})
    seen = next_in_order(reached, "subject_id", "first_date", "hadm_id", ["first_date"])
    ends = F.when(F.col("next_first_date").isNull() | (F.col("next_first_date") > F.col("reached")), 1).otherwise(0)
    counted = running_totals(seen.withColumn("ends", ends), "subject_id", order, "first_date", sums={"ended": F.col("ends")})
    return counted.select(*rows.columns, (F.col("ended") - F.col("ends")).alias("episode"))


def episodes_of_care(admissions: DataFrame, diagnoses: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Eligible episodes, each labelled with return to the patient's next eligible one.

    An episode is eligible if one of its stays carries a diabetes code and none ended in death or hospice.
    """
    kept = F.coalesce(~death_or_expire() & ~excluded_location(), F.lit(False))
    coded = diagnosis_code_match(diagnoses).withColumn("coded", F.lit(True))
    stays = merged_stays(admissions.withColumn("kept", kept)).join(coded, ["subject_id", "hadm_id"], "left")
    episodes = stays.groupBy("subject_id", "episode").agg(
        F.min(F.struct("admittime", "hadm_id"))["hadm_id"].alias("first_hadm_id"), F.count("*").alias("n_stays"),
        F.min("first_date").alias("start_date"), F.max("last_date").alias("end_date"),
        F.bool_or(F.coalesce("coded", F.lit(False))).alias("coded"), F.bool_and("kept").alias("kept")).where("coded AND kept")
    later = next_in_order(episodes, "subject_id", "start_date", "first_hadm_id", ["start_date"])
    return later.withColumn("days_to_next_episode", F.datediff("next_start_date", "end_date").cast("long")).select(
        "first_hadm_id", "subject_id", "n_stays", "start_date", "end_date", "days_to_next_episode",
        readmission_flag("days_to_next_episode", horizon_days).alias("readmitted_30d"))
