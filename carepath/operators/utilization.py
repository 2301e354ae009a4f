"""The patient's earlier events before each cohort stay: how many, and how long ago the latest was.

Computed as one sweep over a patient's timeline instead of a self-join (which would pair every
stay with every other stay of the patient). Events sort by time and stay; each cohort stay adds a
query at its admit time, where a running count and a running latest event give the answer. A stay
whose own event lies before its query also gets a marker just before that event, so its own event
can be left out of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.time import whole_days
from carepath.operators.sequence import running_totals
from carepath.sources.sinks import materialize


def _earlier_events(events: DataFrame, own: DataFrame, stays: DataFrame, inclusive: bool) -> DataFrame:
    """Per stay: hadm_id, admittime, ``n`` earlier events of the patient and the time of the ``latest``.

    ``events`` and ``own`` hold subject_id, hadm_id and t; ``own`` are the stays' own events that lie
    before their query. ``inclusive`` lets events at the admit time itself count.
    """
    def rows(df, t, kind, sub, is_event):
        return df.select("subject_id", "hadm_id", F.col(t).alias("t"), F.lit(kind).alias("kind"),
                         F.lit(sub).alias("sub"), F.lit(is_event).alias("is_event"))

    query = 2 if inclusive else 0
    # The sweep reads the timeline twice, so it is written first and the sources are read once.
    timeline = materialize(rows(events, "t", 1, 1, 1).unionByName(rows(stays, "admittime", query, 0, 0))
                           .unionByName(rows(own, "t", 1, 0, 0)), "timeline")
    swept = running_totals(
        timeline, "subject_id", [F.col("t"), F.col("kind"), F.col("hadm_id"), F.col("sub")], "t",
        sums={"n": F.col("is_event")},
        maxes={"last": F.when(F.col("is_event") == 1, F.struct(F.col("t"), F.col("hadm_id")))})
    is_query = F.col("kind") == query
    at = swept.where(F.col("is_event") == 0).groupBy("hadm_id").agg(
        F.max(F.when(is_query, F.col("n"))).alias("n"),
        F.max(F.when(is_query, F.col("last"))).alias("last"),
        F.max(F.when(~is_query, F.col("last"))).alias("before_own"),
        F.max(~is_query).alias("has_own"))
    own_is_last = F.col("last.hadm_id") == F.col("hadm_id")
    res = at.select("hadm_id", (F.col("n") - F.when(F.col("has_own"), 1).otherwise(0)).alias("n"),
                    F.when(own_is_last, F.col("before_own.t")).otherwise(F.col("last.t")).alias("latest"))
    return stays.select("hadm_id", "admittime").join(res, "hadm_id", "left").select(
        "hadm_id", "admittime", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "latest")


def prior_utilization(admissions: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """One row per cohort stay: stays of the patient that ended at or before its admit time, and whole
    days since the latest of them ended (NULL if none)."""
    def ends(df):
        return df.where(F.col("dischtime").isNotNull()).select("subject_id", "hadm_id", F.col("dischtime").alias("t"))

    own = ends(cohort_df.where(F.col("dischtime") <= F.col("admittime")))
    return _earlier_events(ends(admissions), own, cohort_df, inclusive=True).select(
        "hadm_id", F.col("n").alias("prior_admission_count"),
        whole_days(F.col("latest"), F.col("admittime")).alias("days_since_last_discharge"))


def prior_emergency_use(admissions: DataFrame, cohort_df: DataFrame) -> DataFrame:
    """One row per cohort stay: emergency visits of the patient registered before its admit time,
    its own visit left out, and whole days since the latest of them (NULL if none). Only the
    registration time decides, so stays that overlap or are still open count."""
    visits = admissions.where(F.col("edregtime").isNotNull()).select(
        "subject_id", "hadm_id", F.col("edregtime").alias("t"))
    stays = cohort_df.select("subject_id", "hadm_id", "admittime")
    own = (visits.join(stays.select("hadm_id", "admittime"), "hadm_id")
           .where(F.col("t") < F.col("admittime")).select("subject_id", "hadm_id", "t"))
    return _earlier_events(visits, own, stays, inclusive=False).select(
        "hadm_id", F.col("n").alias("prior_emergency_count"),
        whole_days(F.col("latest"), F.col("admittime")).alias("days_since_last_emergency"))
