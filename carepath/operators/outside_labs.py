"""Last lab values per stay from the hospital and from outside laboratories together.

Outside results name no stay. Instead of pairing every result with every later discharge of its patient,
results and discharges are put on one timeline per patient, where a running maximum holds the latest result
of each analyte. The timeline is swept month by month, so a patient with very many results is spread over
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.concepts import LAST_LAB_ANALYTES
from carepath.functions.units import in_feature_unit
from carepath.operators.labs import all_item_ids, analyte_of
from carepath.operators.sequence import running_totals
from carepath.sources.sinks import materialize


def _tagged(results: DataFrame, analytes: dict[str, list[int]]) -> DataFrame:
    return results.where(F.col("itemid").isin(all_item_ids(analytes)) & F.col("valuenum").isNotNull()).withColumn(
        "analyte", analyte_of(analytes))


def latest_outside_values(lab_feed: DataFrame, stays: DataFrame,
                          analytes: dict[str, list[int]] | None = None) -> DataFrame:
    """Per stay and analyte the latest outside result up to discharge: hadm_id, analyte, charttime, value.

    Values are in the feature unit; results in other units are not used. Of results with one time the
    highest value counts. One result can serve several stays.
    """
    analytes = analytes or LAST_LAB_ANALYTES
    results = _tagged(lab_feed, analytes).select(
        "subject_id", F.lit(None).cast("long").alias("hadm_id"), F.col("charttime").alias("t"), "analyte",
        in_feature_unit("analyte", "valuenum", "valueuom").alias("value")).where("value IS NOT NULL")
    # Only patients with a stay matter; their discharges come after results of the same time.
    ends = stays.where("dischtime IS NOT NULL").select(
        "subject_id", "hadm_id", F.col("dischtime").alias("t"), F.lit(None).cast("string").alias("analyte"),
        F.lit(None).cast("double").alias("value"))
    timeline = materialize(results.join(ends.select("subject_id"), "subject_id", "left_semi").unionByName(ends), "lab-timeline")
    latest = {a: F.when(F.col("analyte") == a, F.struct("t", "value")) for a in analytes}
    swept = running_totals(timeline, "subject_id", [F.col("t"), F.col("hadm_id").asc_nulls_first()], "t", maxes=latest)
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("analyte"), F.col(a).alias("last")) for a in analytes])).alias("r")
    return swept.where("hadm_id IS NOT NULL").select("hadm_id", rows).where("r.last IS NOT NULL").select(
        "hadm_id", "r.analyte", F.col("r.last.t").alias("charttime"), "r.last.value")


def last_values_everywhere(labevents: DataFrame, lab_feed: DataFrame, stays: DataFrame,
                           analytes: dict[str, list[int]] | None = None) -> DataFrame:
    """Per stay and analyte the last value up to discharge: hadm_id, analyte, value, charttime, source.

    ``source`` is 'hospital' or 'outside'; the hospital's result wins a tie in time.
    """
    analytes = analytes or LAST_LAB_ANALYTES
    ends = stays.where("dischtime IS NOT NULL").select("hadm_id", "dischtime")
    own = (_tagged(labevents.where("hadm_id IS NOT NULL"), analytes).join(ends, "hadm_id")
           .where("charttime <= dischtime").select(
               "hadm_id", "analyte", F.struct("charttime", F.lit(1).alias("own"), F.col("valuenum").alias("value")).alias("last")))
    outside = latest_outside_values(lab_feed, stays, analytes).select(
        "hadm_id", "analyte", F.struct("charttime", F.lit(0).alias("own"), "value").alias("last"))
    return own.unionByName(outside).groupBy("hadm_id", "analyte").agg(F.max("last").alias("last")).select(
        "hadm_id", "analyte", "last.value", "last.charttime",
        F.when(F.col("last.own") == 1, "hospital").otherwise("outside").alias("source"))


def as_feature_block(values: DataFrame, analytes: dict[str, list[int]] | None = None) -> DataFrame:
    """One row per stay with a column ``<analyte>_last``, as the feature table has them."""
    return values.groupBy("hadm_id").agg(*[
        F.max(F.when(F.col("analyte") == a, F.col("value"))).alias(f"{a}_last") for a in analytes or LAST_LAB_ANALYTES])
