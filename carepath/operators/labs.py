"""Lab features and lab reports.

Each job scans ``labevents`` once: rows are tagged with their analyte by item id, then reduced
with grouped aggregations that combine map-side, so the one very frequent patient never lands
whole in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.functions.concepts import LABELLED_ANALYTES, LAST_LAB_ANALYTES, WORST_DIRECTION

ROWS_PER_PART = 250_000  # lab results that one task compares by id


def analyte_of(items: dict[str, list[int]], itemid: str = "itemid") -> Column:
    """Analyte name for an item id, NULL for other items."""
    expr = None
    for name, ids in items.items():
        cond = F.col(itemid).isin([int(i) for i in ids])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def all_item_ids(items: dict[str, list[int]]) -> list[int]:
    return sorted({int(i) for ids in items.values() for i in ids})


def resolve_analytes(labitems: DataFrame, fixed: dict[str, list[int]] | None = None,
                     labelled: dict[str, str] | None = None) -> dict[str, list[int]]:
    """Analyte -> item ids: the fixed ids plus dictionary items with the given exact labels.

    The dictionary rows read are those carrying one of a handful of labels, so the lookup is a
    small bounded result; with literal ids the lab scans can filter item ids at the source.
    """
    fixed = LAST_LAB_ANALYTES if fixed is None else fixed
    labelled = LABELLED_ANALYTES if labelled is None else labelled
    out = {a: sorted(int(i) for i in ids) for a, ids in fixed.items()}
    by_label = {label: a for a, label in labelled.items()}
    rows = labitems.where(F.col("label").isin(list(by_label))).select("itemid", "label").distinct().collect()
    for r in rows:
        out.setdefault(by_label[r["label"]], []).append(int(r["itemid"]))
    return {a: sorted(set(ids)) for a, ids in out.items() if ids}


def _tagged(labevents: DataFrame, analytes: dict[str, list[int]], cols: list[str]) -> DataFrame:
    """Lab rows of the analytes' items with a value, tagged with their analyte."""
    return (labevents.where(F.col("itemid").isin(all_item_ids(analytes)) & F.col("valuenum").isNotNull())
            .select(*cols, analyte_of(analytes).alias("analyte")))


def last_lab_values(labevents: DataFrame, cohort_df: DataFrame,
                    analytes: dict[str, list[int]] | None = None) -> DataFrame:
    """Per cohort stay, the last value of each analyte charted at or before discharge.

    Latest charttime wins, ties go to the highest value; no lower time bound. One row per stay
    with at least one value; an analyte without one is NULL.
    """
    analytes = analytes or LAST_LAB_ANALYTES
    labs = (labevents
            .where(F.col("itemid").isin(all_item_ids(analytes)) & F.col("valuenum").isNotNull()
                   & F.col("hadm_id").isNotNull())
            .select("hadm_id", analyte_of(analytes).alias("analyte"), "charttime", "valuenum"))
    stays = cohort_df.where(F.col("dischtime").isNotNull()).select("hadm_id", "dischtime")
    cand = labs.join(stays, "hadm_id").where(F.col("charttime") <= F.col("dischtime"))
    aggs = [F.max(F.when(F.col("analyte") == a, F.struct("charttime", "valuenum"))).alias(a)
            for a in analytes]
    last = cand.groupBy("hadm_id").agg(*aggs)
    return last.select("hadm_id", *[F.col(f"{a}.valuenum").alias(f"{a}_last") for a in analytes])


def lab_summary_stats(labevents: DataFrame, cohort_df: DataFrame, analytes: dict[str, list[int]]) -> DataFrame:
    """Per cohort stay and analyte, values charted during the stay (admit to discharge, both
    inclusive), each labevent_id once: count, min, max, mean, first, last and last - first."""
    labs = _tagged(labevents.where(F.col("hadm_id").isNotNull()), analytes,
                   ["labevent_id", "hadm_id", "charttime", "valuenum"])
    stays = cohort_df.where(F.col("dischtime").isNotNull()).select("hadm_id", "admittime", "dischtime")
    cand = (labs.join(stays, "hadm_id")
            .where(F.col("charttime").between(F.col("admittime"), F.col("dischtime"))))
    # Rows sharing a labevent_id are copies; one value per id per analyte.
    once = cand.groupBy("hadm_id", "analyte", "labevent_id").agg(
        F.max("charttime").alias("charttime"), F.max("valuenum").alias("valuenum"))
    stats = once.groupBy("hadm_id", "analyte").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("valuenum").alias("min_value"),
        F.max("valuenum").alias("max_value"), F.avg("valuenum").alias("mean_value"),
        F.min(F.struct("charttime", "valuenum")).alias("_first"),
        F.max(F.struct("charttime", "valuenum")).alias("_last"))
    return stats.select("hadm_id", "analyte", "n_values", "min_value", "max_value", "mean_value",
                        F.col("_first.valuenum").alias("first_value"),
                        F.col("_last.valuenum").alias("last_value"),
                        (F.col("_last.valuenum") - F.col("_first.valuenum")).alias("delta_value"))


def worst_lab_values(summary: DataFrame, directions: dict | None = None) -> DataFrame:
    """Per cohort stay, the worst value of each analyte during the stay, from the lab summary.

    'high' analytes take the maximum, 'low' the minimum, 'far' the value farther from the middle
    of the normal range (maximum or minimum, whichever deviates more).
    """
    directions = directions or WORST_DIRECTION
    expr = None
    for analyte, (kind, mid) in directions.items():
        if kind == "high":
            v = F.col("max_value")
        elif kind == "low":
            v = F.col("min_value")
        else:
            v = F.when(F.abs(F.col("max_value") - F.lit(mid)) >= F.abs(F.col("min_value") - F.lit(mid)),
                       F.col("max_value")).otherwise(F.col("min_value"))
        cond = F.col("analyte") == F.lit(analyte)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    kind_expr = None
    for analyte, (kind, _) in directions.items():
        cond = F.col("analyte") == F.lit(analyte)
        kind_expr = F.when(cond, F.lit(kind)) if kind_expr is None else kind_expr.when(cond, F.lit(kind))
    return (summary.where(F.col("analyte").isin(list(directions)))
            .select("hadm_id", "analyte", kind_expr.alias("direction"),
                    expr.alias("worst_value"), "n_values"))


def distinct_lab_events(labevents: DataFrame, key: str = "labevent_id") -> DataFrame:
    """One row per result id (rows sharing an id are exact copies of one result).

    Nearly all ids differ, so rows are dealt out by id before they are compared, in parts whose
    size does not grow with the table.
    """
    parts = 1 + labevents.count() // ROWS_PER_PART
    return labevents.repartition(parts, key).dropDuplicates([key])


def lab_value_quantiles(labevents: DataFrame, analytes: dict[str, list[int]],
                        probabilities=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of each analyte over all results with a value, each labevent_id
    once. Quantile sketches merge map-side, so the most common analyte is not one task's work;
    ``accuracy`` 10,000 bounds the rank error at 1/10,000 of the count."""
    vals = _tagged(labevents, analytes, ["labevent_id", "valuenum"])
    once = distinct_lab_events(vals)
    q = once.groupBy("analyte").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("valuenum", list(probabilities), accuracy).alias("q"))
    names = ["p%02d" % round(p * 100) for p in probabilities]
    return q.select("analyte", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def lab_patient_reach(labevents: DataFrame) -> DataFrame:
    """Per item: rows and distinct patients. Rows are counted per item and patient first, so a very
    frequent patient or item is combined before the exchange and no sketch is needed."""
    pairs = labevents.groupBy("itemid", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("itemid").agg(
        F.sum("n").alias("n_rows"),
        F.greatest(F.lit(1), F.count("subject_id")).cast("bigint").alias("approx_patients"))


def lab_unit_audit(labevents: DataFrame, lab_feed: DataFrame) -> DataFrame:
    """Per item of both result tables, each result once: the stored units, the most common one (ties
    to the first in binary order) and how many results use another or none."""
    own = distinct_lab_events(labevents.select("labevent_id", "itemid", "valueuom"))
    sent = distinct_lab_events(lab_feed.select("result_id", "itemid", "valueuom"), "result_id")
    per_unit = (own.select("itemid", "valueuom").unionByName(sent.select("itemid", "valueuom"))
                .groupBy("itemid", "valueuom").agg(F.count(F.lit(1)).alias("n")))
    has_unit = F.col("valueuom").isNotNull()
    items = per_unit.groupBy("itemid").agg(
        F.sum("n").alias("n_results"),
        F.sum(F.when(has_unit, 0).otherwise(F.col("n"))).alias("n_without_unit"),
        F.array_sort(F.collect_list("valueuom")).alias("units"),
        F.min(F.when(has_unit, F.struct((-F.col("n")).alias("order"), "valueuom"))).alias("_main"))
    others = F.col("n_results") - F.col("n_without_unit") + F.coalesce(F.col("_main.order"), F.lit(0))
    return items.select("itemid", "n_results", "n_without_unit", "units",
                        F.col("_main.valueuom").alias("main_unit"), others.alias("n_other_unit"))


def lab_item_usage(labevents: DataFrame, labitems: DataFrame) -> DataFrame:
    """Per item of the dictionary or the results: dictionary fields and how often it is
    measured (distinct results), with a value, in how many stays and patients."""
    once = distinct_lab_events(labevents.select("labevent_id", "itemid", "hadm_id", "subject_id", "valuenum"))
    usage = once.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_events"), F.count("valuenum").alias("n_with_value"),
        F.count_distinct("hadm_id").alias("n_admissions"),
        F.count_distinct("subject_id").alias("n_patients"))
    out = labitems.select("itemid", "label", "fluid", "category").join(usage, "itemid", "full")
    return out.select("itemid", "label", "fluid", "category",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["n_events", "n_with_value", "n_admissions", "n_patients"]])


def lab_timing_audit(labevents: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per item, results in a known stay: charted before admission, after discharge, stored more
    than 24 hours late, or with no store time (repeats counted each time)."""
    labs = labevents.where(F.col("hadm_id").isNotNull()).select("hadm_id", "itemid", "charttime", "storetime")
    stays = admissions.select("hadm_id", "admittime", "dischtime")
    rows = labs.join(stays, "hadm_id")
    late = F.col("storetime") > F.col("charttime") + F.expr("INTERVAL 24 HOURS")
    return rows.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("charttime") < F.col("admittime")).alias("n_before_admit"),
        F.count_if(F.col("charttime") > F.col("dischtime")).alias("n_after_discharge"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("storetime").isNull()).alias("n_no_storetime"))


def lab_trajectories(labevents: DataFrame, cohort_df: DataFrame, analytes: dict[str, list[int]]) -> DataFrame:
    """Per cohort stay and analyte, values charted during the stay (each labevent_id once): the
    least-squares slope of value per day since admission (NULL with fewer than two distinct
    times) and last / first value (NULL when the first is 0). Regression sums combine map-side."""
    labs = _tagged(labevents.where(F.col("hadm_id").isNotNull()), analytes,
                   ["labevent_id", "hadm_id", "charttime", "valuenum"])
    stays = cohort_df.where(F.col("dischtime").isNotNull()).select("hadm_id", "admittime", "dischtime")
    cand = (labs.join(stays, "hadm_id")
            .where(F.col("charttime").between(F.col("admittime"), F.col("dischtime"))))
    once = cand.groupBy("hadm_id", "analyte", "labevent_id").agg(
        F.max("charttime").alias("charttime"), F.max("valuenum").alias("valuenum"),
        F.max("admittime").alias("admittime"))
    days = (F.timestamp_diff("SECOND", F.col("admittime"), F.col("charttime")) / F.lit(86400.0))
    stats = once.groupBy("hadm_id", "analyte").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.regr_slope(F.col("valuenum"), days).alias("slope_per_day"),
        F.min(F.struct("charttime", "valuenum")).alias("_first"),
        F.max(F.struct("charttime", "valuenum")).alias("_last"))
    ratio = F.try_divide(F.col("_last.valuenum"), F.col("_first.valuenum"))
    return stats.select("hadm_id", "analyte", "n_values", "slope_per_day",
                        F.when(F.col("_first.valuenum") != 0, ratio).alias("last_to_first"))
