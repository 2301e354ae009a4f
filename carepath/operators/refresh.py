"""Bringing the written feature table up to date after a delivery, without recomputing unaffected stays.

A new admission, diagnosis or patient record can change the labels and history of every stay of its patient;
a new lab result or prescription changes only its own stay. Just these stays are computed again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators import cohort as cohort_ops
from carepath.operators.features import build_features
from carepath.sources.sinks import materialize, write_parquet

OF_PATIENT = ("admissions", "diagnoses_icd", "patients")
OF_STAY = ("labevents", "prescriptions")


def _keys(delivered: dict[str, DataFrame], names: tuple[str, ...], key: str) -> DataFrame | None:
    found = [delivered[name].select(key) for name in names if name in delivered]
    return materialize(reduce(DataFrame.unionByName, found).where(F.col(key).isNotNull()).distinct(), f"touched-{key}") if found else None


def affected_stays(features: DataFrame, tables: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Cohort rows to compute features for, and the rows of ``features`` that they replace.

    The labels of the patients with new records are computed anew; those of other stays are taken over.
    """
    columns = features.select(*cohort_ops.COHORT_COLUMNS)
    again, replaced = columns.where("false"), features.where("false")
    patients, stays = _keys(delivered, OF_PATIENT, "subject_id"), _keys(delivered, OF_STAY, "hadm_id")
    if patients is not None:
        again = cohort_ops.cohort(*(tables[name].join(patients, "subject_id", "left_semi") for name in OF_PATIENT[:2]))
        replaced = features.join(patients, "subject_id", "left_semi")
        features = features.join(patients, "subject_id", "left_anti")
    if stays is not None:
        rest = features.join(stays, "hadm_id", "left_semi").select(*replaced.columns)
        again, replaced = again.unionByName(rest.select(*columns.columns)), replaced.unionByName(rest)
    return materialize(again, "stays-to-refresh"), replaced


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``hadm_id``, ``change`` (added, changed or removed) and ``changed_columns``, in binary order of names.

    The names are those of columns whose values differ, NULL being equal to NULL; added and removed rows have none.
    """
    names = sorted(c for c in after.columns if c != "hadm_id")
    old = before.select("hadm_id", F.struct(*names).alias("old"))
    both = after.select("hadm_id", F.struct(*names).alias("new")).join(old, "hadm_id", "full_outer")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select("hadm_id", change.alias("change"), differ.alias("changed_columns"))
    return rows.where("change <> 'changed' OR size(changed_columns) > 0").withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))


def refresh_feature_table(features: DataFrame, tables: dict[str, DataFrame], delivered: dict[str, DataFrame],
                          refreshed_path: str, categories: list[str] | None = None) -> DataFrame:
    """Write the feature table after a delivery to ``refreshed_path`` and return what changed.

    ``features`` is the written table so far, ``tables`` are the hospital tables including the delivery, and
    ``delivered`` holds the new rows by table name. The result equals a full rebuild; a delivery that comes
    again changes nothing. ``refreshed_path`` must be another folder than that of ``features``.
    """
    again, replaced = affected_stays(features, tables, delivered)
    history = tables["admissions"].join(again.select("subject_id").distinct(), "subject_id", "left_semi")
    others = [tables[name] for name in ("diagnoses_icd", "patients", "labevents", "prescriptions", "gem", "comorbidity_map")]
    computed = materialize(build_features(again, history, *others, categories), "refreshed-rows")
    kept = features.join(replaced.select("hadm_id"), "hadm_id", "left_anti").select(*computed.columns)
    write_parquet(kept.unionByName(computed), refreshed_path)
    return changed_rows(replaced, computed)
