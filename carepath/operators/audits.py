"""Data-quality audits of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import diabetes_code_rule, normalise_code, strip_ws


def quarantine_rules() -> dict:
    """Admission rules: reason -> condition under which the row cannot be used."""
    return {
        "open_stay": F.col("dischtime").isNull(),
        "negative_stay": F.col("dischtime") < F.col("admittime"),
        "missing_expire_flag": F.col("hospital_expire_flag").isNull(),
    }


def quarantine_reasons(admissions: DataFrame) -> DataFrame:
    """Admissions rows with an array ``reasons`` of the rules they fail (empty when clean)."""
    reasons = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                 for name, cond in quarantine_rules().items()]),
                       lambda x: x.isNotNull())
    return admissions.withColumn("reasons", reasons)


def admissions_quarantine(admissions: DataFrame) -> DataFrame:
    """One row per admission and failed rule: hadm_id, subject_id, reason."""
    marked = quarantine_reasons(admissions)
    return marked.select("hadm_id", "subject_id", F.explode("reasons").alias("reason"))


def split_admissions(admissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with all original columns and their reasons)."""
    marked = quarantine_reasons(admissions)
    clean = marked.where(F.size("reasons") == 0).drop("reasons")
    held = marked.where(F.size("reasons") > 0).withColumn("reason", F.array_join("reasons", ","))
    return clean, held.drop("reasons")


def duplicate_rows(name: str, table: DataFrame) -> DataFrame:
    """rows, distinct_rows (all columns equal, NULL equal to NULL) and repeated_rows of a table.

    Every row is sent once, to the partition that a hash of its columns names, and is counted there.
    Most rows are distinct, so combining them before the exchange would only fill memory.
    """
    cols = table.columns
    placed = table.withColumn("_place", F.hash(*cols)).repartition("_place")
    groups = placed.groupBy("_place", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    counts = groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counts.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = duplicate_rows(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def _child_checks(name: str, child: DataFrame, stays: DataFrame, with_no_stay: bool) -> DataFrame:
    """Reference counts of one child table.

    Rows without a stay never take part in the join: a NULL key would send all of them (a large
    share of the lab table) to one shuffle partition. They are counted in a separate pass over
    the key column alone.
    """
    keys = stays.select("hadm_id", F.col("subject_id").alias("_stay_subject"), F.lit(True).alias("_known"))
    rows = (child.where(F.col("hadm_id").isNotNull()).select("hadm_id", "subject_id")
            .join(keys, "hadm_id", "left"))
    checks = rows.agg(
        F.count_if(F.col("_known").isNull()).alias(f"{name}.unknown_stay"),
        F.count_if(F.col("_known") & ~F.col("subject_id").eqNullSafe(F.col("_stay_subject")))
        .alias(f"{name}.subject_mismatch"))
    if not with_no_stay:
        return _unpivot(checks)
    no_stay = child.agg(F.count_if(F.col("hadm_id").isNull()).alias(f"{name}.no_stay"))
    return _unpivot(checks).unionByName(_unpivot(no_stay))


def _unpivot(row: DataFrame) -> DataFrame:
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(f"`{c}`").cast("bigint").alias("n_rows"))
        for c in row.columns])).alias("s")).select("s.*")


def orphan_reference_audit(admissions: DataFrame, patients: DataFrame, diagnoses: DataFrame,
                           labevents: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Nine reference checks: child rows naming an unknown stay, another patient's stay, or no
    stay, and admissions naming an unknown patient."""
    stays = admissions.select("hadm_id", "subject_id")
    unknown_patient = (admissions.select("subject_id")
                       .join(patients.select("subject_id"), "subject_id", "left_anti")
                       .agg(F.count(F.lit(1)).alias("admissions.unknown_patient")))
    return (_child_checks("diagnoses_icd", diagnoses, stays, False)
            .unionByName(_child_checks("labevents", labevents, stays, True))
            .unionByName(_child_checks("prescriptions", prescriptions, stays, True))
            .unionByName(_unpivot(unknown_patient)))


def diagnosis_code_format_audit(diagnoses: DataFrame) -> DataFrame:
    """Per coding version: untidy codes and diabetes matches lost by the raw rule."""
    code = F.col("icd_code")
    norm = normalise_code("icd_code")
    return diagnoses.groupBy("icd_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(code.isNull()).alias("n_null_code"),
        F.count_if(code != strip_ws(code)).alias("n_padded"),
        F.count_if(code.contains(".")).alias("n_dotted"),
        F.count_if(code.rlike(r"\p{Ll}")).alias("n_lowercase"),
        F.count_if(diabetes_code_rule(code, F.col("icd_version"))).alias("n_match_raw"),
        F.count_if(diabetes_code_rule(norm, F.col("icd_version"))).alias("n_match_normalised"))
