"""Version 9 -> 10 code translation and comorbidity flags.

The crosswalk is a small code table; Spark's size-checked join selection broadcasts it when it is
small and falls back to a shuffle join otherwise, so no broadcast is forced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.codes import normalise_code, strip_ws
from carepath.functions.concepts import COMORBIDITY_CATEGORIES


def crosswalk_best_match(gem: DataFrame) -> DataFrame:
    """One version 10 target per trimmed version 9 code: exact ('0') before approximate, NULL
    last, then the smallest trimmed target. Codes are only trimmed, never upper-cased."""
    g = gem.select(strip_ws("icd9cm").alias("icd9cm"), strip_ws("icd10cm").alias("icd10cm"),
                   F.col("approximate"))
    best = g.groupBy("icd9cm").agg(F.min(F.struct(
        F.col("approximate").isNull().alias("approx_missing"), F.col("approximate"),
        F.col("icd10cm").isNull().alias("target_missing"), F.col("icd10cm"))).alias("b"))
    return best.select("icd9cm", F.col("b.icd10cm").alias("icd10cm"),
                       F.col("b.approximate").alias("approximate"))


def translate_codes(diagnoses: DataFrame, cohort_df: DataFrame, best: DataFrame) -> DataFrame:
    """Version 10 code for every diagnosis row of a cohort stay (repeats kept).

    Codes are trimmed, upper-cased and stripped of dots; version 10 passes through, any other
    version (NULL included) is looked up in the best-match crosswalk; NULL when there is none.
    """
    dx = diagnoses.select("hadm_id", "icd_code", "icd_version").join(
        cohort_df.select("hadm_id"), "hadm_id", "left_semi")
    dx = dx.withColumn("_norm", normalise_code("icd_code"))
    lookup = best.select(F.col("icd9cm").alias("_norm"), F.col("icd10cm").alias("_target"))
    joined = dx.join(lookup, "_norm", "left")
    icd10 = F.when(F.col("icd_version") == 10, F.col("_norm")).otherwise(F.col("_target"))
    return joined.select("hadm_id", "icd_code", "icd_version", icd10.alias("icd10_code"))


def unmapped_code_audit(translated: DataFrame) -> DataFrame:
    """Diagnosis rows, and rows with no version 10 code (dropped before comorbidity flags)."""
    return translated.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(F.col("icd10_code").isNull()).alias("unmapped_rows"))


def flag_column(category: str) -> str:
    return "elix_" + category.lower()


def comorbidity_flags(translated: DataFrame, comorbidity_map: DataFrame,
                      categories: list[str] | None = None) -> DataFrame:
    """One row per stay with a translated code: a true/false flag per comorbidity category.

    Codes are matched exactly to the map; a code may set several categories and codes without a
    category leave every flag false. Without ``categories``, a map with a category that has no flag is an
    error. One grouped aggregation, combined map-side.
    """
    cats = sorted(categories or COMORBIDITY_CATEGORIES)
    if categories is None:
        unknown = comorbidity_map.where(~F.col("category").isin(cats)).select("category").first()
        if unknown:
            raise ValueError(f"the comorbidity map has the category {unknown[0]!r}, for which there is no flag")
    codes = translated.where(F.col("icd10_code").isNotNull()).select("hadm_id", "icd10_code")
    cmap = comorbidity_map.select("icd10_code", "category").where(F.col("category").isin(cats)).distinct()
    joined = codes.join(cmap, "icd10_code", "left")
    aggs = [F.coalesce(F.bool_or(F.col("category") == F.lit(c)), F.lit(False)).alias(flag_column(c))
            for c in cats]
    return joined.groupBy("hadm_id").agg(*aggs)


def comorbidity_count(flags: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Number of true comorbidity flags per stay (0 to the number of categories)."""
    cats = sorted(categories or COMORBIDITY_CATEGORIES)
    total = sum((F.col(flag_column(c)).cast("int") for c in cats), F.lit(0))
    return flags.select("hadm_id", total.cast("int").alias("n_comorbidities"))


def diagnosis_title_lookup(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each (normalised code, version) in use with its dictionary title, rows and stays."""
    used = (diagnoses.where(F.col("icd_code").isNotNull())
            .select(normalise_code("icd_code").alias("icd_code"), "icd_version", "hadm_id")
            .groupBy("icd_code", "icd_version")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("hadm_id").alias("n_admissions")))
    titles = dictionary.select("icd_code", "icd_version", "long_title").dropDuplicates(["icd_code", "icd_version"])
    return used.join(titles, ["icd_code", "icd_version"], "left").select(
        "icd_code", "icd_version", "long_title", "n_rows", "n_admissions")


def crosswalk_coverage(diagnoses: DataFrame, best: DataFrame) -> DataFrame:
    """Distinct version 9 codes in use (normalised) and their rows, by translation outcome."""
    codes = (diagnoses.where((F.col("icd_version") == 9) & F.col("icd_code").isNotNull())
             .select(normalise_code("icd_code").alias("icd9cm"))
             .groupBy("icd9cm").agg(F.count(F.lit(1)).alias("n_rows")))
    hits = best.select("icd9cm", F.col("approximate").alias("_approx"), F.lit(True).alias("_hit"))
    joined = codes.join(hits, "icd9cm", "left")
    outcome = (F.when(F.col("_hit") & (F.col("_approx") == "0"), "exact")
               .when(F.col("_hit"), "approximate").otherwise("unmapped"))
    return (joined.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_codes"), F.sum("n_rows").cast("bigint").alias("n_rows")))
