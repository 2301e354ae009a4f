"""Checks of source tables against the declared schemas, and typed copies of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.sources.schemas import FULL, REQUIRED, USED, MissingColumnsError
from carepath.sources.sinks import write_parquet
from carepath.sources.tables import read_raw, read_source


def source_schema_report(spark: SparkSession, data_dir: str,
                         required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per table and required column: present (exact name), type_ok (stored type is the
    declared one) and null_count (NULL when absent). One aggregation per table."""
    required = required or REQUIRED
    parts = []
    for table, cols in required.items():
        raw, _, _ = read_raw(spark, data_dir, table)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        present = [c for c in cols if c in stored]
        if present:
            counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        else:
            counts = raw.agg(F.count(F.lit(1)).alias("_n"))
        structs = []
        for c in cols:
            ok = c in stored and stored[c] == FULL[table][c]
            nulls = F.col(c).cast("bigint") if c in stored else F.lit(None).cast("bigint")
            structs.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.lit(c in stored).alias("present"), F.lit(ok).alias("type_ok"),
                                    nulls.alias("null_count")))
        parts.append(counts.select(F.explode(F.array(*structs)).alias("s")).select("s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_sources(spark: SparkSession, data_dir: str,
                     required: dict[str, list[str]] | None = None) -> None:
    """Stop with a clear message when a source lacks a required column."""
    for table, cols in (required or REQUIRED).items():
        raw, path, _ = read_raw(spark, data_dir, table)
        missing = [c for c in cols if c not in raw.columns]
        if missing:
            raise MissingColumnsError(table, missing, path)


HOSP_TABLES = ["admissions", "patients", "diagnoses_icd", "labevents", "prescriptions", "gem",
               "comorbidity_map"]


def load_hosp_tables(spark: SparkSession, data_dir: str, out_dir: str,
                     tables: list[str] | None = None) -> DataFrame:
    """Read each table with its declared schema (columns by name, never inferred), write a typed
    Parquet copy under ``out_dir/<table>.parquet`` and report the rows of each copy."""
    parts = []
    for table in tables or HOSP_TABLES:
        typed = read_source(spark, data_dir, table, USED[table])
        path = f"{out_dir.rstrip('/')}/{table}.parquet"
        write_parquet(typed, path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                     .select(F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
