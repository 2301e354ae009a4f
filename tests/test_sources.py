"""Readers bind columns by name with declared types; sinks replace output; audits partition rows."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carepath.operators import audits, schema_checks
from carepath.plans import cohort as cohort_plans
from carepath.sources import MissingColumnsError, open_tables, read_source, write_parquet
from tests.helpers import data_dir, duck


def write_csv_gz(path, header, rows):
    with gzip.open(path, "wt") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_csv_columns_bound_by_name_and_codes_kept(spark):
    folder = tempfile.mkdtemp(prefix="csv-src-")
    # Extra and reordered columns; made up for the test.
    write_csv_gz(os.path.join(folder, "diagnoses_icd.csv.gz"),
                 ["icd_version", "note", "icd_code", "hadm_id", "seq_num", "subject_id"],
                 [(9, "x", "0389", 11, 1, 1), (10, "y", "E119", 12, 2, 2)])
    df = read_source(spark, folder, "diagnoses_icd")
    assert df.columns == ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"]
    assert dict(df.dtypes)["icd_version"] == "int"
    assert sorted(r["icd_code"] for r in df.collect()) == ["0389", "E119"]


def test_missing_column_fails_clearly(spark):
    folder = tempfile.mkdtemp(prefix="csv-missing-")
    write_csv_gz(os.path.join(folder, "prescriptions.csv.gz"), ["subject_id", "hadm_id"], [(1, 2)])
    with pytest.raises(MissingColumnsError, match="drug"):
        read_source(spark, folder, "prescriptions")


def test_load_hosp_tables_counts_every_row(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="typed-")
    rows = {r["table_name"]: r["rows"] for r in schema_checks.load_hosp_tables(spark, folder, out).collect()}
    con = duck(folder)
    for t, n in rows.items():
        assert n == con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        assert os.path.isdir(os.path.join(out, f"{t}.parquet"))
    typed = spark.read.parquet(os.path.join(out, "gem.parquet"))
    assert all(t == "string" for _, t in typed.dtypes)


def test_schema_report_and_validation(spark):
    report = schema_checks.source_schema_report(spark, data_dir("sf0.01")).collect()
    assert len(report) == sum(len(v) for v in schema_checks.REQUIRED.values())
    assert all(r["present"] and r["type_ok"] for r in report)
    schema_checks.validate_sources(spark, data_dir("sf0.01"))
    folder = tempfile.mkdtemp(prefix="csv-partial-")
    write_csv_gz(os.path.join(folder, "admissions.csv.gz"), ["subject_id", "hadm_id"], [(1, 2)])
    partial = schema_checks.source_schema_report(spark, folder, {"admissions": ["subject_id", "admittime"]})
    got = {r["column_name"]: r for r in partial.collect()}
    assert got["admittime"]["present"] is False and got["admittime"]["null_count"] is None
    assert got["subject_id"]["type_ok"] is False      # stored as text in CSV
    with pytest.raises(MissingColumnsError):
        schema_checks.validate_sources(spark, folder, {"admissions": ["subject_id", "admittime"]})


def test_parquet_roundtrip_replaces_output(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rt-"), "nested", "cohort")
    folder = data_dir("sf0.01")
    n_first = cohort_plans.cohort_parquet_roundtrip(spark, folder, out).count()
    second = cohort_plans.cohort_parquet_roundtrip(spark, folder, out)
    original = cohort_plans.build_cohort(spark, folder)
    assert second.count() == original.count() == n_first
    assert second.dtypes == original.dtypes
    assert second.exceptAll(original).count() == 0 and original.exceptAll(second).count() == 0


def test_write_parquet_overwrites(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="ow-"), "a", "b")
    write_parquet(spark.range(5), out)
    write_parquet(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3


def test_quarantine_partitions_admissions(spark):
    adm = open_tables(spark, data_dir("odd")).admissions
    clean, held = audits.split_admissions(adm)
    assert clean.count() + held.count() == adm.count()
    assert clean.join(held, "hadm_id", "inner").count() == 0
    reasons = audits.admissions_quarantine(adm)
    assert reasons.select("hadm_id").distinct().count() == held.count()
    assert set(held.columns) >= set(adm.columns) | {"reason"}
    assert reasons.where(F.col("reason") == "open_stay").count() == adm.where(F.col("dischtime").isNull()).count()


def test_catalog_tables_by_qualified_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS carepath_test_hosp")
    spark.read.parquet(f"{data_dir('odd')}/prescriptions.parquet").createOrReplaceTempView("rx_src")
    spark.sql("DROP TABLE IF EXISTS carepath_test_hosp.prescriptions")
    spark.sql("CREATE TABLE carepath_test_hosp.prescriptions USING parquet AS SELECT * FROM rx_src")
    df = read_source(spark, "catalog:carepath_test_hosp", "prescriptions")
    assert df.columns == ["subject_id", "hadm_id", "drug"]
    assert df.count() == spark.table("rx_src").count()
