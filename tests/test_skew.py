"""Results stay exact when one patient holds a third of all rows.

The test makes its own skewed input: three id-shifted copies of the sf0.01 tables in which a third
of the patients (chosen by a hash of the original id) are merged into one patient.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carepath.plans import reports
from tests.helpers import assert_same_rows, data_dir, duck

TABLES = ["patients", "admissions", "diagnoses_icd", "labevents", "prescriptions", "gem",
          "comorbidity_map", "d_labitems", "d_icd_diagnoses"]
IDS = ["subject_id", "hadm_id", "labevent_id", "specimen_id", "pharmacy_id"]
HOT = 1


@pytest.fixture(scope="module")
def skewed(spark):
    out = tempfile.mkdtemp(prefix="skewed-")
    for t in TABLES:
        df = spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet")
        ids = [c for c in IDS if c in df.columns]
        if ids:
            df = df.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(2))))
            for c in ids:
                df = df.withColumn(c, F.col(c) + F.col("_copy") * F.lit(10 ** 12))
            df = df.drop("_copy")
        if "subject_id" in df.columns:
            df = df.withColumn("_hot", F.pmod(F.xxhash64("subject_id"), F.lit(3)) == 0)
            df = df.withColumn("subject_id", F.when(F.col("_hot"), F.lit(HOT)).otherwise(F.col("subject_id")))
            if t == "patients":
                df = df.where(~F.col("_hot")).unionByName(df.where(F.col("_hot")).limit(1))
            df = df.drop("_hot")
        df.write.parquet(f"{out}/{t}.parquet")
    return out


def test_one_patient_holds_a_third(spark, skewed):
    adm = spark.read.parquet(f"{skewed}/admissions.parquet")
    share = adm.agg(F.avg((F.col("subject_id") == HOT).cast("double"))).first()[0]
    assert share > 0.25


@pytest.mark.parametrize("job,sql", [
    (reports.readmission_chains, reports.READMISSION_CHAINS_SQL),
    (reports.stay_overlap_audit, reports.STAY_OVERLAP_AUDIT_SQL),
], ids=["readmission_chains", "stay_overlap_audit"])
def test_exact_under_skew(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed), duck(skewed), sql)
