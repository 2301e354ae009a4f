"""Streaming upkeep equals the batch result after all files arrive, across a stop and restart."""

from __future__ import annotations

import tempfile
from datetime import datetime

from carepath.operators import cohort as C
from carepath.operators.labs import last_lab_values
from carepath.sources.schemas import FULL, declared_schema
from carepath.streaming import read_result
from carepath.streaming.cohort_stream import start_cohort_stream
from carepath.streaming.last_labs import start_last_lab_stream
from tests import golden


def land(spark, rows, table, folder):
    schema = declared_schema(table, list(FULL[table]))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def lab_row(i, hadm, item, t, v):
    # One invented lab result in the full stored layout.
    return (i, 1, hadm, i, item, t, t, None if v is None else str(v), v, None, None, None, None, None, None)


def sorted_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_last_labs_stream_handles_late_and_resent_rows(spark):
    t = golden.tables(spark)
    coh = C.cohort(t["admissions"], t["diagnoses_icd"])
    base = tempfile.mkdtemp(prefix="labstream-")
    landing, ckpt, result = f"{base}/landing", f"{base}/ckpt", f"{base}/result"
    rows = [lab_row(i, h, it, ts, v) for i, (h, it, ts, v) in enumerate(golden.LABS)]
    late_earlier = lab_row(100, 101, 52569, datetime(2150, 1, 3, 6, 0), 500.0)   # charted before a seen row
    late_latest = lab_row(101, 102, 50852, datetime(2150, 2, 9, 6, 0), 9.9)      # the latest HbA1c
    land(spark, rows[:4], "labevents", landing)
    start_last_lab_stream(spark, landing, coh, ckpt, result).awaitTermination()
    first = read_result(spark, result, "hadm_id")
    assert first is not None and first.count() == 1
    land(spark, rows[4:], "labevents", landing)
    land(spark, [late_earlier, late_latest], "labevents", landing)
    land(spark, rows, "labevents", landing)          # re-sent batch of exact repeats
    start_last_lab_stream(spark, landing, coh, ckpt, result).awaitTermination()
    got = read_result(spark, result, "hadm_id")
    all_rows = spark.createDataFrame(rows + [late_earlier, late_latest],
                                     declared_schema("labevents", list(FULL["labevents"])))
    want = last_lab_values(all_rows, coh)
    cols = ["hadm_id", "hba1c_last", "glucose_last", "creatinine_last"]
    assert sorted_rows(got, cols) == sorted_rows(want, cols)
    assert {r["hadm_id"]: r["hba1c_last"] for r in got.collect()}[102] == 9.9
    assert {r["hadm_id"]: r["glucose_last"] for r in got.collect()}[101] == 140.0


def test_cohort_stream_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="cohortstream-")
    adm_dir, dx_dir = f"{base}/adm", f"{base}/dx"
    adm_rows = [(h, s, a, d, d if loc == "DIED" else None, "URGENT", None, None, loc, "Medicare", None, None,
                 "WHITE", None, None, flag) for s, h, a, d, flag, loc, _ in golden.STAYS]
    dx_rows = [(s, h, i + 1, code, v) for s, h, _, _, _, _, codes in golden.STAYS for i, (code, v) in enumerate(codes)]
    # Diagnoses of every stay arrive before its admission row, and some twice.
    land(spark, dx_rows[:8], "diagnoses_icd", dx_dir)
    land(spark, adm_rows[:3], "admissions", adm_dir)
    start_cohort_stream(spark, adm_dir, dx_dir, f"{base}/ckpt", f"{base}/result").awaitTermination()
    mid = read_result(spark, f"{base}/result", "hadm_id")
    assert {r["hadm_id"] for r in mid.collect()} == {101, 102, 103}
    land(spark, dx_rows[8:] + dx_rows[:2], "diagnoses_icd", dx_dir)
    land(spark, adm_rows[3:], "admissions", adm_dir)
    start_cohort_stream(spark, adm_dir, dx_dir, f"{base}/ckpt", f"{base}/result").awaitTermination()
    got = read_result(spark, f"{base}/result", "hadm_id")
    t = golden.tables(spark)
    want = C.cohort(t["admissions"], t["diagnoses_icd"])
    assert sorted_rows(got, C.COHORT_COLUMNS) == sorted_rows(want, C.COHORT_COLUMNS)


def test_batch_writes_only_changed_stays(spark):
    base = tempfile.mkdtemp(prefix="cohortchanges-")
    adm_dir, dx_dir, result = f"{base}/adm", f"{base}/dx", f"{base}/result"

    # Invented stays: three patients with one stay each, then changes to the first patient alone.
    def stay(hadm, patient, month, location="HOME"):
        start = datetime(2150, month, 1, 8)
        return (hadm, patient, start, start.replace(day=5), None, "URGENT", None, None, location, "Medicare", None, None,
                "WHITE", None, None, 0)

    def run(*admissions):
        land(spark, list(admissions), "admissions", adm_dir)
        start_cohort_stream(spark, adm_dir, dx_dir, f"{base}/ckpt", result, state_partitions=2).awaitTermination()
        return {r["hadm_id"]: r["days_to_next_admission"] for r in read_result(spark, result, "hadm_id").collect()}

    land(spark, [(p, h, 1, "25000", 9) for p, h in ((1, 11), (1, 12), (1, 13), (2, 21), (3, 31))], "diagnoses_icd", dx_dir)
    assert run(stay(11, 1, 1), stay(21, 2, 1), stay(31, 3, 1)) == {11: None, 21: None, 31: None}
    before = spark.read.parquet(result).count()
    assert run(stay(13, 1, 3)) == {11: 55, 13: None, 21: None, 31: None}
    assert spark.read.parquet(result).count() == before + 2
    assert run(stay(12, 1, 2)) == {11: 27, 12: 24, 13: None, 21: None, 31: None}
    # The corrected discharge takes the stay out again.
    assert run(stay(12, 1, 2, "HOSPICE")) == {11: 55, 13: None, 21: None, 31: None}
    assert run(stay(13, 1, 3)) == {11: 55, 13: None, 21: None, 31: None}
