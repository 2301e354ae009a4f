"""The bucketed ordered-scan helpers against brute force, with one very large patient whose stays
span many buckets, equal times and NULL-free ties."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from carepath.operators.sequence import next_in_order, running_totals


def make_rows(n=400, seed=3):
    rnd = random.Random(seed)
    base = datetime(2150, 1, 1)
    rows = []
    for i in range(n):
        subject = 1 if i < n // 3 else rnd.randint(2, 30)   # a third of all rows in one patient
        t = base + timedelta(hours=rnd.randint(0, 24 * 900))
        if i % 17 == 0 and rows:
            t = rows[-1][2]                                  # repeated times
        rows.append((subject, 1000 + i, t, rnd.randint(0, 1)))
    return rows


def brute_next(rows):
    out = {}
    for s in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == s], key=lambda r: (r[2], r[1]))
        for a, b in zip(seq, seq[1:] + [None]):
            out[a[1]] = None if b is None else (b[2], b[1])
    return out


def test_next_in_order_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, t timestamp_ntz, flag int")
    got = next_in_order(df, "subject_id", "t", "hadm_id", ["t", "hadm_id"]).collect()
    want = brute_next(rows)
    assert len(got) == len(rows)
    for r in got:
        exp = want[r["hadm_id"]]
        assert (None if r["next_t"] is None else (r["next_t"], r["next_hadm_id"])) == exp


def test_running_totals_match_brute_force(spark):
    rows = make_rows(seed=5)
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, t timestamp_ntz, flag int")
    got = running_totals(df, "subject_id", [F.col("t"), F.col("hadm_id")], "t",
                         sums={"n": F.col("flag")},
                         maxes={"last": F.when(F.col("flag") == 1, F.struct("t", "hadm_id"))}).collect()
    for r in got:
        before = [x for x in rows if x[0] == r["subject_id"] and (x[2], x[1]) <= (r["t"], r["hadm_id"])]
        assert r["n"] == sum(x[3] for x in before)
        flagged = [(x[2], x[1]) for x in before if x[3] == 1]
        assert (None if r["last"] is None else (r["last"]["t"], r["last"]["hadm_id"])) == (max(flagged) if flagged else None)


def test_results_do_not_depend_on_partitioning(spark):
    rows = make_rows(seed=9)
    df = spark.createDataFrame(rows, "subject_id long, hadm_id long, t timestamp_ntz, flag int")
    a = sorted(next_in_order(df, "subject_id", "t", "hadm_id", ["hadm_id"]).collect())
    b = sorted(next_in_order(df.repartition(7, "hadm_id"), "subject_id", "t", "hadm_id", ["hadm_id"]).collect())
    assert a == b
