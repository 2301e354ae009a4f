"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

from carepath.plans import cohort, features

TABLES = ["patients", "admissions", "diagnoses_icd", "labevents", "lab_feed", "prescriptions", "gem",
          "comorbidity_map", "d_labitems", "d_icd_diagnoses"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    if os.path.exists(os.path.join(folder, "admissions.parquet")):
        for t, path in written_cohort(folder).items():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@functools.cache
def written_cohort(folder: str) -> dict[str, str]:
    """The cohort and the blocks that other statements start from, whose own rows test_golden checks."""
    spark, out = SparkSession.getActiveSession(), tempfile.mkdtemp(prefix="cohort-")
    jobs = {"cohort": cohort.build_cohort, "prior_utilization": features.prior_utilization,
            "medication_features": features.medication_features}
    for name, job in jobs.items():
        job(spark, folder).write.parquet(f"{out}/{name}")
    return {name: f"{out}/{name}" for name in jobs}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None, rel=1e-9):
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
