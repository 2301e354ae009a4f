"""Duplicate counting against brute force on rows chosen to stress the grouping by all columns."""

from __future__ import annotations

import math

from carepath.operators.audits import duplicate_rows


def brute_distinct(rows):
    def key(r):
        return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0.0 and isinstance(v, float) else v)
                     for v in r)
    return len({key(r) for r in rows})


def test_duplicate_rows_exact_on_tricky_rows(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0),          # NULLs in swapped places: different rows
            ("b", "c", 0.0), ("b", "c", -0.0),           # zero and negative zero: equal
            ("d", "e", float("nan")), ("d", "e", float("nan")),
            ("x", "y", 2.5), ("x", "y", 2.5), ("x", "y", 2.5),
            ("u", "v", None), ("u", "v", None), ("w", None, None)]
    df = spark.createDataFrame(rows, "p string, q string, v double")
    got = duplicate_rows("t", df).first()
    assert got["rows"] == len(rows)
    assert got["distinct_rows"] == brute_distinct(rows) == spark.createDataFrame(rows, df.schema).distinct().count()
    assert got["repeated_rows"] == len(rows) - got["distinct_rows"]


def test_duplicate_rows_empty_table(spark):
    got = duplicate_rows("t", spark.createDataFrame([], "p string")).first()
    assert (got["rows"], got["distinct_rows"], got["repeated_rows"]) == (0, 0, 0)
