"""Ordered scans within a group (a patient's stays in time order), safe for very large groups.

A plain ``Window.partitionBy(patient)`` sends every row of a patient to one task; a single patient
can hold a large share of a table, so these helpers split each group into (group, time bucket)
windows, a bucket being a coarse, order-preserving function of the ordering time (default: the
calendar month). Work that crosses a bucket boundary is carried on a small table with one row per
non-empty (group, bucket), so every task stays bounded by one patient-month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.time import month_bucket

_B = "_bucket"


def _bucket(time_col: str, bucket: Column | None) -> Column:
    return bucket if bucket is not None else month_bucket(time_col)


def next_in_order(df: DataFrame, group: str, time_col: str, tiebreak: str, carry: list[str],
                  prefix: str = "next_", bucket: Column | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the row that follows in
    (``time_col``, ``tiebreak``) order within ``group``; NULL on the group's last row."""
    rows = df.withColumn(_B, _bucket(time_col, bucket))
    w = Window.partitionBy(group, _B).orderBy(F.col(time_col).asc_nulls_last(), F.col(tiebreak))
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    rows = (rows.withColumn("_rn", F.row_number().over(w))
                .withColumn("_next_in", F.lead(payload).over(w)))
    firsts = rows.where(F.col("_rn") == 1).select(group, _B, payload.alias("_first"))
    by_bucket = Window.partitionBy(group).orderBy(F.col(_B).asc_nulls_last())
    after = firsts.select(group, _B, F.lead("_first").over(by_bucket).alias("_next_out"))
    joined = rows.join(after, [group, _B], "left")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_out"))
    return joined.select(*[F.col(c) for c in df.columns],
                         *[nxt[c].alias(prefix + c) for c in carry])


def running_totals(df: DataFrame, group: str, order: list[Column], time_col: str,
                   sums: dict[str, Column] | None = None, maxes: dict[str, Column] | None = None,
                   bucket: Column | None = None) -> DataFrame:
    """Add inclusive running sums and maxima within ``group`` in ``order``.

    ``order`` must sort first by ``time_col`` (so the month bucket is monotone in it). Each output
    column ``name`` holds the total over the group's rows up to and including the current row.
    """
    sums, maxes = sums or {}, maxes or {}
    rows = df.withColumn(_B, _bucket(time_col, bucket))
    w = Window.partitionBy(group, _B).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = []
    for name, c in sums.items():
        cols += [F.sum(c).over(upto).alias(f"_in_{name}"), F.sum(c).over(whole).alias(f"_all_{name}")]
    for name, c in maxes.items():
        cols += [F.max(c).over(upto).alias(f"_in_{name}"), F.max(c).over(whole).alias(f"_all_{name}")]
    rows = rows.select("*", F.row_number().over(w).alias("_rn"), *cols)
    totals = rows.where(F.col("_rn") == 1).select(group, _B, *[f"_all_{n}" for n in [*sums, *maxes]])
    before = Window.partitionBy(group).orderBy(F.col(_B).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = totals.select(
        group, _B,
        *[F.sum(f"_all_{n}").over(before).alias(f"_pre_{n}") for n in sums],
        *[F.max(f"_all_{n}").over(before).alias(f"_pre_{n}") for n in maxes])
    joined = rows.join(carried, [group, _B], "left")
    out = [F.col(c) for c in df.columns]
    out += [(F.coalesce(F.col(f"_pre_{n}"), F.lit(0)) + F.col(f"_in_{n}")).alias(n) for n in sums]
    out += [F.greatest(F.col(f"_pre_{n}"), F.col(f"_in_{n}")).alias(n) for n in maxes]
    return joined.select(*out)
