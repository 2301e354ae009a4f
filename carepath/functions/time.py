"""Two different day counts; the label and the recency feature must not swap them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_days(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end``: date(end) - date(start), as BIGINT."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down, as BIGINT."""
    return F.floor(_seconds_between(start, end) / F.lit(86400)).cast("bigint")


def _seconds_between(start, end) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def month_bucket(ts) -> Column:
    """Months since year 0 of a timestamp: a coarse, order-preserving bucket of time."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(t) * 12 + F.month(t) - 1).cast("int")


def to_micros(ts) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), t)


def from_micros(micros: str) -> Column:
    """The timestamp without time zone that lies so many microseconds after 1970."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + "
                  f"make_dt_interval(0, 0, 0, CAST(CAST({micros} AS DECIMAL(20, 0)) / 1000000 AS DECIMAL(18, 6)))")
