"""Diagnosis-code expressions: trimming, normalising and the diabetes code rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (spaces, tabs, Unicode spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Diabetes code rule: version 9 codes beginning with this prefix ...
ICD9_DIABETES_PREFIX = "250"
# ... and version 10 codes whose first three characters fall in this inclusive range.
ICD10_DIABETES_RANGE = ("E08", "E13")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(code) -> Column:
    """Remove leading and trailing white space, tabs included; nothing else changes."""
    return F.regexp_replace(_col(code), _EDGE_SPACE, "")


def normalise_code(code) -> Column:
    """Trim, upper-case and delete every '.', as diagnosis codes are stored in code tables."""
    return F.translate(F.upper(strip_ws(code)), ".", "")


def _prefix_successor(prefix: str) -> str:
    """Smallest string greater than every string that starts with ``prefix``'s first characters."""
    return prefix[:-1] + chr(ord(prefix[-1]) + 1)


def diabetes_code_rule(code="icd_code", version="icd_version") -> Column:
    """True for a diabetes code on the raw, uncleaned code (NULL code or version never match).

    Version 9: the code starts with '250'. Version 10: its first three characters lie between
    'E08' and 'E13' in binary order, so case, padding and dots are not forgiven. For three-letter
    bounds that range test equals ``'E08' <= code < 'E14'`` on the whole code, which Parquet scans
    can evaluate against row-group statistics, so it is written that way.
    """
    c, v = _col(code), _col(version)
    lo, hi = ICD10_DIABETES_RANGE
    return (((v == 9) & c.startswith(ICD9_DIABETES_PREFIX))
            | ((v == 10) & (c >= F.lit(lo)) & (c < F.lit(_prefix_successor(hi)))))
