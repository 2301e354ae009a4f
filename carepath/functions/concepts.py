"""Default concept sets: lab analytes, drug classes, comorbidity categories, diagnosis groups.

All are plain configuration; every job takes them as arguments with these defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key analytes of the last-value features: name -> lab item ids (pooled, no unit conversion).
# HbA1c uses item 50852 only; 50854 reports another unit.
LAST_LAB_ANALYTES: dict[str, list[int]] = {
    "hba1c": [50852],
    "glucose": [50931, 52569],
    "creatinine": [50912, 52546],
}

# Further analytes of the lab summaries, found in the lab dictionary by exact label.
LABELLED_ANALYTES: dict[str, str] = {
    "bun": "Urea Nitrogen",
    "hemoglobin": "Hemoglobin",
    "sodium": "Sodium",
    "potassium": "Potassium",
}

# Direction of "worst" per analyte: 'high' (largest value), 'low' (smallest) or 'far' (farthest
# from the middle of the normal range given here).
WORST_DIRECTION: dict[str, tuple[str, float | None]] = {
    "hba1c": ("high", None),
    "glucose": ("high", None),
    "creatinine": ("high", None),
    "bun": ("high", None),
    "hemoglobin": ("low", None),
    "sodium": ("far", 140.0),
    "potassium": ("far", 4.25),
}

# Drug classes: lower-cased drug text must contain one of `include` and none of `exclude`.
DRUG_CLASSES: dict[str, dict[str, list[str]]] = {
    "insulin": {"include": ["insulin"], "exclude": ["hyperkalemia"]},
    "metformin": {"include": ["metformin"], "exclude": []},
    "sulfonylurea": {"include": ["glipizide", "glyburide", "glimepiride"], "exclude": []},
}

# Comorbidity categories of the mapping table (names as spelled there), in output order.
COMORBIDITY_CATEGORIES: list[str] = [
    "ANEMIA", "ARRHYTH", "CANCER_SOLID", "CHF", "COAG", "DEPRESS", "DIAB_CX", "DIAB_UNCX",
    "FLUID_LYTES", "HTN_CX", "HTN_UNCX", "LIVER", "LUNG_CHRONIC", "OBESE", "PERIVASC", "RENAL",
    "THYROID", "VALVE",
]

# Body-system groups of a primary diagnosis. Version 9: numeric ranges of the first three digits.
ICD9_GROUPS: list[tuple[str, list[tuple[int, int]]]] = [
    ("circulatory", [(390, 459), (785, 785)]),
    ("respiratory", [(460, 519), (786, 786)]),
    ("digestive", [(520, 579), (787, 787)]),
    ("diabetes", [(250, 250)]),
    ("injury", [(800, 999)]),
    ("musculoskeletal", [(710, 739)]),
    ("genitourinary", [(580, 629), (788, 788)]),
    ("neoplasms", [(140, 239)]),
]
# Version 10: inclusive text ranges of the first three characters.
ICD10_GROUPS: list[tuple[str, str, str]] = [
    ("circulatory", "I00", "I99"),
    ("respiratory", "J00", "J99"),
    ("digestive", "K00", "K95"),
    ("diabetes", "E08", "E13"),
    ("injury", "S00", "T88"),
    ("musculoskeletal", "M00", "M99"),
    ("genitourinary", "N00", "N99"),
    ("neoplasms", "C00", "D49"),
]

# Age bands of anchor_age for subgroup reports.
AGE_BANDS: list[tuple[str, int | None, int | None]] = [
    ("<45", None, 44), ("45-64", 45, 64), ("65-74", 65, 74), ("75+", 75, None),
]


def simple_lower(text) -> Column:
    """Lower-case one character at a time (simple mapping): 'İ' becomes 'i', not 'i' + dot."""
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.translate(c, "İ", "i"))


def drug_class_match(drug, include: list[str], exclude: list[str]) -> Column:
    """True when the lower-cased drug text contains an include term and no exclude term."""
    low = simple_lower(drug)
    hit = None
    for term in include:
        hit = low.contains(term) if hit is None else hit | low.contains(term)
    for term in exclude:
        hit = hit & ~low.contains(term)
    return hit


def age_band(age) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for name, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (a >= lo)
        if hi is not None:
            cond = cond & (a <= hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
