"""Conversion of laboratory values to the unit that the features use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepath.functions.codes import strip_ws

# Per analyte and normalised unit, how a value is brought to %, mg/dL and mg/dL.
CONVERSIONS = {
    "hba1c": {"%": lambda v: v, "mmol/mol": lambda v: 0.09148 * v + 2.152},
    "glucose": {"mg/dl": lambda v: v, "mmol/l": lambda v: 18.016 * v},
    "creatinine": {"mg/dl": lambda v: v, "umol/l": lambda v: v / 88.4},
}


def normalise_unit(unit) -> Column:
    """Lower case without outer white space; the micro sign and the Greek letter are written u."""
    return F.translate(F.lower(strip_ws(unit)), "µμ", "uu")


def in_feature_unit(analyte: str, value: str, unit: str) -> Column:
    """The value in the analyte's feature unit; NULL if its unit is missing or not known."""
    result = F.lit(None).cast("double")
    for name, units in CONVERSIONS.items():
        for spelled, convert in units.items():
            fits = (F.col(analyte) == name) & (normalise_unit(unit) == spelled)
            result = F.when(fits, convert(F.col(value))).otherwise(result)
    return result
