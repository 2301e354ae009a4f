"""Declared column types of the hospital and code tables.

Sources are never inferred: each table has the columns the jobs use, with fixed Spark types, and
readers bind them by name. ``REQUIRED`` is the smaller set the cohort and feature jobs cannot run
without; ``DECLARED`` adds the columns used by audits and reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D, TS, DT = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.TimestampNTZType(), T.DateType())

# Every column of every table, with its declared type.
FULL: dict[str, dict[str, T.DataType]] = {
    "patients": {"subject_id": L, "gender": S, "anchor_age": I, "anchor_year": I,
                 "anchor_year_group": S, "dod": DT},
    "admissions": {"hadm_id": L, "subject_id": L, "admittime": TS, "dischtime": TS,
                   "deathtime": TS, "admission_type": S, "admit_provider_id": S,
                   "admission_location": S, "discharge_location": S, "insurance": S,
                   "language": S, "marital_status": S, "race": S, "edregtime": TS,
                   "edouttime": TS, "hospital_expire_flag": I},
    "diagnoses_icd": {"subject_id": L, "hadm_id": L, "seq_num": I, "icd_code": S,
                      "icd_version": I},
    "labevents": {"labevent_id": L, "subject_id": L, "hadm_id": L, "specimen_id": L,
                  "itemid": L, "charttime": TS, "storetime": TS, "value": S, "valuenum": D,
                  "valueuom": S, "ref_range_lower": D, "ref_range_upper": D, "flag": S,
                  "priority": S, "comments": S},
    "lab_feed": {"result_id": L, "subject_id": L, "itemid": L, "charttime": TS, "valuenum": D,
                 "valueuom": S, "sender": S},
    "prescriptions": {"subject_id": L, "hadm_id": L, "pharmacy_id": L, "starttime": TS,
                      "stoptime": TS, "drug_type": S, "drug": S, "formulary_drug_cd": S,
                      "prod_strength": S, "dose_val_rx": S, "dose_unit_rx": S, "route": S},
    "gem": {"icd9cm": S, "icd10cm": S, "flags": S, "approximate": S, "no_map": S,
            "combination": S, "scenario": S, "choice_list": S},
    "comorbidity_map": {"icd10_code": S, "category": S},
    "d_labitems": {"itemid": L, "label": S, "fluid": S, "category": S},
    "d_icd_diagnoses": {"icd_code": S, "icd_version": I, "long_title": S},
}

# Columns the cohort and feature jobs need, per table.
REQUIRED: dict[str, list[str]] = {
    "admissions": ["subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                   "hospital_expire_flag", "discharge_location", "admission_type", "race",
                   "insurance"],
    "diagnoses_icd": ["subject_id", "hadm_id", "icd_code", "icd_version"],
    "patients": ["subject_id", "gender", "anchor_age"],
    "labevents": ["hadm_id", "itemid", "charttime", "valuenum"],
    "prescriptions": ["hadm_id", "drug"],
    "gem": ["icd9cm", "icd10cm", "approximate"],
    "comorbidity_map": ["icd10_code", "category"],
}

# Columns any job of the package reads, per table (the declared schema used by the loaders).
USED: dict[str, list[str]] = {
    "admissions": REQUIRED["admissions"],
    "diagnoses_icd": ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"],
    "patients": ["subject_id", "gender", "anchor_age"],
    "labevents": ["labevent_id", "subject_id", "hadm_id", "itemid", "charttime", "storetime",
                  "valuenum"],
    "prescriptions": ["subject_id", "hadm_id", "drug"],
    "gem": ["icd9cm", "icd10cm", "approximate"],
    "comorbidity_map": ["icd10_code", "category"],
    "d_labitems": ["itemid", "label", "fluid", "category"],
    "d_icd_diagnoses": ["icd_code", "icd_version", "long_title"],
}


def declared_schema(table: str, columns: list[str] | None = None) -> T.StructType:
    """StructType of the given (default: used) columns of a table, in that order."""
    cols = columns or USED[table]
    return T.StructType([T.StructField(c, FULL[table][c], True) for c in cols])


DECLARED: dict[str, T.StructType] = {t: declared_schema(t) for t in USED}


class MissingColumnsError(ValueError):
    """A source lacks columns a job requires."""

    def __init__(self, table: str, missing: list[str], path: str):
        self.table, self.missing, self.path = table, missing, path
        super().__init__(
            f"source table '{table}' at {path} lacks required column(s) {', '.join(missing)}; "
            f"columns are matched by exact name")
