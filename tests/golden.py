"""Small hand-made hospital tables whose expected results were derived by hand.

All rows are invented for the tests. Dates are in 2150.
"""

from __future__ import annotations

from datetime import datetime

from carepath.sources.schemas import declared_schema


def ts(month_day: str, hm: str) -> datetime:
    m, d = (int(x) for x in month_day.split("-"))
    h, mi = (int(x) for x in hm.split(":"))
    return datetime(2150, m, d, h, mi)


# subject, hadm, admit, disch, expire flag, location, diagnoses [(code, version)]
STAYS = [
    (1, 101, ts("01-01", "08:00"), ts("01-05", "23:00"), 0, "HOME", [("25000", 9), ("4280", 9)]),
    (1, 102, ts("02-04", "23:30"), ts("02-10", "23:00"), 0, None, [("E119", 10), (" i50.9 ", 10)]),
    (1, 103, ts("03-13", "01:00"), ts("03-15", "10:00"), 0, "HOME", [("E139", 10)]),
    (2, 201, ts("01-01", "08:00"), ts("01-03", "12:00"), 0, "HOME", [("25099", 9)]),
    (2, 202, ts("01-10", "08:00"), ts("01-12", "12:00"), 0, "HOME", [("I10", 10)]),
    (2, 203, ts("06-01", "08:00"), ts("06-04", "12:00"), 0, "REHAB", [("E089", 10)]),
    (2, 204, ts("06-10", "08:00"), ts("06-12", "12:00"), 1, "DIED", [("E119", 10)]),
    (3, 301, ts("01-01", "08:00"), ts("01-10", "12:00"), 0, "HOME", [("E119", 10)]),
    (3, 302, ts("01-08", "08:00"), ts("01-12", "12:00"), 0, "HOME", [("E119", 10)]),
    (3, 303, ts("01-12", "12:00"), ts("01-14", "12:00"), 0, "HOME", [("E109", 10)]),
    (4, 401, ts("01-01", "08:00"), ts("01-02", "08:00"), 0, "Hospice", [("E119", 10)]),
    (5, 501, ts("01-01", "08:00"), ts("01-02", "08:00"), 0, "HOME", [("e119", 10), ("E149", 10), ("E119", 9)]),
    (6, 601, ts("01-01", "08:00"), ts("01-02", "08:00"), None, "HOME", [("E119", 10)]),
]

PATIENTS = [(1, "F", 64), (2, "M", 71)]

PRESCRIPTIONS = [(101, "Insulin"), (101, "Insulin"), (101, "INSULIN"), (101, "Glyburide-Metformin"),
                 (102, "Insulin (Regular) for Hyperkalemia"), (103, None)]

LABS = [  # hadm, itemid, charttime, valuenum
    (101, 50931, ts("01-02", "06:00"), 180.0),
    (101, 52569, ts("01-05", "23:00"), 140.0),
    (101, 50931, ts("01-06", "00:00"), 99.0),
    (101, 50854, ts("01-02", "06:00"), 1.1),
    (102, 50852, ts("02-01", "06:00"), 8.1),
    (102, 50912, ts("02-05", "06:00"), 1.4),
    (102, 50912, ts("02-06", "06:00"), None),
    (None, 50931, ts("01-03", "06:00"), 300.0),
]

GEM = [("25000", "E119", "0"), ("25040", "E1129", "1"), ("25040", "E1122", "1"), ("4280", "I5020", "1"),
       (" 4280 ", " I509 ", "0"), ("4019", "I10", "0"), ("5859", "N189", "0"), ("496", "J449", "1"),
       ("0389", "A419", "0"), ("V5867", "Z794", "0"), ("27800", "E669", "0")]

COMORBIDITY_MAP = [("I509", "CHF"), ("E089", "DM"), ("E119", "DM"), ("E1122", "DM"), ("E139", "DM"),
                   ("I10", "HTN"), ("N189", "RENAL"), ("E1122", "RENAL")]
CATEGORIES = ["CHF", "DM", "HTN", "RENAL"]


def tables(spark) -> dict:
    adm_rows = [(s, h, a, d, d if loc == "DIED" else None, flag, loc, "URGENT", "WHITE", "Medicare")
                for s, h, a, d, flag, loc, _ in STAYS]
    adm = spark.createDataFrame(adm_rows, declared_schema("admissions"))
    dx_rows = [(s, h, i + 1, code, v) for s, h, _, _, _, _, codes in STAYS for i, (code, v) in enumerate(codes)]
    dx = spark.createDataFrame(dx_rows, declared_schema("diagnoses_icd"))
    pts = spark.createDataFrame(PATIENTS, declared_schema("patients"))
    subj = {h: s for s, h, *_ in STAYS}
    rx = spark.createDataFrame([(subj[h], h, d) for h, d in PRESCRIPTIONS], declared_schema("prescriptions"))
    labs = spark.createDataFrame(
        [(i, subj.get(h, 9), h, it, t, t, v) for i, (h, it, t, v) in enumerate(LABS)],
        declared_schema("labevents"))
    gem = spark.createDataFrame(GEM, declared_schema("gem"))
    cmap = spark.createDataFrame(COMORBIDITY_MAP, declared_schema("comorbidity_map"))
    return {"admissions": adm, "diagnoses_icd": dx, "patients": pts, "prescriptions": rx,
            "labevents": labs, "gem": gem, "comorbidity_map": cmap}
