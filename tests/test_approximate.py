"""Approximate reports checked against exact brute force from DuckDB."""

from __future__ import annotations

from carepath.plans import reports
from tests.helpers import data_dir, duck

ANALYTE_ITEMS = """(SELECT * FROM (VALUES (50852, 'hba1c'), (50931, 'glucose'), (52569, 'glucose'),
    (50912, 'creatinine'), (52546, 'creatinine')) v(itemid, analyte)
    UNION SELECT itemid, CASE label WHEN 'Urea Nitrogen' THEN 'bun' WHEN 'Hemoglobin' THEN 'hemoglobin'
    WHEN 'Sodium' THEN 'sodium' WHEN 'Potassium' THEN 'potassium' END FROM d_labitems
    WHERE label IN ('Urea Nitrogen', 'Hemoglobin', 'Sodium', 'Potassium'))"""


def test_lab_value_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    values = {}
    for analyte, v in con.execute(f"""
        SELECT i.analyte, l.valuenum FROM (SELECT DISTINCT ON (labevent_id) * FROM labevents) l
        JOIN {ANALYTE_ITEMS} i ON l.itemid = i.itemid WHERE l.valuenum IS NOT NULL""").fetchall():
        values.setdefault(analyte, []).append(v)
    got = {r["analyte"]: r for r in reports.lab_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for analyte, vals in values.items():
        r = got[analyte]
        assert r["n_values"] == len(vals)
        qs = [r["p05"], r["p25"], r["p50"], r["p75"], r["p95"]]
        assert qs == sorted(qs)
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), qs):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)


def test_lab_patient_reach_within_two_percent(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        exact = dict(duck(folder).execute(
            "SELECT itemid, count(DISTINCT subject_id) FROM labevents GROUP BY itemid").fetchall())
        rows = dict(duck(folder).execute("SELECT itemid, count(*) FROM labevents GROUP BY itemid").fetchall())
        for r in reports.lab_patient_reach(spark, folder).collect():
            assert r["n_rows"] == rows[r["itemid"]]
            assert r["approx_patients"] >= 1
            assert abs(r["approx_patients"] - exact[r["itemid"]]) <= 0.02 * exact[r["itemid"]]


def test_lab_value_outliers_consistent_with_brute_force(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    vals = {}
    for item, v in con.execute("SELECT itemid, valuenum FROM (SELECT DISTINCT ON (labevent_id) * FROM labevents) "
                               "WHERE valuenum IS NOT NULL").fetchall():
        vals.setdefault(item, []).append(v)
    got = {r["itemid"]: r for r in reports.lab_value_outliers(spark, folder).collect()}
    assert set(got) == set(vals)
    for item, vs in vals.items():
        r = got[item]
        n = len(vs)
        assert r["n_values"] == n and r["median"] in vs
        assert sum(x <= r["median"] for x in vs) >= 0.49 * n and sum(x < r["median"] for x in vs) <= 0.51 * n
        assert r["n_over_factor"] == sum(1 for x in vs if r["median"] > 0 and x > 10 * r["median"])
        assert r["n_negative"] == sum(1 for x in vs if x < 0)
