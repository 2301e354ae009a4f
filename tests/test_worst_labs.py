"""Worst lab values against brute force over the lab summaries."""

from __future__ import annotations

from carepath.functions.concepts import WORST_DIRECTION
from carepath.plans import reports
from tests.helpers import data_dir


def test_worst_values_follow_direction(spark):
    folder = data_dir("sf0.01")
    summary = {(r["hadm_id"], r["analyte"]): r for r in reports.lab_summary_stats(spark, folder).collect()}
    worst = reports.worst_lab_values(spark, folder).collect()
    assert len(worst) == len(summary)
    for r in worst:
        s = summary[(r["hadm_id"], r["analyte"])]
        kind, mid = WORST_DIRECTION[r["analyte"]]
        if kind == "high":
            want = s["max_value"]
        elif kind == "low":
            want = s["min_value"]
        else:
            want = s["max_value"] if abs(s["max_value"] - mid) >= abs(s["min_value"] - mid) else s["min_value"]
        assert r["worst_value"] == want and r["direction"] == kind
