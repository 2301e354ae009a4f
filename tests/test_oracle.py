"""Every job that has a DuckDB statement of its result is compared with it, row for row, on the
sf0.01 tables and on the small table copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from carepath.plans import cohort, features, followup, reports
from tests.helpers import assert_same_rows, data_dir, duck

SKIP = {"load_hosp_tables"}  # writes files; covered in test_sources


def _pairs():
    out = []
    for module in (cohort, features, followup, reports):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(module, name) and name not in SKIP:
                    out.append((name, getattr(module, name), getattr(module, attr)))
    return out


PAIRS = _pairs()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_duckdb(spark, folder, name, job, sql):
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_every_pair_found():
    names = {p[0] for p in PAIRS}
    assert {"comorbidity_flags", "last_lab_values", "readmission_chains"} <= names
