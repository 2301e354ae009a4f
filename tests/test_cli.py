"""The command-line jobs: cohort and feature tables written, reports printed, options honoured."""

from __future__ import annotations

import os
import tempfile

from carepath import cli
from tests.helpers import data_dir


def test_cohort_and_features_commands(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    folder = data_dir("sf0.01")
    cohort_path = os.path.join(out, "interim", "cohort.parquet")
    assert cli.main(["cohort", "--data-dir", folder, "--out", cohort_path]) == 0
    printed = capsys.readouterr().out
    assert "admissions" in printed and "readmission_rate" in printed
    assert spark.read.parquet(cohort_path).count() > 0
    feat_path = os.path.join(out, "interim", "features.parquet")
    assert cli.main(["features", "--data-dir", folder, "--cohort", cohort_path,
                     "--gem", os.path.join(folder, "gem.parquet"), "--out", feat_path]) == 0
    captured = capsys.readouterr()
    assert "null_rate" in captured.out and "column_name" in captured.out
    assert len(spark.read.parquet(feat_path).columns) == 39
    assert spark.read.parquet(feat_path).count() == spark.read.parquet(cohort_path).count()


def test_discharge_location_option_builds_nothing(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-loc-")
    target = os.path.join(out, "cohort.parquet")
    assert cli.main(["cohort", "--data-dir", data_dir("sf0.01"), "--out", target,
                     "--check-discharge-locations"]) == 0
    assert "'HOME'" in capsys.readouterr().out
    assert not os.path.exists(target)


def test_validate_and_quarantine(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-q-")
    assert cli.main(["validate", "--data-dir", data_dir("odd")]) == 0
    assert cli.main(["quarantine", "--data-dir", data_dir("odd"), "--clean-out", out + "/clean",
                     "--quarantine-out", out + "/held"]) == 0
    assert "quarantined" in capsys.readouterr().out
    total = spark.read.parquet(os.path.join(data_dir("odd"), "admissions.parquet")).count()
    assert spark.read.parquet(out + "/clean").count() + spark.read.parquet(out + "/held").count() == total
