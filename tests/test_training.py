"""Fits that share their rows share one copy of them, and give the same models as single fits."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from carepath.models import training


def test_shared_rows_are_laid_out_once(spark, monkeypatch):
    rows = spark.range(200).select(
        F.col("id").alias("hadm_id"), (F.col("id") % 2).cast("double").alias("label"), F.lit(1.0).alias("weight"),
        array_to_vector(F.array((F.col("id") % 2 + F.col("id") % 5).cast("double"), (F.col("id") % 7).cast("double"))).alias("features"))
    single = [training.fit("logistic_regression", rows, s).coefficients for s in (0.1, 1.0)]
    calls, lay_out = [], training.in_fixed_layout
    monkeypatch.setattr(training, "in_fixed_layout", lambda df: calls.append(df) or lay_out(df))
    fits = training.fit_many([("logistic_regression", rows, s) for s in (0.1, 1.0)], 2)
    assert [f.coefficients for f in fits] == single
    assert len(calls) == 1
