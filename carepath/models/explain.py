"""Attributions of the linear model's output to features.

Contribution = coefficient * (encoded value - training mean), which adds up exactly to the log-odds
minus the log-odds at the training means. Tree models are explained in ``tree_shapley``.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_means(encoded_train: DataFrame) -> list[float]:
    """Mean of each encoded slot over training rows (one short vector)."""
    row = encoded_train.select(Summarizer.mean(F.col("features")).alias("m")).first()
    return [float(v) for v in row["m"].toArray()]


def linear_attributions(lr_model, encoded_test: DataFrame, means: list[float],
                        names: list[str], odds: float = 1.0) -> tuple[DataFrame, float]:
    """(rows hadm_id, feature, contribution; baseline log-odds at the training means).

    ``odds`` is the prior correction applied to the reported probability; its log is part of
    the baseline, so baseline + contributions is the log-odds of the reported probability.
    """
    coef = [float(c) for c in lr_model.coefficients.toArray()]
    baseline = (float(lr_model.intercept) + math.log(odds)
                + sum(c * m for c, m in zip(coef, means)))
    spec = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(i).alias("i"), F.lit(c).alias("coef"),
                              F.lit(m).alias("mean"))
                     for i, (n, c, m) in enumerate(zip(names, coef, means))])
    rows = encoded_test.select("hadm_id", vector_to_array("features").alias("x"), F.explode(spec).alias("s"))
    out = rows.select("hadm_id", F.col("s.feature").alias("feature"),
                      (F.col("s.coef") * (F.col("x")[F.col("s.i")] - F.col("s.mean"))).alias("contribution"))
    return out, baseline


def feature_importance(attributions: DataFrame, value: str = "contribution") -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by feature name)."""
    imp = attributions.groupBy("feature").agg(F.avg(F.abs(F.col(value))).alias("importance"))
    # One row per feature: a small, bounded single-task ranking.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
