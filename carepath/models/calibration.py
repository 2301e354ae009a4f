"""Probability calibration fitted on the calibration split: Platt scaling and isotonic
regression (pooled adjacent violators, Spark ML)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = 1e-12


def log_odds(p: str = "probability"):
    """Model score on the log-odds scale (probabilities clipped away from 0 and 1)."""
    q = F.least(F.greatest(F.col(p), F.lit(EPS)), F.lit(1 - EPS))
    return F.log(q / (1 - q))


def fit_platt(calibration_rows: DataFrame, label: str = "readmitted_30d") -> LogisticRegressionModel:
    """calibrated = 1 / (1 + exp(-(a * s + b))), s the log-odds score, by maximum likelihood."""
    rows = calibration_rows.select(log_odds().alias("s"), F.col(label).cast("double").alias("label"))
    vec = VectorAssembler(inputCols=["s"], outputCol="features").transform(rows)
    return LogisticRegression(regParam=0.0, standardization=False, maxIter=100).fit(vec)


def apply_platt(model: LogisticRegressionModel, scored: DataFrame) -> DataFrame:
    a = float(model.coefficients[0])
    b = float(model.intercept)
    return scored.withColumn("calibrated", 1 / (1 + F.exp(-(F.lit(a) * log_odds() + F.lit(b)))))


def fit_isotonic(calibration_rows: DataFrame, label: str = "readmitted_30d") -> IsotonicRegressionModel:
    """Non-decreasing map of raw probability to label minimising squared error. Equal scores are one
    weighted point, which gives the same fit from fewer points."""
    points = calibration_rows.groupBy(F.col("probability").alias("raw")).agg(
        F.avg(F.col(label).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("stays"))
    return IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="stays",
                              predictionCol="calibrated", isotonic=True).fit(points)


def apply_isotonic(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    return model.transform(scored.withColumn("raw", F.col("probability"))).drop("raw")
