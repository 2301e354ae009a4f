"""Patient-level splits and folds that depend only on subject_id and a seed.

A patient's position comes from a 64-bit hash of (seed, subject_id), so reruns, other
partitionings and newly added patients never move a patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 20240917
# Shares of patients: train, calibration, test.
DEFAULT_SHARES = (0.70, 0.15, 0.15)
N_FOLDS = 5


def unit_hash(seed: int, key: str = "subject_id", salt: str = "") -> Column:
    """A number in [0, 1) that is a fixed function of (seed, salt, key)."""
    h = F.xxhash64(F.lit(f"{seed}{salt}"), F.col(key))
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40))


def patient_split(cohort_df: DataFrame, seed: int = DEFAULT_SEED, shares=DEFAULT_SHARES) -> DataFrame:
    """Every cohort stay with split 'train', 'calibration' or 'test', by patient."""
    u = unit_hash(seed)
    train, calib = shares[0], shares[0] + shares[1]
    split = F.when(u < train, "train").when(u < calib, "calibration").otherwise("test")
    return cohort_df.withColumn("split", split)


def cv_folds(train_df: DataFrame, seed: int = DEFAULT_SEED, k: int = N_FOLDS) -> DataFrame:
    """Fold 0..k-1 per training stay, by patient."""
    return train_df.withColumn("fold", F.floor(unit_hash(seed, salt="fold") * k).cast("int"))


def class_weights(train_df: DataFrame, label: str = "readmitted_30d") -> DataFrame:
    """Per label value: n and weight = total / (2 n), so both classes carry equal weight."""
    counts = train_df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # At most two rows: the total is a tiny single-task window.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias(label), "n",
                         (total / (F.lit(2.0) * F.col("n"))).alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label: str = "readmitted_30d") -> DataFrame:
    """Attach each row's class weight (the weights table has at most two rows)."""
    return df.join(F.broadcast(weights.select(label, "weight")), label, "left")
