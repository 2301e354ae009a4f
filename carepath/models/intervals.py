"""Confidence intervals of ROC AUC and Brier score, from redraws of whole patients.

In every redraw each patient counts a random number of times, on average once (Poisson), with all their stays.
The number follows from the patient, the redraw and the seed alone, so results don't depend on partitions.
Redraw 0 counts everybody once and gives the estimate itself.

Rows are sorted by group and score and spread over tasks by range, so a group may span many tasks. Each
Arrow batch is reduced to a few sums per redraw; Spark adds these up. All sums are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_REDRAWS = 1000
BLOCK = 125         # redraws handled at once, which bounds a task's memory
ERROR_UNIT = 2.0 ** 40  # squared errors are added as whole multiples of its inverse
# Chances that a patient counts at most 0, 1, 2, ... times.
AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 18)]))
SUMS = ["positive", "negative", "ordered", "error"]


def patient_counts(patient: np.ndarray, redraws: np.ndarray) -> np.ndarray:
    """How often each patient (a row, given by a random 64-bit number) counts in each redraw (a column)."""
    # The finishing steps of the SplitMix64 generator, with its published constants.
    z = patient.astype(np.uint64)[:, None] + redraws.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    counts = np.searchsorted(AT_MOST, (z >> np.uint64(11)) * 2.0 ** -53, side="right").astype(np.int64)
    counts[:, redraws == 0] = 1
    return counts


def _pieces(rows: pd.DataFrame, n_redraws: int) -> Iterator[pd.DataFrame]:
    """Sums of one group's rows, sorted by score, for its first score, its last score and those between.

    Only the first and the last score can go on in another batch, so each has a piece of its own.
    """
    score, label = rows["score"].to_numpy(), rows["label"].to_numpy()
    starts = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])
    cuts = sorted({0, 1, len(starts) - 1, len(starts)})
    for first in range(0, n_redraws + 1, BLOCK):
        redraws = np.arange(first, min(first + BLOCK, n_redraws + 1))
        counts = patient_counts(rows["patient"].to_numpy(), redraws)
        positive = np.add.reduceat(counts * (label == 1)[:, None], starts)
        negative = np.add.reduceat(counts * (label == 0)[:, None], starts)
        error = np.add.reduceat(counts * rows["error"].to_numpy()[:, None], starts)
        for a, b in zip(cuts, cuts[1:]):
            pos, neg = positive[a:b], negative[a:b]
            # Twice the number of pairs in order, in which ties count half.
            ordered = (pos * (2 * (np.cumsum(neg, axis=0) - neg) + neg)).sum(axis=0)
            yield pd.DataFrame({"group": rows["group"].iloc[0], "lowest": score[starts[a]], "highest": score[starts[b - 1]],
                                "redraw": redraws, "positive": pos.sum(axis=0), "negative": neg.sum(axis=0),
                                "ordered": ordered, "error": error[a:b].sum(axis=0)})


def metric_intervals(scored: DataFrame, group_cols: list[str], patient: str = "subject_id", seed: int = 0,
                     n_redraws: int = N_REDRAWS) -> DataFrame:
    """Estimate and 95% interval of 'auc' and 'brier' per group.

    ``scored`` has ``probability`` and ``readmitted_30d`` (0 or 1). A redraw without the group's stays, or for auc
    without both labels, is left out. All three values are NULL for the auc of a group with one label only.
    """
    y = F.col("readmitted_30d").cast("double")
    rows = scored.select(
        F.to_json(F.struct(*group_cols), {"ignoreNullFields": "false"}).alias("group"), F.col("probability").alias("score"),
        F.col("readmitted_30d").cast("long").alias("label"), F.xxhash64(patient, F.lit(seed)).alias("patient"),
        F.round((F.col("probability") - y) ** 2 * F.lit(ERROR_UNIT)).cast("long").alias("error"))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("group", sort=False):
                yield from _pieces(part, n_redraws)

    order = ["group", "score", "patient"]
    pieces = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        reduce, "group string, lowest double, highest double, redraw int, " + ", ".join(f"{c} long" for c in SUMS))
    merged = pieces.groupBy("group", "redraw", "lowest", "highest").agg(
        *[F.sum(F.col(c).cast("decimal(38,0)")).cast("double").alias(c) for c in SUMS])
    # Pieces of one score are ties among each other, wherever they were summed.
    inside = F.when(F.col("lowest") == F.col("highest"), F.col("positive") * F.col("negative")).otherwise(F.col("ordered"))
    below = F.coalesce(F.sum("negative").over(
        Window.partitionBy("group", "redraw").orderBy("lowest", "highest").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    totals = merged.withColumn("ordered", inside + 2 * F.col("positive") * below).groupBy("group", "redraw").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    auc = F.try_divide(F.col("ordered"), 2 * F.col("positive") * F.col("negative"))
    brier = F.try_divide(F.col("error"), (F.col("positive") + F.col("negative")) * F.lit(ERROR_UNIT))
    values = totals.select("group", "redraw", F.explode(F.array(
        F.struct(F.lit("auc").alias("metric"), auc.alias("x")), F.struct(F.lit("brier").alias("metric"), brier.alias("x")))).alias("m"))
    x, redrawn = F.col("m.x"), F.col("redraw") > 0
    bounds = values.groupBy("group", "m.metric").agg(
        F.max(F.when(~redrawn, x)).alias("estimate"),
        F.percentile(F.when(redrawn, x), F.lit(0.025)).alias("lower"), F.percentile(F.when(redrawn, x), F.lit(0.975)).alias("upper"))
    keys = F.from_json("group", scored.select(*group_cols).schema)
    return bounds.select(*[keys[c].alias(c) for c in group_cols], "metric", "estimate", "lower", "upper")
