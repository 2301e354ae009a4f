"""Evaluation of scored stays: exact ROC AUC per group, Brier score, reliability and
calibration error, all as grouped aggregations.

ROC AUC uses the rank form: each positive scores the number of negatives with a lower score plus
half of those with an equal score. Counts per distinct score are aggregated first; the running
count of negatives comes from the bucketed running-total helper, so no task holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.sequence import running_totals

N_BINS = 10
EPS = 1e-15


def _key(group_cols: list[str]):
    return F.to_json(F.struct(*[F.col(c) for c in group_cols])) if group_cols else F.lit("all")


def grouped_auc(scored: DataFrame, group_cols: list[str], score: str = "probability",
                label: str = "readmitted_30d") -> DataFrame:
    """ROC AUC of ``score`` against ``label`` per group, ties counting half; NULL when a group
    lacks either class."""
    counts = (scored.groupBy(*group_cols, score)
              .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
              .withColumn("_gkey", _key(group_cols)))
    swept = running_totals(counts, "_gkey", [F.col(score)], score,
                           sums={"_cum_neg": F.col("_neg")},
                           bucket=F.floor(F.col(score) * 4096).cast("long"))
    below = F.col("_cum_neg") - F.col("_neg")
    per = swept.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (below + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_num") / (F.col("_p").cast("double") * F.col("_n")))
    return per.select(*group_cols, auc.alias("auc"))


def summary_metrics(scored: DataFrame, group_cols: list[str], score: str = "probability",
                    label: str = "readmitted_30d") -> DataFrame:
    """n, positive_rate, mean_predicted, brier and auc per group (``group_cols`` not empty)."""
    y = F.col(label).cast("double")
    base = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("positive_rate"),
        F.avg(score).alias("mean_predicted"), F.avg((F.col(score) - y) ** 2).alias("brier"))
    return _null_safe_join(base, grouped_auc(scored, group_cols, score, label), group_cols)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    others = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "left").select("l.*", *[F.col(f"r.{c}") for c in others])


def reliability_bins(scored: DataFrame, group_cols: list[str] | None = None, score: str = "probability",
                     label: str = "readmitted_30d", n_bins: int = N_BINS) -> DataFrame:
    """Equal-width bins of predicted probability (1.0 in the last bin): n, mean prediction and
    observed rate per non-empty bin."""
    group_cols = group_cols or ["model"]
    b = F.least(F.floor(F.col(score) * n_bins), F.lit(n_bins - 1)).cast("int")
    return scored.groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_predicted"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"))


def calibration_metrics(scored: DataFrame, group_cols: list[str], score: str = "probability",
                        label: str = "readmitted_30d", n_bins: int = N_BINS) -> DataFrame:
    """n, brier, log loss (probabilities clipped to [1e-15, 1 - 1e-15]) and expected calibration
    error over the reliability bins, per group."""
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(score), F.lit(EPS)), F.lit(1 - EPS))
    base = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col(score) - y) ** 2).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    bins = reliability_bins(scored, group_cols, score, label, n_bins)
    ece = bins.groupBy(*group_cols).agg(
        (F.sum(F.col("n") * F.abs(F.col("mean_predicted") - F.col("observed_rate")))
         / F.sum("n")).alias("ece"))
    return _null_safe_join(base, ece, group_cols)


def group_calibration(scored: DataFrame, group_cols: list[str], score: str = "probability",
                      label: str = "readmitted_30d") -> DataFrame:
    """n, mean prediction, observed rate and expected calibration error per group, all from the
    group's own reliability bins."""
    n, bins = F.sum("n"), reliability_bins(scored, group_cols, score, label)
    gap = F.abs(F.col("mean_predicted") - F.col("observed_rate"))
    return bins.groupBy(*group_cols).agg(
        n.alias("n"), (F.sum(F.col("n") * F.col("mean_predicted")) / n).alias("mean_predicted"),
        (F.sum(F.round(F.col("n") * F.col("observed_rate"))) / n).alias("observed_rate"),
        (F.sum(F.col("n") * gap) / n).alias("ece"))


def reach_by_capacity(scored: DataFrame, percents=range(10, 101, 10), score: str = "probability",
                      label: str = "readmitted_30d") -> DataFrame:
    """Per model and share of stays followed up, riskiest first (ties by hadm_id): stays flagged, the
    lowest probability among them, readmissions reached, precision and recall."""
    ranked = running_totals(
        scored.withColumn("_order", -F.col(score)), "model", [F.col("_order"), F.col("hadm_id")], "_order",
        sums={"_rank": F.lit(1), "n_reached": F.col(label)}, bucket=F.floor(F.col("_order") * 4096).cast("long"))
    sizes = scored.groupBy("model").agg(F.count(F.lit(1)).alias("_n"), F.sum(label).alias("_positive"))
    cuts = sizes.select("model", "_positive", "_n", F.explode(F.array(*[F.lit(p) for p in percents])).alias("top_percent"))
    cuts = cuts.withColumn("_rank", F.ceil(F.col("_n") * F.col("top_percent") / 100).cast("bigint"))
    return cuts.join(ranked, ["model", "_rank"]).select(
        "model", "top_percent", F.col("_rank").alias("n_flagged"), F.col(score).alias("threshold"),
        F.col("n_reached").cast("bigint").alias("n_reached"), (F.col("n_reached") / F.col("_rank")).alias("precision"),
        F.try_divide(F.col("n_reached"), F.col("_positive")).cast("double").alias("recall"))
