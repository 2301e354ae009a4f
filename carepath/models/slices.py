"""Groups of stays, by one or two model inputs together, on which predicted and observed risk disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.models.encoding import input_columns

ONE_IN = 20  # a slice holds at least one in so many stays


def input_values(features: DataFrame) -> dict[str, Column]:
    """A text value for each model input: text as stored, true or false, and numbers as low or high.

    A number is low up to the median of the given rows. NULL stays NULL.
    """
    numbers, texts = input_columns(features)
    kinds = dict(features.dtypes)
    flags = [c for c in numbers if kinds[c] == "boolean"]
    amounts = [c for c in numbers if kinds[c] != "boolean"]
    medians = features.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)").alias(c) for c in amounts]).first()
    values = {c: F.col(c) for c in texts} | {c: F.col(c).cast("string") for c in flags}
    values |= {c: F.when(F.col(c) <= F.lit(medians[c]), "low").when(F.col(c).isNotNull(), "high") for c in amounts}
    return dict(sorted(values.items()))


def failure_slices(scored: DataFrame, features: DataFrame, models: list[str], one_in: int = ONE_IN) -> DataFrame:
    """Size, observed and predicted risk of every slice that holds at least one in ``one_in`` stays, per model.

    ``scored`` has a probability per stay and model, ``features`` the inputs of the same stays. A slice fixes one
    input, or two different ones. Pairs are only formed of values that are common by themselves, as no other pair
    can be common. One pass counts the slices of all models together.
    """
    values = input_values(features)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), v.cast("string").alias("value")) for c, v in values.items()]))
    least = -(-features.count() // one_in)
    # At most one_in values of an input can each hold one in one_in stays, so this list stays short.
    common: dict[str, list] = {c: [] for c in values}
    for r in features.select(each.alias("c")).groupBy("c.feature", "c.value").count().where(F.col("count") >= least).collect():
        common[r["feature"]].append(r["value"])

    def condition(name: str) -> Column:
        named = [v for v in common[name] if v is not None]
        kept = F.when(values[name].isNull(), F.lit(None in common[name])).otherwise(values[name].isin(named))
        return F.when(kept, F.struct(F.lit(name).alias("feature"), values[name].alias("value")))

    conditions = F.filter(F.array(*[condition(c) for c in values]), lambda c: c.isNotNull())
    probabilities = scored.groupBy("hadm_id", "readmitted_30d").pivot("model", models).agg(F.first("probability"))
    stays = features.select("hadm_id", conditions.alias("all")).join(probabilities, "hadm_id")

    def slice_of(a: Column, b: Column | None) -> Column:
        return F.struct(
            a["feature"].alias("feature_1"), a["value"].alias("value_1"),
            (F.lit(None).cast("string") if b is None else b["feature"]).alias("feature_2"),
            (F.lit(None).cast("string") if b is None else b["value"]).alias("value_2"))
    pairs = F.flatten(F.transform("all", lambda a, i: F.transform(
        F.slice("all", i + 2, F.size("all")), lambda b: slice_of(a, b))))
    singles = F.transform("all", lambda a: slice_of(a, None))
    y = F.col("readmitted_30d").cast("double")
    rows = stays.select(y.alias("y"), *models, F.explode(F.concat(singles, pairs)).alias("s")).select("y", *models, "s.*")
    names = ["feature_1", "value_1", "feature_2", "value_2"]
    per_model = [F.struct(F.lit(m).alias("model"), F.avg(m).alias("mean_predicted"),
                          F.avg((F.col(m) - F.col("y")) ** 2).alias("brier")) for m in models]
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("observed_rate"),
                                       F.array(*per_model).alias("m")).where(F.col("n") >= least)
    flat = counted.select(*names, "n", "observed_rate", F.explode("m").alias("m")).select(*names, "n", "observed_rate", "m.*")
    return flat.select("model", *names, "n", "observed_rate", "mean_predicted",
                       (F.col("observed_rate") - F.col("mean_predicted")).alias("gap"), "brier")
