"""Comorbidities that occur together, grown from common categories to larger and larger sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.functions.concepts import COMORBIDITY_CATEGORIES
from carepath.operators.codes import flag_column
from carepath.sources import materialize

LEAST_STAYS_PER_PATTERN = 20  # a pattern is held by at least one in so many stays


def comorbidity_patterns(cohort_df: DataFrame, flags: DataFrame, one_in: int = LEAST_STAYS_PER_PATTERN,
                         categories: list[str] | None = None) -> DataFrame:
    """Every set of two or more categories that at least one in ``one_in`` cohort stays has together.

    ``lift`` compares the set's share of stays with what independent categories would give, and
    ``readmission_rate`` is that of the stays having the whole set. Stays without flags count among all
    stays; an empty cohort has no patterns.

    Stays are first counted by their exact combination of categories, so later steps depend on the number of
    combinations and not of stays. A common set is then extended only by categories that sort after its last
    one: each set is reached once, and every set inside a common set is common too.
    """
    cats = sorted(categories or COMORBIDITY_CATEGORIES)
    has = F.filter(F.array(*[F.when(F.col(flag_column(c)), F.lit(c)) for c in cats]), lambda c: c.isNotNull())
    combinations = materialize(
        cohort_df.select("hadm_id", "readmitted_30d").join(flags, "hadm_id", "left")
        .groupBy(has.alias("has")).agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").alias("returned")), "combinations")
    total = combinations.agg(F.sum("n")).first()[0] or 0

    held = combinations.withColumn("categories", F.array().cast("array<string>"))
    levels: list[DataFrame] = []
    while True:
        last = F.coalesce(F.try_element_at("categories", F.lit(-1)), F.lit(""))
        later = F.filter("has", lambda c: c > last)
        grown = held.select("has", "n", "returned", "categories", F.explode(later).alias("added")).select(
            "has", "n", "returned", F.concat("categories", F.array("added")).alias("categories"))
        common = materialize(grown.groupBy("categories").agg(
            F.sum("n").alias("n_admissions"), F.sum("returned").alias("returned"))
            .where(F.col("n_admissions") * one_in >= total), "patterns")
        levels.append(common)
        if common.isEmpty():
            break
        held = materialize(grown.join(common.select("categories"), "categories", "left_semi"), "held-patterns")

    # At most one share for each category.
    single = {r["categories"][0]: r["n_admissions"] / total for r in levels[0].collect()}
    by_chance = F.lit(1.0)
    for name, share in single.items():
        by_chance = by_chance * F.when(F.array_contains("categories", name), F.lit(share)).otherwise(1.0)
    found = levels[0].limit(0)
    for level in levels[1:]:
        found = found.unionByName(level)
    share = F.col("n_admissions") / F.lit(float(total or 1))
    return found.select("categories", "n_admissions", share.alias("share"), (share / by_chance).alias("lift"),
                        (F.col("returned") / F.col("n_admissions")).alias("readmission_rate"))
