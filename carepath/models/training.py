"""Class-weighted readmission models: logistic regression, random forest, gradient boosting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.models.splits import DEFAULT_SEED

MODELS = ["logistic_regression", "random_forest", "gradient_boosting"]
# Main complexity setting per model: L2 strength for the linear model, depth for the trees.
SETTING_NAME = {"logistic_regression": "regParam", "random_forest": "maxDepth",
                "gradient_boosting": "maxDepth"}
DEFAULT_SETTING = {"logistic_regression": 1.0, "random_forest": 8, "gradient_boosting": 2}
SETTING_GRID = {"logistic_regression": [0.1, 1.0, 3.0], "random_forest": [4, 8],
                "gradient_boosting": [2, 4]}

ROWS_PER_PARTITION = 20_000


def estimator(name: str, setting=None, seed: int = DEFAULT_SEED):
    """Unfitted classifier reading ``features``, ``label`` and the class weight ``weight``."""
    s = DEFAULT_SETTING[name] if setting is None else setting
    common = dict(featuresCol="features", labelCol="label", weightCol="weight")
    if name == "logistic_regression":
        return LogisticRegression(regParam=float(s), elasticNetParam=0.0, maxIter=200, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=int(s), minInstancesPerNode=3,
                                      featureSubsetStrategy="sqrt", seed=seed, **common)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=40, maxDepth=int(s), stepSize=0.1, minInstancesPerNode=3,
                             seed=seed, **common)
    raise ValueError(f"unknown model {name!r}; expected one of {MODELS}")


def positive_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def prior_odds(weights: DataFrame, label: str = "readmitted_30d") -> float:
    """n(readmitted) / n(not readmitted) of the training rows, from the two-row weights table."""
    counts = {int(r[label]): int(r["n"]) for r in weights.select(label, "n").collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    return n1 / n0 if n0 and n1 else 1.0


def prior_corrected(p, odds: float):
    """Probability at the training prevalence from a class-balanced model's probability.

    Balanced class weights fit the model as if both classes were equally common; multiplying its
    odds by n1 / n0 restores the observed prevalence (prior correction), so the probability is a
    calibrated-in-the-large readmission risk rather than a balanced score.
    """
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    odds_col = q / (1 - q) * F.lit(float(odds))
    return odds_col / (1 + odds_col)


def score(model, encoded: DataFrame, name: str, odds: float = 1.0) -> DataFrame:
    """hadm_id, model name and probability of readmission for each row of ``encoded``."""
    return model.transform(encoded).select(
        "hadm_id", F.lit(name).alias("model"),
        prior_corrected(positive_probability(), odds).alias("probability"),
        *[c for c in ("subject_id", "split", "readmitted_30d") if c in encoded.columns])


def in_fixed_layout(encoded_train: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The training rows partitioned and sorted by ``hadm_id`` alone.

    Row sampling is seeded per partition, so the same rows must always meet the same seeds, however
    the input files are laid out.
    """
    parts = 1 + encoded_train.count() // rows_per_partition
    return (encoded_train.select("hadm_id", "features", "label", "weight")
            .repartition(parts, "hadm_id").sortWithinPartitions("hadm_id"))


def fit(name: str, encoded_train: DataFrame, setting=None, seed: int = DEFAULT_SEED):
    """The named model fitted on encoded rows; the same rows and seed give the same model."""
    return estimator(name, setting, seed).fit(in_fixed_layout(encoded_train))


def fit_many(specs: list[tuple], parallelism: int = 4) -> list:
    """Fit several (name, rows, setting) specs, up to ``parallelism`` at a time.

    Each fit is its own set of distributed Spark jobs; running a few at once keeps the cluster
    busy when single fits are small, as Spark's CrossValidator does with its parallelism option.
    Specs that share a ``rows`` frame share one kept copy of it in the fixed layout.
    """
    laid: dict[int, DataFrame] = {}
    for _, rows, _ in specs:
        if id(rows) not in laid:
            laid[id(rows)] = in_fixed_layout(rows).persist()

    def one(spec):
        name, rows, setting = spec
        return estimator(name, setting).fit(laid[id(rows)])
    try:
        with ThreadPoolExecutor(max_workers=max(parallelism, 1)) as pool:
            return list(pool.map(one, specs))
    finally:
        for rows in laid.values():
            rows.unpersist()


def full_model(encoder: PipelineModel, classifier) -> PipelineModel:
    """One saved unit: the fitted encoding stages followed by the fitted classifier."""
    return PipelineModel(stages=[*encoder.stages, classifier])
