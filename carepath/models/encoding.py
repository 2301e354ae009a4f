"""Encoding of the feature table into model vectors: impute, index, one-hot, assemble.

Everything is fitted on training rows only. Columns that identify the stay or reveal the label
are never inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that identify the stay or reveal the label; never model inputs.
EXCLUDED = ["subject_id", "hadm_id", "admittime", "dischtime", "next_admittime",
            "days_to_next_admission", "readmitted_30d"]
# Columns that jobs add around the feature table (split, fold, label copies, weights).
HELPERS = ["split", "fold", "label", "weight"]
CATEGORICAL = ["admission_type", "race", "insurance", "gender", "diagnosis_group"]
LABEL = "readmitted_30d"


def input_columns(features: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric inputs, categorical inputs) of a feature table."""
    cats = [c for c in CATEGORICAL if c in features.columns]
    nums = [c for c in features.columns
            if c not in EXCLUDED and c not in HELPERS and c not in cats and "__" not in c]
    return nums, cats


def numeric_view(features: DataFrame) -> DataFrame:
    """Cast numeric and boolean inputs to double (NULL kept for the imputer); add a missing-value
    indicator per numeric input."""
    nums, _ = input_columns(features)
    out = features
    for c in nums:
        out = out.withColumn(f"{c}__missing", F.col(c).isNull().cast("double"))
        out = out.withColumn(f"{c}__num", F.col(c).cast("double"))
    return out


def encoding_pipeline(features: DataFrame) -> Pipeline:
    nums, cats = input_columns(features)
    imputer = Imputer(strategy="mean", inputCols=[f"{c}__num" for c in nums],
                      outputCols=[f"{c}__imp" for c in nums])
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                              stringOrderType="frequencyDesc") for c in cats]
    onehot = OneHotEncoder(inputCols=[f"{c}__idx" for c in cats], outputCols=[f"{c}__vec" for c in cats],
                           handleInvalid="keep", dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"{c}__imp" for c in nums] + [f"{c}__missing" for c in nums]
        + [f"{c}__vec" for c in cats], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[imputer, *indexers, onehot, assembler])


def prepare_for_encoding(features: DataFrame) -> DataFrame:
    """Feature rows with the helper columns the encoding pipeline reads. String categories are
    kept with NULL replaced by a visible marker so it forms its own level."""
    out = numeric_view(features)
    _, cats = input_columns(features)
    for c in cats:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("(missing)")))
    return out


def fit_encoder(prepared_train: DataFrame) -> PipelineModel:
    return encoding_pipeline(prepared_train).fit(prepared_train)


def feature_names(encoded: DataFrame, column: str = "features") -> list[str]:
    """Names of the vector slots, from the assembler's metadata (no data is read)."""
    meta = encoded.schema[column].metadata.get("ml_attr", {})
    attrs = []
    for kind in ("numeric", "binary", "nominal"):
        attrs += meta.get("attrs", {}).get(kind, [])
    names = {a["idx"]: a["name"] for a in attrs}
    size = meta.get("num_attrs", len(names))
    return [names.get(i, f"f{i}") for i in range(size)]


def source_of(name: str) -> str:
    """Feature-table column an encoded slot comes from."""
    for sep in ("__imp", "__missing", "__vec"):
        if sep in name:
            return name.split(sep)[0]
    return name
