"""Modelling jobs over a data folder: splits, encoding, training, evaluation, calibration,
attributions and batch scoring of 30-day readmission risk."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.functions.concepts import age_band
from carepath.models import calibration, encoding, explain, intervals, metrics, slices, splits, training, tree_shapley
from carepath.operators import labs, reports, utilization
from carepath.operators.features import extend_features
from carepath.plans import features as fp
from carepath.session import scratch_path
from carepath.sources import materialize, open_tables, read_parquet, write_parquet

DEFAULT_CALIBRATED_MODEL = "gradient_boosting"


@dataclass
class Prepared:
    rows: DataFrame           # feature rows with split and encoding helper columns
    encoder: PipelineModel    # fitted on training rows only
    weights: DataFrame        # class weights of the training rows
    encoded: DataFrame        # rows with features, label and weight
    odds: float               # training n(readmitted) / n(not readmitted), for prior correction

    def part(self, split: str) -> DataFrame:
        return self.encoded.where(F.col("split") == split)


def prepare(spark: SparkSession, data_dir: str, seed: int = splits.DEFAULT_SEED) -> Prepared:
    """The data folder's feature table, split and encoded."""
    return prepare_features(fp.build_features(spark, data_dir), seed)


def prepare_features(feats: DataFrame, seed: int = splits.DEFAULT_SEED) -> Prepared:
    """Feature rows with splits written once, the encoder fitted on training rows, and encoded rows."""
    rows = materialize(encoding.prepare_for_encoding(splits.patient_split(feats, seed)), "model-input")
    train = rows.where(F.col("split") == "train")
    weights = splits.class_weights(train)
    encoder = encoding.fit_encoder(train)
    encoded = splits.with_weights(
        encoder.transform(rows).withColumn("label", F.col("readmitted_30d").cast("double")), weights)
    return Prepared(rows, encoder, weights, encoded, training.prior_odds(weights))


def patient_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibration or test split of every cohort stay, by patient."""
    return splits.patient_split(fp.stays_of(spark, data_dir)).select("hadm_id", "subject_id", "split")


def _train_rows(spark, data_dir):
    return splits.patient_split(fp.cohort_of(spark, data_dir)).where(F.col("split") == "train")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five patient-level cross-validation folds over the training stays."""
    train = splits.patient_split(fp.stays_of(spark, data_dir)).where(F.col("split") == "train")
    return splits.cv_folds(train).select("hadm_id", "subject_id", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights balancing readmitted and not-readmitted training stays."""
    return splits.class_weights(_train_rows(spark, data_dir))


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded model vectors per cohort stay (encoding fitted on training rows only)."""
    p = prepare(spark, data_dir)
    return p.encoded.select("hadm_id", "split", "readmitted_30d",
                            vector_to_array("features").alias("features"))


def save_model(spark: SparkSession, p: Prepared, name: str, folder: str) -> None:
    """Fit the named model on the training stays and save it under ``folder`` with its encoding and
    the prior odds that its probabilities are corrected by."""
    training.full_model(p.encoder, training.fit(name, p.part("train"))).write().save(f"{folder}/model")
    spark.createDataFrame([(float(p.odds),)], "prior_odds double").write.json(f"{folder}/prior")


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, float]:
    """A saved model and its prior odds; with both, ``training.score`` gives the reported probabilities."""
    return (PipelineModel.load(f"{folder}/model"),
            spark.read.schema("prior_odds double").json(f"{folder}/prior").first()["prior_odds"])


def _train_job(name: str):
    def job(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
        p = prepare(spark, data_dir)
        folder = f"{model_dir or scratch_path(spark, 'models')}/{name}"
        save_model(spark, p, name, folder)
        model, odds = load_model(spark, folder)
        test = p.rows.where(F.col("split") == "test")
        return training.score(model, test, name, odds).select("hadm_id", "model", "probability")
    job.__name__ = f"train_{name}"
    job.__doc__ = f"Class-weighted {name.replace('_', ' ')} fitted on training stays, scored on test stays."
    return job


train_logistic_regression = _train_job("logistic_regression")
train_random_forest = _train_job("random_forest")
train_gradient_boosting = _train_job("gradient_boosting")


def _fitted(p: Prepared, names=training.MODELS) -> dict:
    """The named models fitted on the training stays (fitted concurrently)."""
    train = p.part("train")
    fits = training.fit_many([(n, train, None) for n in names], len(names))
    return dict(zip(names, fits))


def _test_scores(p: Prepared, names=training.MODELS) -> DataFrame:
    out = None
    for name, clf in _fitted(p, names).items():
        s = training.score(clf, p.part("test"), name, p.odds)
        out = s if out is None else out.unionByName(s)
    return out


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and Brier score of the three models on the same test stays."""
    p = prepare(spark, data_dir)
    m = metrics.summary_metrics(_test_scores(p), ["model"])
    return m.select("model", F.col("n").alias("n_test"), "positive_rate", "auc", "brier")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether lab summaries of the stay, the primary diagnosis group and earlier emergency use improve
    the three models: ROC AUC and Brier score with ('extended') and without them ('base')."""
    base = materialize(fp.build_features(spark, data_dir), "features")
    t = open_tables(spark, data_dir)
    extended = materialize(extend_features(
        base, labs.lab_summary_stats(t.labevents, base, labs.resolve_analytes(t.d_labitems)),
        reports.primary_diagnosis_group(t.table("diagnoses_icd", ["hadm_id", "seq_num", "icd_code", "icd_version"]), base),
        utilization.prior_emergency_use(t.table("admissions", ["subject_id", "hadm_id", "edregtime"]), base)),
        "extended-features")
    parts = [_test_scores(prepare_features(rows)).withColumn("feature_set", F.lit(name))
             for name, rows in (("base", base), ("extended", extended))]
    m = metrics.summary_metrics(parts[0].unionByName(parts[1]), ["model", "feature_set"])
    return m.select("model", "feature_set", F.col("n").alias("n_test"), "positive_rate", "auc", "brier")


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed readmission in ten probability bins, per model."""
    return metrics.reliability_bins(_test_scores(prepare(spark, data_dir)), ["model"])


def _calibrated(p: Prepared, name: str, method: str) -> DataFrame:
    clf = training.fit(name, p.part("train"))
    calib = training.score(clf, p.part("calibration"), name, p.odds)
    test = training.score(clf, p.part("test"), name, p.odds)
    if method == "platt":
        return calibration.apply_platt(calibration.fit_platt(calib), test)
    return calibration.apply_isotonic(calibration.fit_isotonic(calib), test)


def platt_calibration(spark: SparkSession, data_dir: str, model: str = DEFAULT_CALIBRATED_MODEL) -> DataFrame:
    """Platt-scaled probabilities of test stays, fitted on the calibration split."""
    out = _calibrated(prepare(spark, data_dir), model, "platt")
    return out.select("hadm_id", F.col("probability").alias("raw"), "calibrated")


def isotonic_calibration(spark: SparkSession, data_dir: str, model: str = DEFAULT_CALIBRATED_MODEL) -> DataFrame:
    """Isotonic-calibrated probabilities of test stays, fitted on the calibration split."""
    out = _calibrated(prepare(spark, data_dir), model, "isotonic")
    return out.select("hadm_id", F.col("probability").alias("raw"), "calibrated")


def _calibrated_scores(p: Prepared) -> DataFrame:
    """Test probabilities of each model, raw and after each calibration method."""
    parts = []
    for name, clf in _fitted(p).items():
        calib = training.score(clf, p.part("calibration"), name, p.odds)
        test = training.score(clf, p.part("test"), name, p.odds)
        platt = calibration.apply_platt(calibration.fit_platt(calib), test)
        iso = calibration.apply_isotonic(calibration.fit_isotonic(calib), test)
        parts += [test.withColumn("method", F.lit("uncalibrated")),
                  platt.withColumn("probability", F.col("calibrated")).drop("calibrated")
                  .withColumn("method", F.lit("platt")),
                  iso.withColumn("probability", F.col("calibrated")).drop("calibrated")
                  .withColumn("method", F.lit("isotonic"))]
    allm = parts[0]
    for part in parts[1:]:
        allm = allm.unionByName(part)
    return allm


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier, log loss and calibration error of raw, Platt and isotonic probabilities."""
    scores = _calibrated_scores(prepare(spark, data_dir))
    return metrics.calibration_metrics(scores, ["model", "method"]).select(
        "model", "method", "n", "brier", "log_loss", "ece")


def subgroup_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether predicted risks hold within each race, gender and age band, per calibration method."""
    p = prepare(spark, data_dir)
    return metrics.group_calibration(_by_subgroup(p, _calibrated_scores(p)),
                                     ["model", "method", "dimension", "value"])


def model_performance_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and Brier score of each model by the patient's anchor year group."""
    p = prepare(spark, data_dir)
    periods = open_tables(spark, data_dir).table("patients", ["subject_id", "anchor_year_group"])
    scores = _test_scores(p).join(periods, "subject_id", "left")
    return metrics.summary_metrics(scores, ["model", "anchor_year_group"]).select(
        "model", "anchor_year_group", "n", "positive_rate", "auc", "brier")


def intervention_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmissions a care team reaches by following up the riskiest tenth, fifth and so on."""
    return metrics.reach_by_capacity(_test_scores(prepare(spark, data_dir)))


def _linear(spark, data_dir):
    p = prepare(spark, data_dir)
    lr = training.fit("logistic_regression", p.part("train"))
    names = encoding.feature_names(p.encoded)
    means = explain.training_means(p.part("train"))
    return explain.linear_attributions(lr, p.part("test"), means, names, p.odds)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test stay and encoded feature, its additive part of the logistic log-odds."""
    return _linear(spark, data_dir)[0]


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute linear attribution over test stays."""
    return explain.feature_importance(_linear(spark, data_dir)[0])


def tree_shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley attributions of the forest's and the boosting model's output per test stay."""
    p = prepare(spark, data_dir)
    names = encoding.feature_names(p.encoded)
    out = None
    for name, clf in _fitted(p, ["random_forest", "gradient_boosting"]).items():
        part = tree_shapley.tree_attributions(spark, clf, p.part("test"), names, name)
        out = part if out is None else out.unionByName(part)
    return out


def _back(c: str) -> Column:
    """A category as stored: the encoding replaced NULL with a marker."""
    return F.when(F.col(c) == "(missing)", None).otherwise(F.col(c))


def _by_subgroup(p: Prepared, scores: DataFrame, *more: str) -> DataFrame:
    """One row per score and dimension (race, gender, age band and all) with the stay's value.

    Further columns of ``scores`` to keep are named in ``more``.
    """
    attrs = p.rows.select("hadm_id", "race", "gender", F.col("anchor_age"))
    kept = [c for c in ("model", "method", "probability", "readmitted_30d", *more) if c in scores.columns]
    return scores.join(attrs, "hadm_id").select(
        *kept, F.explode(F.array(
            F.struct(F.lit("race").alias("dimension"), _back("race").alias("value")),
            F.struct(F.lit("gender").alias("dimension"), _back("gender").alias("value")),
            F.struct(F.lit("age_band").alias("dimension"), age_band("anchor_age").alias("value")),
            F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))).alias("d")).select(*kept, "d.*")


def subgroup_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrimination and calibration of each model by race, gender and age band."""
    p = prepare(spark, data_dir)
    rows = _by_subgroup(p, _test_scores(p))
    m = metrics.summary_metrics(rows, ["model", "dimension", "value"])
    return m.select("model", "dimension", "value", "n", "positive_rate", "mean_predicted", "brier", "auc",
                    (F.col("n") < 50).alias("small"))


def subgroup_metric_intervals(spark: SparkSession, data_dir: str, n_redraws: int = intervals.N_REDRAWS) -> DataFrame:
    """How certain each model's ROC AUC and Brier score are, overall and by race, gender and age band."""
    p = prepare(spark, data_dir)
    # Written once, as sorting by range reads its input twice.
    rows = materialize(_by_subgroup(p, _test_scores(p), "subject_id"), "subgroup-scores")
    return intervals.metric_intervals(rows, ["model", "dimension", "value"], seed=splits.DEFAULT_SEED, n_redraws=n_redraws)


def model_failure_slices(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Groups of test stays, by one or two inputs, written with the largest gap between predicted and
    observed readmission first."""
    p = prepare(spark, data_dir)
    inputs = p.rows.where(F.col("split") == "test")
    inputs = inputs.withColumns({c: _back(c) for c in encoding.input_columns(inputs)[1]})
    found = slices.failure_slices(_test_scores(p), inputs, training.MODELS)
    out_path = out_path or scratch_path(spark, "failure-slices")
    write_parquet(found.orderBy(F.desc(F.abs("gap")), "model", "feature_1", "value_1", "feature_2", "value_2"), out_path)
    return read_parquet(spark, out_path)


def cross_validated_model_selection(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Five patient-level folds of the training stays; per model and setting, mean and standard
    deviation of the out-of-fold ROC AUC; the best mean is chosen per model."""
    p = prepare(spark, data_dir)
    rows = splits.cv_folds(p.rows.where(F.col("split") == "train")).withColumn(
        "label", F.col("readmitted_30d").cast("double"))
    # Encoding, like everything fitted, sees only the four folds a model is trained on.
    encoded = {k: encoding.fit_encoder(rows.where(F.col("fold") != k)).transform(rows)
               for k in range(splits.N_FOLDS)}
    specs = [(name, setting, fold) for name in training.MODELS
             for setting in training.SETTING_GRID[name] for fold in range(splits.N_FOLDS)]
    def fold_rows(k: int) -> DataFrame:
        # Class weights of the four folds being fitted, not of the whole training split.
        rows = encoded[k].where(F.col("fold") != k)
        return splits.with_weights(rows, splits.class_weights(rows))

    others = {k: fold_rows(k) for k in range(splits.N_FOLDS)}
    fits = training.fit_many([(n, others[k], s) for n, s, k in specs], parallelism)
    preds = None
    for (name, setting, fold), clf in zip(specs, fits):
        s = training.score(clf, encoded[fold].where(F.col("fold") == fold), name, p.odds).select(
            "model", F.lit(str(setting)).alias("setting"), F.lit(fold).alias("fold"),
            "probability", "readmitted_30d")
        preds = s if preds is None else preds.unionByName(s)
    # Written once, as the ranks behind the AUC read their input more than once.
    per_fold = metrics.grouped_auc(materialize(preds, "fold-scores"), ["model", "setting", "fold"])
    summary = per_fold.groupBy("model", "setting").agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    # A handful of rows per model: rank them in one small window.
    w = Window.partitionBy("model").orderBy(F.desc_nulls_last("mean_auc"), F.asc("setting"))
    return summary.select("model", "setting", "mean_auc", "std_auc",
                          (F.row_number().over(w) == 1).alias("chosen"))


def train_risk_model(spark: SparkSession, p: Prepared, model_dir: str) -> str:
    """Fit the three models, keep the one with the best ROC AUC on the calibration split, fit
    isotonic calibration on that split, and save both under ``model_dir``. Returns the name."""
    fitted = _fitted(p)
    calib = None
    for n, clf in fitted.items():
        s = training.score(clf, p.part("calibration"), n, p.odds)
        calib = s if calib is None else calib.unionByName(s)
    aucs = metrics.grouped_auc(calib, ["model"])
    best = aucs.orderBy(F.desc_nulls_last("auc"), F.asc("model")).first()
    chosen = best["model"] if best is not None else "logistic_regression"
    iso = calibration.fit_isotonic(calib.where(F.col("model") == chosen))
    training.full_model(p.encoder, fitted[chosen]).write().overwrite().save(f"{model_dir}/{chosen}")
    iso.write().overwrite().save(f"{model_dir}/{chosen}-isotonic")
    spark.createDataFrame([(chosen, float(p.odds))], "model string, prior_odds double").write.mode(
        "overwrite").json(f"{model_dir}/chosen")
    return chosen


def score_risk(spark: SparkSession, features: DataFrame, model_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply the saved model and calibration to feature rows (no refitting): one risk per stay."""
    meta = spark.read.json(f"{model_dir}/chosen").first()
    chosen, odds = meta["model"], float(meta["prior_odds"])
    model = PipelineModel.load(f"{model_dir}/{chosen}")
    iso = IsotonicRegressionModel.load(f"{model_dir}/{chosen}-isotonic")
    rows = encoding.prepare_for_encoding(features)
    scored = model.transform(rows).select(
        "hadm_id", "subject_id", "dischtime",
        training.prior_corrected(training.positive_probability(), odds).alias("probability"))
    risk = calibration.apply_isotonic(iso, scored).select(
        "hadm_id", "subject_id", "dischtime", F.lit(chosen).alias("model"),
        F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)).alias("risk"))
    if out_path:
        write_parquet(risk, out_path)
        return read_parquet(spark, out_path)
    return risk


def batch_risk_scoring(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       out_path: str | None = None) -> DataFrame:
    """Train and save the calibrated model, then score every cohort stay from the saved files."""
    p = prepare(spark, data_dir)
    model_dir = model_dir or scratch_path(spark, "risk-model")
    train_risk_model(spark, p, model_dir)
    features = p.rows.drop("split")
    return score_risk(spark, features, model_dir, out_path or scratch_path(spark, "risk"))


def care_team_worklist(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every cohort discharge with its risk from the saved model and the up to three features that
    raise it most, written with the highest risk first."""
    p = prepare(spark, data_dir)
    model_dir, out_path = scratch_path(spark, "risk-model"), out_path or scratch_path(spark, "worklist")
    chosen = train_risk_model(spark, p, model_dir)
    risk = score_risk(spark, p.rows.drop("split"), model_dir)

    model = PipelineModel.load(f"{model_dir}/{chosen}")
    encoded = PipelineModel(model.stages[:-1]).transform(p.rows)
    names = encoding.feature_names(encoded)
    if chosen == "logistic_regression":
        slots, _ = explain.linear_attributions(model.stages[-1], encoded, explain.training_means(p.part("train")), names)
        source = F.regexp_replace("feature", "__(imp|missing|vec).*$", "")
        parts = slots.groupBy("hadm_id", source.alias("feature")).agg(F.sum("contribution").alias("attribution"))
    else:
        parts = tree_shapley.tree_attributions(spark, model.stages[-1], encoded, names, chosen)
    # One entry per feature column at most, so each stay's list is short.
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("attribution")).alias("order"), "feature")))
    reasons = parts.where(F.col("attribution") > 0).groupBy("hadm_id").agg(
        F.slice(ranked, 1, 3)["feature"].alias("reasons"))
    worklist = risk.join(reasons, "hadm_id", "left").withColumn(
        "reasons", F.coalesce("reasons", F.array().cast("array<string>")))
    write_parquet(worklist.select("hadm_id", "subject_id", "dischtime", "model", "risk", "reasons")
                  .orderBy(F.desc("risk"), "hadm_id"), out_path)
    return read_parquet(spark, out_path)
