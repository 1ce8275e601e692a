"""Churn-modelling jobs: inputs, split, features, three classifiers, selection, scoring.

Two shared, materialised stages serve every modelling query of a session:

* ``model_inputs`` writes the modelling customers, the split, the fitted
  preprocessing (as a saved pipeline) and the feature matrix, and checks the
  matrix before anything trains on it;
* ``model_run`` fits the three classifiers once on the shared train rows,
  writes every model's test predictions, the comparison, the high-risk list and
  the importances, and saves the selected model with its preprocessing.

Only statistics, vocabularies and model parameters reach the driver.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import features as feat
from churnscope.operators import models, segments
from churnscope.operators.ranking import global_rank
from churnscope.plans import snapshots
from churnscope.plans.customers import ALIASES, PROFILES, aliases, raw_profiles
from churnscope.plans.store import materialize
from churnscope.schema import BUSINESS_COLUMNS
from churnscope.sources.tables import current_version, publish, publish_path

RECALL_BAR = 0.5
#: Folds of a cross-validation that are fitted at the same time; each keeps its train rows persisted.
FOLDS_AT_ONCE = 3


class FeatureMatrixError(RuntimeError):
    """The feature matrix has rows of the wrong width or non-finite values."""


def _build_inputs(spark: SparkSession, data_dir: str) -> dict:
    paths = {name: publish_path(spark, data_dir, f"modelling/{name}")
             for name in ("customers", "split", "preprocessing", "matrix", "feature_names",
                          "matrix_check", "feature_schema")}
    feat.model_customers(raw_profiles(spark, data_dir), aliases(spark, data_dir)) \
        .write.parquet(paths["customers"])
    customers = spark.read.parquet(paths["customers"])
    feat.feature_schema(customers).write.parquet(paths["feature_schema"])
    feat.stratified_split(customers).write.parquet(paths["split"])
    split = spark.read.parquet(paths["split"])
    prep = feat.fit_preprocessing(customers, split)
    prep.pipeline().save(paths["preprocessing"])
    spark.createDataFrame([(i, n) for i, n in enumerate(prep.feature_names)],
                          "position int, feature string").coalesce(1) \
        .write.parquet(paths["feature_names"])
    # Partitioned by split: training reads only the train files, scoring the test ones.
    feat.feature_matrix(customers, split, prep).write.partitionBy("split") \
        .parquet(paths["matrix"])
    matrix = _matrix(spark, paths)
    check = feat.feature_matrix_check(matrix)
    check.write.parquet(paths["matrix_check"])
    if not spark.read.parquet(paths["matrix_check"]).first()["passed"]:
        raise FeatureMatrixError("feature matrix check failed")
    paths["feature_list"] = prep.feature_names
    return paths


def model_inputs(spark: SparkSession, data_dir: str) -> dict:
    """Paths of the modelling customers, split, preprocessing and feature matrix."""
    return materialize(spark, data_dir, "model_inputs", [PROFILES, ALIASES],
                       lambda: _build_inputs(spark, data_dir))


def _read(spark, paths, name) -> DataFrame:
    return spark.read.parquet(paths[name])


def _matrix(spark, paths) -> DataFrame:
    return spark.read.parquet(paths["matrix"]).select(feat.ID_COL, "split", feat.TARGET,
                                                      "features")


def _build_run(spark: SparkSession, data_dir: str) -> dict:
    inputs = model_inputs(spark, data_dir)
    matrix = _matrix(spark, inputs)
    names = inputs["feature_list"]
    train = matrix.filter(F.col("split") == "train")
    test = models.as_vectors(matrix.filter(F.col("split") == "test"))
    paths = {name: publish_path(spark, data_dir, f"modelling/{name}")
             for name in ("weights", "predictions", "comparison", "selection", "high_risk",
                          "importance", "selected_model", "metadata", "prior")}

    weights = models.balanced_class_weights(train)
    weights.write.parquet(paths["weights"])
    weights = spark.read.parquet(paths["weights"])
    train_rows = train.count()
    prior = train.agg(F.avg(feat.TARGET)).first()[0] or 0.0
    spark.createDataFrame([(float(prior),)], "train_churn_rate double").coalesce(1) \
        .write.parquet(paths["prior"])

    fit_input = models.fit_rows(models.as_vectors(train), weights)
    fitted = {}
    try:
        for name in models.LEARNED_MODELS:
            fitted[name] = models.make_estimator(name, train_rows).fit(fit_input)
            fitted[name].save(publish_path(spark, data_dir, f"modelling/model_{name}"))
    finally:
        fit_input.unpersist()

    # Test customers are scored from their raw columns through the same stages
    # that are saved, so a reloaded model reproduces every probability exactly.
    prep = PipelineModel.load(inputs["preprocessing"])
    customers = _read(spark, inputs, "customers")
    test_raw = customers.join(test.select(feat.ID_COL), feat.ID_COL)
    tagged = models.prior_baseline(test, prior).withColumn("model", F.lit("baseline"))
    for name in models.LEARNED_MODELS:
        full = PipelineModel(stages=list(prep.stages) + [fitted[name]])
        tagged = tagged.unionByName(models.score(full, test_raw)
                                    .withColumn("model", F.lit(name)))
    tagged.write.partitionBy("model").parquet(paths["predictions"])
    predictions = spark.read.parquet(paths["predictions"])

    models.model_comparison(predictions).write.parquet(paths["comparison"])
    comparison = spark.read.parquet(paths["comparison"])
    models.select_model(comparison).write.parquet(paths["selection"])
    selected = spark.read.parquet(paths["selection"]).first()["model"]

    chosen = predictions.filter(F.col("model") == selected).drop("model")
    ranked = global_rank(chosen.filter(F.col("predicted_churn") == 1),
                         [F.desc("churn_probability"), F.asc(feat.ID_COL)])
    ranked.select("rank", feat.ID_COL, "actual_churn", "predicted_churn", "churn_probability",
                  "prediction_correct").write.parquet(paths["high_risk"])
    models.feature_importance(fitted[selected], names, spark).write.parquet(paths["importance"])

    PipelineModel(stages=list(prep.stages) + [fitted[selected]]).save(paths["selected_model"])
    test_rows = predictions.filter(F.col("model") == selected).count()
    feature_columns = [c for c in customers.columns if c not in (feat.ID_COL, feat.TARGET)]
    meta = {"model": selected, "seed": feat.SEED, "test_rows": test_rows,
            "feature_columns": feature_columns, "path": paths["selected_model"]}
    spark.createDataFrame([(json.dumps(meta, ensure_ascii=False),)], "value string") \
        .coalesce(1).write.text(paths["metadata"])
    paths.update({"selected": selected, "test_rows": test_rows,
                  "feature_columns": feature_columns})
    return paths


def model_run(spark: SparkSession, data_dir: str) -> dict:
    """Paths of the fitted models' outputs; fits happen once per session and input."""
    return materialize(spark, data_dir, "model_run", [PROFILES, ALIASES],
                       lambda: _build_run(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved model with its preprocessing, from any session.

    Trains only where no model was saved before.  The metadata are written
    last, so a model that they name is complete.
    """
    metadata = current_version(spark, data_dir, "modelling/metadata")
    if metadata is None:
        return PipelineModel.load(model_run(spark, data_dir)["selected_model"])
    return PipelineModel.load(json.loads(spark.read.text(metadata).first()[0])["path"])


# ---- queries ---------------------------------------------------------------

def model_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, valid, standardised row per customer, gaps unfilled."""
    return _read(spark, model_inputs(spark, data_dir), "customers")


def feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, type and handling of every modelling column."""
    return _read(spark, model_inputs(spark, data_dir), "feature_schema")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-size seeded train/test split of the modelling customers."""
    return _read(spark, model_inputs(spark, data_dir), "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, churners and churn rate per split, written."""
    return publish(spark, feat.split_summary(stratified_split(spark, data_dir)), data_dir,
                   "modelling/split_summary")


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of every modelling customer, fitted on train only."""
    return _matrix(spark, model_inputs(spark, data_dir))


def model_matrix_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named feature values of the train customers, also written with one column per feature."""
    inputs = model_inputs(spark, data_dir)
    train = _matrix(spark, inputs).filter(F.col("split") == "train")
    publish(spark, feat.named_matrix(train, inputs["feature_list"]), data_dir,
            "modelling/named_matrix")
    return feat.named_values(train, inputs["feature_list"])


def feature_matrix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width and finiteness check of the feature matrix."""
    return _read(spark, model_inputs(spark, data_dir), "matrix_check")


def _test_rows(spark, data_dir) -> DataFrame:
    inputs = model_inputs(spark, data_dir)
    split = _read(spark, inputs, "split").filter(F.col("split") == "test").select(feat.ID_COL)
    return _read(spark, inputs, "customers").join(split, feat.ID_COL)


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train churn rate as probability and majority class for test customers."""
    inputs = model_inputs(spark, data_dir)
    split = _read(spark, inputs, "split")
    p = split.filter(F.col("split") == "train").agg(F.avg(feat.TARGET)).first()[0] or 0.0
    return models.prior_baseline(split.filter(F.col("split") == "test"), p)


def rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-tenure-and-complained rule predictions for every customer."""
    return models.rule_classifier(model_customers(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the train split."""
    split = stratified_split(spark, data_dir)
    return models.balanced_class_weights(split.filter(F.col("split") == "train"))


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule (all modelling customers) and the baseline (test)."""
    rule = rule_classifier(spark, data_dir).withColumn("model", F.lit("rule"))
    base = prior_baseline(spark, data_dir).withColumn("model", F.lit("baseline"))
    cols = ["model", "actual_churn", "predicted_churn"]
    return models.confusion_summary(rule.select(*cols).unionByName(base.select(*cols)))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and predicted churners of rule and baseline."""
    return models.classification_metrics(confusion_summary(spark, data_dir))


def _predictions(spark, data_dir, name) -> DataFrame:
    run = model_run(spark, data_dir)
    return (spark.read.parquet(run["predictions"]).filter(F.col("model") == name)
            .select(feat.ID_COL, "actual_churn", "predicted_churn", "churn_probability",
                    "prediction_correct"))


def logistic_regression_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the class-weighted logistic regression."""
    return _predictions(spark, data_dir, "logistic_regression")


def decision_tree_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the class-weighted decision tree."""
    return _predictions(spark, data_dir, "decision_tree")


def random_forest_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the class-weighted random forest."""
    return _predictions(spark, data_dir, "random_forest")


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and confusion counts of the three models and the baseline."""
    return spark.read.parquet(model_run(spark, data_dir)["comparison"])


def select_model(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """The model to deploy: a named one, or the best churn recall."""
    if model_name is None:
        return spark.read.parquet(model_run(spark, data_dir)["selection"])
    return models.select_model(churn_model_comparison(spark, data_dir), model_name)


def fit_models(customers: DataFrame, split: DataFrame, names: list[str]) -> dict[str, PipelineModel]:
    """The named classifiers with preprocessing and class weights, all fitted on the train rows of ``split``."""
    prep = feat.fit_preprocessing(customers, split).pipeline()
    train = customers.join(split.filter(F.col("split") == "train").select(feat.ID_COL), feat.ID_COL)
    weights = models.balanced_class_weights(train)
    rows = models.fit_rows(prep.transform(train), weights)
    try:
        count = rows.count()
        return {name: PipelineModel(stages=[*prep.stages, models.make_estimator(name, count).fit(rows)]) for name in names}
    finally:
        rows.unpersist()


def _tagged_scores(fitted: dict[str, PipelineModel], customers: DataFrame) -> DataFrame:
    scored = [models.score(model, customers).withColumn("model", F.lit(name)) for name, model in fitted.items()]
    return reduce(DataFrame.unionByName, scored)


def cross_validated_selection(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Choose the churn model by cross-validation on the train customers; the test split is scored once, at the end.

    Preprocessing, class weights and models are fitted anew without each fold,
    which they then score.  Only the selected model is fitted on all train
    customers, saved and checked on the test customers.
    """
    inputs = model_inputs(spark, data_dir)
    customers, split = _read(spark, inputs, "customers"), _read(spark, inputs, "split")
    train = customers.join(split.filter(F.col("split") == "train").select(feat.ID_COL), feat.ID_COL)
    dealt = publish(spark, feat.stratified_folds(train, folds), data_dir, "modelling/folds")

    def score_fold(fold: int) -> DataFrame:
        left_out = F.when(F.col("fold") == fold, "test").otherwise("train")
        fitted = fit_models(customers, dealt.select(feat.ID_COL, feat.TARGET, left_out.alias("split")), models.LEARNED_MODELS)
        rows = customers.join(dealt.filter(F.col("fold") == fold).select(feat.ID_COL), feat.ID_COL)
        return publish(spark, _tagged_scores(fitted, rows), data_dir, f"modelling/fold_scores/{fold}")

    with ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(score_fold, range(folds)))
    comparison = publish(spark, models.model_comparison(scored), data_dir, "modelling/cross_validation")
    selected = models.select_model(comparison).first()["model"]

    final = fit_models(customers, split, [selected])
    final[selected].save(publish_path(spark, data_dir, "modelling/cross_validated_model"))
    tested = models.model_comparison(_tagged_scores(final, _test_rows(spark, data_dir))).select(
        "model", F.col("precision").alias("test_precision"), F.col("churn_recall").alias("test_recall"))
    return publish(spark, comparison.join(tested, "model", "left").select(
        "model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows"), (F.col("fn") + F.col("tp")).alias("churned"),
        "tn", "fp", "fn", "tp", "accuracy", "precision", "churn_recall", (F.col("model") == selected).alias("selected"),
        "test_precision", "test_recall"), data_dir, "modelling/cross_validated_selection")


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test customers the selected model predicts to churn, ranked."""
    return spark.read.parquet(model_run(spark, data_dir)["high_risk"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each feature for the selected model."""
    return spark.read.parquet(model_run(spark, data_dir)["importance"])


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved model, score the raw test customers, compare with the originals."""
    run = model_run(spark, data_dir)
    reloaded = PipelineModel.load(run["selected_model"])
    again = models.score(reloaded, _test_rows(spark, data_dir))
    original = _predictions(spark, data_dir, run["selected"])
    joined = original.alias("o").join(again.alias("r"), feat.ID_COL, "full_outer")
    mismatches = joined.filter(
        F.col("o.predicted_churn").isNull() | F.col("r.predicted_churn").isNull()
        | (F.col("o.predicted_churn") != F.col("r.predicted_churn"))
        | (F.col("o.churn_probability") != F.col("r.churn_probability"))).limit(1).count()
    return spark.createDataFrame(
        [(run["selected"], feat.SEED, int(run["test_rows"]), run["feature_columns"],
          mismatches == 0)],
        "model string, seed bigint, test_rows bigint, feature_columns array<string>, "
        "predictions_equal boolean").coalesce(1)


def validate_model_outputs(spark: SparkSession, data_dir: str,
                           recall_bar: float = RECALL_BAR) -> DataFrame:
    """Pass or fail per check of the split, comparison and high-risk list."""
    run = model_run(spark, data_dir)
    summary = {r["split"]: r for r in feat.split_summary(stratified_split(spark, data_dir))
               .collect()}
    comparison = churn_model_comparison(spark, data_dir).collect()
    high = high_risk_customers(spark, data_dir)
    test_rows = summary["test"]["rows"] if "test" in summary else 0
    rates_agree = ("train" in summary and "test" in summary
                   and abs(summary["train"]["churn_rate"] - summary["test"]["churn_rate"]) < 0.01)
    totals = all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == test_rows for r in comparison)
    base = [r for r in comparison if r["model"] == "baseline"]
    baseline_zero = bool(base) and base[0]["churn_recall"] == 0
    best = any(r["churn_recall"] > recall_bar for r in comparison if r["model"] != "baseline")
    h = high.agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct(feat.ID_COL).alias("ids"),
                 F.count_if((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1))
                 .alias("out_of_range")).first()
    nxt = high.select(F.col("rank") - 1, F.col("churn_probability").alias("p_next")) \
        .toDF("rank", "p_next")
    rises = high.join(nxt, "rank").filter(F.col("p_next") > F.col("churn_probability")) \
        .limit(1).count()
    checks = [("split_rates_agree", bool(rates_agree)),
              ("confusion_totals_match", bool(totals)),
              ("baseline_recall_zero", bool(baseline_zero)),
              ("best_recall_above_bar", bool(best)),
              ("ids_unique", h["n"] == h["ids"]),
              ("probabilities_in_range", h["out_of_range"] == 0),
              ("list_descending", rises == 0)]
    del run
    return spark.createDataFrame(checks, "check string, passed boolean").coalesce(1)


def high_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every modelling customer with the saved model; rank predicted churners."""
    customers = feat.model_customers(raw_profiles(spark, data_dir), aliases(spark, data_dir))
    scored = models.score(saved_model(spark, data_dir), customers) \
        .select(feat.ID_COL, "churn_probability", "predicted_churn")
    path = publish_path(spark, data_dir, "modelling/high_risk_scoring")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    ranked = global_rank(scored.filter(F.col("predicted_churn") == 1),
                         [F.desc("churn_probability"), F.asc(feat.ID_COL)], "risk_rank")
    others = scored.filter(F.col("predicted_churn") != 1) \
        .withColumn("risk_rank", F.lit(None).cast("bigint"))
    return publish(spark, ranked.unionByName(others), data_dir, "modelling/risk_ranks")


def saved_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved model against the labels of each delivered file.

    Shows whether the model still holds; nothing is fitted.  The scored rows are written.
    """
    files = snapshots.ingest_profile_workbooks(spark, data_dir).select(
        F.col("source_file").alias("file_name"), F.lit("xlsx").alias("format"), *BUSINESS_COLUMNS)
    lines = snapshots.ingest_profile_csv(spark, data_dir).select(
        "file_name", F.lit("csv").alias("format"), *BUSINESS_COLUMNS)
    rows = feat.model_rows(files.unionByName(lines), aliases(spark, data_dir))
    scored = models.score(saved_model(spark, data_dir), rows, ("file_name", "format"))
    return models.file_monitoring(publish(spark, scored, data_dir, "modelling/monitored_rows"))


def model_input_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling input written and checked; returns the split summary."""
    model_inputs(spark, data_dir)
    publish(spark, classification_metrics(spark, data_dir), data_dir,
            "modelling/baseline_rule_metrics")
    return split_summary(spark, data_dir)


def high_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored customers per lifecycle stage and preferred category, to aim retention work.

    Per (TenureGroup, PreferedOrderCat), a missing one being its own group:
    customers, predicted churners and the mean churn probability of the saved
    model's scores.  The scores and the modelling customers join on their
    unique CustomerID.
    """
    scored = high_risk_scoring(spark, data_dir).select(feat.ID_COL, "churn_probability",
                                                       "predicted_churn")
    customers = model_customers(spark, data_dir).select(feat.ID_COL, "TenureGroup",
                                                        "PreferedOrderCat")
    return (scored.join(customers, feat.ID_COL)
            .groupBy("TenureGroup", "PreferedOrderCat")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("predicted_churn") == 1).alias("predicted_churners"),
                 F.avg("churn_probability").alias("mean_churn_probability")))


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churners a retention campaign reaches by tenths of risk, measured on the selected model's test customers."""
    selected = select_model(spark, data_dir).first()["model"]
    return models.campaign_reach(_predictions(spark, data_dir, selected))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay, with and without a complaint."""
    return segments.customer_survival(model_customers(spark, data_dir))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each predicted churner is at risk, column by column, for the people who contact them.

    Uses the saved model; nothing is fitted.  The table is written.
    """
    drivers = models.risk_drivers(saved_model(spark, data_dir), model_customers(spark, data_dir))
    return publish(spark, drivers, data_dir, "modelling/risk_drivers")
