"""Churn classifiers on MLlib, their scores, metrics, comparison and selection.

Class weights follow the balanced rule n / (classes * n_class) on the train
split.  Logistic regression minimises the weighted mean log loss plus
``regParam / 2 * ||w||^2``; with ``regParam = 1 / sum(weights)`` that is the
weighted log loss plus half the squared L2 norm, scaled by a constant, so the
optimum is the one of inverse strength C = 1.  Features are already
standardised, so MLlib's own standardisation is off.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import safe_ratio
from churnscope.functions.stages import mobile_login_flag, stage_label
from churnscope.operators.features import FEATURES_VECTOR, ID_COL, NUMERIC_FEATURES, SEED, TARGET
from churnscope.operators.quantiles import column_quantiles
from churnscope.operators.ranking import global_rank
from churnscope.schema import BUSINESS_COLUMNS, business_type

WEIGHT_COL = "class_weight"
MODEL_ORDER = ["baseline", "logistic_regression", "decision_tree", "random_forest"]
LEARNED_MODELS = ["logistic_regression", "decision_tree", "random_forest"]
#: Fewer train rows than this are fitted in the tasks that they were read in; spreading them would not pay.
SPREAD_FROM_ROWS = 50_000
#: Most train rows of one task: the forest keeps over 1 KB for each while it grows.
FIT_ROWS_PER_TASK = 500_000
#: Most rows that one task scores to find risk drivers.
DRIVER_ROWS_PER_TASK = 1_000_000


def balanced_class_weights(train: DataFrame, classes: int = 2) -> DataFrame:
    """Rows and balanced weight n / (classes * n_c) per class of the train rows.

    ``classes`` is the number of label classes of the problem (two for churn),
    so each present class's weighted count is n / classes.
    """
    per_class = train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("train_rows"))
    rows = per_class.collect()
    n = sum(r["train_rows"] for r in rows)
    out = [(r[TARGET], r["train_rows"], n / (classes * r["train_rows"])) for r in rows]
    return train.sparkSession.createDataFrame(
        out, "Churn bigint, train_rows bigint, weight double").coalesce(1)


def with_weights(train: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach each row's class weight; the weight table has one row per class."""
    w = {r[TARGET]: r["weight"] for r in weights.collect()}
    expr = F.lit(None).cast("double")
    for c, v in w.items():
        expr = F.when(F.col(TARGET) == F.lit(c), F.lit(float(v))).otherwise(expr)
    return train.withColumn(WEIGHT_COL, expr)


def as_vectors(matrix: DataFrame) -> DataFrame:
    """The feature array as an MLlib vector column."""
    return matrix.withColumn(FEATURES_VECTOR, array_to_vector(F.col("features")))


def spread_evenly(rows: DataFrame, count: int, rows_per_task: int) -> DataFrame:
    """Rows dealt to tasks by CustomerID: as many to each core, in rounds of at most ``rows_per_task``."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(math.ceil(count / (cores * rows_per_task)), 1), ID_COL)


def likeness_order() -> list[Column]:
    """Sort order that puts customers with like complaints, tenure and categories next to each other."""
    features = vector_to_array(FEATURES_VECTOR)
    first = [F.get(features, F.lit(NUMERIC_FEATURES.index(c))) for c in ("Complain", "Tenure")]
    return [*first, F.slice(features, len(NUMERIC_FEATURES) + 1, 2**31 - 1), F.col(ID_COL)]


def fit_rows(train: DataFrame, weights: DataFrame) -> DataFrame:
    """What the classifiers learn from, kept on disk: label, features and class weight.  Unpersist it after the last fit.

    Memory is left to the copies of these rows that the classifiers prepare for themselves.
    Every pass of a fit waits for its largest task, and files compress unevenly, so
    the rows are spread anew; in a fixed order, so that a repeated task draws the same samples.
    Like customers reach the same nodes of a tree, so side by side they are counted faster.
    """
    count = sum(r["train_rows"] for r in weights.collect())
    if count >= SPREAD_FROM_ROWS:
        train = spread_evenly(train, count, FIT_ROWS_PER_TASK).sortWithinPartitions(*likeness_order())
    return with_weights(train, weights).select(TARGET, FEATURES_VECTOR, WEIGHT_COL).persist(StorageLevel.DISK_ONLY)


def make_estimator(name: str, train_rows: int):
    """The configured, unfitted classifier of a learned model."""
    common = dict(featuresCol=FEATURES_VECTOR, labelCol=TARGET, weightCol=WEIGHT_COL)
    if name == "logistic_regression":
        return LogisticRegression(maxIter=1000, regParam=1.0 / max(train_rows, 1),
                                  elasticNetParam=0.0, standardization=False,
                                  fitIntercept=True, **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=20, impurity="gini",
                                      seed=SEED, **common)
    if name == "random_forest":
        # Remembering each row's nodes saves a walk down all 100 trees at every level.
        return RandomForestClassifier(numTrees=100, maxDepth=8, minInstancesPerNode=10,
                                      featureSubsetStrategy="sqrt", bootstrap=True,
                                      impurity="gini", seed=SEED, cacheNodeIds=True, **common)
    raise ValueError(f"unknown model {name!r}")


def score(fitted, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Id, actual and predicted churn, churn probability and correctness per row, after ``keep``."""
    out = fitted.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored_rows(out.select(*keep, ID_COL, TARGET, p.alias("churn_probability")), keep)


def scored_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prediction columns from (CustomerID, Churn, churn_probability)."""
    pred = (F.col("churn_probability") > F.lit(0.5)).cast("bigint")
    return df.select(*keep, ID_COL, F.col(TARGET).alias("actual_churn"),
                     pred.alias("predicted_churn"), "churn_probability",
                     (pred == F.col(TARGET)).alias("prediction_correct"))


def file_monitoring(scored: DataFrame) -> DataFrame:
    """How well predictions match the delivered labels, per delivered file and format.

    Takes scored rows with ``file_name`` and ``format``; every row counts, also
    repeats of a customer.
    """
    file = F.struct("file_name", "format").alias("model")
    confusion = confusion_summary(scored.select(file, "actual_churn", "predicted_churn"))
    means = scored.groupBy(file).agg(F.avg("churn_probability").alias("mean_probability"))
    return (confusion.join(classification_metrics(confusion), "model").join(means, "model")
            .select("model.file_name", "model.format", F.col("total").alias("rows"),
                    (F.col("fn") + F.col("tp")).alias("churned"), "mean_probability",
                    "tn", "fp", "fn", "tp", "precision", "churn_recall"))


def prior_baseline(test: DataFrame, train_churn_rate: float) -> DataFrame:
    """Every test customer gets the train churn rate as probability."""
    return scored_rows(test.select(ID_COL, TARGET,
                                   F.lit(float(train_churn_rate)).alias("churn_probability")))


def rule_classifier(customers: DataFrame, max_tenure: float = 3.0) -> DataFrame:
    """Predict churn for short-tenure customers who complained; null tenure predicts 0."""
    pred = F.coalesce((F.col("Tenure") <= F.lit(max_tenure)) & (F.col("Complain") == 1),
                      F.lit(False)).cast("bigint")
    return customers.select(ID_COL, F.col(TARGET).alias("actual_churn"),
                            pred.alias("predicted_churn"),
                            (pred == F.col(TARGET)).alias("prediction_correct"))


def confusion_summary(scored: DataFrame) -> DataFrame:
    """tn, fp, fn, tp and total per model from (model, actual_churn, predicted_churn)."""
    a, p = F.col("actual_churn"), F.col("predicted_churn")
    return scored.groupBy("model").agg(
        F.count_if((a == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((a == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((a == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((a == 1) & (p == 1)).cast("bigint").alias("tp"),
    ).withColumn("total", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, precision, churn recall and predicted churners; 0 for a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return confusion.select(
        "model",
        safe_ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("churn_recall"),
        (tp + fp).cast("bigint").alias("predicted_churn_count"))


def model_comparison(scored: DataFrame) -> DataFrame:
    """Metrics and confusion counts per model, from tagged test predictions."""
    conf = confusion_summary(scored)
    return classification_metrics(conf).join(conf.drop("total"), "model").select(
        "model", "accuracy", "precision", "churn_recall", "predicted_churn_count",
        "tn", "fp", "fn", "tp")


def select_model(comparison: DataFrame, model_name: str | None = None) -> DataFrame:
    """A named learned model, or the learned model with the best recall, then fewest fp."""
    learned = comparison.filter(F.col("model") != "baseline")
    if model_name is not None:
        if model_name == "baseline" or learned.filter(F.col("model") == model_name).isEmpty():
            raise ValueError(f"{model_name!r} is not a learned model of this comparison")
        chosen = learned.filter(F.col("model") == model_name)
        reason = F.lit(f"chosen by name: {model_name}")
    else:
        chosen = learned.orderBy(F.desc("churn_recall"), F.asc("fp"), F.asc("model")).limit(1)
        reason = F.lit("highest churn recall on the test split, ties to fewer false positives; "
                       "chosen on the test split, so its test scores are biased upward")
    return chosen.select("model", "churn_recall", "fp", reason.alias("reason"))


def feature_importance(fitted, names: list[str], spark) -> DataFrame:
    """Importance per feature: tree impurity decrease, or absolute LR coefficient."""
    if hasattr(fitted, "featureImportances"):
        values = fitted.featureImportances.toArray().tolist()
    elif hasattr(fitted, "coefficients"):
        values = [abs(v) for v in fitted.coefficients.toArray().tolist()]
    else:
        values = [0.0] * len(names)
    rows = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank bigint").coalesce(1)


def campaign_reach(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Churners reached if a campaign contacts the riskiest customers first, in ``groups`` equal groups.

    ``reached_share`` counts the churners of a group and all riskier ones;
    ``lift`` is a group's churn rate over that of all customers.  Both are null
    if nobody churned.  Only the grouped rows, one per group, are summed in order.
    """
    ranked = global_rank(scored, [F.desc("churn_probability"), F.asc(ID_COL)], "risk_rank")
    total = max(ranked.count(), 1)
    group = F.expr(f"({groups} * risk_rank + {total} - 1) div {total}")
    counted = ranked.groupBy(group.alias("risk_group")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("actual_churn") == 1).alias("churned"), F.avg("churn_probability").alias("mean_probability"))
    everyone = Window.partitionBy()
    so_far = Window.orderBy("risk_group").rowsBetween(Window.unboundedPreceding, 0)
    churned = F.sum("churned").over(everyone)
    rate = F.col("churned") / F.col("customers")
    return counted.select("risk_group", "customers", "churned", rate.alias("churn_rate"), "mean_probability",
                          F.try_divide(F.sum("churned").over(so_far), churned).alias("reached_share"),
                          F.try_divide(rate, churned / F.sum("customers").over(everyone)).alias("lift"))


def typical_values(customers: DataFrame, columns: list[str]) -> dict[str, float | str | None]:
    """Median of each number column and most frequent value of each text column; of equally frequent texts the first in byte order.

    Gaps do not count; a column without values has None.
    """
    texts = [c for c in columns if business_type(c).typeName() == "string"]
    medians = column_quantiles(customers, [c for c in columns if c not in texts], [0.5])
    counts = (customers.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts])))
              .where("value IS NOT NULL").groupBy("column", "value").agg((-F.count("*")).alias("n")))
    modes = {r["column"]: r["one"]["value"] for r in counts.groupBy("column").agg(F.min(F.struct("n", "value")).alias("one")).collect()}
    return {c: modes.get(c) if c in texts else medians[c][0] for c in columns}


def risk_drivers(fitted, customers: DataFrame) -> DataFrame:
    """How much each profile value adds to the churn probability of the predicted churners.

    Each of them is scored again once per column, with a typical value in that
    column alone and the derived columns computed anew.  ``effect`` is the drop
    in probability; ``effect_rank`` 1 is a customer's strongest driver.  Churners
    are dealt to tasks before they are repeated, so all cores score and no
    repeated row moves again to be ranked.
    """
    columns = [c for c in BUSINESS_COLUMNS if c not in (ID_COL, TARGET)]
    typical = typical_values(customers, columns)
    # The median of whole numbers can lie between two of them.
    kinds = {c: "string" if business_type(c).typeName() == "string" else "double" for c in columns}
    changed = [F.struct(F.lit(place).alias("place"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
                        *[(F.lit(typical[c]) if c == column else F.col(c)).cast(kinds[c]).alias(c) for c in columns])
               for place, column in enumerate(columns)]
    at_risk = score(fitted, customers, tuple(columns)).where("predicted_churn = 1")
    at_risk = spread_evenly(at_risk, customers.count() * len(columns), DRIVER_ROWS_PER_TASK)
    variants = (at_risk.select(ID_COL, F.col("actual_churn").alias(TARGET), F.col("churn_probability").alias("own"), F.inline(F.array(*changed)))
                .withColumns({"TenureGroup": stage_label("Tenure"), "IsMobileLogin": mobile_login_flag("PreferredLoginDevice")}))
    effects = (score(fitted, variants, ("own", "place", "column_name", "value"))
               .withColumn("effect", F.col("own") - F.col("churn_probability")))
    strongest = Window.partitionBy(ID_COL).orderBy(F.desc("effect"), "place")
    return effects.select(ID_COL, "column_name", "value", F.col("own").alias("churn_probability"), "effect",
                          F.row_number().over(strongest).cast("bigint").alias("effect_rank"))
