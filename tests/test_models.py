"""Split, features, metrics, ranking and model invariants."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.operators import features as feat
from churnscope.operators import models
from churnscope.operators.ranking import global_rank
from churnscope.schema import CLEANED_SCHEMA
from churnscope.plans import modelling
from churnscope.sources.tables import output_root

# Known confusion counts of four models on a 1,126-customer test split:
# (tn, fp, fn, tp).
CONFUSION = {
    "baseline": (936, 0, 190, 0),
    "logistic_regression": (747, 189, 33, 157),
    "decision_tree": (713, 223, 28, 162),
    "random_forest": (820, 116, 27, 163),
}
# The (accuracy, precision, recall) those counts give, to four decimals.
EXPECTED = {
    "baseline": (0.8313, 0.0, 0.0),
    "logistic_regression": (0.8028, 0.4538, 0.8263),
    "decision_tree": (0.7771, 0.4208, 0.8526),
    "random_forest": (0.8730, 0.5842, 0.8579),
}


def test_split_quotas_largest_remainder():
    assert feat.split_quotas({0: 4682, 1: 948}) == {0: 936, 1: 190}
    q = feat.split_quotas({0: 7, 1: 3})
    assert sum(q.values()) == 2
    assert feat.split_quotas({0: 0}) == {0: 0}


def _customers(spark, n=2000):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "CustomerID long, Churn long")


def test_stratified_split_exact_and_partition_independent(spark):
    df = _customers(spark)
    a = feat.stratified_split(df)
    sizes = {(r["split"], r["Churn"]): r["count"]
             for r in a.groupBy("split", "Churn").count().collect()}
    assert sizes[("test", 0)] == 320 and sizes[("test", 1)] == 80
    assert sizes[("train", 0)] == 1280 and sizes[("train", 1)] == 320
    b = feat.stratified_split(df.repartition(13).orderBy(F.rand(7)))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    c = feat.stratified_split(df, seed=7)
    assert not a.exceptAll(c).isEmpty()


def test_rule_classifier_worked_example(spark):
    # (id, Tenure, Complain, Churn) of a six-customer worked example.
    rows = [(1, 1.0, 1, 1), (2, 24.0, 0, 0), (3, 3.0, 0, 1), (4, 18.0, 1, 0), (5, 2.0, 1, 1),
            (6, 30.0, 0, 0), (7, None, 1, 0)]
    df = spark.createDataFrame(rows, "CustomerID long, Tenure double, Complain long, Churn long")
    out = {r["CustomerID"]: r for r in models.rule_classifier(df).collect()}
    assert [i for i, r in out.items() if r["predicted_churn"] == 1] == [1, 5]
    assert sum(1 for i in range(1, 7) if out[i]["prediction_correct"]) == 5


def _expanded_scores(spark):
    rows = []
    for model, (tn, fp, fn, tp) in CONFUSION.items():
        rows += [(model, 0, 0)] * tn + [(model, 0, 1)] * fp + [(model, 1, 0)] * fn \
            + [(model, 1, 1)] * tp
    return spark.createDataFrame(rows, "model string, actual_churn long, predicted_churn long")


def test_metrics_rebuilt_from_known_confusion(spark):
    scored = _expanded_scores(spark)
    conf = {r["model"]: r for r in models.confusion_summary(scored).collect()}
    assert conf["logistic_regression"]["total"] == 1126
    got = {r["model"]: r for r in models.model_comparison(scored).collect()}
    for name, (acc, prec, rec) in EXPECTED.items():
        assert round(got[name]["accuracy"], 4) == acc
        assert round(got[name]["precision"], 4) == prec
        assert round(got[name]["churn_recall"], 4) == rec
    assert got["baseline"]["predicted_churn_count"] == 0
    chosen = models.select_model(models.model_comparison(scored)).first()
    assert chosen["model"] == "random_forest"
    named = models.select_model(models.model_comparison(scored), "decision_tree").first()
    assert named["model"] == "decision_tree"
    with pytest.raises(ValueError):
        models.select_model(models.model_comparison(scored), "baseline")


def test_balanced_weights_law(spark):
    df = _customers(spark, 100)
    w = {r["Churn"]: r for r in models.balanced_class_weights(df).collect()}
    assert w[1]["train_rows"] * w[1]["weight"] == pytest.approx(50.0)
    assert w[0]["train_rows"] * w[0]["weight"] == pytest.approx(50.0)


def test_preprocessing_unseen_category_and_constant_column(spark):
    prep = feat.Preprocessing(
        medians={c: 1.0 for c in feat.NUMERIC_FEATURES},
        means={c: 1.0 for c in feat.NUMERIC_FEATURES},
        stds={c: 0.0 for c in feat.NUMERIC_FEATURES},
        modes={c: "a" for c in feat.CATEGORICAL_FEATURES},
        vocab={c: ["a", "it's"] for c in feat.CATEGORICAL_FEATURES})
    cols = {c: F.lit(1.0) for c in feat.NUMERIC_FEATURES}
    cols.update({c: F.lit("unseen") for c in feat.CATEGORICAL_FEATURES})
    cols["Gender"] = F.lit("it's")
    cols["MaritalStatus"] = F.lit(None).cast("string")
    df = spark.range(1).withColumns(cols)
    out = prep.pipeline().transform(df).select(F.col(feat.FEATURES_VECTOR)).first()[0].toArray()
    names = prep.feature_names
    assert len(out) == len(names) == 14 + 2 * 6
    assert all(v == 0.0 for v in out[:14])
    values = dict(zip(names, out))
    assert values["cat__Gender_it's"] == 1.0
    assert values["cat__MaritalStatus_a"] == 1.0
    assert values["cat__PreferredLoginDevice_a"] == 0.0
    assert values["cat__PreferredLoginDevice_it's"] == 0.0


def test_fitted_values_of_small_train_rows(spark):
    """Medians, deviations and modes worked out by hand; 10,001 categories all get an entry."""
    n = 10_001
    customers = spark.range(n).select(
        F.col("id").alias("CustomerID"), F.lit(0).alias("Churn"),
        *[F.when(F.col("id") > 0, F.col("id") % 2).cast("double").alias(c)
          for c in feat.NUMERIC_FEATURES],
        *[F.format_string("v%05d", "id").alias(c) if c == "Gender"
          else F.when(F.col("id") > 3, "b").when(F.col("id") > 0, "a").alias(c)
          for c in feat.CATEGORICAL_FEATURES])
    split = customers.select("CustomerID", F.lit("train").alias("split"))
    prep = feat.fit_preprocessing(customers, split)
    # 5,000 zeros and 5,000 ones: the median is 0.5, which also fills the one gap.
    assert prep.medians["Tenure"] == prep.means["Tenure"] == 0.5
    assert prep.stds["Tenure"] == pytest.approx(math.sqrt(0.25 * (n - 1) / n))
    assert prep.modes["MaritalStatus"] == "b" and prep.modes["Gender"] == "v00000"
    assert prep.vocab["MaritalStatus"] == ["a", "b"] and len(prep.vocab["Gender"]) == n
    last = prep.pipeline().transform(customers.filter(F.col("CustomerID") == n - 1)).first()
    values = dict(zip(prep.feature_names, last[feat.FEATURES_VECTOR].toArray()))
    assert values["cat__Gender_v10000"] == 1.0 and values["cat__Gender_v00000"] == 0.0


def test_global_rank_matches_window(spark):
    rows = [(i, float((i * 37) % 11) / 10.0) for i in range(500)]
    df = spark.createDataFrame(rows, "CustomerID long, p double")
    order = [F.desc("p"), F.asc("CustomerID")]
    got = global_rank(df, order, partitions=5).select("CustomerID", "rank")
    want = df.select("CustomerID", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_feature_matrix_check_flags_bad_rows(spark):
    rows = [(1, "train", 0, [1.0, 2.0]), (2, "test", 1, [1.0]), (3, "test", 0, [float("nan"), 1.0])]
    df = spark.createDataFrame(rows, "CustomerID long, split string, Churn long, "
                                     "features array<double>")
    r = feat.feature_matrix_check(df).first()
    assert (r["rows"], r["width"], r["wrong_width_rows"], r["non_finite_values"], r["passed"]) == \
        (3, 2, 1, 1, False)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(1, 100_000), min_size=1, max_size=6))
def test_split_quotas_property(counts):
    n = sum(counts.values())
    quotas = feat.split_quotas(counts)
    assert sum(quotas.values()) == math.ceil(round(0.2 * n, 9))
    for c, k in counts.items():
        share = sum(quotas.values()) * k / n
        assert math.floor(share) <= quotas[c] <= math.floor(share) + 1
        assert 0 <= quotas[c] <= k


def test_named_features_keep_their_place(spark):
    """Names that differ only in case stay apart in both forms."""
    matrix = spark.createDataFrame([(7, [0.5, 1.0, 0.0])], "CustomerID long, features array<double>")
    names = ["num__Tenure", "cat__Gender_male", "cat__Gender_Male"]
    rows = feat.named_values(matrix, names).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(7, i + 1, n, v) for i, (n, v) in
                                        enumerate(zip(names, [0.5, 1.0, 0.0]))]
    wide = feat.named_matrix(matrix, names)
    assert wide.columns == ["CustomerID", "num__Tenure", "cat__Gender_male (2)",
                            "cat__Gender_Male (3)"]
    assert tuple(wide.first()) == (7, 0.5, 1.0, 0.0)


def test_folds_are_exact_and_do_not_depend_on_row_order(spark):
    rows = spark.range(1003).selectExpr("id AS CustomerID", "CAST(id % 7 = 0 AS BIGINT) AS Churn")
    folds = feat.stratified_folds(rows, 5)
    sizes = {(r["Churn"], r["fold"]): r["count"] for r in folds.groupBy("Churn", "fold").count().collect()}
    for churn, total in ((1, 144), (0, 859)):
        of_class = [sizes[churn, fold] for fold in range(5)]
        assert sum(of_class) == total and max(of_class) - min(of_class) <= 1
    again = feat.stratified_folds(rows.repartition(7).orderBy(F.rand(1)), 5)
    assert folds.exceptAll(again).isEmpty()


def _newest_model(spark, folder):
    """Folder of the newest saved model; versions sort by time."""
    versions = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{output_root(spark, folder)}/modelling/cross_validated_model")
    return max(r["path"].split("/metadata/")[0] for r in versions.filter("path LIKE '%/metadata/%' AND path NOT LIKE '%/stages/%'").select("path").collect())


def test_cross_validation_scores_the_test_split_once(spark, small_dir):
    found = {r["model"]: r for r in modelling.cross_validated_selection(spark, small_dir, folds=3).collect()}
    split = modelling.stratified_split(spark, small_dir)
    train = split.filter("split = 'train'")
    assert sorted(found) == sorted(models.LEARNED_MODELS)
    for r in found.values():
        assert (r["rows"], r["churned"]) == (train.count(), train.filter("Churn = 1").count())
        assert r["fn"] + r["tp"] == r["churned"] and r["tn"] + r["fp"] + r["churned"] == r["rows"]
        assert (r["test_recall"] is None) == (not r["selected"]) == (r["test_precision"] is None)
    selected = [r for r in found.values() if r["selected"]]
    assert selected == [min(found.values(), key=lambda r: (-r["churn_recall"], r["fp"], r["model"]))]
    saved = PipelineModel.load(_newest_model(spark, small_dir))
    test = modelling.model_customers(spark, small_dir).join(split.filter("split = 'test'").select("CustomerID"), "CustomerID")
    scored = models.score(saved, test).filter("actual_churn = 1").agg(F.avg("predicted_churn")).first()[0]
    assert scored == pytest.approx(selected[0]["test_recall"])


def test_a_campaign_reaches_the_riskiest_first(spark):
    churned = {1, 2, 4, 11}
    rows = [(i, int(i in churned), 1 - i // 2 / 10) for i in range(1, 13)]
    scored = spark.createDataFrame(rows, "CustomerID bigint, actual_churn bigint, churn_probability double")
    got = [tuple(r) for r in models.campaign_reach(scored, groups=5).orderBy("risk_group").collect()]
    assert [r[:3] for r in got] == [(1, 2, 2), (2, 2, 1), (3, 3, 0), (4, 2, 0), (5, 3, 1)]
    assert [r[5] for r in got] == [0.5, 0.75, 0.75, 0.75, 1.0]
    assert got[0][4] == pytest.approx(0.95) and got[0][6] == pytest.approx(3.0) and got[1][6] == pytest.approx(1.5)
    quiet = models.campaign_reach(scored.withColumn("actual_churn", F.lit(0))).collect()
    assert len(quiet) == 10 and all(r["reached_share"] is None and r["lift"] is None for r in quiet)
    assert models.campaign_reach(scored.limit(0)).count() == 0


class ShortTenureModel:
    """Made up for the test: new customers churn, more so with a complaint or a computer."""

    def transform(self, rows):
        p = F.expr("0.1 + 0.5 * int(TenureGroup = '新用户') + 0.25 * coalesce(Complain, 0) + 0.125 * (1 - IsMobileLogin)").cast("double")
        return rows.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def test_risk_drivers_change_one_value_at_a_time(spark):
    known = [(1, 0.0, 1, "Computer", "新用户", 0), (2, 9.0, 0, "Mobile Phone", "7-12个月", 1), (3, 10.0, 0, "Mobile Phone", "7-12个月", 1),
             (4, 0.0, None, "Mobile Phone", "新用户", 1), (5, 11.0, 0, None, "7-12个月", 0)]
    names = ["CustomerID", "Tenure", "Complain", "PreferredLoginDevice", "TenureGroup", "IsMobileLogin"]
    rows = [dict(zip(names, row)) | {"Churn": 0} for row in known]
    customers = spark.createDataFrame([tuple(row.get(c) for c in CLEANED_SCHEMA.names) for row in rows], CLEANED_SCHEMA)
    assert models.typical_values(customers, ["Tenure", "Complain", "PreferredLoginDevice", "Gender", "CityTier"]) == {
        "Tenure": 9.0, "Complain": 0.0, "PreferredLoginDevice": "Mobile Phone", "Gender": None, "CityTier": None}
    found = models.risk_drivers(ShortTenureModel(), customers).collect()
    assert len(found) == 2 * 18
    top = {(r.CustomerID, r.effect_rank): (r.column_name, r.value, round(r.effect, 9)) for r in found if r.effect > 1e-9}
    assert top == {(1, 1): ("Tenure", "0.0", 0.5), (1, 2): ("Complain", "1", 0.25), (1, 3): ("PreferredLoginDevice", "Computer", 0.125),
                   (4, 1): ("Tenure", "0.0", 0.5)}
    assert {round(r.churn_probability, 9) for r in found if r.CustomerID == 1} == {0.975}
    assert models.risk_drivers(ShortTenureModel(), customers.where("CustomerID = 2")).count() == 0


def test_forest_remembers_the_nodes_of_each_row(spark):
    assert models.make_estimator("random_forest", 10).getCacheNodeIds()


def test_fit_rows_hold_only_what_is_learned_from_and_lie_on_disk(spark):
    """Two made-up customers."""
    train = models.as_vectors(spark.createDataFrame([(1, 0, [1.0]), (2, 1, [2.0])], "CustomerID long, Churn long, features array<double>"))
    rows = models.fit_rows(train, models.balanced_class_weights(train))
    try:
        assert rows.columns == ["Churn", "features_vec", "class_weight"]
        assert rows.storageLevel.useDisk and not rows.storageLevel.useMemory
    finally:
        rows.unpersist()


def test_fit_rows_are_spread_over_all_cores_in_a_fixed_order(spark):
    """Made-up customers that all lie in one file part."""
    train = spark.range(0, 60_000, 1, 1).select(F.col("id").alias("CustomerID"), (F.col("id") % 5 == 0).cast("long").alias("Churn"),
                                                array_to_vector(F.array(F.col("id").cast("double"))).alias("features_vec"))
    weights = models.balanced_class_weights(train)
    kept = [models.fit_rows(rows, weights) for rows in (train, train.repartition(3))]
    try:
        cores = spark.sparkContext.defaultParallelism
        sizes = [r["count"] for r in kept[0].groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == cores and max(sizes) < 1.1 * 60_000 / cores
        first, again = ([r["features_vec"][0] for r in rows.collect()] for rows in kept)
        assert first == again
    finally:
        for rows in kept:
            rows.unpersist()


def test_like_customers_lie_side_by_side_for_the_fits(spark):
    """Made-up customers, whose complaints and tenure do not follow their ids."""
    names = feat.NUMERIC_FEATURES
    numbers = {"Complain": F.col("id") % 2, "Tenure": F.col("id") % 5}
    train = spark.range(60_000).select(F.col("id").alias("CustomerID"), (F.col("id") % 7 == 0).cast("long").alias("Churn"),
                                       array_to_vector(F.array(*[numbers.get(c, F.col("id")).cast("double") for c in names], F.col("id") % 3)).alias("features_vec"))
    rows = models.fit_rows(train, models.balanced_class_weights(train))
    try:
        kept = rows.select(F.spark_partition_id(), "features_vec").collect()
        alike = [(task, v[names.index("Complain")], v[names.index("Tenure")], v[len(names)]) for task, v in kept]
        assert len(alike) == 60_000 and alike == sorted(alike)
    finally:
        rows.unpersist()


def test_risk_drivers_of_one_file_are_scored_on_several_cores(spark):
    """Made-up customers that all churn."""
    known = {"Churn": F.lit(1), "Tenure": F.lit(0.0), "TenureGroup": F.lit("新用户"), "IsMobileLogin": F.lit(0), "CustomerID": F.col("id")}
    customers = spark.range(0, 200, 1, 1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CLEANED_SCHEMA.fields])
    found = models.risk_drivers(ShortTenureModel(), customers)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("CustomerID").alias("customers"), F.count("*").alias("n")).collect()
    assert len(tasks) > 1 and sum(r["customers"] for r in tasks) == 200 and all(r["n"] == 18 * r["customers"] for r in tasks)
