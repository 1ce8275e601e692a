"""Quality reports and segment reports: edge cases and goldens rebuilt from counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnscope.operators import quality, segments
from churnscope.schema import CLEANED_SCHEMA

# Users / churned per lifecycle stage and complaint flag of a known
# 5,630-customer table, expanded back into rows below.
CROSS_COUNTS = {
    ("新用户", 0): (314, 133), ("新用户", 1): (194, 139),
    ("0-6个月", 0): (1177, 189), ("0-6个月", 1): (465, 236),
    ("7-12个月", 0): (1178, 75), ("7-12个月", 1): (406, 81),
    ("13-24个月", 0): (1053, 43), ("13-24个月", 1): (414, 52),
    ("24个月以上", 0): (304, 0), ("24个月以上", 1): (125, 0),
}
STAGE_TENURE = {"新用户": 0.0, "0-6个月": 3.0, "7-12个月": 9.0, "13-24个月": 18.0,
                "24个月以上": 30.0}


def expanded_customers(spark):
    """One row per customer of the known cross table."""
    rows = []
    cid = 0
    for (stage, complain), (users, churned) in CROSS_COUNTS.items():
        for i in range(users):
            cid += 1
            rows.append((cid, 1 if i < churned else 0, STAGE_TENURE[stage], "Computer", 1, 10.0,
                         "UPI", "Male", 3.0, 3, "Fashion", 3, "Single", 2, complain, 12.0, 1.0,
                         2.0, 4.0, 150.0, stage, 0))
    return spark.createDataFrame(rows, CLEANED_SCHEMA)


def test_golden_overall_and_segment_rates(spark):
    df = expanded_customers(spark)
    metrics = {r["metric"]: r["value"] for r in segments.overall_metrics(df).collect()}
    assert metrics["users"] == 5630 and metrics["churned"] == 948
    assert abs(metrics["churn_rate"] - 0.16838365896980462) < 1e-8
    seg = {r["segment"]: r for r in segments.segment_analysis(df).collect()}
    assert seg["新用户"]["users"] == 508 and seg["新用户"]["churned"] == 272
    assert abs(seg["新用户"]["churn_rate"] - 0.535433) < 1e-6
    assert seg["新用户"]["sort_order"] == 1 and seg["24个月以上"]["sort_order"] == 5
    cross = segments.cross_analysis(df).orderBy("rank").first()
    assert (cross["segment_1"], cross["segment_2"], cross["users"], cross["churned"]) == \
        ("新用户", "1", 194, 139)
    assert abs(cross["churn_rate"] - 0.716495) < 1e-6


def test_quartiles_interpolate_and_fences(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)],
                               "CustomerID long, x double")
    fences = quality.iqr_fences(df, ["x"])["x"]
    assert fences[:3] == (1.75, 4.75, 3.0)
    summary = quality.iqr_summary(df, ["x"]).first()
    assert (summary["lower_fence"], summary["upper_fence"]) == (-2.75, 9.25)
    assert summary["outlier_count"] == 1
    df2 = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 0, 4, 1])],
                                "CustomerID long, x double")
    # q1 = 0, q3 = 0.5, upper fence 1.25: 1 is inside, 4 is outside.
    rows = quality.iqr_outlier_rows(df2, ["x"]).collect()
    assert [r["value"] for r in rows] == [4.0]


def test_fence_value_is_not_outlier(spark):
    # Sorted 1,1,1,1,3,3,3,3,x: q1 = 1 and q3 = 3 for any x >= 3, so the upper fence is 6.
    def count(x):
        vals = [1, 1, 1, 1, 3, 3, 3, 3, x]
        df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)],
                                   "CustomerID long, x double")
        row = quality.iqr_summary(df, ["x"]).first()
        assert row["upper_fence"] == 6.0
        return row["outlier_count"]

    assert count(6) == 0
    assert count(6.5) == 1


def test_small_sample_flag_and_pivot_cells(spark):
    rows = []
    for i in range(29):
        rows.append((i, 0, 1.0, "新用户", 0))
    for i in range(30):
        rows.append((100 + i, 1, 2.0, "0-6个月", 1))
    base = spark.createDataFrame(rows, "CustomerID long, Churn long, Tenure double, "
                                       "TenureGroup string, Complain long") \
        .withColumns({"OrderCount": F.lit(1.0), "SatisfactionScore": F.lit(3)})
    flags = {r["TenureGroup"]: r["sample_flag"]
             for r in segments.tenure_complaint_cross(base).collect()}
    assert flags == {"新用户": segments.SMALL_SAMPLE, "0-6个月": segments.NORMAL_SAMPLE}
    pivot = {r["Tenure"]: r for r in segments.pivot_cross_table(base).collect()}
    assert pivot[1.0]["users_no_complaint"] == 29 and pivot[1.0]["users_complaint"] == 0
    assert pivot[1.0]["churn_rate_complaint"] is None
    assert pivot[2.0]["churn_rate_complaint"] == 1.0


def test_duplicate_reports(spark):
    rows = [(1, "a", "f1"), (1, "a", "f1"), (1, "a", "f2"), (2, None, "f1"), (2, None, "f1")]
    df = spark.createDataFrame(rows, "CustomerID long, v string, source_file string")
    dup = quality.duplicate_rows(df, ["CustomerID", "v"]).first()
    assert (dup["rows"], dup["duplicate_rows_all"], dup["duplicate_rows_business"]) == (5, 2, 3)
    keys = quality.duplicate_keys(df).first()
    assert (keys["rows"], keys["distinct_keys"], keys["duplicate_keys"],
            keys["repeated_customers"], keys["is_unique"]) == (5, 2, 3, 2, False)


def test_null_counts_rank_ties_by_position(spark):
    df = spark.createDataFrame([(None, "x", None), (1, "", None)], "a long, b string, c double")
    got = [(r["column_name"], r["null_count"], r["rank"])
           for r in quality.null_counts(df).orderBy("rank").collect()]
    assert got == [("c", 2, 1), ("a", 1, 2), ("b", 0, 3)]


def test_quality_report_and_approx_agree_on_small_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a "), (2, None), (3, "A")], "k long, s string")
    exact = {r["column_name"]: r for r in quality.quality_report(df, "before").collect()}
    approx = {r["column_name"]: r for r in quality.approx_quality_report(df).collect()}
    assert exact["s"]["distinct_count"] == 3 and exact["s"]["missing_pct"] == 25.0
    assert approx["s"]["approx_distinct_count"] == 3 and approx["k"]["missing_count"] == 0
    empty = spark.createDataFrame([], "k long")
    assert quality.quality_report(empty, "after").first()["missing_pct"] is None


def test_business_rules_nulls_never_violate(spark):
    df = spark.createDataFrame([(-1.0, None, 1.0, 0.0, -5.0), (None, None, None, None, None)],
                               "Tenure double, HourSpendOnApp double, WarehouseToHome double, "
                               "OrderCount double, CashbackAmount double")
    got = {r["rule"]: r["violations"] for r in quality.business_rule_report(df).collect()}
    assert got == {"tenure_negative": 1, "app_hours_negative": 0, "distance_negative": 0,
                   "orders_not_positive": 1, "cashback_negative": 1}


def test_results_do_not_depend_on_partitioning(spark):
    df = expanded_customers(spark)
    a = segments.tenure_analysis(df)
    b = segments.tenure_analysis(df.repartition(7, "Churn"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_reconciliation_sees_a_missing_segment(spark):
    from churnscope.operators import quality

    cleaned = spark.range(10).toDF("CustomerID")
    whole = spark.createDataFrame([("a", 4), ("b", 6)], "segment string, users long")
    metrics = spark.createDataFrame([("users", 10.0), ("churned", 2.0), ("churn_rate", 0.2)], "metric string, value double")
    report = quality.reconcile_totals(cleaned, whole.limit(1), whole, metrics)
    assert {r["check"]: r["passed"] for r in report.collect()} == {
        "segment_users_total": False, "cross_users_total": True, "churn_rate_consistent": True}


def test_survival_by_month(spark):
    rows = [(0, 1.0, 1), (0, 1.0, 0), (0, 2.0, 1), (0, 5.0, 0), (0, None, 1), (0, float("nan"), 1), (0, -1.0, 1), (1, 0.0, 1), (None, 1.0, 1)]
    customers = spark.createDataFrame(rows, "Complain bigint, Tenure double, Churn bigint")
    got = [tuple(r) for r in segments.customer_survival(customers).orderBy("Complain", "Tenure").collect()]
    assert got == [(0, 1.0, 4, 1, 1, 0.75), (0, 2.0, 2, 1, 0, 0.375), (0, 5.0, 1, 0, 1, 0.375), (1, 0.0, 1, 1, 0, 0.0)]
