"""Churn KPIs, segment reports, cross tables, pivots and chart series.

Each report is one grouped aggregate over the profile table.  Whole-table
totals that a report divides by are computed in the same aggregate (as the
sum of per-group row counts, nulls included), so no report needs a second scan.
Ranks are ``row_number`` windows over the grouped result, whose size is the
number of segments, not the number of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import round_half_even
from churnscope.functions.stages import stage_label_of, stage_order, stage_order_of_label
from churnscope.schema import BUSINESS_COLUMNS

# Complaint status labels: no complaint, complained.
COMPLAINT_STATUS = {0: "无投诉", 1: "有投诉"}
# Customer status labels: retained, churned.
CHURN_STATUS = {0: "未流失", 1: "已流失"}
# Small-sample flags of the lifecycle-by-complaint report: small, normal.
SMALL_SAMPLE, NORMAL_SAMPLE = "小样本", "正常样本"
# Small-sample flags of the cross report: small, sufficient to observe.
CROSS_SMALL, CROSS_OK = "小样本", "可观察"
MIN_SAMPLE = 30

# Dimensions a topic segment report may group on.
SEGMENT_DIMENSIONS = ["TenureGroup", "Complain", "SatisfactionScore", "PreferedOrderCat",
                      "PreferredPaymentMode", "CityTier", "PreferredLoginDevice"]
# Dimensions a cross report may pair.
CROSS_DIMENSIONS = ["TenureGroup", "Complain", "PreferedOrderCat", "CityTier",
                    "PreferredLoginDevice"]
# Dimensions of the profile distribution report.
DISTRIBUTION_DIMENSIONS = ["TenureGroup", "PreferedOrderCat", "PreferredPaymentMode",
                           "PreferredLoginDevice", "CityTier"]


def _label_map(mapping: dict[int, str], c: str) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = F.col(c) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def _rank(*order: Column) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("bigint")


def _whole() -> Window:
    return Window.partitionBy()


def lifecycle_risk_report(raw: DataFrame) -> DataFrame:
    """Churn per lifecycle stage on raw rows, null tenure filled by its median."""
    median = raw.agg(F.median("Tenure")).first()[0]
    tenure = F.col("Tenure") if median is None else F.coalesce(F.col("Tenure"), F.lit(median))
    staged = raw.select(stage_order(tenure).alias("stage_order"), "Churn")
    return (staged.filter(F.col("stage_order").isNotNull())
            .groupBy("stage_order")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count_if(F.col("Churn") == 1).alias("churned"),
                 F.avg("Churn").alias("churn_rate"))
            .select("stage_order", stage_label_of("stage_order").alias("stage"),
                    "users", "churned", "churn_rate"))


def overall_metrics(cleaned: DataFrame) -> DataFrame:
    """Eleven headline KPIs in long (metric, value) form."""
    agg = cleaned.agg(
        F.count(F.lit(1)).cast("double").alias("users"),
        F.count_distinct("CustomerID").cast("double").alias("distinct_users"),
        F.sum("Churn").cast("double").alias("churned"),
        F.avg("OrderCount").alias("avg_orders"),
        F.avg("CouponUsed").alias("avg_coupons"),
        F.avg("CashbackAmount").alias("avg_cashback"),
        F.avg("HourSpendOnApp").alias("avg_app_hours"),
        F.avg("SatisfactionScore").alias("avg_satisfaction"),
        F.avg("DaySinceLastOrder").alias("avg_days_since_order"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned"), F.col("users")))
    # The median has an aggregate of its own: beside the distinct count it would
    # keep one buffer for each customer.
    median = cleaned.agg(F.median("OrderCount").cast("double").alias("value"))
    names = ["users", "distinct_users", "churned", "churn_rate", "avg_orders", "avg_coupons",
             "avg_cashback", "avg_app_hours", "avg_satisfaction", "avg_days_since_order"]
    means = agg.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
        for n in names])))
    return means.unionByName(median.select(F.lit("median_orders").alias("metric"), "value"))


def tenure_analysis(cleaned: DataFrame) -> DataFrame:
    """Per lifecycle stage: distinct users, churned, rate, mean orders, cashback, recency."""
    return (cleaned.filter(F.col("TenureGroup").isNotNull())
            .groupBy("TenureGroup")
            .agg(F.count_distinct("CustomerID").alias("users"),
                 F.sum("Churn").alias("churned"),
                 F.avg("Churn").alias("churn_rate"),
                 F.avg("OrderCount").alias("avg_orders"),
                 F.avg("CashbackAmount").alias("avg_cashback"),
                 F.avg("DaySinceLastOrder").alias("avg_days_since_order"))
            .select("TenureGroup", stage_order_of_label("TenureGroup").alias("tenure_stage"),
                    "users", "churned", "churn_rate", "avg_orders", "avg_cashback",
                    "avg_days_since_order"))


def complaint_analysis(cleaned: DataFrame) -> DataFrame:
    """Customers with and without complaints compared."""
    return (cleaned.filter(F.col("Complain").isNotNull())
            .groupBy("Complain")
            .agg(F.count_distinct("CustomerID").alias("users"),
                 F.sum("Churn").alias("churned"),
                 F.avg("Churn").alias("churn_rate"),
                 F.avg("SatisfactionScore").alias("avg_satisfaction"),
                 F.avg("OrderCount").alias("avg_orders"))
            .select("Complain", _label_map(COMPLAINT_STATUS, "Complain").alias("complaint_status"),
                    "users", "churned", "churn_rate", "avg_satisfaction", "avg_orders"))


def category_analysis(cleaned: DataFrame) -> DataFrame:
    """Per preferred order category: users, churn rate, means and share of all rows."""
    grouped = (cleaned.groupBy("PreferedOrderCat")
               .agg(F.count(F.lit(1)).alias("__rows"),
                    F.count_distinct("CustomerID").alias("users"),
                    F.avg("Churn").alias("churn_rate"),
                    F.avg("OrderCount").alias("avg_orders"),
                    F.avg("CouponUsed").alias("avg_coupons"),
                    F.avg("CashbackAmount").alias("avg_cashback"))
               .withColumn("__total", F.sum("__rows").over(_whole())))
    kept = grouped.filter(F.col("PreferedOrderCat").isNotNull())
    return kept.select(
        "PreferedOrderCat", "users", "churn_rate", "avg_orders", "avg_coupons", "avg_cashback",
        (F.col("users") / F.col("__total")).alias("user_share"),
        _rank(F.desc_nulls_last("churn_rate"), F.desc("users"),
              F.asc("PreferedOrderCat")).alias("rank"))


def payment_analysis(cleaned: DataFrame) -> DataFrame:
    """Per payment mode: users, churn rate and means, largest first."""
    return (cleaned.filter(F.col("PreferredPaymentMode").isNotNull())
            .groupBy("PreferredPaymentMode")
            .agg(F.count_distinct("CustomerID").alias("users"),
                 F.avg("Churn").alias("churn_rate"),
                 F.avg("OrderCount").alias("avg_orders"),
                 F.avg("CouponUsed").alias("avg_coupons"),
                 F.avg("CashbackAmount").alias("avg_cashback"))
            .withColumn("rank", _rank(F.desc("users"), F.asc("PreferredPaymentMode"))))


def churn_behavior(cleaned: DataFrame) -> DataFrame:
    """Churned against retained customers."""
    return (cleaned.filter(F.col("Churn").isNotNull())
            .groupBy("Churn")
            .agg(F.count_distinct("CustomerID").alias("users"),
                 F.avg("OrderCount").alias("avg_orders"),
                 F.avg("CouponUsed").alias("avg_coupons"),
                 F.avg("CashbackAmount").alias("avg_cashback"),
                 F.avg("HourSpendOnApp").alias("avg_app_hours"),
                 F.avg("SatisfactionScore").alias("avg_satisfaction"),
                 F.avg("DaySinceLastOrder").alias("avg_days_since_order"))
            .select("Churn", _label_map(CHURN_STATUS, "Churn").alias("user_status"),
                    "users", "avg_orders", "avg_coupons", "avg_cashback", "avg_app_hours",
                    "avg_satisfaction", "avg_days_since_order"))


def check_dimension(name: str, allowed: list[str]) -> str:
    """Return ``name`` if it is one of ``allowed``, else raise ``ValueError``."""
    if name not in allowed:
        raise ValueError(f"dimension {name!r} is not one of {allowed}")
    return name


def segment_analysis(cleaned: DataFrame, dimension: str = "TenureGroup") -> DataFrame:
    """Topic segment report on one allowed dimension."""
    dim = check_dimension(dimension, SEGMENT_DIMENSIONS)
    grouped = (cleaned.filter(F.col(dim).isNotNull())
               .groupBy(dim)
               .agg(F.count(F.lit(1)).alias("users"),
                    F.sum("Churn").alias("churned"),
                    F.avg("Churn").alias("churn_rate"),
                    F.avg("OrderCount").alias("avg_orders"),
                    F.avg("SatisfactionScore").alias("avg_satisfaction"),
                    F.avg("DaySinceLastOrder").alias("avg_days_since_order")))
    if dim == "TenureGroup":
        order = stage_order_of_label(dim)
    else:
        order = _rank(F.asc(dim))
    return grouped.select(
        F.col(dim).cast("string").alias("segment"), "users", "churned", "churn_rate",
        "avg_orders", "avg_satisfaction", "avg_days_since_order",
        order.cast("bigint").alias("sort_order"))


def tenure_complaint_cross(cleaned: DataFrame) -> DataFrame:
    """Lifecycle stage by complaint flag with status label and sample flag."""
    return (cleaned.filter(F.col("TenureGroup").isNotNull() & F.col("Complain").isNotNull())
            .groupBy("TenureGroup", "Complain")
            .agg(F.count_distinct("CustomerID").alias("users"),
                 F.sum("Churn").alias("churned"),
                 F.avg("Churn").alias("churn_rate"),
                 F.avg("OrderCount").alias("avg_orders"))
            .select("TenureGroup", "Complain",
                    _label_map(COMPLAINT_STATUS, "Complain").alias("complaint_status"),
                    "users", "churned", "churn_rate", "avg_orders",
                    F.when(F.col("users") < MIN_SAMPLE, F.lit(SMALL_SAMPLE))
                    .otherwise(F.lit(NORMAL_SAMPLE)).alias("sample_flag")))


def cross_analysis(cleaned: DataFrame, dim_1: str = "TenureGroup",
                   dim_2: str = "Complain") -> DataFrame:
    """Two-dimension churn cross report ranked by churn rate."""
    a = check_dimension(dim_1, CROSS_DIMENSIONS)
    b = check_dimension(dim_2, CROSS_DIMENSIONS)
    if a == b:
        raise ValueError("cross dimensions must differ")
    grouped = (cleaned.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
               .groupBy(F.col(a).cast("string").alias("segment_1"),
                        F.col(b).cast("string").alias("segment_2"))
               .agg(F.count(F.lit(1)).alias("users"),
                    F.sum("Churn").alias("churned"),
                    F.avg("Churn").alias("churn_rate"),
                    F.avg("SatisfactionScore").alias("avg_satisfaction")))
    return grouped.select(
        "segment_1", "segment_2", "users", "churned", "churn_rate", "avg_satisfaction",
        F.when(F.col("users") < MIN_SAMPLE, F.lit(CROSS_SMALL)).otherwise(F.lit(CROSS_OK))
        .alias("sample_flag"),
        _rank(F.desc_nulls_last("churn_rate"), F.asc("segment_1"), F.asc("segment_2"))
        .alias("rank"))


def _tenure_pivot(cleaned: DataFrame) -> DataFrame:
    """One pivot giving distinct users and churn rate per Tenure and complaint flag."""
    return (cleaned.filter(F.col("Tenure").isNotNull())
            .groupBy("Tenure")
            .pivot("Complain", [0, 1])
            .agg(F.count_distinct("CustomerID").alias("users"), F.avg("Churn").alias("rate")))


def pivot_cross_table(cleaned: DataFrame) -> DataFrame:
    """Tenure by complaint: user counts (empty 0) and churn rates (empty null)."""
    p = _tenure_pivot(cleaned)
    return p.select(
        "Tenure",
        F.coalesce(F.col("0_users"), F.lit(0)).cast("bigint").alias("users_no_complaint"),
        F.coalesce(F.col("1_users"), F.lit(0)).cast("bigint").alias("users_complaint"),
        F.col("0_rate").alias("churn_rate_no_complaint"),
        F.col("1_rate").alias("churn_rate_complaint"))


def pivot_user_count(cleaned: DataFrame) -> DataFrame:
    """Distinct users per Tenure and complaint flag; empty cells 0."""
    return pivot_cross_table(cleaned).select("Tenure", "users_no_complaint", "users_complaint")


def pivot_churn_rate(cleaned: DataFrame) -> DataFrame:
    """Churn rate per Tenure and complaint flag; empty cells null."""
    return pivot_cross_table(cleaned).select("Tenure", "churn_rate_no_complaint",
                                             "churn_rate_complaint")


def profile_distribution(cleaned: DataFrame,
                         dimensions: list[str] | None = None) -> DataFrame:
    """Count and share of rows per value of several dimensions, nulls kept."""
    dims = DISTRIBUTION_DIMENSIONS if dimensions is None else dimensions
    long = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dims])))
    grouped = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy("dimension"))
    return grouped.select("dimension", "value", "users", (F.col("users") / total).alias("share"))


def stage_churn_series(chart_input: DataFrame) -> DataFrame:
    """Churn percentage per lifecycle stage of gap-filled chart rows."""
    return (chart_input.select(stage_order("Tenure").alias("stage_order"), "Churn")
            .filter(F.col("stage_order").isNotNull())
            .groupBy("stage_order")
            .agg((F.avg("Churn") * F.lit(100.0)).alias("churn_pct"))
            .select(stage_label_of("stage_order").alias("stage"), "stage_order", "churn_pct"))


def tenure_trend_series(chart_input: DataFrame) -> DataFrame:
    """Churn percentage per tenure month and complaint flag."""
    return (chart_input.filter(F.col("Complain").isNotNull())
            .groupBy("Tenure", "Complain")
            .agg((F.avg("Churn") * F.lit(100.0)).alias("churn_pct")))


def category_share_series(cleaned: DataFrame) -> DataFrame:
    """Count and percentage (1 decimal) of rows per non-null category."""
    grouped = (cleaned.filter(F.col("PreferedOrderCat").isNotNull())
               .groupBy("PreferedOrderCat").agg(F.count(F.lit(1)).alias("users")))
    total = F.sum("users").over(_whole())
    return grouped.select("PreferedOrderCat", "users",
                          round_half_even(F.lit(100.0) * F.col("users") / total, 1).alias("pct"))


def scatter_density_grid(cleaned: DataFrame, order_step: float = 1.0,
                         cashback_step: float = 25.0) -> DataFrame:
    """Occupied cells of an order-count by cashback grid, split by churn."""
    return (cleaned.filter(F.col("OrderCount").isNotNull() & F.col("CashbackAmount").isNotNull()
                           & F.col("Churn").isNotNull())
            .groupBy(F.floor(F.col("OrderCount") / F.lit(float(order_step))).cast("bigint")
                     .alias("order_bin"),
                     F.floor(F.col("CashbackAmount") / F.lit(float(cashback_step))).cast("bigint")
                     .alias("cashback_bin"),
                     "Churn")
            .agg(F.count(F.lit(1)).alias("points")))


def stage_churn_by_month(profiles: DataFrame, tenure_median: float | None) -> DataFrame:
    """Churn per extraction month and lifecycle stage of the delivered snapshots.

    Snapshots delivered twice count once (full-row dedupe over the business
    columns and the extraction time); a missing tenure takes ``tenure_median``.
    """
    rows = profiles.select(*BUSINESS_COLUMNS, "extracted_at").dropDuplicates()
    tenure = F.col("Tenure") if tenure_median is None else F.coalesce(
        F.col("Tenure"), F.lit(float(tenure_median)))
    staged = rows.select(F.date_trunc("month", "extracted_at").alias("month"),
                         stage_order(tenure).alias("stage_order"), "Churn")
    return (staged.filter(F.col("stage_order").isNotNull() & F.col("month").isNotNull())
            .groupBy("month", "stage_order")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.count_if(F.col("Churn") == 1).alias("churned"),
                 F.avg("Churn").alias("churn_rate"))
            .select("month", "stage_order", stage_label_of("stage_order").alias("stage"),
                    "snapshots", "churned", "churn_rate"))


def customer_survival(customers: DataFrame) -> DataFrame:
    """Estimated share of customers still there after each month, with and without a complaint (Kaplan-Meier).

    A customer was observed for ``Tenure`` months and left at its end if
    ``Churn`` is 1; the others may leave later.  Missing and negative tenures
    are left out.  Windows run over one row per complaint flag and month.
    """
    known = customers.filter((F.col("Tenure") >= 0) & ~F.isnan("Tenure") & F.col("Complain").isNotNull())
    months = known.groupBy("Complain", "Tenure").agg(F.count_if(F.col("Churn") == 1).alias("churned"), F.count_if(F.col("Churn") == 0).alias("retained"))
    by_month = Window.partitionBy("Complain").orderBy("Tenure")
    later = by_month.rowsBetween(0, Window.unboundedFollowing)
    at_risk = months.withColumn("at_risk", F.sum(F.col("churned") + F.col("retained")).over(later))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("Complain", "Tenure", "at_risk", "churned", "retained", stayed.alias("survival"))
