"""Reports on a few rows, against values worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from churnscope.operators import dashboard, features, listings, models, quality, segments
from churnscope.schema import CLEANED_SCHEMA, LISTING_SCHEMA
from tests.conftest import assert_same_rows

NEW, SECOND_HALF = "新用户", "7-12个月"
COLUMNS = ["CustomerID", "Churn", "Tenure", "TenureGroup", "Complain", "PreferedOrderCat", "PreferredPaymentMode", "OrderCount",
           "CouponUsed", "CashbackAmount", "HourSpendOnApp", "SatisfactionScore", "DaySinceLastOrder"]
CUSTOMERS = [
    (1, 1, 0.0, NEW, 1, "Fashion", "UPI", 1.0, 0.0, 100.0, 2.0, 5, 1.0),
    (2, 0, 0.0, NEW, 0, "Fashion", "UPI", 3.0, 2.0, 200.0, 3.0, 3, 3.0),
    (3, 0, 10.0, SECOND_HALF, 0, "Fashion", "COD", 4.0, 1.0, 120.0, 1.0, 1, 5.0),
    (4, 1, 10.0, SECOND_HALF, 1, "Mobile", "UPI", 2.0, 1.0, 130.0, 4.0, 2, 7.0),
    (4, 0, 10.0, SECOND_HALF, 1, "Mobile", "COD", 6.0, 3.0, 170.0, 2.0, 4, 9.0),
    (5, 0, None, None, None, None, None, None, None, 50.0, None, None, None),
]
LISTINGS = [(1, "A", 1000.0, "广东"), (2, "A", 3000.0, "广东"), (3, "A", 2000.0, "江苏"), (4, "B", 5000.0, "广东"),
            (5, "B", None, "江苏"), (6, None, 999.0, "广东"), (7, "B", 100.0, " 广东")]


@pytest.fixture(scope="module")
def customers(spark):
    """Six rows of five customers; the last one has gaps wherever a gap can be."""
    rows = [dict(zip(COLUMNS, row)) for row in CUSTOMERS]
    return spark.createDataFrame([tuple(row.get(name) for name in CLEANED_SCHEMA.names) for row in rows], CLEANED_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    day = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, category, None, "t", price, province, None, "s", day) for i, category, price, province in LISTINGS], LISTING_SCHEMA)


def same(df, expected: list[tuple]) -> None:
    """The rows of ``df`` in any order, numbers to nine digits."""
    assert_same_rows([tuple(row) for row in df.collect()], expected)


def test_lifecycle_stages(customers):
    same(segments.tenure_analysis(customers), [(NEW, 1, 2, 1, 1 / 2, 2.0, 150.0, 2.0), (SECOND_HALF, 3, 2, 1, 1 / 3, 4.0, 140.0, 7.0)])


def test_complaints(customers):
    same(segments.complaint_analysis(customers), [(0, "无投诉", 2, 0, 0.0, 2.0, 3.5), (1, "有投诉", 2, 2, 2 / 3, 11 / 3, 3.0)])


def test_categories_share_all_rows(customers):
    same(segments.category_analysis(customers), [("Mobile", 1, 1 / 2, 4.0, 2.0, 150.0, 1 / 6, 1), ("Fashion", 3, 1 / 3, 8 / 3, 1.0, 140.0, 3 / 6, 2)])


def test_payment_modes(customers):
    same(segments.payment_analysis(customers), [("UPI", 3, 2 / 3, 2.0, 1.0, 430 / 3, 1), ("COD", 2, 0.0, 5.0, 2.0, 145.0, 2)])


def test_churned_against_retained(customers):
    same(segments.churn_behavior(customers), [(0, "未流失", 4, 13 / 3, 2.0, 135.0, 2.0, 8 / 3, 17 / 3), (1, "已流失", 2, 1.5, 0.5, 115.0, 3.0, 3.5, 4.0)])


def test_distribution_keeps_gaps(customers):
    same(segments.profile_distribution(customers, ["PreferedOrderCat", "TenureGroup"]), [
        ("PreferedOrderCat", "Fashion", 3, 3 / 6), ("PreferedOrderCat", "Mobile", 2, 2 / 6), ("PreferedOrderCat", None, 1, 1 / 6),
        ("TenureGroup", NEW, 2, 2 / 6), ("TenureGroup", SECOND_HALF, 3, 3 / 6), ("TenureGroup", None, 1, 1 / 6)])


def test_chart_series(customers):
    same(segments.stage_churn_series(customers), [(NEW, 1, 50.0), (SECOND_HALF, 3, 100 / 3)])
    trend = {(r.Tenure, r.Complain): r.churn_pct for r in segments.tenure_trend_series(customers).collect()}
    assert trend == {(0.0, 0): 0.0, (0.0, 1): 100.0, (10.0, 0): 0.0, (10.0, 1): 50.0}
    same(segments.category_share_series(customers), [("Fashion", 3, 60.0), ("Mobile", 2, 40.0)])
    same(segments.scatter_density_grid(customers, order_step=5, cashback_step=100), [(0, 1, 1, 2), (0, 2, 0, 1), (0, 1, 0, 1), (1, 1, 0, 1)])


def test_riskiest_stage_in_words(spark):
    stages = spark.createDataFrame([(NEW, 0.5354, 1), (SECOND_HALF, 0.1, 3), ("24个月以上", None, 5)], "segment string, churn_rate double, sort_order long")
    row = dashboard.risk_insight(stages).first()
    assert (row.stage, row.churn_rate, row.insight) == (NEW, 0.5354, "新用户的流失率最高，为53.5%。这是一项描述性观察，不能直接解释流失原因。")


def test_price_summaries(products):
    same(listings.category_price_summary(products), [("B", 3, 2550.0, 2550.0, 1), ("A", 3, 2000.0, 2000.0, 2)])
    same(listings.province_comparison(products), [("广东", 4, 2499.75, 2000.0), ("江苏", 2, 2000.0, 2000.0)])


def test_listing_filters_and_slices(products):
    assert listings.filter_in_count(products).first() == ("浙江,江苏", 2)
    assert listings.filter_in_count(products, ["广东"]).first().listings == 4
    same(listings.listing_slice(products, 1, 2), [(1, 2, "A", 3000.0), (2, 3, "A", 2000.0)])
    assert listings.listing_slice(products, 7, 9).count() == 0


def test_top_listings(products):
    assert [(r["rank"], r.product_id) for r in listings.top_priced_listings(products).orderBy("rank").collect()] == [(1, 4), (2, 2), (3, 1)]
    assert [r.product_id for r in listings.top_priced_listings(products, k=1).collect()] == [4]
    same(listings.top_categories_per_province(products, k=1), [("广东", 1, "A", 2), ("江苏", 1, "A", 1)])


def test_overview_and_statistics(spark):
    table = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "k long, x double")
    same(quality.table_overview(table), [(1, "k", "bigint", 5, 5), (2, "x", "double", 4, 5)])
    found = {r.statistic: r.value for r in quality.describe_numeric(table, "x").collect()}
    assert found == {"count": 4.0, "mean": 4.0, "std": 4.08, "min": 1.0, "p25": 1.75, "p50": 2.5, "p75": 4.75, "max": 10.0}


def test_feature_roles(customers):
    roles = {r.feature: (r.dtype, r.role, r.action) for r in features.feature_schema(
        customers.select("CustomerID", "Churn", "TenureGroup", "Gender", "CityTier", "Tenure")).collect()}
    assert roles == {"CustomerID": ("bigint", "identifier", "drop"), "Churn": ("bigint", "target", "separate"),
                     "TenureGroup": ("string", "derived_feature", "candidate"), "Gender": ("string", "categorical_feature", "one_hot"),
                     "CityTier": ("bigint", "numeric_feature", "numeric_pipeline"), "Tenure": ("double", "numeric_feature", "numeric_pipeline")}


def test_prior_baseline(customers):
    rows = models.prior_baseline(customers.where("CustomerID <= 2"), 0.25).collect()
    assert {(r.CustomerID, r.actual_churn, r.predicted_churn, r.churn_probability) for r in rows} == {(1, 1, 0, 0.25), (2, 0, 0, 0.25)}
