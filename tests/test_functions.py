"""Column expressions: rounding, display text, stages, bins and question routing."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnscope.functions.numeric import (fixed_text, percent_text, round_half_even, safe_ratio,
                                          thousands_text)
from churnscope.functions.stages import (STAGE_LABELS, mobile_login_flag, stage_label,
                                         stage_order, tenure_bin)
from churnscope.functions.text import route_intent
from churnscope.operators.listings import sales_buyers


def _one(spark, values, expr, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_half_even_matches_numpy_style(spark):
    assert _one(spark, [0.125, 2.675, 1.005, -0.125, None], lambda c: round_half_even(c, 2)) == \
        [0.12, 2.68, 1.0, -0.12, None]


def test_fixed_and_percent_text(spark):
    assert _one(spark, [0.125, 2.675, 2.9611], lambda c: fixed_text(c, 2)) == \
        ["0.12", "2.67", "2.96"]
    assert _one(spark, [0.16838365896980462, 0.0, 1.0], lambda c: percent_text(c, 1)) == \
        ["16.8%", "0.0%", "100.0%"]
    assert _one(spark, [5630.0, 948.0, 1234567.0], thousands_text) == \
        ["5,630", "948", "1,234,567"]


def test_safe_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [0.0, 0.25, 0.0]


def test_stage_edges(spark):
    assert _one(spark, [0.0, 6.0, 6.5, 12.0, 24.0, 25.0, -1.0, None], stage_order) == \
        [1, 2, 3, 3, 4, 5, None, None]
    labels = _one(spark, [0.0, 3.0, 7.0, 13.0, 30.0], stage_label)
    assert labels == STAGE_LABELS


def test_tenure_bin_right_closed(spark):
    assert _one(spark, [0.0, 10.0, 10.5, 100.0, 101.0, -3.0, None], tenure_bin) == \
        [None, "0-10月", "10-20月", "60月以上", None, None, None]


def test_mobile_flag(spark):
    assert _one(spark, ["Mobile Phone", "Phone", "mobile phone", None], mobile_login_flag,
                "string") == [1, 0, 0, 0]


def test_route_intent_precedence_and_normalisation(spark):
    # Questions made up for the test.
    cases = {
        "系统中有多少用户？": "users",
        "新用户流失率": "churn",
        "流　失率是多少": "fallback",
        "  总用户有几位  ": "users",
        "　用户数　": "users",
        "用户 数": "users",
        "哪个品类最受欢迎？": "category",
        "高风险用户在哪个任期": "lifecycle",
        "大家一般下单几次？": "orders",
        "CHURN rate please": "fallback",
        "你好": "fallback",
        "": "invalid",
        "   ": "invalid",
        "　": "invalid",
        None: "invalid",
    }
    got = _one(spark, list(cases), route_intent, "string")
    assert got == list(cases.values())


def test_sales_text_to_buyers(spark):
    got = _one(spark, ["750人付款", "1.2万+人付款", "3万人付款", "12.5万+人付款", "abc", None,
                       " 750人付款"], sales_buyers, "string")
    assert got == [750, 12000, 30000, 125000, None, None, None]


def test_percent_text_rounds_the_exact_ratio(spark):
    from churnscope.functions.numeric import percent_text
    from churnscope.operators.dashboard import _py_percent

    ratios = {1 / 80: "1.3%", 0.16838: "16.8%", 0.0: "0.0%", 1.0: "100.0%", 12.5: "1250.0%"}
    rows = spark.createDataFrame([(r,) for r in ratios], "r double")
    assert {x.r: x.t for x in rows.select("r", percent_text("r").alias("t")).collect()} == ratios
    assert {r: _py_percent(r) for r in ratios} == ratios
