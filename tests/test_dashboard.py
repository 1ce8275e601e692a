"""Dashboard operators on small hand-made report rows."""

from __future__ import annotations

import json
import os
import tempfile

from churnscope.__main__ import jobs, main
from churnscope.operators import dashboard


def _metrics(spark, **values):
    base = {"users": 5630.0, "churned": 948.0, "churn_rate": 948 / 5630, "avg_orders": 2.961,
            "median_orders": 2.5}
    base.update(values)
    return spark.createDataFrame(list(base.items()), "metric string, value double")


def _categories(spark):
    rows = [("Mobile Phone", 1000, 0.27, 2.5, 1.0, 150.0, 0.2, 1),
            ("Fashion", 826, 0.15, 3.1, 2.0, 200.0, 0.15, 2),
            ("Grocery", 1000, 0.05, 4.0, 1.5, 250.0, 0.2, 3)]
    return spark.createDataFrame(rows, "PreferedOrderCat string, users bigint, churn_rate double, "
                                       "avg_orders double, avg_coupons double, "
                                       "avg_cashback double, user_share double, rank bigint")


def test_metric_cards_text(spark):
    cards = {r["card_order"]: r for r in dashboard.metric_cards(_metrics(spark)).collect()}
    assert [cards[i]["value"] for i in range(1, 5)] == ["5,630", "948", "16.8%", "2.96"]
    assert cards[3]["note"] == "用户占比"


def test_answers_use_figures_and_half_even_median(spark):
    stages = spark.createDataFrame([("新用户", 0.535433, 1), ("0-6个月", 0.26, 2)],
                                   "segment string, churn_rate double, sort_order bigint")
    picks = dashboard.riskiest_segment(stages, _categories(spark))
    got = {r["pick"]: (r["segment"], r["value"]) for r in picks.collect()}
    assert got == {"riskiest_stage": ("新用户", 0.535433),
                   "largest_category": ("Mobile Phone", 1000.0)}
    texts = dashboard.answer_texts(dashboard.answer_figures(_metrics(spark), picks))
    assert "5,630" in texts["users"]
    assert "16.8%" in texts["churn"] and "948" in texts["churn"]
    assert "Mobile Phone" in texts["category"] and "1,000" in texts["category"]
    assert texts["lifecycle"].startswith("新用户的流失率最高，为53.5%")
    assert "2.96单" in texts["orders"] and "中位数为2单" in texts["orders"]
    missing = dashboard.answer_texts(dashboard.answer_figures(
        _metrics(spark).filter("metric != 'median_orders'"), picks))
    assert missing["orders"] is None and missing["users"] is not None


def test_filter_options_and_json_records(spark):
    cats = _categories(spark)
    options = [tuple(r) for r in dashboard.category_filter_options(cats).orderBy("position")
               .collect()]
    assert options == [(0, "全部"), (1, "Mobile Phone"), (2, "Fashion"), (3, "Grocery")]
    cards = dashboard.metric_cards(_metrics(spark))
    table = dashboard.category_table(cats)
    records = {(r["feed"], r["record_no"]): json.loads(r["json"])
               for r in dashboard.dashboard_json_records(cards, table).collect()}
    assert records[("metrics", 1)] == {"label": "总用户数", "value": "5,630", "note": "人"}
    assert records[("categories", 2)] == {"category": "Fashion", "users": 826,
                                          "churn_rate": "15.0%", "avg_orders": "3.10"}


def test_json_keeps_null_fields(spark):
    cards = dashboard.metric_cards(_metrics(spark).filter("metric != 'avg_orders'"))
    table = dashboard.category_table(_categories(spark))
    rec = {(r["feed"], r["record_no"]): json.loads(r["json"])
           for r in dashboard.dashboard_json_records(cards, table).collect()}
    assert rec[("metrics", 4)]["value"] is None


def test_job_catalog_lists_plans():
    names = jobs()
    assert "clean_profiles" in names and "high_risk_scoring" in names
    assert "intent_counts_hourly" in names
    assert all(not n.startswith("_") for n in names)


def test_command_line_runs_a_job(small_dir, spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "risk")
    assert main(["lifecycle_risk_report", small_dir, "--show", "3", "--out", out]) == 0
    assert "stage_order" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "clean_profiles" in capsys.readouterr().out


def test_both_assistants_answer_each_distinct_question(spark):
    # Questions made up for the test.
    questions = spark.createDataFrame([
        ("流失 率?", "a"), ("流失率?", "a"), ("　流失率? ", None), ("流失的人", "b"), ("Hello", "a"), ("hel lo", "b"), ("平均订单", "c"),
        ("风险最高的", "c"), ("哪个品类", "c"), (" ", "a"), (None, "a")], "question string, user_name string")
    figures = {"users": "5,630", "churned": "1,948", "churn_rate": "16.8%", "category": "Fashion", "category_users": "2,050",
               "stage": "新用户", "stage_rate": "53.5%", "avg_orders": "2.96", "median_orders": "2"}
    first = dashboard.answer_texts(dashboard.first_version_figures(figures), dashboard.FIRST_ANSWER_TEMPLATES)
    rows = {r[0]: tuple(r)[1:] for r in dashboard.assistant_comparison(questions, dashboard.answer_texts(figures), first).collect()}
    unknown = dashboard.ANSWER_TEMPLATES["fallback"]
    assert rows == {
        "流失率?": (3, 1, "churn", "平台整体流失率为16.8%，总流失用户1948人。", "churn", "总体流失率为16.8%，共有1,948名流失用户。"),
        "流失的人": (1, 1, "churn", "平台整体流失率为16.8%，总流失用户1948人。", "fallback", unknown),
        "hello": (2, 2, "fallback", "暂时无法识别该问题，请更换与用户、流失、品类、订单相关的提问。", "fallback", unknown),
        "平均订单": (1, 1, "orders", "平台用户平均订单数为2.96单。", "orders", "用户平均订单数为2.96单，中位数为2单。"),
        "风险最高的": (1, 1, "lifecycle", "流失风险最高的生命周期分组是新用户，流失率53.5%。", "fallback", unknown),
        "哪个品类": (1, 1, "category", "用户数量最多的品类是Fashion，共2050位用户。", "category", "用户数最多的偏好品类是Fashion，共有2,050名用户。")}
