"""End-to-end jobs on the sf0.01 tables: the laws each output must obey."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnscope.plans import (customers, dashboard, listings, modelling, reports,
                              store, streams)
from churnscope.schema import BUSINESS_COLUMNS
from churnscope.sources import tables
from churnscope.sources.tables import read_current


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cleaning_log_laws(spark, sf_dir):
    log = {r["step_no"]: r for r in customers.cleaning_log(spark, sf_dir).collect()}
    raw = customers.raw_profiles(spark, sf_dir).count()
    cleaned = customers.clean_profiles(spark, sf_dir).count()
    assert sorted(log) == list(range(1, 13))
    assert log[1]["rows_before"] == raw
    assert log[12]["rows_after"] == cleaned
    assert all(log[i]["rows_before"] == log[1]["rows_after"] for i in range(2, 12))
    contract = customers.cleaning_contract(spark, sf_dir).collect()
    assert all(r["passed"] for r in contract)


def test_dashboard_cards_filter_and_answers(spark, sf_dir):
    cards = {r["card_order"]: r for r in dashboard.metric_cards(spark, sf_dir).collect()}
    assert len(cards) == 4
    users = customers.clean_profiles(spark, sf_dir).count()
    assert cards[1]["value"] == f"{users:,}"
    assert cards[3]["value"].endswith("%")
    all_rows = dashboard.category_table(spark, sf_dir).count()
    assert dashboard.category_table(spark, sf_dir, "Fashion").count() == 1
    assert dashboard.category_table(spark, sf_dir, "no such category").count() == all_rows
    from churnscope.operators import dashboard as dashboard_ops, segments
    cats = segments.category_analysis(customers.clean_profiles(spark, sf_dir))
    assert dashboard_ops.category_table(cats, "no such category", on_unknown="none").count() == 0
    assert dashboard_ops.category_table(cats, "Fashion", on_unknown="none").count() == 1
    answers = dashboard.answer_questions(spark, sf_dir)
    questions = spark.read.parquet(f"{sf_dir}/questions.parquet")
    assert answers.count() == questions.count()
    user_answer = answers.filter(F.col("intent") == "users").first()["answer"]
    assert f"{users:,}" in user_answer
    assert answers.filter((F.col("intent") == "invalid") & F.col("answer").isNotNull()).isEmpty()
    options = dashboard.category_filter_options(spark, sf_dir)
    assert sorted(r[0] for r in options.select("position").collect()) == list(range(all_rows + 1))


def test_export_round_trips(spark, sf_dir):
    cleaned = customers.clean_profiles(spark, sf_dir)
    assert _same(reports.export_cleaned_csv(spark, sf_dir), cleaned)
    slices = reports.export_category_slices(spark, sf_dir)
    assert slices.agg(F.sum("rows")).first()[0] == cleaned.count()
    assert reports.export_category_slices(spark, sf_dir, "no such category").count() == 0
    for status in (reports.churn_report_bundle(spark, sf_dir),
                   reports.dashboard_refresh(spark, sf_dir),
                   reports.chart_series_refresh(spark, sf_dir),
                   reports.topic_segment_reports(spark, sf_dir)):
        assert all(r["ok"] for r in status.collect())


def test_model_laws(spark, sf_dir):
    split = modelling.split_summary(spark, sf_dir).collect()
    mc = modelling.model_customers(spark, sf_dir)
    assert sum(r["rows"] for r in split) == mc.count()
    test_rows = [r for r in split if r["split"] == "test"][0]
    comparison = modelling.churn_model_comparison(spark, sf_dir).collect()
    assert sorted(r["model"] for r in comparison) == sorted(
        ["baseline", "logistic_regression", "decision_tree", "random_forest"])
    for r in comparison:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == test_rows["rows"]
        assert r["fn"] + r["tp"] == test_rows["churn_count"]
        if r["model"] != "baseline":
            assert r["churn_recall"] > 0
        else:
            assert r["fp"] == 0 and r["tp"] == 0
    selected = modelling.select_model(spark, sf_dir).first()
    chosen = [r for r in comparison if r["model"] == selected["model"]][0]
    high = modelling.high_risk_customers(spark, sf_dir)
    assert high.count() == chosen["tp"] + chosen["fp"]
    assert sorted(r[0] for r in high.select("rank").collect()) == list(range(1, high.count() + 1))
    imp = modelling.feature_importance(spark, sf_dir)
    assert imp.filter(F.col("importance") < 0).isEmpty()
    if selected["model"] != "logistic_regression":
        assert imp.agg(F.sum("importance")).first()[0] == pytest.approx(1.0)
    assert modelling.save_reload_model(spark, sf_dir).first()["predictions_equal"]
    assert all(r["passed"] for r in modelling.validate_model_outputs(spark, sf_dir).collect()
               if r["check"] != "best_recall_above_bar")
    scored = modelling.high_risk_scoring(spark, sf_dir)
    assert scored.count() == mc.count()
    test_pred = modelling._predictions(spark, sf_dir, selected["model"])
    joined = test_pred.join(scored, "CustomerID")
    assert joined.count() == test_rows["rows"]
    assert joined.filter(test_pred["predicted_churn"] != scored["predicted_churn"]).isEmpty()
    check = modelling.feature_matrix_check(spark, sf_dir).first()
    assert check["passed"] and check["rows"] == mc.count()


def test_listing_laws(spark, sf_dir):
    counts = listings.category_value_counts(spark, sf_dir)
    raw = listings.product_listings(spark, sf_dir)
    assert counts.agg(F.sum("listings")).first()[0] == raw.filter(
        F.col("category_l1").isNotNull()).count()
    latest = listings.listing_latest_crawl(spark, sf_dir)
    assert latest.count() == raw.select("product_id").distinct().count()
    top = listings.top_categories_per_province(spark, sf_dir)
    assert top.groupBy("province").count().filter(F.col("count") > 3).isEmpty()
    assert listings.listing_exploration(spark, sf_dir).count() == \
        listings.category_price_summary(spark, sf_dir).count()


def test_business_columns_kept_in_first_pass(spark, sf_dir):
    out = customers.first_pass_cleaning(spark, sf_dir)
    assert out.columns == BUSINESS_COLUMNS
    assert out.count() == customers.raw_profiles(spark, sf_dir).count()
    assert out.filter(F.col("PreferredLoginDevice").isin("Phone", "Mobile")).isEmpty()


def test_high_risk_by_segment_adds_up(spark, sf_dir):
    by_segment = modelling.high_risk_by_segment(spark, sf_dir)
    scored = modelling.high_risk_scoring(spark, sf_dir)
    totals = by_segment.agg(F.sum("customers"), F.sum("predicted_churners")).first()
    assert totals[0] == scored.count()
    assert totals[1] == scored.filter(F.col("predicted_churn") == 1).count()


def test_replaced_table_file_is_counted_in_full(spark, small_dir, tmp_path):
    questions = pq.read_table(os.path.join(small_dir, "questions.parquet"))
    for rows in (5, len(questions)):
        pq.write_table(questions.slice(0, rows), tmp_path / "questions.parquet")
        for _ in range(2):
            counts = streams.intent_counts_hourly(spark, str(tmp_path))
            assert counts.agg(F.sum("questions")).first()[0] == rows


def test_newest_complete_version_is_current(spark, tmp_path):
    assert tables.current_version(spark, str(tmp_path), "report") is None
    with pytest.raises(FileNotFoundError):
        tables.read_current(spark, str(tmp_path), "report")
    for value in (1, 2, 3):
        tables.publish(spark, spark.range(value), str(tmp_path), "report")
    assert tables.read_current(spark, str(tmp_path), "report").count() == 3


def test_scoring_uses_the_saved_model_without_training(spark, small_dir, monkeypatch):
    first = modelling.high_risk_scoring(spark, small_dir)
    monkeypatch.setattr(store, "_memo", {})  # as in a new session
    monkeypatch.setattr(modelling, "_build_run", lambda *_: pytest.fail("trained again"))
    again = modelling.high_risk_scoring(spark, small_dir)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
