"""Dashboard and question-answering jobs over the cleaned customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.functions.text import KEYWORD_PRESETS
from churnscope.operators import dashboard, segments
from churnscope.plans.customers import cleaned_table
from churnscope.sources.csv_io import write_json_lines
from churnscope.sources.tables import publish, publish_path, read_table

QUESTIONS = "questions"


def _metrics(spark, data_dir):
    return segments.overall_metrics(cleaned_table(spark, data_dir))


def _categories(spark, data_dir):
    return segments.category_analysis(cleaned_table(spark, data_dir))


def _stages(spark, data_dir):
    return segments.segment_analysis(cleaned_table(spark, data_dir), "TenureGroup")


def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard cards, written as a table and as JSON lines."""
    cards = publish(spark, dashboard.metric_cards(_metrics(spark, data_dir)), data_dir,
                    "dashboard/metric_cards")
    write_json_lines(cards, publish_path(spark, data_dir, "dashboard/metric_cards_json"))
    return cards


def category_table(spark: SparkSession, data_dir: str,
                   selected_category: str = dashboard.ALL_OPTION) -> DataFrame:
    """The dashboard category table, optionally filtered to one category."""
    return dashboard.category_table(_categories(spark, data_dir), selected_category)


def category_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category filter's options: all, then each category by rank."""
    return dashboard.category_filter_options(_categories(spark, data_dir))


def risk_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence naming the lifecycle stage with the highest churn rate."""
    return dashboard.risk_insight(_stages(spark, data_dir))


def riskiest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The riskiest stage and the largest category."""
    return dashboard.riskiest_segment(_stages(spark, data_dir), _categories(spark, data_dir))


def route_questions(spark: SparkSession, data_dir: str, keywords: str = "current") -> DataFrame:
    """Intent of every question under a keyword preset (``current`` or ``first_version``)."""
    return dashboard.route_questions(read_table(spark, data_dir, QUESTIONS),
                                     KEYWORD_PRESETS[keywords])


def _figures(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    picks = dashboard.riskiest_segment(_stages(spark, data_dir), _categories(spark, data_dir))
    return dashboard.answer_figures(_metrics(spark, data_dir), picks)


def current_answers(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Answer sentence per intent from the current cleaned customers."""
    return dashboard.answer_texts(_figures(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str, keywords: str = "current") -> DataFrame:
    """Batch answers to all questions, written as the answers table."""
    answers = current_answers(spark, data_dir)
    out = dashboard.answer_questions(read_table(spark, data_dir, QUESTIONS), answers,
                                     KEYWORD_PRESETS[keywords])
    return publish(spark, out, data_dir, "answers")


def assistant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users ask most, and what the first and the current assistant answer to it."""
    figures = _figures(spark, data_dir)
    first = dashboard.answer_texts(dashboard.first_version_figures(figures), dashboard.FIRST_ANSWER_TEMPLATES)
    return dashboard.assistant_comparison(read_table(spark, data_dir, QUESTIONS), dashboard.answer_texts(figures), first)


def dashboard_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and category rows as JSON records, written per feed."""
    cards = dashboard.metric_cards(_metrics(spark, data_dir))
    table = dashboard.category_table(_categories(spark, data_dir))
    records = publish(spark, dashboard.dashboard_json_records(cards, table), data_dir,
                      "dashboard/json_records")
    write_json_lines(records, publish_path(spark, data_dir, "dashboard/json_feed"))
    return records
