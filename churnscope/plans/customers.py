"""Customer-profile jobs over a folder of input tables.

Each function takes a session and the folder holding ``churn_profiles`` and
``value_aliases`` and returns a DataFrame.  The cleaned table is built once per
session and input (``cleaned_table``), written with its label quarantine and
cleaning log only after the post-cleaning checks pass, and then shared by every
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import cleaning, quality, segments
from churnscope.plans.store import materialize
from churnscope.sources.tables import make_current, publish, publish_all, publish_path, read_table

PROFILES = "churn_profiles"
ALIASES = "value_aliases"


def raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered profile rows with their lineage columns."""
    return read_table(spark, data_dir, PROFILES)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-value alias rules for the category columns."""
    return read_table(spark, data_dir, ALIASES)


def check_cleaned(cleaned: DataFrame, rules: DataFrame, medians: dict) -> None:
    """Raise unless the post-cleaning checks pass; a wholly null column has no median and keeps its gaps."""
    wholly_null = [column for column, median in medians.items() if median is None]
    failed = quality.failed_checks(quality.cleaning_contract(cleaned.drop(*wholly_null), rules))
    if failed:
        raise quality.AcceptanceError(f"post-cleaning checks failed: {failed}")


def _build_cleaned(spark: SparkSession, data_dir: str) -> dict:
    """Clean the profiles into a staging folder and make the tables current once the checks pass."""
    rules = aliases(spark, data_dir)
    result = cleaning.clean_profiles(raw_profiles(spark, data_dir), rules)
    tables = {"cleaned": ("cleaned_profiles", result.cleaned), "quarantine": ("label_quarantine", result.quarantine),
              "log": ("cleaning_log", result.log.coalesce(1))}
    staged = publish_path(spark, data_dir, "staged_cleaning")
    try:
        for key, (_, table) in tables.items():
            table.write.parquet(f"{staged}/{key}")
    finally:
        result.deduped.unpersist()
    check_cleaned(spark.read.parquet(f"{staged}/cleaned"), rules, result.medians)
    paths = {key: publish_path(spark, data_dir, name) for key, (name, _) in tables.items()}
    for key, path in paths.items():
        make_current(spark, f"{staged}/{key}", path)
    return paths | {"medians": result.medians}


def cleaning_artifacts(spark: SparkSession, data_dir: str) -> dict:
    """Paths of the written cleaned table, quarantine and log for this input."""
    return materialize(spark, data_dir, "cleaned", [PROFILES, ALIASES],
                       lambda: _build_cleaned(spark, data_dir))


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table (22 columns), built once per session and input."""
    return spark.read.parquet(cleaning_artifacts(spark, data_dir)["cleaned"])


# ---- cleaning steps -------------------------------------------------------

def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct tuple of the twenty business columns."""
    return cleaning.drop_duplicate_rows(raw_profiles(spark, data_dir))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows with seven numeric gaps filled by their medians."""
    return cleaning.impute_medians(cleaning.drop_duplicate_rows(raw_profiles(spark, data_dir)))


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with alias values rewritten to standard values."""
    return cleaning.standardize_categories(raw_profiles(spark, data_dir),
                                           aliases(spark, data_dir))


def cast_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid-label rows; the quarantine is written beside the input's outputs."""
    checked = cleaning.cast_label_flags(raw_profiles(spark, data_dir))
    publish(spark, checked.quarantine, data_dir, "label_flag_quarantine")
    return checked.valid


def derive_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, ten-month bin and mobile-login flag for every profile row."""
    std = cleaning.standardize_categories(raw_profiles(spark, data_dir), aliases(spark, data_dir))
    return cleaning.derive_profile_columns(std).select(
        "CustomerID", "Tenure", "PreferredLoginDevice", "TenureGroup", "tenure_stage",
        "tenure_bin", "IsMobileLogin")


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table (built once per session and input)."""
    return cleaned_table(spark, data_dir)


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-step log of the cleaning run."""
    return spark.read.parquet(cleaning_artifacts(spark, data_dir)["log"])


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows refused by the label check, with the reason."""
    return spark.read.parquet(cleaning_artifacts(spark, data_dir)["quarantine"])


def chart_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart inputs: tenure gaps as 0, app-hour gaps as the column mean."""
    return cleaning.chart_fill_defaults(raw_profiles(spark, data_dir))


def cleaning_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four post-cleaning checks of the cleaned table."""
    return quality.cleaning_contract(cleaned_table(spark, data_dir), aliases(spark, data_dir))


def first_pass_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """First cleaning pass over all rows, with its reports and CSV export."""
    from churnscope.sources.csv_io import write_csv

    raw = raw_profiles(spark, data_dir).select(*cleaning.BUSINESS_COLUMNS)
    written = publish_all(spark, data_dir, {
        "first_pass/nulls_before": quality.null_counts(raw),
        "first_pass/duplicate_rows": quality.duplicate_rows(raw),
        "first_pass/duplicate_keys": quality.duplicate_keys(raw),
        "first_pass/cleaned": cleaning.first_pass_clean(raw),
    })
    cleaned = written["first_pass/cleaned"]
    publish_all(spark, data_dir, {
        "first_pass/nulls_after": quality.null_counts(cleaned),
        "first_pass/outliers": quality.iqr_summary(cleaned),
        "first_pass/business_rules": quality.business_rule_report(cleaned,
                                                                  quality.BUSINESS_RULES[1:]),
    })
    write_csv(cleaned, publish_path(spark, data_dir, "first_pass/cleaned_csv"))
    return cleaned


# ---- profiling -----------------------------------------------------------

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every raw profile column."""
    return quality.table_overview(raw_profiles(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile before and after cleaning, written as one table."""
    before = quality.quality_report(raw_profiles(spark, data_dir), stage="before")
    after = quality.quality_report(cleaned_table(spark, data_dir), stage="after")
    return publish(spark, before.unionByName(after), data_dir, "quality_report")


def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality profile of the raw profiles with approximate distinct counts."""
    return quality.quality_report(raw_profiles(spark, data_dir), approx=True)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats across all columns and across the business columns."""
    return quality.duplicate_rows(raw_profiles(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether CustomerID is unique in the raw profiles, and its repeats."""
    return quality.duplicate_keys(raw_profiles(spark, data_dir))


def iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and outlier counts of three cleaned columns."""
    return quality.iqr_summary(cleaned_table(spark, data_dir))


def approx_iqr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles, exact fences from them, and outlier counts."""
    return quality.iqr_summary(cleaned_table(spark, data_dir), approx=True)


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows outside a column's fences, one row per row and column."""
    return quality.iqr_outlier_rows(cleaned_table(spark, data_dir))


def business_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows breaking each business rule; rows are kept."""
    return quality.business_rule_report(cleaned_table(spark, data_dir))


def acceptance_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Acceptance checks of the cleaned table; ``strict`` raises on failure."""
    report = quality.acceptance_report(cleaned_table(spark, data_dir))
    if strict:
        failed = quality.failed_checks(report)
        if failed:
            raise quality.AcceptanceError(f"acceptance checks failed: {failed}")
    return report


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment totals and the churn-rate KPI checked against the table."""
    cleaned = cleaned_table(spark, data_dir)
    return quality.reconcile_totals(cleaned, segments.segment_analysis(cleaned), segments.cross_analysis(cleaned),
                                    segments.overall_metrics(cleaned))


# ---- segment reports -----------------------------------------------------

def lifecycle_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn per lifecycle stage of the raw rows, tenure gaps filled by median."""
    return segments.lifecycle_risk_report(raw_profiles(spark, data_dir))


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven headline KPIs in long form, written for the dashboard."""
    return publish(spark, segments.overall_metrics(cleaned_table(spark, data_dir)),
                   data_dir, "overall_metrics")


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per value of five profile dimensions, nulls kept."""
    return segments.profile_distribution(cleaned_table(spark, data_dir))


def tenure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, churn and means per lifecycle stage."""
    return segments.tenure_analysis(cleaned_table(spark, data_dir))


def complaint_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with and without complaints compared."""
    return segments.complaint_analysis(cleaned_table(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per preferred category report, written for the dashboard."""
    return publish(spark, segments.category_analysis(cleaned_table(spark, data_dir)),
                   data_dir, "category_analysis")


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment-mode report, largest first."""
    return segments.payment_analysis(cleaned_table(spark, data_dir))


def churn_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned against retained customers."""
    return segments.churn_behavior(cleaned_table(spark, data_dir))


def segment_analysis(spark: SparkSession, data_dir: str,
                     dimension: str = "TenureGroup") -> DataFrame:
    """Topic segment report on one allowed dimension, written."""
    return publish(spark, segments.segment_analysis(cleaned_table(spark, data_dir), dimension),
                   data_dir, f"segment_analysis/{dimension}")


def tenure_complaint_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle stage by complaint flag with sample flags."""
    return segments.tenure_complaint_cross(cleaned_table(spark, data_dir))


def cross_analysis(spark: SparkSession, data_dir: str, dim_1: str = "TenureGroup",
                   dim_2: str = "Complain") -> DataFrame:
    """Two-dimension cross report ranked by churn rate, written."""
    return publish(spark, segments.cross_analysis(cleaned_table(spark, data_dir), dim_1, dim_2),
                   data_dir, f"cross_analysis/{dim_1}__{dim_2}")


def pivot_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per tenure month and complaint flag."""
    return segments.pivot_user_count(cleaned_table(spark, data_dir))


def pivot_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per tenure month and complaint flag."""
    return segments.pivot_churn_rate(cleaned_table(spark, data_dir))


def pivot_cross_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and churn rates per tenure month side by side, written."""
    return publish(spark, segments.pivot_cross_table(cleaned_table(spark, data_dir)),
                   data_dir, "pivot_cross_table")


def stage_churn_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart series: churn percentage per lifecycle stage."""
    return segments.stage_churn_series(chart_fill_defaults(spark, data_dir))


def tenure_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-chart series: churn percentage per tenure month and complaint."""
    return segments.tenure_trend_series(chart_fill_defaults(spark, data_dir))


def category_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donut-chart series: rows and percentage per category."""
    return segments.category_share_series(cleaned_table(spark, data_dir))


def scatter_density_grid(spark: SparkSession, data_dir: str, order_step: float = 1.0,
                         cashback_step: float = 25.0) -> DataFrame:
    """Occupied cells of an order-count by cashback grid, by churn."""
    return segments.scatter_density_grid(cleaned_table(spark, data_dir), order_step,
                                         cashback_step)


def stage_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per lifecycle stage and extraction month, to follow a stage's risk."""
    raw = raw_profiles(spark, data_dir)
    median = raw.agg(F.median("Tenure")).first()[0]
    return segments.stage_churn_by_month(raw, median)
