"""Multi-report jobs: bundles written and read back, CSV exports, the audited run.

A bundle writes each report as headed CSV, reads it back with the report's
schema and compares the two as multisets in one aggregate.  Reports are small
grouped results, so each is persisted while it is written and checked, and
several reports are written at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import cleaning, dashboard, quality, segments
from churnscope.plans.customers import cleaned_table, cleaning_artifacts, raw_profiles
from churnscope.schema import CLEANED_SCHEMA
from churnscope.sources.csv_io import read_csv, write_csv, write_csv_partitioned, write_json_lines
from churnscope.sources.tables import publish, publish_all, publish_path


class ReadBackError(RuntimeError):
    """A written table did not read back as written."""


def same_rows(a: DataFrame, b: DataFrame) -> tuple[int, bool]:
    """Row count of ``b`` and whether ``a`` and ``b`` hold the same multiset of rows.

    One aggregate: rows of ``a`` count +1 and rows of ``b`` count -1 per
    distinct row; the sides agree when every row nets to zero.
    """
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("__side"))
              .unionByName(b.select(*cols, F.lit(-1).alias("__side"))))
    per_row = signed.groupBy(*cols).agg(F.sum("__side").alias("__net"),
                                        F.count_if(F.col("__side") < 0).alias("__b"))
    r = per_row.agg(F.coalesce(F.sum("__b"), F.lit(0)).alias("rows_b"),
                    F.count_if(F.col("__net") != 0).alias("diff")).first()
    return int(r["rows_b"]), r["diff"] == 0


# Reports of a bundle are independent; this many are written at once, each
# as its own Spark job on the shared session.
BUNDLE_PARALLELISM = 4


def write_report_bundle(spark: SparkSession, data_dir: str, bundle: str,
                        reports: dict[str, DataFrame]) -> DataFrame:
    """Write each report as CSV, read it back and compare; one status row per report."""
    def one(item):
        name, report = item
        df = report.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            path = publish_path(spark, data_dir, f"{bundle}/{name}")
            write_csv(df, path)
            back = read_csv(spark, path, df.schema)
            rows, equal = same_rows(df, back)
            return (name, rows, len(back.columns), bool(equal and back.columns == df.columns))
        finally:
            df.unpersist()

    with ThreadPoolExecutor(max_workers=BUNDLE_PARALLELISM) as pool:
        status = list(pool.map(one, reports.items()))
    return spark.createDataFrame(
        status, "report string, rows bigint, columns bigint, ok boolean").coalesce(1)


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as BOM-headed UTF-8 CSV and return the rows read back."""
    cleaned = cleaned_table(spark, data_dir)
    path = publish_path(spark, data_dir, "cleaned_csv")
    write_csv(cleaned, path)
    back = read_csv(spark, path, CLEANED_SCHEMA)
    if back.count() != cleaned.count() or len(back.columns) != len(cleaned.columns):
        raise ReadBackError("cleaned CSV did not read back with the same shape")
    return back


def export_category_slices(spark: SparkSession, data_dir: str,
                           category: str = dashboard.ALL_OPTION) -> DataFrame:
    """One CSV slice per preferred category (or only the named one); rows per slice."""
    cleaned = cleaned_table(spark, data_dir)
    if category != dashboard.ALL_OPTION:
        cleaned = cleaned.filter(F.col("PreferedOrderCat") == category)
    path = publish_path(spark, data_dir, "category_slices")
    write_csv_partitioned(cleaned, path, "PreferedOrderCat")
    schema = T.StructType(CLEANED_SCHEMA.fields + [T.StructField("slice", T.StringType())])
    written = read_csv(spark, path, schema)
    return written.groupBy("PreferedOrderCat").agg(F.count(F.lit(1)).alias("rows"))


def churn_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance report first, then nine KPI and segment reports written and read back."""
    cleaned = cleaned_table(spark, data_dir)
    publish(spark, quality.acceptance_report(cleaned), data_dir, "churn_reports/acceptance")
    reports = {
        "overall_metrics": segments.overall_metrics(cleaned),
        "profile_distribution": segments.profile_distribution(cleaned),
        "tenure_analysis": segments.tenure_analysis(cleaned),
        "complaint_analysis": segments.complaint_analysis(cleaned),
        "category_analysis": segments.category_analysis(cleaned),
        "payment_analysis": segments.payment_analysis(cleaned),
        "churn_behavior": segments.churn_behavior(cleaned),
        "tenure_complaint_cross": segments.tenure_complaint_cross(cleaned),
        "pivot_cross_table": segments.pivot_cross_table(cleaned),
    }
    return write_report_bundle(spark, data_dir, "churn_reports", reports)


def topic_segment_reports(spark: SparkSession, data_dir: str, topic: str = "TenureGroup",
                          cross: tuple[str, str] = ("TenureGroup", "Complain"),
                          strict: bool = False) -> DataFrame:
    """Acceptance, KPIs, one segment and one cross report, written and read back."""
    segments.check_dimension(topic, segments.SEGMENT_DIMENSIONS)
    segments.check_dimension(cross[0], segments.CROSS_DIMENSIONS)
    segments.check_dimension(cross[1], segments.CROSS_DIMENSIONS)
    if cross[0] == cross[1]:
        raise ValueError("cross dimensions must differ")
    cleaned = cleaned_table(spark, data_dir)
    acceptance = quality.acceptance_report(cleaned)
    if strict:
        failed = quality.failed_checks(acceptance)
        if failed:
            raise quality.AcceptanceError(f"acceptance checks failed: {failed}")
    reports = {
        "acceptance_report": acceptance,
        "overall_metrics": segments.overall_metrics(cleaned),
        "segment_analysis": segments.segment_analysis(cleaned, topic),
        "cross_analysis": segments.cross_analysis(cleaned, cross[0], cross[1]),
    }
    status = write_report_bundle(spark, data_dir, "topic_reports", reports)
    totals = publish(spark, quality.reconcile_totals(
        cleaned, segments.segment_analysis(cleaned), segments.cross_analysis(cleaned),
        reports["overall_metrics"]), data_dir, "topic_reports/reconcile_totals")
    if strict:
        failed = quality.failed_checks(totals)
        if failed:
            raise quality.AcceptanceError(f"reports do not add up to the table: {failed}")
    return status


def chart_series_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four chart data series, written and read back; no images are rendered."""
    chart_input = cleaning.chart_fill_defaults(raw_profiles(spark, data_dir))
    cleaned = cleaned_table(spark, data_dir)
    reports = {
        "stage_churn_series": segments.stage_churn_series(chart_input),
        "tenure_trend_series": segments.tenure_trend_series(chart_input),
        "category_share_series": segments.category_share_series(cleaned),
        "scatter_density_grid": segments.scatter_density_grid(cleaned),
    }
    return write_report_bundle(spark, data_dir, "chart_series", reports)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard table, written and read back, plus the JSON feeds."""
    cleaned = cleaned_table(spark, data_dir)
    metrics = segments.overall_metrics(cleaned)
    categories = segments.category_analysis(cleaned)
    stages = segments.segment_analysis(cleaned, "TenureGroup")
    cards = dashboard.metric_cards(metrics)
    table = dashboard.category_table(categories)
    records = dashboard.dashboard_json_records(cards, table)
    reports = {
        "metric_cards": cards,
        "category_table": table,
        "category_filter_options": dashboard.category_filter_options(categories),
        "risk_insight": dashboard.risk_insight(stages),
        "dashboard_json_records": records,
    }
    status = write_report_bundle(spark, data_dir, "dashboard", reports)
    write_json_lines(records.select("feed", F.col("json")),
                     publish_path(spark, data_dir, "dashboard/feeds"), partition_by="feed")
    return status


def audited_profile_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audited cleaning run; returns the cleaned rows with their tenure bin.

    The cleaned table, label quarantine and cleaning log are written by the
    shared cleaning step, after its post-cleaning checks pass.  This run adds
    the before and after quality reports, the outlier and business-rule
    reports, and the cleaned table with its bin.
    """
    artifacts = cleaning_artifacts(spark, data_dir)
    cleaned = spark.read.parquet(artifacts["cleaned"])
    raw = raw_profiles(spark, data_dir)
    publish_all(spark, data_dir, {
        "audited_cleaning/quality_before": quality.quality_report(raw, stage="before"),
        "audited_cleaning/quality_after": quality.quality_report(cleaned, stage="after"),
        "audited_cleaning/iqr_summary": quality.iqr_summary(cleaned),
        "audited_cleaning/business_rule_report": quality.business_rule_report(cleaned),
    })
    from churnscope.functions.stages import tenure_bin
    return publish(spark, cleaned.withColumn("tenure_bin", tenure_bin("Tenure")), data_dir,
                   "audited_cleaning/cleaned")
