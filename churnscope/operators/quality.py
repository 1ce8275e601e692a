"""Profiling, data-quality reports and post-cleaning checks.

Per-column statistics of a table are computed in one aggregate over all
columns, then turned into rows with ``inline``; a table is scanned once per
report, never once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.numeric import round_half_even
from churnscope.operators.cleaning import with_standard_values
from churnscope.operators.quantiles import column_quantiles, exact_quantiles
from churnscope.schema import ALIAS_COLUMNS, BUSINESS_COLUMNS, DERIVED_COLUMNS, IMPUTE_COLUMNS

# Columns checked for interquartile-range outliers.
IQR_COLUMNS = ["WarehouseToHome", "OrderCount", "CashbackAmount"]

# Business rules of the cleaned profile table: name and violating condition.
BUSINESS_RULES = [
    ("tenure_negative", "Tenure < 0"),
    ("app_hours_negative", "HourSpendOnApp < 0"),
    ("distance_negative", "WarehouseToHome < 0"),
    ("orders_not_positive", "OrderCount <= 0"),
    ("cashback_negative", "CashbackAmount < 0"),
]

# Columns that must have no gaps before analysis.
CORE_COLUMNS = ["CustomerID", "Churn", "TenureGroup", "OrderCount", "CouponUsed",
                "CashbackAmount", "DaySinceLastOrder", "SatisfactionScore", "HourSpendOnApp",
                "Complain", "PreferedOrderCat"]

EXPECTED_CLEANED_WIDTH = 22

# Relative standard deviation of the approximate distinct counts; 1 % keeps
# each estimate well inside a 5 % band.
APPROX_DISTINCT_RSD = 0.01
# Accuracy of approximate quantiles: rank error at most n / accuracy.
APPROX_QUANTILE_ACCURACY = 10000


def type_name(dt: T.DataType) -> str:
    """SQL type name in lower case: bigint, double, string, timestamp, ..."""
    return dt.simpleString().lower()


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_overview(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count of every column, with the row count."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return agg.select(_rows([
        F.struct(F.lit(i + 1).cast("bigint").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(type_name(f.dataType)).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"),
                 F.col("__rows").alias("row_count"))
        for i, f in enumerate(fields)]))


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, ranked largest first, ties by schema position."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"c{i}")
                   for i, f in enumerate(fields)])
    long = agg.select(_rows([
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("null_count"),
                 F.lit(i).alias("__pos"))
        for i, f in enumerate(fields)]))
    rank = F.row_number().over(Window.orderBy(F.desc("null_count"), F.asc("__pos")))
    return long.select("column_name", "null_count", rank.cast("bigint").alias("rank"))


def _long_values(df: DataFrame) -> DataFrame:
    """Every cell as (column position, value text); -0.0 and 0.0 are one value."""
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        structs.append(F.struct(F.lit(i).alias("k"), c.cast("string").alias("v")))
    return df.select(_rows(structs))


def _profile(df: DataFrame, stage: str | None, approx: bool) -> DataFrame:
    fields = df.schema.fields
    long = _long_values(df)
    if approx:
        per_col = long.groupBy("k").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("v").isNull()).alias("missing"),
            F.approx_count_distinct("v", APPROX_DISTINCT_RSD).alias("distinct"))
        dname = "approx_distinct_count"
    else:
        per_value = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("k").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
            F.count("v").alias("distinct"))
        dname = "distinct_count"
    names = df.sparkSession.createDataFrame(
        [(i, f.name, type_name(f.dataType)) for i, f in enumerate(fields)],
        "k int, column_name string, data_type string")
    cols = [F.lit(stage).alias("stage")] if stage is not None else []
    return (F.broadcast(names).join(per_col, "k", "left")
            .select(*cols, "column_name", "data_type",
                    F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing_count"),
                    F.when(F.col("rows") > 0,
                           round_half_even(F.lit(100.0) * F.col("missing") / F.col("rows"), 2))
                    .cast("double").alias("missing_pct"),
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias(dname)))


def approx_quality_report(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Quality profile with HyperLogLog++ distinct estimates, for wide or huge tables.

    Missing counts stay exact; each column carries one small sketch per task.
    """
    return _profile(df, stage, approx=True)


def quality_report(df: DataFrame, stage: str | None = None, approx: bool = False) -> DataFrame:
    """Type, missing count and percent, distinct non-null count for every column.

    The table is unpivoted to (column, value) pairs: one partial aggregate
    collapses repeated values map-side, and a second counts the distinct
    values per column, so a value repeated on a third of all rows costs one
    row per task.  The column names come from a broadcast of the schema (one
    row per column).
    """
    return _profile(df, stage, approx)


def duplicate_rows(df: DataFrame, business: list[str] | None = None) -> DataFrame:
    """Rows repeated across all columns, and repeats of the business columns.

    Two partial aggregates: distinct full rows with their multiplicity, then
    distinct business tuples over those.  Both collapse repeats map-side, so
    a tuple holding a third of all rows never lands whole on one task.
    """
    keys = BUSINESS_COLUMNS if business is None else business
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_tuple = full.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("full"))
    return per_tuple.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("n") - F.sum("full"), F.lit(0)).cast("bigint").alias("duplicate_rows_all"),
        F.coalesce(F.sum("n") - F.count(F.lit(1)), F.lit(0)).cast("bigint")
        .alias("duplicate_rows_business"))


def duplicate_keys(df: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Key repeats beyond the first, keys seen more than once, uniqueness."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.col(key)).cast("bigint").alias("distinct_keys"),
                      F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_customers"))
    return agg.select("rows", "distinct_keys",
                      (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"),
                      "repeated_customers",
                      (F.col("rows") == F.col("distinct_keys")).alias("is_unique"))


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max, rounded to 2 decimals.

    The quartiles come from the distributed exact quantile, so a continuous
    column's distinct values never gather in one task.
    """
    c = F.col(column)
    agg = df.agg(F.count(c).alias("count"), F.avg(c).alias("mean"),
                 F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"))
    moments = agg.select(_rows([
        F.struct(F.lit(n).alias("statistic"),
                 (F.col(n).cast("double") if n == "count" else round_half_even(n, 2))
                 .cast("double").alias("value"))
        for n in ("count", "mean", "std", "min", "max")]))
    names = ["p25", "p50", "p75"]
    quartiles = exact_quantiles(df, column, [0.25, 0.5, 0.75], names=names)
    # One row even when the column has no values: a null row joins the union.
    blank = df.sparkSession.createDataFrame([(None, None, None)],
                                            ", ".join(f"{n} double" for n in names))
    one = quartiles.unionByName(blank).agg(*[F.max(n).alias(n) for n in names])
    quartile_rows = one.select(_rows([
        F.struct(F.lit(n).alias("statistic"), round_half_even(n, 2).cast("double").alias("value"))
        for n in names]))
    return moments.unionByName(quartile_rows)


def iqr_fences(df: DataFrame, columns: list[str] | None = None,
               approx: bool = False) -> dict[str, tuple]:
    """(q1, q3, iqr, lower, upper) per column from one quantile aggregate."""
    cols = IQR_COLUMNS if columns is None else columns
    if approx:
        row = df.agg(*[F.percentile_approx(c, [0.25, 0.75], APPROX_QUANTILE_ACCURACY).alias(c)
                       for c in cols]).first()
        quartiles = {c: row[c] for c in cols}
    else:
        quartiles = column_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q = quartiles[c]
        if q is None or q[0] is None:
            out[c] = (None, None, None, None, None)
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        out[c] = (q1, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def iqr_summary(df: DataFrame, columns: list[str] | None = None,
                approx: bool = False) -> DataFrame:
    """Quartiles, IQR, 1.5 IQR fences and strict outlier counts per column."""
    cols = IQR_COLUMNS if columns is None else columns
    fences = iqr_fences(df, cols, approx)
    counts = []
    for c in cols:
        _, _, _, lo, hi = fences[c]
        if lo is None:
            counts.append(F.lit(0).alias(c))
        else:
            counts.append(F.count_if((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))).alias(c))
    agg = df.agg(*counts)
    return agg.select(_rows([
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(fences[c][0]).cast("double").alias("q1"),
                 F.lit(fences[c][1]).cast("double").alias("q3"),
                 F.lit(fences[c][2]).cast("double").alias("iqr"),
                 F.lit(fences[c][3]).cast("double").alias("lower_fence"),
                 F.lit(fences[c][4]).cast("double").alias("upper_fence"),
                 F.col(c).cast("bigint").alias("outlier_count"))
        for c in cols]))


def iqr_outlier_rows(df: DataFrame, columns: list[str] | None = None,
                     key: str = "CustomerID") -> DataFrame:
    """Rows outside a column's fences, one output row per row and column."""
    cols = IQR_COLUMNS if columns is None else columns
    fences = iqr_fences(df, cols)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                        F.lit(fences[c][3]).cast("double").alias("lower_fence"),
                        F.lit(fences[c][4]).cast("double").alias("upper_fence"))
               for c in cols if fences[c][3] is not None]
    if not structs:
        schema = (f"{key} bigint, column_name string, value double, lower_fence double, "
                  "upper_fence double")
        return df.sparkSession.createDataFrame([], schema)
    long = df.select(key, _rows(structs))
    return long.filter((F.col("value") < F.col("lower_fence"))
                       | (F.col("value") > F.col("upper_fence")))


def business_rule_report(df: DataFrame, rules=None) -> DataFrame:
    """Rows that satisfy each rule's violating condition; nulls never do.

    ``rules`` are (name, SQL condition) pairs.
    """
    rules = BUSINESS_RULES if rules is None else rules
    agg = df.agg(*[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(f"r{i}")
                   for i, (_, cond) in enumerate(rules)])
    return agg.select(_rows([F.struct(F.lit(name).alias("rule"),
                                      F.col(f"r{i}").cast("bigint").alias("violations"))
                             for i, (name, _) in enumerate(rules)]))


def _check_rows(checks: list[tuple[str, Column, Column, Column]]) -> Column:
    return _rows([F.struct(F.lit(n).alias("check"), o.alias("observed"), e.alias("expected"),
                           p.alias("passed")) for n, o, e, p in checks])


def acceptance_report(cleaned: DataFrame) -> DataFrame:
    """Shape, duplicate ids, missing core cells and label domain of a cleaned table."""
    core = [c for c in CORE_COLUMNS if c in cleaned.columns]
    missing_core = sum((F.count_if(F.col(c).isNull()) for c in core), F.lit(0))
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CustomerID").alias("ids"),
        missing_core.alias("missing"),
        F.count_distinct(F.when(~F.col("Churn").isin(0, 1), F.col("Churn"))).alias("bad_values"),
        F.max(F.col("Churn").isNull().cast("int")).alias("has_null"),
        F.max((F.col("Churn") == 0).cast("int")).alias("has0"),
        F.max((F.col("Churn") == 1).cast("int")).alias("has1"))
    width = len(cleaned.columns)
    both = (F.coalesce(F.col("has0"), F.lit(0)) == 1) & (F.coalesce(F.col("has1"), F.lit(0)) == 1)
    domain = (F.col("bad_values") + F.coalesce(F.col("has_null"), F.lit(0))).cast("bigint")
    dup = (F.col("rows") - F.col("ids")).cast("bigint")
    return agg.select(_check_rows([
        ("row_count", F.col("rows").cast("bigint"), F.lit(None).cast("bigint"), F.lit(True)),
        ("column_count", F.lit(width).cast("bigint"), F.lit(EXPECTED_CLEANED_WIDTH).cast("bigint"),
         F.lit(width == EXPECTED_CLEANED_WIDTH)),
        ("duplicate_customer_ids", dup, F.lit(0).cast("bigint"), dup == 0),
        ("missing_core_cells", F.col("missing").cast("bigint"), F.lit(0).cast("bigint"),
         F.col("missing") == 0),
        ("churn_domain", domain, F.lit(0).cast("bigint"), (domain == 0) & both),
    ]))


class AcceptanceError(RuntimeError):
    """Raised in strict mode when an acceptance or cleaning check fails."""


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks of a (check, ..., passed) report."""
    return [r["check"] for r in report.filter(~F.col("passed")).select("check").collect()]


def cleaning_contract(cleaned: DataFrame, aliases: DataFrame) -> DataFrame:
    """Post-cleaning checks: no gaps, no aliases left, derived columns, valid labels."""
    present = [c for c in IMPUTE_COLUMNS if c in cleaned.columns]
    nulls = sum((F.count_if(F.col(c).isNull()) for c in present), F.lit(0))
    alias_cols = [c for c in ALIAS_COLUMNS if c in cleaned.columns]
    cleaned = with_standard_values(cleaned, aliases, alias_cols)
    alias_hit = F.lit(False)
    for c in alias_cols:
        alias_hit = alias_hit | F.col(f"__standard_{c}").isNotNull()
    labels_ok = (F.coalesce(F.col("Churn").isin(0, 1), F.lit(False))
                 & F.coalesce(F.col("Complain").isin(0, 1), F.lit(False)))
    derived = sum(1 for c in DERIVED_COLUMNS if c in cleaned.columns)
    agg = cleaned.agg(nulls.alias("nulls"), F.count_if(alias_hit).alias("aliases"),
                      F.count_if(~labels_ok).alias("labels"))
    zero = F.lit(0).cast("bigint")
    return agg.select(_check_rows([
        ("nulls_in_imputed_columns", F.col("nulls").cast("bigint"), zero, F.col("nulls") == 0),
        ("alias_values_left", F.col("aliases").cast("bigint"), zero, F.col("aliases") == 0),
        ("derived_columns_present", F.lit(derived).cast("bigint"),
         F.lit(len(DERIVED_COLUMNS)).cast("bigint"), F.lit(derived == len(DERIVED_COLUMNS))),
        ("label_domain", F.col("labels").cast("bigint"), zero, F.col("labels") == 0),
    ]))


def reconcile_totals(cleaned: DataFrame, segments: DataFrame, crosses: DataFrame, metrics: DataFrame,
                     tolerance: float = 1e-8) -> DataFrame:
    """Check reports against the table: segment and cross sizes add up to it, and the churn-rate KPI fits its counts.

    ``segments`` and ``crosses`` are reports with ``users``; ``metrics`` is the
    long table of headline KPIs.
    """
    def value(metric: str):
        return F.max(F.when(F.col("metric") == metric, F.col("value")))

    rows = F.lit(float(cleaned.count()))
    totals = [report.agg(F.sum("users").cast("double").alias("observed")).select(F.lit(name).alias("check"), "observed", rows.alias("expected"))
              for name, report in (("segment_users_total", segments), ("cross_users_total", crosses))]
    rate = metrics.agg(value("churn_rate").alias("observed"), F.try_divide(value("churned"), value("users")).alias("expected"))
    checks = totals[0].unionByName(totals[1]).unionByName(rate.select(F.lit("churn_rate_consistent").alias("check"), "observed", "expected"))
    near = F.abs(F.col("observed") - F.col("expected")) <= tolerance
    return checks.withColumn("passed", F.coalesce(near, F.lit(False)))
