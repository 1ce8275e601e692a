"""Cleaning operators for customer profiles, and the audited cleaning run.

Every operator takes and returns DataFrames.  Table-wide statistics (medians,
means, counts) are computed in one aggregate and travel to the driver as a
single row; the rows themselves never do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.stages import (mobile_login_flag, stage_label, stage_order,
                                         tenure_bin)
from churnscope.operators.quantiles import column_quantiles
from churnscope.schema import (ALIAS_COLUMNS, BUSINESS_COLUMNS, CLEANED_COLUMNS,
                               IMPUTE_COLUMNS)

# Device and payment rewrites of the first cleaning pass, which predates the
# alias table: Phone and Mobile to Mobile Phone, COD to Cash on Delivery,
# CC to Credit Card.
FIRST_PASS_ALIASES = [
    ("PreferredLoginDevice", "Phone", "Mobile Phone"),
    ("PreferredLoginDevice", "Mobile", "Mobile Phone"),
    ("PreferredPaymentMode", "COD", "Cash on Delivery"),
    ("PreferredPaymentMode", "CC", "Credit Card"),
]


def drop_duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct tuple of ``columns`` (default: the business columns).

    Nulls compare equal.  The map-side partial aggregate collapses repeats
    before the shuffle, so a tuple repeated on a third of the rows costs one
    row per input partition.
    """
    cols = BUSINESS_COLUMNS if columns is None else columns
    return df.select(*cols).dropDuplicates()


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the middle two for even counts)."""
    return {c: q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls by the given value per column; a ``None`` value fills nothing."""
    exprs = []
    for c in df.columns:
        v = values.get(c)
        if v is None:
            exprs.append(F.col(c))
        else:
            exprs.append(F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)).alias(c))
    return df.select(*exprs)


def impute_medians(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill gaps of each column with its median over ``df``."""
    cols = IMPUTE_COLUMNS if columns is None else columns
    return fill_values(df, column_medians(df, cols))


def alias_rule_counts(df: DataFrame, aliases: DataFrame) -> dict[str, int]:
    """Number of alias rules per text column of ``df``; columns without rules are absent."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = (aliases.filter(F.col("column_name").isin(text))
              .groupBy("column_name").agg(F.count_distinct("raw_value").alias("n")).collect())
    return {r["column_name"]: r["n"] for r in counts}


def _rewrite_expr(column: str, rules: list[tuple[str, str]]):
    expr = None
    for raw, std in rules:
        cond = F.col(column) == F.lit(raw)
        expr = F.when(cond, F.lit(std)) if expr is None else expr.when(cond, F.lit(std))
    return F.col(column) if expr is None else expr.otherwise(F.col(column))


def apply_alias_rules(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Whole-value exact rewrites given as (column, raw, standard) triples."""
    by_col: dict[str, list[tuple[str, str]]] = {}
    for col, raw, std in rules:
        by_col.setdefault(col, []).append((raw, std))
    exprs = [(_rewrite_expr(c, by_col[c]).alias(c) if c in by_col else F.col(c))
             for c in df.columns]
    return df.select(*exprs)


def with_standard_values(df: DataFrame, aliases: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` plus ``__standard_<column>`` per column: what an alias stands for, null for others.

    Raw values are unique per column, so the left joins never multiply rows.
    """
    rules = aliases.dropDuplicates(["column_name", "raw_value"])
    out = df
    for c in columns:
        side = (rules.filter(F.col("column_name") == c)
                .select(F.col("raw_value").alias(c),
                        F.col("standard_value").alias(f"__standard_{c}")))
        out = out.join(side, c, "left")
    return out


def use_standard_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Put the values found by ``with_standard_values`` in place of the aliases."""
    return (df.withColumns({c: F.coalesce(f"__standard_{c}", c) for c in columns})
            .drop(*[f"__standard_{c}" for c in columns]))


def standardize_categories(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rewrite values equal to a rule's raw value in the rule's column.

    Matching is exact and whole-value; other values and nulls pass through.
    """
    columns = list(alias_rule_counts(df, aliases))
    found = with_standard_values(df, aliases, columns)
    return use_standard_values(found, columns).select(*df.columns)


def label_flags_valid() -> F.Column:
    """True when Churn and Complain are both 0 or 1 (nulls are invalid)."""
    return (F.coalesce(F.col("Churn").isin(0, 1), F.lit(False))
            & F.coalesce(F.col("Complain").isin(0, 1), F.lit(False)))


def label_failure_reason() -> F.Column:
    """Which flag fails, Churn first when both do."""
    churn_ok = F.coalesce(F.col("Churn").isin(0, 1), F.lit(False))
    return (F.when(~churn_ok, F.lit("invalid Churn: not 0 or 1"))
            .otherwise(F.lit("invalid Complain: not 0 or 1")))


@dataclass
class FlagCheck:
    valid: DataFrame
    quarantine: DataFrame


def cast_label_flags(df: DataFrame) -> FlagCheck:
    """Split rows on valid 0/1 Churn and Complain; valid flags become bigint."""
    ok = label_flags_valid()
    valid = df.filter(ok).withColumns({"Churn": F.col("Churn").cast("bigint"),
                                       "Complain": F.col("Complain").cast("bigint")})
    quarantine = df.filter(~ok).withColumn("reason", label_failure_reason())
    return FlagCheck(valid=valid, quarantine=quarantine)


def derive_profile_columns(df: DataFrame, tenure: str = "Tenure") -> DataFrame:
    """Add TenureGroup, tenure_stage, tenure_bin and IsMobileLogin."""
    return df.withColumns({
        "TenureGroup": stage_label(tenure),
        "tenure_stage": stage_order(tenure),
        "tenure_bin": tenure_bin(tenure),
        "IsMobileLogin": mobile_login_flag("PreferredLoginDevice"),
    })


def chart_fill_defaults(df: DataFrame) -> DataFrame:
    """Chart inputs: null Tenure becomes 0, null HourSpendOnApp the column mean."""
    mean_hours = df.agg(F.avg("HourSpendOnApp")).first()[0]
    hours = F.col("HourSpendOnApp")
    if mean_hours is not None:
        hours = F.coalesce(hours, F.lit(float(mean_hours)))
    return df.select(
        "CustomerID",
        F.coalesce(F.col("Tenure"), F.lit(0.0)).alias("Tenure"),
        hours.alias("HourSpendOnApp"),
        "Churn", "Complain")


def first_pass_clean(df: DataFrame) -> DataFrame:
    """First cleaning pass: medians over all rows, device and payment rewrites."""
    business = df.select(*BUSINESS_COLUMNS)
    filled = fill_values(business, column_medians(business, IMPUTE_COLUMNS))
    return apply_alias_rules(filled, FIRST_PASS_ALIASES)


@dataclass
class CleaningResult:
    """Outputs of the audited cleaning: table, label quarantine and step log."""

    cleaned: DataFrame
    quarantine: DataFrame
    log: DataFrame
    medians: dict
    deduped: DataFrame


def clean_profiles(raw: DataFrame, aliases: DataFrame) -> CleaningResult:
    """Dedupe full rows, fill medians, rewrite aliases, check labels, derive columns.

    The deduplicated rows are persisted with the standard values of their
    aliases, so the dedupe and the alias joins run once.  One aggregate then
    yields every count of the twelve-step log, another job the exact medians,
    and one projection cleans.  Unpersist the result's ``deduped`` once the
    outputs are written.
    """
    business = raw.select(*BUSINESS_COLUMNS)
    rule_counts = alias_rule_counts(business, aliases)
    rewritten_columns = sorted({*ALIAS_COLUMNS, *rule_counts})
    copies = business.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    deduped = (with_standard_values(copies, aliases, rewritten_columns)
               .persist(StorageLevel.MEMORY_AND_DISK))

    stats = [F.sum("__copies").alias("__rows_in"), F.count(F.lit(1)).alias("__rows_dedup")]
    stats += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in IMPUTE_COLUMNS]
    stats += [F.count(f"__standard_{c}").alias(f"alias__{c}") for c in ALIAS_COLUMNS]
    stats.append(F.count_if(~label_flags_valid()).alias("__bad_labels"))
    s = deduped.agg(*stats).first().asDict()

    rows_in = int(s["__rows_in"] or 0)
    rows_dedup = int(s["__rows_dedup"] or 0)
    medians = column_medians(deduped, IMPUTE_COLUMNS)
    bad = int(s["__bad_labels"] or 0)

    filled = fill_values(deduped.drop("__copies"), medians)
    rewritten = use_standard_values(filled, rewritten_columns)
    checked = cast_label_flags(rewritten.select(*BUSINESS_COLUMNS))
    cleaned = checked.valid.withColumns({
        "TenureGroup": stage_label("Tenure"),
        "IsMobileLogin": mobile_login_flag("PreferredLoginDevice"),
    }).select(*CLEANED_COLUMNS)

    spark = raw.sparkSession
    log_rows = [(1, "drop_duplicate_rows", None, "keep one row per distinct business tuple",
                 rows_in, rows_dedup, rows_in - rows_dedup)]
    for i, c in enumerate(IMPUTE_COLUMNS, start=2):
        log_rows.append((i, "impute_median", c, f"fill nulls with median {medians[c]}",
                         rows_dedup, rows_dedup, int(s[f"null__{c}"] or 0)))
    for i, c in enumerate(ALIAS_COLUMNS, start=2 + len(IMPUTE_COLUMNS)):
        log_rows.append((i, "standardize_categories", c,
                         f"exact rewrite by {rule_counts.get(c, 0)} alias rules",
                         rows_dedup, rows_dedup, int(s[f"alias__{c}"] or 0)))
    log_rows.append((2 + len(IMPUTE_COLUMNS) + len(ALIAS_COLUMNS), "check_label_flags", None,
                     "keep rows with Churn and Complain in (0, 1); quarantine the rest",
                     rows_dedup, rows_dedup - bad, bad))
    log = spark.createDataFrame(
        log_rows,
        "step_no bigint, step string, column_name string, rule string, "
        "rows_before bigint, rows_after bigint, rows_affected bigint").coalesce(1)
    return CleaningResult(cleaned=cleaned, quarantine=checked.quarantine, log=log,
                          medians=medians, deduped=deduped)
