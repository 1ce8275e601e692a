"""Cleaning operators on small hand-made profile rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.operators import cleaning, quality
from churnscope.operators.quality import AcceptanceError
from churnscope.plans.customers import clean_profiles
from churnscope.schema import ALIAS_SCHEMA, BUSINESS_COLUMNS, IMPUTE_COLUMNS, PROFILE_SCHEMA
from churnscope.sources.tables import current_version

ALIASES = [("PreferredLoginDevice", "Phone", "Mobile Phone"),
           ("PreferredPaymentMode", "COD", "Cash on Delivery"),
           ("PreferredPaymentMode", "CC", "Credit Card"),
           ("PreferedOrderCat", "Mobile", "Mobile Phone")]


def _row(cid, churn=0, tenure=5.0, device="Phone", pay="COD", cat="Mobile", complain=0,
         orders=2.0, source="wb_a.xlsx", srow=2):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    return (cid, churn, tenure, device, 1, 10.0, pay, "Male", 3.0, 3, cat, 3, "Single", 2,
            complain, 12.0, 1.0, orders, 4.0, 150.0, source, srow, t, t)


def profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def aliases(spark):
    return spark.createDataFrame(ALIASES, "column_name string, raw_value string, "
                                          "standard_value string")


def test_drop_duplicates_nulls_equal_and_keys_kept(spark):
    rows = [_row(1, tenure=None), _row(1, tenure=None, source="wb_b.xlsx"),
            _row(1, tenure=3.0), _row(2)]
    out = cleaning.drop_duplicate_rows(profiles(spark, rows))
    assert out.columns == BUSINESS_COLUMNS
    assert out.count() == 3
    assert out.filter(F.col("CustomerID") == 1).count() == 2
    assert cleaning.drop_duplicate_rows(out).count() == 3


def test_impute_medians_even_count_and_all_null(spark):
    rows = [_row(i, tenure=t) for i, t in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    df = profiles(spark, rows).select(*BUSINESS_COLUMNS).withColumn(
        "CouponUsed", F.lit(None).cast("double"))
    out = cleaning.impute_medians(df)
    tenures = sorted(r[0] for r in out.select("Tenure").collect())
    assert tenures == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert out.filter(F.col("CouponUsed").isNotNull()).count() == 0


def test_standardize_exact_whole_value(spark):
    rows = [_row(1, device="Phone", pay="cod", cat="Mobile"),
            _row(2, device="phone", pay="CC", cat="Mobile Phone"),
            _row(3, device=None, pay="COD ", cat=None)]
    out = cleaning.standardize_categories(profiles(spark, rows), aliases(spark))
    got = {r["CustomerID"]: (r["PreferredLoginDevice"], r["PreferredPaymentMode"],
                             r["PreferedOrderCat"]) for r in out.collect()}
    assert got[1] == ("Mobile Phone", "cod", "Mobile Phone")
    assert got[2] == ("phone", "Credit Card", "Mobile Phone")
    assert got[3] == (None, "COD ", None)
    again = cleaning.standardize_categories(out, aliases(spark))
    assert again.exceptAll(out).isEmpty()


def test_cast_label_flags_quarantine_reason(spark):
    rows = [_row(1, churn=0), _row(2, churn=None), _row(3, churn=2, complain=5),
            _row(4, complain=None), _row(5, churn=1, complain=1)]
    checked = cleaning.cast_label_flags(profiles(spark, rows))
    assert sorted(r[0] for r in checked.valid.select("CustomerID").collect()) == [1, 5]
    reasons = {r[0]: r[1] for r in checked.quarantine.select("CustomerID", "reason").collect()}
    assert reasons[2].startswith("invalid Churn")
    assert reasons[3].startswith("invalid Churn")
    assert reasons[4].startswith("invalid Complain")


def test_clean_profiles_log_and_laws(spark):
    rows = [_row(1, tenure=None), _row(1, tenure=None, source="copy.xlsx"),
            _row(2, tenure=0.0, orders=None), _row(3, tenure=30.0, device="Computer"),
            _row(4, churn=None), _row(5, tenure=8.0, pay="UPI", cat="Fashion")]
    result = cleaning.clean_profiles(profiles(spark, rows), aliases(spark))
    try:
        cleaned = result.cleaned
        log = {r["step_no"]: r for r in result.log.collect()}
        assert len(log) == 12
        assert (log[1]["rows_before"], log[1]["rows_after"], log[1]["rows_affected"]) == (6, 5, 1)
        assert log[2]["column_name"] == "Tenure" and log[2]["rows_affected"] == 1
        assert log[7]["column_name"] == "OrderCount" and log[7]["rows_affected"] == 1
        assert log[9]["column_name"] == "PreferredLoginDevice" and log[9]["rows_affected"] == 4
        assert log[12]["rows_affected"] == 1 and log[12]["rows_after"] == 4
        assert cleaned.count() == 4
        assert cleaned.filter(F.col("Tenure").isNull()).count() == 0
        assert cleaned.filter(F.col("PreferredLoginDevice") == "Phone").count() == 0
        stages = {r["CustomerID"]: r["TenureGroup"] for r in cleaned.collect()}
        assert stages[2] == "新用户" and stages[3] == "24个月以上"
    finally:
        result.deduped.unpersist()


def test_chart_fill_defaults_keeps_mean(spark):
    rows = [_row(1, tenure=None), _row(2), _row(3)]
    df = profiles(spark, rows).withColumn(
        "HourSpendOnApp", F.when(F.col("CustomerID") == 2, None).otherwise(F.col("CustomerID") * 1.0))
    out = cleaning.chart_fill_defaults(df)
    got = {r["CustomerID"]: (r["Tenure"], r["HourSpendOnApp"]) for r in out.collect()}
    assert got[1] == (0.0, 1.0) and got[2] == (5.0, 2.0) and got[3] == (5.0, 3.0)


def test_thousands_of_alias_rules_all_apply(spark):
    rules = aliases(spark).unionByName(spark.range(3000).select(
        F.lit("PreferredPaymentMode").alias("column_name"),
        F.concat(F.lit("pay "), "id").alias("raw_value"), F.lit("Wallet").alias("standard_value")))
    df = profiles(spark, [_row(1, device="Phone", pay="COD", cat="Mobile"),
                          _row(2, device="Computer", pay="pay 2999", cat="Fashion"),
                          _row(3, device=None, pay="cod", cat=None)])
    wanted = {1: "Cash on Delivery", 2: "Wallet", 3: "cod"}
    standard = cleaning.standardize_categories(df, rules)
    assert standard.columns == df.columns
    assert {r["CustomerID"]: r["PreferredPaymentMode"] for r in standard.collect()} == wanted

    result = cleaning.clean_profiles(df, rules)
    try:
        affected = {r["step_no"]: r["rows_affected"] for r in result.log.collect()}
        assert (affected[9], affected[10], affected[11]) == (1, 2, 1)
        assert {r["CustomerID"]: r["PreferredPaymentMode"]
                for r in result.cleaned.collect()} == wanted
        left = {r["check"]: r["observed"]
                for r in quality.cleaning_contract(result.cleaned, rules).collect()}
        assert left["alias_values_left"] == 0
        before = {r["check"]: r["observed"]
                  for r in quality.cleaning_contract(df, rules).collect()}
        assert before["alias_values_left"] == 2
    finally:
        result.deduped.unpersist()


def _cleaning_folder(spark, tmp_path, rules):
    """Three profiles made up for the test, with no app hours at all, and the given alias rules."""
    values = {"CustomerID": 1, "Churn": 0, "Complain": 1, "Tenure": 2.0, "PreferredLoginDevice": "Phone", "PreferredPaymentMode": "UPI",
              "PreferedOrderCat": "Fashion"}
    filled = {c: 1.0 for c in IMPUTE_COLUMNS if c not in ("Tenure", "HourSpendOnApp")}
    rows = [tuple((values | filled | {"CustomerID": i}).get(f.name) for f in PROFILE_SCHEMA.fields) for i in (1, 2, 3)]
    spark.createDataFrame(rows, PROFILE_SCHEMA).write.parquet(str(tmp_path / "churn_profiles.parquet"))
    spark.createDataFrame(rules, ALIAS_SCHEMA).write.parquet(str(tmp_path / "value_aliases.parquet"))
    return str(tmp_path)


def test_nothing_becomes_current_when_a_check_fails(spark, tmp_path):
    """The standard value of one rule is an alias itself, so an alias is left after cleaning."""
    folder = _cleaning_folder(spark, tmp_path, [("PreferredLoginDevice", "Phone", "Mobile"), ("PreferredLoginDevice", "Mobile", "Mobile Phone")])
    with pytest.raises(AcceptanceError, match="alias_values_left"):
        clean_profiles(spark, folder)
    for name in ("cleaned_profiles", "label_quarantine", "cleaning_log"):
        assert current_version(spark, folder, name) is None


def test_a_wholly_null_column_is_no_failure(spark, tmp_path):
    folder = _cleaning_folder(spark, tmp_path, [("PreferredLoginDevice", "Phone", "Mobile Phone")])
    assert clean_profiles(spark, folder).where("HourSpendOnApp IS NULL AND PreferredLoginDevice = 'Mobile Phone'").count() == 3
    assert current_version(spark, folder, "cleaned_profiles") is not None
