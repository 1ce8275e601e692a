"""Column names and schemas of the input tables.

Business columns keep the spellings of the delivered profile workbooks
(``PreferedOrderCat``, ``OrderAmountHikeFromlastYear``); computed columns use
English snake_case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty business columns of a customer profile, in workbook order.
BUSINESS_COLUMNS = [
    "CustomerID", "Churn", "Tenure", "PreferredLoginDevice", "CityTier",
    "WarehouseToHome", "PreferredPaymentMode", "Gender", "HourSpendOnApp",
    "NumberOfDeviceRegistered", "PreferedOrderCat", "SatisfactionScore",
    "MaritalStatus", "NumberOfAddress", "Complain", "OrderAmountHikeFromlastYear",
    "CouponUsed", "OrderCount", "DaySinceLastOrder", "CashbackAmount",
]

# Lineage columns added by the loader.
LINEAGE_COLUMNS = ["source_file", "source_row", "extracted_at", "loaded_at"]

# Numeric columns whose gaps the cleaning fills with medians, in log order.
IMPUTE_COLUMNS = [
    "Tenure", "WarehouseToHome", "HourSpendOnApp", "OrderAmountHikeFromlastYear",
    "CouponUsed", "OrderCount", "DaySinceLastOrder",
]

# Category columns that take whole-value alias rewrites, in log order.
ALIAS_COLUMNS = ["PreferredLoginDevice", "PreferredPaymentMode", "PreferedOrderCat"]

# Columns the cleaning derives.
DERIVED_COLUMNS = ["TenureGroup", "IsMobileLogin"]

CLEANED_COLUMNS = BUSINESS_COLUMNS + DERIVED_COLUMNS

_BIGINT = {"CustomerID", "Churn", "CityTier", "NumberOfDeviceRegistered",
           "SatisfactionScore", "NumberOfAddress", "Complain"}
_STRING = {"PreferredLoginDevice", "PreferredPaymentMode", "Gender",
           "PreferedOrderCat", "MaritalStatus"}


def business_type(name: str) -> T.DataType:
    """Spark type of a business column: bigint, string or double."""
    if name in _BIGINT:
        return T.LongType()
    if name in _STRING:
        return T.StringType()
    return T.DoubleType()


BUSINESS_SCHEMA = T.StructType(
    [T.StructField(c, business_type(c), True) for c in BUSINESS_COLUMNS])

CLEANED_SCHEMA = T.StructType(
    list(BUSINESS_SCHEMA.fields)
    + [T.StructField("TenureGroup", T.StringType(), True),
       T.StructField("IsMobileLogin", T.LongType(), True)])

PROFILE_SCHEMA = T.StructType(
    list(BUSINESS_SCHEMA.fields)
    + [T.StructField("source_file", T.StringType(), True),
       T.StructField("source_row", T.LongType(), True),
       T.StructField("extracted_at", T.TimestampType(), True),
       T.StructField("loaded_at", T.TimestampType(), True)])

LISTING_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType(), True),
    T.StructField("category_l1", T.StringType(), True),
    T.StructField("category_l2", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("sales", T.StringType(), True),
    T.StructField("shop_name", T.StringType(), True),
    T.StructField("crawled_at", T.TimestampType(), True),
])

QUESTION_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType(), True),
    T.StructField("user_name", T.StringType(), True),
    T.StructField("question", T.StringType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

ALIAS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), True),
    T.StructField("raw_value", T.StringType(), True),
    T.StructField("standard_value", T.StringType(), True),
])

TABLE_SCHEMAS = {
    "churn_profiles": PROFILE_SCHEMA,
    "product_listings": LISTING_SCHEMA,
    "questions": QUESTION_SCHEMA,
    "profile_csv_lines": CSV_LINE_SCHEMA,
    "value_aliases": ALIAS_SCHEMA,
}
