"""Neighbouring rows across partition borders, and the reports built on them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.operators import history
from churnscope.schema import BUSINESS_COLUMNS, PROFILE_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def profile(customer, day, churn=0, orders=1.0, complain=0, arrived=0, gender="Male"):
    values = dict.fromkeys(PROFILE_SCHEMA.fieldNames())
    values |= {"CustomerID": customer, "Churn": churn, "OrderCount": orders, "Complain": complain,
               "Gender": gender, "source_file": "a.xlsx", "source_row": 2,
               "extracted_at": DAY + dt.timedelta(days=day),
               "loaded_at": DAY + dt.timedelta(days=day, hours=arrived)}
    return tuple(values.values())


def test_neighbours_match_a_plain_window(spark):
    """One key holds most rows and so crosses several partition borders."""
    df = spark.range(2000).select(
        F.when(F.col("id") % 4 > 0, 7).when(F.col("id") % 8 == 0, F.col("id") % 50).alias("k"),
        F.col("id").alias("t"), (F.col("id") * 3).alias("v"))
    got = history.with_neighbours(df, "k", "t", ["v"], partitions=9)
    assert got.count() == 2000
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("*", F.row_number().over(w).cast("bigint").alias("position"),
                     F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("f"))
    flat = got.select("k", "t", "v", "position", "previous.v", "following.v").toDF(*want.columns)
    assert flat.exceptAll(want).isEmpty() and want.exceptAll(flat).isEmpty()


def test_history_merges_equal_snapshots_and_keeps_returning_values(spark):
    rows = [profile(1, 0), profile(1, 1), profile(1, 2, orders=5.0), profile(1, 3),
            profile(1, 2, orders=9.0, arrived=3), profile(2, 0, gender=None), profile(2, 4, gender=None)]
    out = history.profile_history(spark.createDataFrame(rows, PROFILE_SCHEMA), partitions=3)
    assert out.columns == [*BUSINESS_COLUMNS, "version_no", "valid_from", "valid_to"]
    got = [(r["CustomerID"], r["version_no"], r["OrderCount"], (r["valid_from"] - DAY).days,
            r["valid_to"] and (r["valid_to"] - DAY).days)
           for r in out.orderBy("CustomerID", "version_no").collect()]
    assert got == [(1, 1, 1.0, 0, 2), (1, 2, 9.0, 2, 3), (1, 3, 1.0, 3, None), (2, 1, 1.0, 0, None)]


def test_behavior_before_churn(spark):
    rows = [profile(1, 0, orders=4.0, complain=1), profile(1, 1, churn=1, orders=1.0),
            profile(1, 2, churn=0), profile(1, 3, churn=None), profile(1, 4, churn=0),
            profile(2, 0, orders=2.0), profile(2, 1, orders=3.0), profile(2, 2, orders=None)]
    out = history.pre_churn_behavior(spark.createDataFrame(rows, PROFILE_SCHEMA), partitions=3)
    got = {r["outcome"]: r for r in out.collect()}
    churned, retained = got["churned"], got["retained"]
    assert (churned["pairs"], churned["customers"], churned["complaint_rate_before"]) == (1, 1, 1.0)
    assert (churned["avg_orders_before"], churned["avg_orders_change"]) == (4.0, -3.0)
    assert (retained["pairs"], retained["customers"]) == (2, 1)
    assert (retained["avg_orders_before"], retained["avg_orders_change"]) == (2.5, 1.0)
    assert retained["avg_coupons_before"] is None


def test_price_changes(spark):
    prices = [10.0, 10.0, None, 15.0, float("nan"), 0.0, 3.0]
    rows = [(1, DAY + dt.timedelta(days=i), "food", "shop", p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows + rows[3:4], "product_id long, crawled_at timestamp, "
                               "category_l1 string, shop_name string, price double")
    out = history.listing_price_changes(df, partitions=3).orderBy("crawled_at").collect()
    assert [(r["previous_price"], r["price"], r["change_pct"]) for r in out] == [
        (10.0, 15.0, pytest.approx(50.0)), (15.0, 0.0, -100.0), (0.0, 3.0, None)]
