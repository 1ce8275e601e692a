"""Product-listing jobs over a folder holding ``product_listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import history, listings, quality
from churnscope.sources.tables import publish, publish_all, read_table

LISTINGS = "product_listings"


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled listing rows."""
    return read_table(spark, data_dir, LISTINGS)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change of a product between successive crawls, with its size."""
    return history.listing_price_changes(product_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per listing column, largest first."""
    return quality.null_counts(product_listings(spark, data_dir))


def describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of listing prices."""
    return quality.describe_numeric(product_listings(spark, data_dir), "price")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per first-level category, most frequent first."""
    return listings.category_value_counts(product_listings(spark, data_dir))


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count, mean and median price per category, by mean."""
    return listings.category_price_summary(product_listings(spark, data_dir))


def province_comparison(spark: SparkSession, data_dir: str,
                        provinces: list[str] | None = None) -> DataFrame:
    """Listing count, mean and median price for chosen provinces."""
    return listings.province_comparison(product_listings(spark, data_dir), provinces)


def filter_in_count(spark: SparkSession, data_dir: str,
                    provinces: list[str] | None = None) -> DataFrame:
    """Listings whose province is one of the chosen names."""
    return listings.filter_in_count(product_listings(spark, data_dir), provinces)


def top_priced_listings(spark: SparkSession, data_dir: str, province: str = "广东",
                        min_price: float = 1000.0) -> DataFrame:
    """The ten dearest listings of one province above a price."""
    return listings.top_priced_listings(product_listings(spark, data_dir), province, min_price)


def top_categories_per_province(spark: SparkSession, data_dir: str,
                                provinces: list[str] | None = None) -> DataFrame:
    """The three most frequent categories per chosen province."""
    return listings.top_categories_per_province(product_listings(spark, data_dir), provinces)


def listing_slice(spark: SparkSession, data_dir: str, start: int = 0,
                  stop: int = 4) -> DataFrame:
    """Rows at chosen positions of a fixed listing order."""
    return listings.listing_slice(product_listings(spark, data_dir), start, stop)


def listing_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing per product, written as a new version of the table."""
    return publish(spark, listings.listing_latest_crawl(product_listings(spark, data_dir)),
                   data_dir, "listing_latest_crawl")


def listing_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exploration result written as its own table; returns the price summary."""
    df = product_listings(spark, data_dir)
    results = {
        "table_overview": quality.table_overview(df),
        "null_counts": quality.null_counts(df),
        "top_priced_listings": listings.top_priced_listings(df, "广东", 1000.0),
        "filter_in_count": listings.filter_in_count(df, ["浙江", "江苏"]),
        "describe_price": quality.describe_numeric(df, "price"),
        "category_value_counts": listings.category_value_counts(df),
        "province_comparison": listings.province_comparison(df, ["广东", "江苏"]),
        "top_categories_per_province": listings.top_categories_per_province(df, ["广东", "江苏"]),
    }
    results["category_price_summary"] = listings.category_price_summary(df)
    written = publish_all(spark, data_dir,
                          {f"listing_exploration/{k}": v for k, v in results.items()})
    return written["listing_exploration/category_price_summary"]


def sales_volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per category from the sales text of each product's latest crawl."""
    current = listings.listing_latest_crawl(product_listings(spark, data_dir))
    return listings.sales_volume_by_category(current)
