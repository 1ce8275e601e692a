"""Product-listing exploration: counts, price summaries, top-k and slices.

Province and category values are matched exactly (``广东省`` and `` 广东`` are
not ``广东``).  Top-k results are ``orderBy(...).limit(k)``, which Spark runs as
a per-task top-k followed by a merge of k rows per task, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import round_half_even
from churnscope.operators.quantiles import exact_quantiles

LISTING_COLUMNS = ["product_id", "category_l1", "category_l2", "title", "price", "province",
                   "sales", "shop_name", "crawled_at"]


def category_value_counts(df: DataFrame, column: str = "category_l1") -> DataFrame:
    """Rows per non-null value, most frequent first, ties by value."""
    grouped = (df.filter(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("listings")))
    rank = F.row_number().over(Window.orderBy(F.desc("listings"), F.asc(column)))
    return grouped.withColumn("rank", rank.cast("bigint"))


def _price_stats(df: DataFrame, key: str) -> DataFrame:
    """Rows, mean price and exact median price per key value.

    Prices are continuous and heavy-tailed, so the median comes from the
    distributed exact quantile rather than a per-group in-memory percentile.
    """
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("products"),
                                F.avg("price").alias("__avg"))
    medians = exact_quantiles(df, "price", [0.5], [key], ["__median"])
    return stats.join(medians, key, "left")


def category_price_summary(df: DataFrame) -> DataFrame:
    """Per category: rows, mean and median price (2 decimals), ranked by mean."""
    stats = _price_stats(df.filter(F.col("category_l1").isNotNull()), "category_l1")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("__avg"), F.asc("category_l1")))
    return stats.select("category_l1", "products",
                        round_half_even("__avg", 2).alias("avg_price"),
                        round_half_even("__median", 2).alias("median_price"),
                        rank.cast("bigint").alias("rank"))


def province_comparison(df: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Rows, mean and median price for each listed province that has rows."""
    names = ["广东", "江苏"] if provinces is None else provinces
    stats = _price_stats(df.filter(F.col("province").isin(*names)), "province")
    return stats.select("province", "products",
                        round_half_even("__avg", 2).alias("avg_price"),
                        round_half_even("__median", 2).alias("median_price"))


def filter_in_count(df: DataFrame, provinces: list[str] | None = None) -> DataFrame:
    """Rows whose province is one of the names, with the names joined by commas."""
    names = ["浙江", "江苏"] if provinces is None else provinces
    return df.agg(F.count_if(F.coalesce(F.col("province").isin(*names), F.lit(False)))
                  .alias("listings")).select(F.lit(",".join(names)).alias("provinces"),
                                             F.col("listings").cast("bigint"))


def top_priced_listings(df: DataFrame, province: str = "广东", min_price: float = 1000.0,
                        k: int = 10) -> DataFrame:
    """The k dearest listings of one province priced at least ``min_price``."""
    kept = df.filter((F.col("province") == province) & (F.col("price") >= F.lit(min_price)))
    order = [F.desc("price"), F.asc("product_id"), F.desc("crawled_at")]
    top = kept.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("bigint").alias("rank"), "product_id", "category_l1",
                      "category_l2", "price", "province", "sales")


def top_categories_per_province(df: DataFrame, provinces: list[str] | None = None,
                                k: int = 3) -> DataFrame:
    """The k most frequent categories in each listed province."""
    names = ["广东", "江苏"] if provinces is None else provinces
    counts = (df.filter(F.col("province").isin(*names) & F.col("category_l1").isNotNull())
              .groupBy("province", "category_l1").agg(F.count(F.lit(1)).alias("listings")))
    w = Window.partitionBy("province").orderBy(F.desc("listings"), F.asc("category_l1"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k)
            .select("province", "rank", "category_l1", "listings"))


def listing_slice(df: DataFrame, start: int = 0, stop: int = 4) -> DataFrame:
    """Rows at positions start..stop (both included) of a fixed ordering."""
    order = [F.asc("product_id"), F.asc("crawled_at"), F.asc_nulls_last("price")]
    head = df.select("product_id", "category_l1", "price", "crawled_at") \
        .orderBy(*order).limit(stop + 1)
    pos = (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint")
    return (head.select(pos.alias("position"), "product_id", "category_l1", "price")
            .filter(F.col("position") >= start))


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, all columns unchanged.

    ``max`` over a struct is a partial aggregate: each task keeps one candidate
    per key before the shuffle, so a hot key costs one row per task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    picked = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def listing_latest_crawl(df: DataFrame) -> DataFrame:
    """The most recent crawl of each product."""
    return latest_per_key(df.select(*LISTING_COLUMNS), "product_id", ["crawled_at"])


# Sales text of a listing: buyers, optionally in units of 万 (ten thousand)
# and with a trailing + for "at least", followed by 人付款 ("people paid").
SALES_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)(万)?(\+)?人付款$"


def sales_buyers(sales) -> F.Column:
    """Buyer count of a sales text (``1.2万+人付款`` gives 12000); null if unparsed."""
    col = F.col(sales) if isinstance(sales, str) else sales
    number = F.regexp_extract(col, SALES_PATTERN, 1)
    scale = F.when(F.regexp_extract(col, SALES_PATTERN, 2) == "万", F.lit(10000.0)) \
        .otherwise(F.lit(1.0))
    return F.when(number != "", F.round(number.try_cast("double") * scale).cast("bigint"))


def sales_volume_by_category(current: DataFrame) -> DataFrame:
    """Current listings, parsed buyers and "at least" counts per category, most buyers first."""
    parsed = current.filter(F.col("category_l1").isNotNull()).select(
        "category_l1", sales_buyers("sales").alias("buyers"),
        (F.regexp_extract(F.col("sales"), SALES_PATTERN, 3) == "+").alias("lower_bound"))
    grouped = parsed.groupBy("category_l1").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("buyers").alias("listings_with_sales"),
        F.coalesce(F.sum("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        F.count_if(F.coalesce(F.col("lower_bound"), F.lit(False))).alias("lower_bound_listings"))
    rank = F.row_number().over(Window.orderBy(F.desc("buyers"), F.asc("category_l1")))
    return grouped.withColumn("rank", rank.cast("bigint"))
