"""Each row beside its predecessor and successor, and reports on how values change.

A window over a key sorts all rows of that key in one task.  Here the rows are
range-partitioned by key and time, so a key with very many rows spreads over
several tasks.  What a window misses at the borders between partitions comes
from a table of one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.snapshots import SNAPSHOT_ORDER
from churnscope.schema import BUSINESS_COLUMNS
from churnscope.session import checkpoint_dir

# Earlier values that the report on behaviour before churn compares, and their names in it.
BEHAVIOR_COLUMNS = {"OrderCount": "orders", "CouponUsed": "coupons", "CashbackAmount": "cashback",
                    "DaySinceLastOrder": "days_since_order"}


def with_neighbours(df: DataFrame, key: str, time: str, columns: list[str],
                    partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position``, ``previous`` and ``following`` within each key, by time.

    ``position`` counts from 1.  ``previous`` and ``following`` are structs of
    ``columns`` of the neighbouring rows, null at a key's ends.  Times must be
    unique per key; null keys form one key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    part = Window.partitionBy("__part", key).orderBy(time)
    values = F.struct(*columns)
    local = (df.repartitionByRange(n, key, time).withColumn("__part", F.spark_partition_id())
             .withColumns({"position": F.row_number().over(part).cast("bigint"),
                           "previous": F.lag(values).over(part),
                           "following": F.lead(values).over(part)})
             .checkpoint(eager=True))

    # Only the last key of a partition can go on in the next one.
    edge = F.struct(F.col(key).alias("key"), F.col(time).alias("time"), "position",
                    values.alias("values"))
    edges = local.groupBy("__part").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    edges = edges.withColumn("counted", F.sum("last.position").over(
        Window.partitionBy("last.key").orderBy("__part")))
    in_order = Window.orderBy("__part")
    borders = edges.select("__part", F.lag(F.struct("last", "counted")).over(in_order).alias("before"),
                           F.lead("first").over(in_order).alias("after"))

    joined = local.join(F.broadcast(borders), "__part")
    goes_on = F.col("before").isNotNull() & F.col("before.last.key").eqNullSafe(F.col(key))
    ends_later = F.col("after").isNotNull() & F.col("after.key").eqNullSafe(F.col(key))
    return joined.select(
        *df.columns,
        (F.col("position") + F.when(goes_on, F.col("before.counted")).otherwise(0)).alias("position"),
        F.coalesce("previous", F.when(goes_on, F.col("before.last.values"))).alias("previous"),
        F.coalesce("following", F.when(ends_later, F.col("after.values"))).alias("following"))


def profile_snapshots(profiles: DataFrame) -> DataFrame:
    """One row per customer and extraction time: the latest arrival stands for it."""
    arrival = [c for c in SNAPSHOT_ORDER if c != "extracted_at"]
    rest = [c for c in BUSINESS_COLUMNS if c != "CustomerID"]
    picked = profiles.groupBy("CustomerID", "extracted_at").agg(
        F.max(F.struct(*arrival, *rest)).alias("row"))
    return picked.select("CustomerID", *[F.col(f"row.{c}").alias(c) for c in rest], "extracted_at")


def profile_history(profiles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every version of each customer's profile with the time span in which it was current.

    A snapshot equal to the preceding one in all business columns continues its
    version.  ``valid_to`` is null for the current version.
    """
    snapshots = with_neighbours(profile_snapshots(profiles), "CustomerID", "extracted_at",
                                BUSINESS_COLUMNS, partitions)
    changed = F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.struct(*BUSINESS_COLUMNS))
    versions = snapshots.filter(changed).select(*BUSINESS_COLUMNS,
                                                F.col("extracted_at").alias("valid_from"))
    spans = with_neighbours(versions, "CustomerID", "valid_from", ["valid_from"], partitions)
    return spans.select(*BUSINESS_COLUMNS, F.col("position").alias("version_no"), "valid_from",
                        F.col("following.valid_from").alias("valid_to"))


def pre_churn_behavior(profiles: DataFrame, partitions: int | None = None) -> DataFrame:
    """Behaviour before a churn and its change, against customers who stayed.

    Compares successive snapshots of a customer who had not churned at the
    earlier one.  Each mean skips the pairs that lack a value it needs.
    """
    earlier = ["Churn", "Complain", *BEHAVIOR_COLUMNS]
    pairs = with_neighbours(profile_snapshots(profiles), "CustomerID", "extracted_at", earlier,
                            partitions).filter("previous.Churn = 0 AND Churn IN (0, 1)")
    means = []
    for column, name in BEHAVIOR_COLUMNS.items():
        before = F.col(f"previous.{column}")
        means += [F.avg(before).alias(f"avg_{name}_before"),
                  F.avg(F.col(column) - before).alias(f"avg_{name}_change")]
    outcome = F.when(F.col("Churn") == 1, "churned").otherwise("retained")
    return pairs.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("CustomerID").alias("customers"),
        F.avg("previous.Complain").alias("complaint_rate_before"), *means)


def listing_price_changes(listings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every price change of a product between successive crawls that give a price.

    ``change_pct`` is null after a price of 0.
    """
    columns = ["product_id", "crawled_at", "category_l1", "shop_name", "price"]
    priced = (listings.select(*columns).filter("price IS NOT NULL AND NOT isnan(price)")
              .dropDuplicates(["product_id", "crawled_at"]))
    before = F.col("previous.price")
    return (with_neighbours(priced, "product_id", "crawled_at", ["price"], partitions)
            .filter(before != F.col("price"))
            .select(*columns[:-1], before.alias("previous_price"), "price",
                    F.when(before != 0, 100 * (F.col("price") - before) / before)
                    .alias("change_pct")))
