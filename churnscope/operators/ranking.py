"""A global 1-based rank over an ordering, computed without a one-task window.

``row_number()`` over a window with no partition sends every row to one task.
Here the rows are range-partitioned on the ordering and sorted within each
partition; each row's position in its partition is taken in that order, the
per-partition counts (one row per partition) give each partition's offset, and
rank = offset + position.  The sorted, indexed rows are checkpointed so the
count and the final pass see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with a gap-free 1-based ``rank_col`` following ``order``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    indexed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("__mid", F.monotonically_increasing_id())
               .withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
               .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
               .drop("__mid")
               .checkpoint(eager=True))
    counts = sorted((r["__pid"], r["n"]) for r in
                    indexed.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets = []
    running = 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    off = spark.createDataFrame(offsets or [(0, 0)], "__pid bigint, __off bigint")
    return (indexed.join(F.broadcast(off), "__pid", "left")
            .withColumn(rank_col, (F.col("__off") + F.col("__pos") + 1).cast("bigint"))
            .drop("__pid", "__pos", "__off"))
