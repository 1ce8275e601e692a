"""Exact quantiles without holding a column's distinct values in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
in-memory map.  Here the work is spread out:

1. count each distinct (group, value) pair (a partial aggregate);
2. range-partition those pairs on (group, value) and give each its running
   count within its partition and group (a window over one partition's
   segment of a group);
3. per (partition, group) totals, prefix-summed per group, turn local running
   counts into global positions;
4. each quantile is interpolated linearly between the values at positions
   floor(q * (n - 1)) and the next one, as the exact percentile does.

The positioned pairs are checkpointed, so every later step sees the same
range partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir


def exact_quantiles(df: DataFrame, value: str, quantiles: list[float],
                    groups: list[str] | None = None, names: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """One row per group with non-null values: the exact quantiles of ``value``.

    Columns: the group columns, then one double per quantile (``names``, by
    default ``q0``, ``q1``, ...).  Nulls are skipped; groups with no values
    are absent.
    """
    keys = list(groups or [])
    out_names = names or [f"q{i}" for i in range(len(quantiles))]
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    v = F.col(value).cast("double")
    counts = (df.select(*keys, v.alias("__v")).filter(F.col("__v").isNotNull())
              .groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c")))
    order = [*[F.col(k) for k in keys], F.col("__v")]
    ranged = (counts.repartitionByRange(n_parts, *order)
              .withColumn("__pid", F.spark_partition_id()))
    segment = Window.partitionBy("__pid", *keys).orderBy("__v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = (ranged.withColumn("__local", F.sum("__c").over(segment) - F.col("__c"))
                  .checkpoint(eager=True))

    totals = positioned.groupBy("__pid", *keys).agg(F.sum("__c").alias("__t"))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    before = by_group.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__pid", *keys,
        F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
        F.sum("__t").over(by_group).alias("__n"))
    placed = positioned.join(offsets, ["__pid", *keys]).withColumn(
        "__start", F.col("__off") + F.col("__local"))

    def covers(position):
        return (F.col("__start") <= position) & (position < F.col("__start") + F.col("__c"))

    aggs = []
    for i, q in enumerate(quantiles):
        if not 0.0 <= q <= 1.0 or math.isnan(q):
            raise ValueError(f"quantile {q} outside [0, 1]")
        pos = F.lit(float(q)) * (F.col("__n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("__n") - 1)
        aggs += [F.max(F.when(covers(k), F.col("__v"))).alias(f"__lo{i}"),
                 F.max(F.when(covers(k1), F.col("__v"))).alias(f"__hi{i}"),
                 F.max(pos - k).alias(f"__f{i}")]
    picked = placed.groupBy(*keys).agg(*aggs)
    # (1 - f) * lower + f * upper, the weighting of Spark's exact percentile.
    return picked.select(*keys, *[
        F.when(F.col(f"__f{i}") == 0, F.col(f"__lo{i}"))
        .otherwise((F.lit(1.0) - F.col(f"__f{i}")) * F.col(f"__lo{i}")
                   + F.col(f"__f{i}") * F.col(f"__hi{i}"))
        .alias(out_names[i]) for i in range(len(quantiles))])


def column_quantiles(df: DataFrame, columns: list[str],
                     quantiles: list[float]) -> dict[str, list]:
    """Exact quantiles of several columns, all in one run; ``None`` for a column without values."""
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in columns])))
    found = {r["column"]: [r[f"q{i}"] for i in range(len(quantiles))]
             for r in exact_quantiles(values, "value", quantiles, ["column"]).collect()}
    return {c: found.get(c, [None] * len(quantiles)) for c in columns}
