"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Replace each node's links by links to its smallest neighbour.

    Upward, a node hands its smallest neighbour to its larger neighbours, else
    to its smaller ones and itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(smallest, "a").where("b > a" if upward else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not upward:
        moved = moved.unionByName(smallest.withColumnRenamed("m", "b"))
    return moved.where("a <> b").distinct()


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every row of the one column of ``nodes``.

    ``links`` has two columns of nodes.  Alternates between linking larger and
    smaller neighbours to the smallest one until nothing moves, which takes a
    number of steps that grows with the logarithm of the longest chain.
    """
    state, links = None, links.toDF("a", "b").where("a <> b")
    while True:
        links = stored(_to_smallest(_to_smallest(links, upward=True), upward=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = nodes.toDF("node")
    return stored(nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("root")))
