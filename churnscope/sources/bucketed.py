"""A stored table of one row per key, updated in place by key.

Rows lie in a fixed number of buckets by a hash of their key.  An update reads
only the buckets that its rows fall into, and writes only those in which
something changed; the files of all other buckets stay as they are.  A small
listing names the current folder of every bucket.  It is written last, so
readers see either the table before the update or the one after it.  One job at
a time may update a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.session import checkpoint_dir, run_stamp
from churnscope.sources.tables import newest_version

#: Buckets of a new table; choose them so that one fits a task.
BUCKETS = 64


class BucketedTable:
    """The table in folder ``path``; the newest row of a key is the one with the greatest ``order`` columns."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.order = spark, path, schema, key, order
        listing = newest_version(spark, f"{path}/listings")
        rows = [] if listing is None else spark.read.parquet(listing).collect()  # one per bucket
        self.folders = {r["bucket"]: r["folder"] for r in rows}
        self.buckets = rows[0]["buckets"] if rows else buckets

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, of all or of some buckets."""
        folders = [folder for bucket, folder in sorted(self.folders.items()) if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def update(self, rows: DataFrame) -> list[int]:
        """Take in rows, at most one per key, that are newer than the current ones; returns the rewritten buckets.

        A row as new as the current one replaces it if its values differ, as in
        a file that was corrected and delivered again.  Equal rows change nothing.
        """
        checkpoint_dir(self.spark)
        columns = self.schema.fieldNames()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        incoming = rows.select(*columns, bucket).checkpoint()
        current = self.rows(self._buckets_of(incoming)).select(self.key, F.struct(*columns).alias("__now"))
        age, age_now = F.struct(*self.order), F.struct(*[F.col(f"__now.{c}") for c in self.order])
        newer = F.col("__now").isNull() | (age > age_now) | (age.eqNullSafe(age_now) & ~F.struct(*columns).eqNullSafe(F.col("__now")))
        changes = incoming.join(current, self.key, "left").where(newer).select(*columns, "bucket").checkpoint()
        changed = self._buckets_of(changes)
        if changed:
            kept = self.rows(changed).join(changes, self.key, "left_anti").select(*columns, bucket)
            stamp = run_stamp()
            folder = f"{self.path}/rows/{stamp}"
            kept.unionByName(changes).repartition(len(changed), "bucket").write.partitionBy("bucket").parquet(folder)
            self.folders |= {b: f"{folder}/bucket={b}" for b in changed}
            listing = [(b, f, self.buckets) for b, f in self.folders.items()]
            (self.spark.createDataFrame(listing, "bucket int, folder string, buckets int").coalesce(1)
             .write.parquet(f"{self.path}/listings/{stamp}"))
        return changed

    @staticmethod
    def _buckets_of(rows: DataFrame) -> list[int]:
        return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())
