"""Structured Streaming jobs over tables that arrive as files.

Every job is checkpointed, so a stopped stream resumes where it left off:

* ``intent_counts_stream``: questions per intent and hour of asking.  There is
  no watermark: the state is one row per hour and intent, so every question
  counts, however late it lands.  Each micro-batch's updated counts are appended
  with the batch id to a change log, and the current table is the newest row per
  (hour, intent).  A replayed batch writes the same rows again under the same
  id, so reading stays exact.
* ``answer_stream``: routes and answers each question against figures fixed
  when the stream starts, through Spark's file sink, which commits each batch
  exactly once.
* ``profile_snapshot_stream``: keeps the latest snapshot per customer in
  streaming state (``max`` over an ordering struct), emitting changed
  customers to a change log that is read back as an upsert by CustomerID.  The
  state lies on disk, since it holds a row of every customer.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.text import route_intent
from churnscope.operators.dashboard import answer_questions
from churnscope.operators.snapshots import SNAPSHOT_ORDER
from churnscope.schema import BUSINESS_COLUMNS
from churnscope.session import run_stamp
from churnscope.sources.tables import newest_version


def read_stream(spark: SparkSession, folder: str, schema, file_name: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files in ``folder`` (optionally only ``file_name``)."""
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


#: Batches in a change log after which its current rows are written as a snapshot.
COMPACT_AFTER = 20


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").partitionBy("batch_id").parquet(path)
    return write


def _newest_changes(spark: SparkSession, path: str, key_cols: list[str], value_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per key the row of the newest batch, with its ``batch_id``; and the part of the log after the newest snapshot.

    Batches lie in folders of their own, so those before the snapshot are not read.
    """
    columns = [*key_cols, F.col("batch_id").cast("bigint").alias("batch_id"), *value_cols]
    tail = spark.read.parquet(path).select(*columns)
    rows, snapshot = tail, newest_version(spark, f"{path}_snapshots")
    if snapshot is not None:
        held = spark.read.parquet(snapshot).select(*columns)
        tail = tail.filter(F.col("batch_id") > held.agg(F.max("batch_id")).first()[0])
        rows = tail.unionByName(held)
    latest = rows.groupBy(*key_cols).agg(F.max(F.struct("batch_id", *value_cols)).alias("__v"))
    return latest.select(*key_cols, "__v.batch_id", *[F.col(f"__v.{c}").alias(c) for c in value_cols]), tail


def read_changes(spark: SparkSession, path: str, key_cols: list[str],
                 value_cols: list[str]) -> DataFrame:
    """Current rows of a change log: per key, the row of the newest batch."""
    return _newest_changes(spark, path, key_cols, value_cols)[0].drop("batch_id")


def compact_changes(spark: SparkSession, path: str, key_cols: list[str], value_cols: list[str],
                    after: int = COMPACT_AFTER) -> bool:
    """Write the current rows as a snapshot if more than ``after`` batches came since the last; says whether it did.

    Call it while the stream is stopped.  Readers then start from the snapshot,
    so what they read does not grow with the number of batches.  A snapshot that
    was broken off is ignored, and nothing of the log is removed.
    """
    rows, tail = _newest_changes(spark, path, key_cols, value_cols)
    if tail.select("batch_id").distinct().count() <= after:
        return False
    rows.write.parquet(f"{path}_snapshots/{run_stamp()}")
    return True


def intent_counts_stream(questions: DataFrame, changes_path: str, checkpoint: str,
                         rules=None):
    """Start the hourly intent count; returns the running query."""
    counts = (questions.withColumn("intent", route_intent("question", rules))
              .groupBy(F.window("asked_at", "1 hour").alias("w"), "intent")
              .agg(F.count(F.lit(1)).alias("questions"))
              .select(F.col("w.start").alias("window_start"), "intent", "questions"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_append_changes(changes_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def answer_stream(questions: DataFrame, answers: dict, sink_path: str, checkpoint: str):
    """Start answering questions into a file sink; returns the running query."""
    out = answer_questions(questions, answers)
    return (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink_path))


#: Keeps streaming state on the executors' disks, within a fixed part of their memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what is started inside the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def profile_snapshot_stream(profiles: DataFrame, changes_path: str, checkpoint: str):
    """Start maintaining the latest profile per customer; returns the running query."""
    rest = BUSINESS_COLUMNS[1:]
    state = (profiles.groupBy("CustomerID")
             .agg(F.max(F.struct(*SNAPSHOT_ORDER, *rest)).alias("__row"))
             .select("CustomerID", *[F.col(f"__row.{c}").alias(c) for c in SNAPSHOT_ORDER + rest]))
    with _settings(profiles.sparkSession, STATE_ON_DISK):
        return (state.writeStream.outputMode("update")
                .foreachBatch(_append_changes(changes_path))
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
