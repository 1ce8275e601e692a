"""Streaming jobs resume from their checkpoints and end at the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from churnscope.functions.text import route_intent
from churnscope.operators import snapshots
from churnscope.plans import dashboard, streams
from churnscope.schema import PROFILE_SCHEMA, QUESTION_SCHEMA
from churnscope.streaming import jobs


def _questions(spark, rows):
    return spark.createDataFrame(rows, QUESTION_SCHEMA)


def test_intent_counts_count_late_rows_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    t0 = dt.datetime(2026, 3, 1, 10, 15)
    # Questions made up for the test; the last one arrives three days late.
    first = [(1, "u1", "流失率多少", t0, t0), (2, "u2", "用户数", t0, t0),
             (3, "u1", "你好", t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=3))]
    second = [(4, "u3", "新用户流失率", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(days=3))]
    _questions(spark, first).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    src = jobs.read_stream(spark, landing + "/*", QUESTION_SCHEMA)
    jobs.intent_counts_stream(src, out, ckpt).awaitTermination()
    _questions(spark, second).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    src = jobs.read_stream(spark, landing + "/*", QUESTION_SCHEMA)
    jobs.intent_counts_stream(src, out, ckpt).awaitTermination()
    src = jobs.read_stream(spark, landing + "/*", QUESTION_SCHEMA)
    jobs.intent_counts_stream(src, out, ckpt).awaitTermination()
    got = jobs.read_changes(spark, out, ["window_start", "intent"], ["questions"])
    batch = (_questions(spark, first + second)
             .groupBy(F.window("asked_at", "1 hour").start.alias("window_start"),
                      route_intent("question").alias("intent"))
             .agg(F.count(F.lit(1)).alias("questions")))
    assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()
    churn = got.filter(F.col("intent") == "churn").first()["questions"]
    assert churn == 2


def _profile(cid, extracted, loaded, orders, source="wb.xlsx", row=2):
    return (cid, 0, 5.0, "Computer", 1, 10.0, "UPI", "Male", 3.0, 3, "Fashion", 3, "Single", 2,
            0, 12.0, 1.0, orders, 4.0, 150.0, source, row, extracted, loaded)


def test_profile_snapshot_stream_ignores_older_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, ckpt = (os.path.join(root, p) for p in ("landing", "out", "ckpt"))
    d1, d2, d3 = (dt.datetime(2026, 3, day) for day in (1, 2, 3))
    first = [_profile(1, d2, d2, 5.0), _profile(2, d1, d1, 1.0)]
    late = [_profile(1, d1, d3, 9.0), _profile(2, d2, d3, 2.0)]
    df1 = spark.createDataFrame(first, PROFILE_SCHEMA)
    df1.coalesce(1).write.parquet(os.path.join(landing, "b1"))
    jobs.profile_snapshot_stream(jobs.read_stream(spark, landing + "/*", PROFILE_SCHEMA),
                                 out, ckpt).awaitTermination()
    df2 = spark.createDataFrame(late, PROFILE_SCHEMA)
    df2.coalesce(1).write.parquet(os.path.join(landing, "b2"))
    jobs.profile_snapshot_stream(jobs.read_stream(spark, landing + "/*", PROFILE_SCHEMA),
                                 out, ckpt).awaitTermination()
    got = {r["CustomerID"]: r["OrderCount"]
           for r in jobs.read_changes(spark, out, ["CustomerID"], ["OrderCount"]).collect()}
    assert got == {1: 5.0, 2: 2.0}
    batch = {r["CustomerID"]: r["OrderCount"] for r in
             snapshots.latest_profile_snapshot(df1.unionByName(df2)).collect()}
    assert got == batch


def test_stream_plan_reads_a_folder_table_file_by_file(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    questions = spark.read.parquet(os.path.join(sf_dir, "questions.parquet"))
    # Files land in arrival order: one append per range of received_at.
    ordered = questions.withColumn("__t", F.unix_timestamp("received_at"))
    cuts = ordered.approxQuantile("__t", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = ordered
        if lo is not None:
            part = part.filter(F.col("__t") > lo)
        if hi is not None:
            part = part.filter(F.col("__t") <= hi)
        part.drop("__t").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "questions"))
    got = streams.intent_counts_hourly(spark, folder)
    batch = (dashboard.route_questions(spark, folder).join(questions, "question_id")
             .groupBy(F.window("asked_at", "1 hour").start.alias("window_start"), "intent")
             .agg(F.count(F.lit(1)).alias("questions")))
    assert got.exceptAll(batch).isEmpty() and batch.exceptAll(got).isEmpty()


def test_compacted_logs_read_the_same_and_less(spark, tmp_path):
    """Ten batches of made-up counts, a compaction, a broken-off one, and two more batches, one of them replayed."""
    log, keys, values = str(tmp_path / "log"), ["k"], ["n"]
    append = jobs._append_changes(log)
    for batch in range(10):
        append(spark.createDataFrame([(batch % 3, batch), (9, batch)], "k long, n long"), batch)

    def rows():
        return {r["k"]: r["n"] for r in jobs.read_changes(spark, log, keys, values).collect()}

    assert not jobs.compact_changes(spark, log, keys, values, after=10)
    before = rows()
    assert jobs.compact_changes(spark, log, keys, values, after=5)
    assert rows() == before == {0: 9, 1: 7, 2: 8, 9: 9}
    spark.range(1).write.parquet(str(tmp_path / "log_snapshots" / "99999999-unfinished"))
    os.remove(tmp_path / "log_snapshots" / "99999999-unfinished" / "_SUCCESS")
    for batch in (10, 11, 11):
        append(spark.createDataFrame([(1, 100 + batch)], "k long, n long"), batch)
    assert rows() == before | {1: 111}
    read = {f.split("batch_id=")[1].split("/")[0] for f in jobs.read_changes(spark, log, keys, values).inputFiles() if "batch_id=" in f}
    assert not jobs.compact_changes(spark, log, keys, values, after=5) and read >= {"10", "11"}


def test_waiting_files_of_a_folder_table_are_one_batch(spark, tmp_path):
    """Six files with made-up questions; each batch would add its fixed cost."""
    t0 = dt.datetime(2026, 3, 1, 10, 15)
    rows = [(n, "u", "用户数", t0, t0) for n in range(6)]
    _questions(spark, rows).repartition(6, "question_id").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "questions"))
    assert [r["questions"] for r in streams.intent_counts_hourly(spark, str(tmp_path)).collect()] == [6]
    _, changes, _ = streams._stream(spark, str(tmp_path), "intent_counts_hourly", "questions", QUESTION_SCHEMA)
    assert spark.read.parquet(changes).select("batch_id").distinct().count() == 1


def test_profile_stream_keeps_its_state_on_disk(spark, tmp_path):
    """A made-up profile; the session's own setting is left as it was."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before, day = spark.conf.get(key), dt.datetime(2026, 3, 1)
    spark.createDataFrame([_profile(1, day, day, 5.0)], PROFILE_SCHEMA).write.parquet(str(tmp_path / "in"))
    source = jobs.read_stream(spark, str(tmp_path / "in"), PROFILE_SCHEMA)
    jobs.profile_snapshot_stream(source, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(key) == before
