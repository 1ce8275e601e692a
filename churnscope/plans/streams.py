"""Streaming jobs bound to a folder of input tables.

Each job streams one table of the folder, runs until everything available is
processed, and returns the current state of its output table.  Checkpoints and
outputs live at stable places under the workspace, so running a job again
resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.dashboard import current_answers
from churnscope.schema import BUSINESS_COLUMNS, PROFILE_SCHEMA, QUESTION_SCHEMA
from churnscope.sources.tables import output_root, table_path, table_version
from churnscope.streaming import jobs

# Part of every stream's folder name: a change to a stream's query or output
# layout bumps it, so an old checkpoint is never resumed by a different query.
STREAM_LAYOUT_VERSION = 3


def _stream(spark: SparkSession, data_dir: str, name: str, table: str,
            schema) -> tuple[DataFrame, str, str]:
    """The stream of a table's files, its output folder and its checkpoint.

    In a folder table new files land beside the old ones; all that wait are taken
    in one micro-batch, as each has a fixed cost.  A table of one file
    is replaced as a whole, so each content gets an output of its own: what an
    earlier file held is neither missed nor counted twice.
    """
    root = f"{output_root(spark, data_dir)}/streams/v{STREAM_LAYOUT_VERSION}/{name}"
    path = table_path(spark, data_dir, table)
    files = table_version(spark, data_dir, table)
    folder, _, file_name = path.rpartition("/")
    if len(files) == 1 and files[0][0].endswith(f"/{file_name}"):
        root += "/" + hashlib.sha1(repr(files).encode("utf-8")).hexdigest()[:12]
        source = jobs.read_stream(spark, folder, schema, file_name)
    else:
        source = jobs.read_stream(spark, path, schema)
    return source, f"{root}/output", f"{root}/checkpoint"


def intent_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per intent and hour of asking, from the question stream."""
    questions, out, ckpt = _stream(spark, data_dir, "intent_counts_hourly", "questions",
                                   QUESTION_SCHEMA)
    query = jobs.intent_counts_stream(questions, out, ckpt)
    query.awaitTermination()
    jobs.compact_changes(spark, out, ["window_start", "intent"], ["questions"])
    return jobs.read_changes(spark, out, ["window_start", "intent"], ["questions"])


def question_stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to streamed questions, each committed once."""
    questions, out, ckpt = _stream(spark, data_dir, "question_stream_answers", "questions",
                                   QUESTION_SCHEMA)
    answers = current_answers(spark, data_dir)
    query = jobs.answer_stream(questions, answers, out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out)


def profile_stream_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per customer, maintained from the profile stream."""
    profiles, out, ckpt = _stream(spark, data_dir, "profile_stream_snapshot", "churn_profiles",
                                  PROFILE_SCHEMA)
    query = jobs.profile_snapshot_stream(profiles, out, ckpt)
    query.awaitTermination()
    values = BUSINESS_COLUMNS[1:] + ["extracted_at", "loaded_at", "source_file", "source_row"]
    jobs.compact_changes(spark, out, ["CustomerID"], values)
    current = jobs.read_changes(spark, out, ["CustomerID"], values)
    return current.select(*BUSINESS_COLUMNS, "extracted_at", "source_file")
