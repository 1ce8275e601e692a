"""Cleaning of a text corpus for training: each stage works on what the one before kept.

``STAGES`` lists (name, function) pairs.  A function takes (spark, docs,
data_dir) and returns a DataFrame; all but the last return the columns of
``documents``.  ``run`` writes each stage's result and reads it back, so a
stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe_codec, decontamination, jobs, near_duplicates, repeated_text, toxicity
from churnscope.llm.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject; all of them if there are no labels to learn it from."""
    grammar = jobs.toxicity_grammar(spark, data_dir)
    if not grammar.weights.any():
        return docs
    return toxicity.with_toxicity(docs, grammar).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest id; documents without an id all stay."""
    kept = near_duplicates.with_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the strings of 200 bytes that occur elsewhere too; those with nothing left go.

    A cut can split a character; its remaining bytes are dropped.
    """
    cut = repeated_text.without_repeats(docs, whole_characters=True).where("n_removed = 0 OR n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.with_contained_items(docs, jobs.text_table(spark, data_dir, "benchmark"))
    return found.where("size(contained_items) = 0").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, their number and the text they decode to.

    Ids are written before they are decoded, so a task never runs two Python workers.
    """
    path = jobs.word_tokenizer()
    encoded = stored(bpe_codec.encode(docs, path).select("doc_id", "n_tokens", "token_ids"))
    return bpe_codec.decode(encoded, path).select("doc_id", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.text_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
