"""The text operators applied to a folder of tables; each job takes (spark, data_dir).

Tables: ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bpe_codec, collocations, decontamination, hamming_search, importance_resampling, main_text, near_duplicates, repeated_text, secrets, spelling_variants, toxicity, warc
from churnscope.llm.samples import labelled_sample
from churnscope.llm.token_counts import with_token_counts
from churnscope.session import checkpoint_dir
from churnscope.sources.tables import read_table


#: Text that Spark hands to a Python worker at once; texts vary too much in length to count rows.
BATCH_BYTES = 4 << 20


def text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, and bound the session's Arrow batches by size unless that is set already."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)
    return read_table(spark, data_dir, name)


def word_tokenizer() -> str:
    """Path of the word BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels no classifier learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur elsewhere too."""
    docs = text_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_grammar(spark: SparkSession, data_dir: str) -> toxicity.Grammar:
    """The toxicity grammar learned from the labels that are not held out."""
    docs, labels = (text_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.learn_grammar(labelled_sample(docs, labels.where(~held_out()), "toxic", toxicity.TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, and whether its label was held out from learning."""
    docs = text_table(spark, data_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    return toxicity.with_toxicity(docs, toxicity_grammar(spark, data_dir)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    docs = text_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, word_tokenizer()).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    pages = text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages, main_text.learn_scores(pages)).drop("html")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = text_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe_codec.decode(bpe_codec.encode(docs, word_tokenizer()).drop("text"), word_tokenizer())
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.with_classes(text_table(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then list the records read back from them."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    pages = text_table(spark, data_dir, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("record_no"), F.col("url").alias("target_uri"), F.encode("html", "utf-8").alias("payload")), folder)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by importance towards good text, as large a share as the labels call good."""
    docs, labels = (text_table(spark, data_dir, t) for t in ("documents", "labels"))
    share = labels.agg(F.avg("quality")).first()[0]
    good = labelled_sample(docs, labels.where("quality = 1"), "quality", importance_resampling.TARGET_ROWS)
    return importance_resampling.resample(docs, good, 1.0 if share is None else share)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row for each document and item."""
    docs, items = (text_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.with_contained_items(docs.select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("contained_items"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by binary code of every fiftieth vector, searched among all."""
    vectors = text_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest_codes(vectors, vectors.where("vec_id % 50 = 0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with keys that only their owners hold."""
    return secrets.with_secrets(text_table(spark, data_dir, "documents").select("doc_id", "text", "source"))


def spelling_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the usual spelling that each seems to stand for."""
    return spelling_variants.with_forms(text_table(spark, data_dir, "documents").select("doc_id", "text"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return collocations.collocations(text_table(spark, data_dir, "documents").select("doc_id", "lang", "text"))
