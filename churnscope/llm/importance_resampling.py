"""Quality selection by importance resampling with hashed n-gram models.

One bag-of-n-grams model is fitted to good texts (the target) and one to all
texts (the raw corpus).  The log ratio of their probabilities is a text's
importance weight, and adding Gumbel noise and keeping the k largest draws k
texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored
from churnscope.llm.text_hashes import mix, slices, text_bytes, text_function, word_hashes
from churnscope.operators.ranking import global_rank

#: Buckets that n-grams are hashed to; fixes the size of both models.
BUCKETS = 1 << 16
#: Labelled good texts that the target model is fitted on.
TARGET_ROWS = 30_000
_REPEAT = np.uint64(0x5EED)
_CLASS = np.full(256, 6, np.uint8)
for _value, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\t\r", b".,;:'-")):
    _CLASS[list(_bytes)] = _value
_CLASS[128:] = 0


def _spread(hashes: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single hashes and pairs of neighbours in the same text; a repeated neighbour is one feature of its own."""
    same_text = of_text[1:] == of_text[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], _REPEAT, mix(hashes[:-1]) + hashes[1:])[same_text]
    return np.concatenate([mix(hashes), mix(pairs)]), np.concatenate([of_text, of_text[1:][same_text]])


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all texts, and the text each belongs to.

    N-grams are taken of words and of surface forms: runs of characters of one
    class, such as capitals or symbols, which tell lists, shouting and debris.
    """
    words, bounds = word_hashes(texts)
    features, owners = _spread(words, np.repeat(np.arange(len(texts)), np.diff(bounds)))
    data, limits = text_bytes(texts)
    kinds = _CLASS[data]
    of_text = np.repeat(np.arange(len(texts)), np.diff(limits))
    begins = np.flatnonzero(np.append(True, (kinds[1:] != kinds[:-1]) | (of_text[1:] != of_text[:-1]))[:len(data)])
    long_run = np.minimum(np.diff(np.append(begins, len(data))), 3)
    forms = kinds[begins].astype(np.uint64) * np.uint64(4) + np.where(kinds[begins] == 0, 1, long_run).astype(np.uint64)
    shapes, shape_owners = _spread(forms + np.uint64(1), of_text[begins])
    buckets = np.concatenate([features, shapes]) >> np.uint64(48)
    return buckets.astype(np.int64), np.concatenate([owners, shape_owners])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(ngram_buckets(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, both smoothed towards the raw model."""
    prior = (raw + 1) / (raw.sum() + len(raw))
    weight = 0.1 * target.sum() + 1
    return np.log((target + weight * prior) / (target.sum() + weight)) - np.log(prior)


def with_importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``log_weight``: how much likelier a text is under the target texts than under all texts.

    Null and empty texts have weight 0, as has every text if there is no target.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(ngram_counts(target), ngram_counts(docs)))

    def weigh(texts: pa.Array) -> pa.Array:
        buckets, owners = ngram_buckets(texts)
        return pa.array(np.bincount(owners, ratios.value[buckets], len(texts)), pa.float64())

    return docs.withColumn("log_weight", text_function(weigh, "double")("text"))


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents without replacement by importance; best draw first in ``draw``.

    The noise depends on ``doc_id`` and ``seed`` alone, so a rerun draws the
    same, and repeated rows are drawn or left together, but for a tie at the
    end.  Weights are stored before they are ranked: ranking reads its input
    twice, and each text should be scored once.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keyed = (with_importance(docs, target).select("doc_id", "log_weight")
             .withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))))
    keyed = stored(keyed)
    drawn = global_rank(keyed, [F.desc("gumbel_key"), F.col("doc_id")], "draw")
    return drawn.where(F.col("draw") <= F.lit(round(share * keyed.count())))
