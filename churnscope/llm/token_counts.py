"""Token counts by rank-synchronous merging of ragged arrays.

The pre-tokens of many texts lie in one ragged array; every round applies the
lowest-rank pair of each pre-token at the same time, and the symbols that
survive are the tokens.  A pre-token is merged once and its count remembered,
because a few words make up most of any corpus.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashes import text_function
from churnscope.llm.word_bpe import load, merge_words

#: Pre-tokens whose counts a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000


@functools.lru_cache(maxsize=2)
def _known_counts(path: str) -> dict[str, int]:
    return {}


def count_tokens(texts: pa.Array, tokenizer_path: str) -> pa.Array:
    """Number of tokens of each text, as the tokenizer's own library counts them."""
    bpe, known = load(tokenizer_path), _known_counts(tokenizer_path)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    known.update(dict.fromkeys(bpe.special, 1))
    words = [bpe.words(text or "") for text in texts.to_pylist()]
    new = list(set().union(*words).difference(known))
    known.update(zip(new, merge_words(bpe, new)[1].tolist()))
    return pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to texts; a null text has no bytes and no tokens.

    Columns of these names that are there already are replaced.
    """
    counted = text_function(functools.partial(count_tokens, tokenizer_path=tokenizer_path), "long")
    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", counted("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
