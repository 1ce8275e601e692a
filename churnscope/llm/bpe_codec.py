"""Byte-pair encoding and decoding in batched merge rounds.

Symbols of many words lie in one flat array; each round finds the lowest-rank
pairs by binary search over the sorted pair keys and merges them.  Ids of a
word are remembered, so frequent words are merged once per Python worker.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashes import text_function
from churnscope.llm.word_bpe import load, merge_words

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000


@functools.lru_cache(maxsize=2)
def _known_ids(path: str) -> dict[str, bytes]:
    return {}


def encode_texts(texts: pa.Array, tokenizer_path: str) -> pa.Array:
    """Token ids of each text as little-endian unsigned 32-bit integers in one binary value."""
    bpe, known = load(tokenizer_path), _known_ids(tokenizer_path)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    known.update((s, np.array([i], "<u4").tobytes()) for s, i in bpe.special.items())
    words = [bpe.words(text or "") for text in texts.to_pylist()]
    new = list(set().union(*words).difference(known))
    symbols, lengths = merge_words(bpe, new)
    ids, ends = symbols.astype("<u4").tobytes(), np.cumsum(lengths) * 4
    known.update((w, ids[a:b]) for w, a, b in zip(new, (ends - lengths * 4).tolist(), ends.tolist()))
    return pa.array([b"".join(map(known.__getitem__, w)) for w in words], pa.binary())


@functools.lru_cache(maxsize=2)
def _token_texts(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text followed by a space: all bytes, and where each id begins and how long it is."""
    tokens = load(path).tokens
    raw = [(tokens.get(i, "") + " ").encode("utf-8") for i in range(max(tokens) + 1)]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_ids(ids: pa.Array, tokenizer_path: str) -> pa.Array:
    """The text that ids stand for: their tokens joined by one space, special tokens kept.

    The tokenizer files this reads name no decoder; its library then joins tokens so.
    """
    table, begins, lengths = _token_texts(tokenizer_path)
    out = []
    for value in ids.to_pylist():
        own = np.frombuffer(value or b"", "<u4")
        size = lengths[own]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(own) else 0) + np.repeat(begins[own] - (ends - size), size)
        out.append(table[at].tobytes()[:-1].decode("utf-8"))
    return pa.array(out, pa.string())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` (packed unsigned 32-bit integers) and ``n_tokens`` to texts; null texts have none."""
    packed = text_function(functools.partial(encode_texts, tokenizer_path=tokenizer_path), "binary")
    return (docs.withColumn("token_ids", packed("text"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``."""
    texts = text_function(functools.partial(decode_ids, tokenizer_path=tokenizer_path), "string")
    return encoded.withColumn("decoded", texts("token_ids"))
