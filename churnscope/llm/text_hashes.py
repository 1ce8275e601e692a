"""Vectorised word and shingle hashes over Arrow text columns.

A word is a run of ASCII letters and digits and of non-ASCII characters, in
lower case; everything else separates words.  Hashes are 64-bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text handled at once; bounds the arrays of a task, a longer text goes alone.
CHUNK_BYTES = 500_000

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a text column so that each part holds about ``CHUNK_BYTES``."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, stop in zip(bounds, bounds[1:]):
        yield texts.slice(start, stop - start)


def text_function(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[str | Column], Column]:
    """A Spark function of one text column from a function of Arrow arrays, fed in small parts."""
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in slices(texts)])
    return F.arrow_udf(run, returns)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 bounds of the texts in it."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the n + 1 bounds of the texts in them."""
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = bounds[:-1][bounds[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    where = np.flatnonzero(inside)
    if not len(where):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    begins = np.flatnonzero(first[where])
    lengths = np.diff(np.append(begins, len(where)))
    place = np.arange(len(where)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(lengths.max(), _BASE | np.uint64(1), np.uint64))
    hashes = mix(np.add.reduceat(_BYTE_VALUE[data[where]] * powers[place], begins))
    return hashes, np.searchsorted(where[begins], bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, in order, and their bounds.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    stop = np.repeat(bounds[1:], made)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k
        inside = here < stop
        word = words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else total
        total = total * _BASE + np.where(inside, word, np.uint64(k + 1))
    return mix(total), out_bounds
