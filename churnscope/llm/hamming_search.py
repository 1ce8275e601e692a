"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, and each segment indexes all codes.  A search
looks up segment values at distance 0, then 1, and so on.  Once radius r is
done in all m segments, every code within m (r + 1) - 1 bits has been seen; the
search ends when the k-th best distance found is no larger than that.

Queries go to the tasks in blocks of bounded size.  Each task searches its part
of the codes and returns its k best per query, which are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored

#: Queries that are sent to the tasks at once.
BLOCK_QUERIES = 50_000
#: Bits of a segment; about the logarithm of the codes that a task holds.
SEGMENT_BITS = 14
#: Codes that a task indexes at once.
INDEX_CODES = 200_000


def binary_codes(vectors: pa.Array) -> np.ndarray:
    """One bit for each dimension of the vectors: whether its value is positive; short vectors end in zeros."""
    lengths = np.array([len(v) if v.is_valid else 0 for v in vectors])
    bits = np.zeros((len(vectors), -(-max(lengths.max(initial=1), 1) // 64) * 64), bool)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    bits[np.arange(bits.shape[1]) < lengths[:, None]] = values > 0
    return np.packbits(bits, axis=1)


class SegmentIndex:
    """Multi-index over a set of codes given as bytes (codes x bytes)."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes.view(np.uint64)
        bits = np.unpackbits(codes, axis=1)
        self.cuts = np.array_split(np.arange(bits.shape[1]), -(-bits.shape[1] // SEGMENT_BITS))
        self.orders, self.bounds = [], []
        for cut in self.cuts:
            values = self.segment(bits, cut)
            self.orders.append(np.argsort(values, kind="stable"))
            self.bounds.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << len(cut)))]))

    @staticmethod
    def segment(bits: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Values of one segment."""
        return bits[:, cut] @ (1 << np.arange(len(cut)))

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the codes that are among the k nearest, all ties of the k-th included."""
        bits = np.unpackbits(code)[None]
        own = [int(self.segment(bits, cut)[0]) for cut in self.cuts]
        seen = np.zeros(len(self.codes), bool)
        places, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for value, cut, order, bounds in zip(own, self.cuts, self.orders, self.bounds):
                keys = value ^ flips(len(cut), radius)
                begin, size = bounds[keys], bounds[keys + 1] - bounds[keys]
                begin, size = begin[size > 0], size[size > 0]
                at = order[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]
                at = at[~seen[at]]
                seen[at] = True
                places = np.concatenate([places, at])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[at] ^ code.view(np.uint64)).sum(axis=1, dtype=np.int64)])
            covered = len(self.cuts) * (radius + 1) - 1
            if len(places) >= min(k, len(self.codes)):
                last = np.partition(distances, min(k, len(places)) - 1)[min(k, len(places)) - 1]
                if last <= covered or len(places) == len(self.codes):
                    break
        near = distances <= last
        return places[near], distances[near]


_FLIPS: dict[tuple[int, int], np.ndarray] = {}


def flips(bits: int, radius: int) -> np.ndarray:
    """All values of so many bits of which exactly ``radius`` are set."""
    if (bits, radius) not in _FLIPS:
        _FLIPS[bits, radius] = np.array([sum(1 << b for b in c) for c in combinations(range(bits), radius)], np.int64)
    return _FLIPS[bits, radius]


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by Hamming distance of their sign codes.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``neighbor_id``, ``distance`` and ``rank``; equal distances rank by id, and
    a row is no neighbour of itself.  Null and empty vectors and rows without an
    id are left out.  Repeated rows are one row.  Short vectors count as if
    they ended in zeros.
    """
    def encode(column: pa.Array) -> pa.Array:
        # Without the zeros at the end, equal codes are equal bytes whatever vectors they were encoded with.
        return pa.array([row.tobytes().rstrip(b"\0") for row in binary_codes(column)], pa.binary())

    code = F.arrow_udf(encode, "binary")("embedding").alias("code")
    valid = "vec_id IS NOT NULL AND size(embedding) > 0"
    # Of equal codes only the k + 1 smallest ids can be among the nearest; Spark drops the others before the shuffle by code.
    # Repeated rows go first, or one id would take the places of others.
    smallest = Window.partitionBy("code").orderBy("vec_id")
    coded = vectors.where(valid).select("vec_id", code).distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
    index = stored(coded.groupBy("code").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    found = None
    for block in query_blocks(queries.where(valid).select("vec_id", code).distinct()):
        shared = vectors.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= INDEX_CODES:
                    yield search_part(held, shared.value, k)
                    held = []
            if held:
                yield search_part(held, shared.value, k)

        part = index.mapInArrow(search, "query_id long, neighbor_id long, distance int")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, neighbor_id long, distance int, rank int")
    best = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The queries in blocks of at most ``BLOCK_QUERIES``."""
    block = []
    for row in queries.toLocalIterator():
        block.append((row["vec_id"], bytes(row["code"])))
        if len(block) == BLOCK_QUERIES:
            yield block
            block = []
    if block:
        yield block


def search_part(batches: list[pa.RecordBatch], queries: list[tuple[int, bytes]], k: int) -> pa.RecordBatch:
    """Search one part of the codes for all queries and return the k best of each."""
    table = pa.Table.from_batches(batches)
    codes, ids = table["code"].to_pylist(), table["ids"].to_pylist()
    width = -(-max(1, *map(len, codes), *(len(q) for _, q in queries)) // 8) * 8
    index = SegmentIndex(np.frombuffer(b"".join(c.ljust(width, b"\0") for c in codes), np.uint8).reshape(-1, width))
    rows: list[tuple[int, int, int]] = []
    for query, code in queries:
        places, distances = index.nearest(np.frombuffer(code.ljust(width, b"\0"), np.uint8), k + 1)
        near = sorted((int(d), i) for p, d in zip(places, distances) for i in ids[p] if i != query)[:k]
        rows += [(query, i, d) for d, i in near]
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], ["query_id", "neighbor_id", "distance"])
