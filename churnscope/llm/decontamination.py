"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

Test items are split by size into partitions and sketched by MinHash: the
sketch holds, for each hash function, the shingle of the item that hashes
lowest.  A document that contains the item contains most of its sketch, however
long the document is.  A document only looks into partitions whose items are
small enough to fit in it; what it finds is verified by exact containment of
five-word shingles.

Items go to the tasks in blocks of bounded size, so any number of them can be
searched in one pass over the documents per block; documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashes import mix, shingle_hashes, text_function, word_hashes

#: MinHash functions per item; at containment 0.8 all of them miss once in 10^11 searches.
SKETCH_SIZE = 16
#: Shingles of the items that go to the tasks at once, 8 bytes each.
BLOCK_SHINGLES = 1_000_000
_FILTER_BITS = np.uint64(44)
_HITS = "array<struct<item_id: bigint, containment: double>>"


class ItemBlock:
    """Test items of bounded total size: their sketches by size partition, and all their shingles."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.ids = np.array([i for i, _ in items], np.int64)
        self.shingles = [np.unique(s) for _, s in items]
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        seeds = mix(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64))
        sketches = [np.unique(s[[np.argmin(mix(s ^ seed)) for seed in seeds]]) for s in self.shingles]
        of_item = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
        flat = np.concatenate(sketches)
        #: Partition by size: (smallest item, sketch values in order, their items).
        self.partitions = []
        classes = np.floor(np.log2(self.sizes)).astype(int)
        for size_class in np.unique(classes):
            own = classes[of_item] == size_class
            order = np.argsort(flat[own], kind="stable")
            self.partitions.append((int(self.sizes[classes == size_class].min()), flat[own][order], of_item[own][order]))
        self.sketch = np.unique(flat)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[flat >> _FILTER_BITS] = True

    def candidates(self, shingles: np.ndarray, threshold: float) -> np.ndarray:
        """Items of which some sketch value is among the shingles of a document."""
        found = []
        for smallest, values, items in self.partitions:
            if len(shingles) >= threshold * smallest:
                left, right = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
                found += [items[a:b] for a, b in zip(left[right > left], right[right > left])]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def search(self, texts: pa.Array, threshold: float) -> pa.Array:
        """For each text the items it contains, with the share of their shingles found."""
        shingles, bounds = shingle_hashes(*word_hashes(texts))
        marked = np.flatnonzero(self.filter[shingles >> _FILTER_BITS])
        marked = marked[np.isin(shingles[marked], self.sketch)]
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for doc in np.unique(np.searchsorted(bounds, marked, "right") - 1):
            own = np.unique(shingles[bounds[doc]:bounds[doc + 1]])
            for item in self.candidates(own, threshold):
                share = np.isin(self.shingles[item], own, assume_unique=True).mean()
                if share >= threshold:
                    out[doc].append({"item_id": int(self.ids[item]), "containment": float(share)})
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Read the test items (``item_id``, ``text``) in blocks of at most ``BLOCK_SHINGLES`` shingles or one item."""
    def shingles_of(texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_hashes(*word_hashes(texts))
        return pa.array([shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())

    block: list[tuple[int, np.ndarray]] = []
    rows = items.select("item_id", text_function(shingles_of, "binary")("text").alias("shingles"))
    for row in rows.where("item_id IS NOT NULL AND octet_length(shingles) > 0").toLocalIterator():
        shingles = np.frombuffer(row["shingles"], np.uint64)
        if block and sum(len(s) for _, s in block) + len(shingles) > BLOCK_SHINGLES:
            yield ItemBlock(block)
            block = []
        block.append((row["item_id"], shingles))
    if block:
        yield ItemBlock(block)


def with_contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Add ``contained_items``: the test items of which a text holds at least ``threshold`` of the shingles.

    Null and empty texts contain nothing, and items without words are in no
    text.  An item of fewer than five words is found only where it is the whole
    text.  Repeated items are each reported.  A column ``contained_items`` that
    is there already is replaced.
    """
    found = F.array().cast(_HITS)
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(texts: pa.Array, shared=shared) -> pa.Array:
            return shared.value.search(texts, threshold)

        found = F.concat(found, text_function(search, _HITS)(F.col("text")))
    return docs.withColumn("contained_items", found)
