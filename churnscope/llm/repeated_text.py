"""Removal of long strings that occur more than once in a corpus, by prefix-free parsing.

Rolling-hash triggers cut every text into phrases (see ``phrases``).  Equal
strings lie in phrases with equal cores, so counting cores and whole phrases
settles nearly all text: a phrase whose core occurs once holds no repeated
string, and a phrase that occurs twice holds nothing else.  Only phrases that
share a core and differ around it, at the edges of repeats, are cut finer, in
the end to single strings.

Removing repeats needs to know which strings are equal, not how they sort.  So
the dictionary and the parse are joined on hashes instead of suffix arrays,
which would need one global order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.phrases import SEGMENT_BYTES, cut_phrases
from churnscope.llm.scratch import stored
from churnscope.llm.text_hashes import slices, text_bytes

#: Strings that a phrase covers at most, level by level; 0 leaves phrases as the triggers cut them.
LEVELS = (0, 10, 1)
_PHRASES = "owner long, first long, count int, core long, content long"


def phrases_of(pieces: DataFrame, length: int, most: int) -> DataFrame:
    """Phrases of pieces of text (``owner``, ``start`` in the owner's text, ``piece``); all places count from the owner's start."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("piece")):
                owners, offsets = (batch.column(c).slice(done, len(part)).to_numpy() for c in ("owner", "start"))
                done += len(part)
                data, bounds = text_bytes(part)
                strings = np.maximum(np.diff(bounds) - length + 1, 0)
                of_text = np.repeat(np.arange(len(part)), strings)
                starts = np.arange(len(of_text)) + (bounds[:-1] - (np.cumsum(strings) - strings))[of_text]
                for low in range(0, len(starts), SEGMENT_BYTES):
                    some = starts[low:low + SEGMENT_BYTES]
                    own = of_text[low:low + SEGMENT_BYTES]
                    found = cut_phrases(data[some[0]:some[-1] + length], some - some[0], length, length // 2, most)
                    own = own[np.searchsorted(some, found.first + some[0])]
                    first = found.first + some[0] - bounds[own] + offsets[own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owners[own]), pa.array(first), pa.array(found.count.astype(np.int32)),
                         pa.array(found.core.view(np.int64)), pa.array(found.content.view(np.int64))],
                        ["owner", "first", "count", "core", "content"])

    return pieces.select("owner", "start", "piece").mapInArrow(cut, _PHRASES)


def settle(phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split phrases with a repeated core into those that are repeated as a whole and those still open.

    Of open phrases with equal text one stands for all.  Counting is by partial
    sums, and the counts are stored before the join back: Spark can then split a
    core that very many texts share over several tasks.
    """
    cores = phrases.groupBy("core").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    cores = stored(cores.select("core", (F.col("low") == F.col("high")).alias("uniform")))
    shared = stored(phrases.join(cores, "core"))
    mixed = shared.where(~F.col("uniform"))
    contents = mixed.groupBy("core", "content").agg(F.count("*").alias("n"), F.min(F.struct("owner", "first", "count")).alias("one"))
    repeated = mixed.join(contents.where("n > 1").select("core", "content"), ["core", "content"])
    place = ["owner", "first", "count"]
    return shared.where("uniform").select(place).unionByName(repeated.select(place)), contents.select("one.*")


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """Where strings that occur at least twice start: ``count`` places from ``first`` on in the text of ``owner``.

    ``texts`` has ``owner`` and ``piece``, the text as UTF-8 bytes.
    """
    pieces, settled = texts.withColumn("start", F.lit(0).cast("long")), []
    for most in LEVELS:
        whole, left = settle(phrases_of(pieces, length, most))
        settled.append(whole)
        if most != 1:
            size = F.octet_length("piece") - length
            inside = (F.col("first") >= F.col("start")) & (F.col("first") <= F.col("start") + size)
            text = F.substring("piece", (F.col("first") - F.col("start") + 1).cast("int"), F.col("count") - 1 + length)
            pieces = stored(pieces.join(left, "owner").where(inside).select("owner", F.col("first").alias("start"), text.alias("piece"))
                            .dropDuplicates(["owner", "start"]))
    return reduce(DataFrame.unionByName, settled)


def kept_pieces(text: bytes, places: list[tuple[int, int]], length: int) -> tuple[list[bytes], int]:
    """What is left of a text without the strings at the given places, and the number of runs removed."""
    pieces, end, runs = [], 0, 0
    for first, count in sorted(places):
        if first > end or not runs:
            pieces.append(text[end:first])
            runs += 1
        end = max(end, first + count - 1 + length)
    return [*pieces, text[end:]], runs


def without_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to texts.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else in the corpus, the same text included; matches do not cross
    texts and are judged on the input.  Null texts are empty, shorter texts stay
    whole, and repeated rows count as texts of their own.  A cut can split a
    character; with ``whole_characters`` what is left of it goes too, so that
    ``kept`` is valid text.  Columns of these names that are there already are
    replaced.
    """
    others = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    keyed = docs.select(*others, F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("__piece"))
    keyed = keyed.withColumn("__owner", F.xxhash64(*[c for c in ("doc_id",) if c in others], "__piece"))
    texts = keyed.select(F.col("__owner").alias("owner"), F.col("__piece").alias("piece"))
    places = repeated_places(texts, length).groupBy("owner").agg(F.collect_set(F.struct("first", "count")).alias("__places"))

    def cut(pieces: pa.Array, places: pa.Array) -> pa.Array:
        rows = [kept_pieces(piece, [(p["first"], p["count"]) for p in found or ()], length) for piece, found in zip(pieces.to_pylist(), places.to_pylist())]
        if whole_characters:
            rows = [([piece.decode("utf-8", "ignore").encode("utf-8") for piece in kept] if runs else kept, runs) for kept, runs in rows]
        return pa.StructArray.from_arrays([pa.array([b"".join(kept) for kept, _ in rows], pa.binary()), pa.array([runs for _, runs in rows], pa.int64())],
                                          ["kept", "n_spans"])

    # A deterministic function would be run again for each later filter on its result.
    cut_once = F.arrow_udf(cut, "kept binary, n_spans long").asNondeterministic()
    joined = keyed.join(places.withColumnRenamed("owner", "__found"), F.col("__owner") == F.col("__found"), "left")
    done = joined.withColumn("__cut", cut_once("__piece", "__places"))
    n_bytes, n_kept = (F.octet_length(c).cast("long") for c in ("__piece", "__cut.kept"))
    return done.select(*others, F.col("__cut.kept").alias("kept"), n_bytes.alias("n_bytes"), (n_bytes - n_kept).alias("n_removed"), F.col("__cut.n_spans").alias("n_spans"))
