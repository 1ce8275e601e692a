"""Groups of words that differ by one typing error, from all texts of a corpus.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Near words are found with asymmetric q-chunks: of a pair, the
longer word gives two disjoint chunks that cover it, the other its positional
grams.  One edit leaves one of the chunks whole, moved by at most one place, so
the two words meet there and are then compared exactly.

What is left of both words beside a common chunk differs by one edit again.  In
a crowded bucket the same rule therefore splits the rest of the words, until
buckets are small: words with a common beginning are never all compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored
from churnscope.llm.skew import join_to_counted
from churnscope.llm.text_hashes import slices, text_bytes

#: One in so many pairs of document and word is spelled without one of its letters.
ERROR_RATE = 97
#: Buckets of more rows are split again while their words have more than one letter left.
BUCKET_ROWS = 100
#: Words that a task counts before it hands them on.
TASK_WORDS = 500_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    """CRC-32 of each single byte, with the reversed polynomial EDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray, start: np.ndarray) -> np.ndarray:
    """CRC-32 of many short byte strings within ``data``, each going on from the CRC-32 in ``start``."""
    state = ~start
    for i in np.flatnonzero(lengths > _LONG_WORD):
        state[i] = ~np.uint32(zlib.crc32(data[begins[i]:begins[i] + lengths[i]].tobytes(), int(start[i])))
    left = np.flatnonzero(lengths <= _LONG_WORD)
    for k in range(_LONG_WORD):
        left = left[lengths[left] > k]
        if not len(left):
            break
        now = state[left]
        state[left] = _CRC[(now ^ data[begins[left] + k]) & np.uint32(255)] ^ now >> np.uint32(8)
    return ~state


def _without_letter(word: str, code: int) -> str:
    at = code % len(word)
    return word[:at] + word[at + 1:]


def spelled_words(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
    """All words of some documents, with their share of typing errors.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF) with only A-Z
    in lower case.  Where the CRC-32 of ``doc_id:word`` is a multiple of
    ``ERROR_RATE``, the word has lost the letter that the same number points at.
    """
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_text = bounds[:-1][bounds[:-1] < len(data)]
    first[starts_text] = inside[starts_text]
    where = np.flatnonzero(inside)
    letters, begins = data[where], np.flatnonzero(first[where])
    offsets = np.append(begins, len(where))
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    owner = np.searchsorted(bounds, where[begins], "right") - 1
    salt = np.array([zlib.crc32(b"%s:" % ("" if i is None else str(i)).encode("utf-8")) for i in doc_ids.to_pylist()], np.uint32)
    codes = checksums(letters, begins, np.diff(offsets), salt[owner])
    wrong = codes % ERROR_RATE == 0
    mistyped = [_without_letter(word, int(code)) for word, code in zip(words.filter(pa.array(wrong)).to_pylist(), codes[wrong])]
    return pa.concat_arrays([words.filter(pa.array(~wrong)), pa.array(mistyped, pa.large_string())])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; tasks add up their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, rows = [], 0
        for batch in batches:
            ids = batch.column(0)
            for part in slices(batch.column(1)):
                found = spelled_words(ids[:len(part)], part).value_counts()
                ids = ids[len(part):]
                counted.append(pa.table({"word": found.field(0), "n": found.field(1)}))
                rows += len(found)
                if rows > TASK_WORDS:
                    total = pa.concat_tables(counted).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
                    counted, rows = [total], len(total)
                    if rows > TASK_WORDS // 2:
                        yield from total.cast(schema).to_batches()
                        counted, rows = [], 0
        if counted:
            yield from pa.concat_tables(counted).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).cast(schema).to_batches()

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice: keyed by the first or second chunk of its ``rest``, with the other as the new rest.

    The chunks are those of the longer word.  ``shorter`` is 1 for a word that
    stands for its grams towards words one letter longer, whose second chunk
    lies one place further left in it.
    """
    half = F.expr("(length(rest) + shorter) div 2").cast("int")
    first, second = F.substring("rest", F.lit(1), half), F.substring("rest", half + 1, F.length("rest"))
    early, late = F.substring("rest", F.lit(1), half - F.col("shorter")), F.substring("rest", half - F.col("shorter") + 1, F.length("rest"))

    def keyed(mark: str, chunk: Column, rest: Column) -> Column:
        return F.struct(F.concat("key", F.lit(mark), chunk).alias("key"), rest.alias("rest"))

    return rows.select("word", "chunked", "shorter", F.inline(F.array(keyed("<", first, second), keyed(">", late, early))))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once in each direction, as ``word`` and ``near``."""
    # A word takes part three times: with its chunks, and with its grams towards words as long or one letter longer.
    parts = F.array(*[F.struct(F.lit(chunked).alias("chunked"), F.lit(shorter).alias("shorter")) for chunked, shorter in ((True, 0), (False, 0), (False, 1))])
    rows = words.select("word", F.inline(parts)).selectExpr("word", "chunked", "shorter", "string(length(word) + shorter) AS key", "word AS rest")
    pairs = []
    while True:
        rows = stored(_halves(rows))
        sizes = rows.groupBy("key").agg(F.count("*").alias("rows"), F.max(F.length("rest") + F.col("shorter")).alias("left"),
                                        F.min("word").alias("first"), F.max("word").alias("last"))
        sizes = stored(sizes.selectExpr("key", "rows", f"rows > {BUCKET_ROWS} AND left > 1 AS crowded", "first <> last AS shared"))
        sized = stored(join_to_counted(rows, sizes, "key", "rows").where("shared").drop("rows", "shared"))
        small = sized.where("NOT crowded")
        grams = small.where("NOT chunked").selectExpr("key", "word AS near", "rest AS near_rest", "shorter AS longer")
        met = small.where("chunked").select("key", "word", "rest").join(grams, "key").where("longer = 1 OR word < near")
        pairs.append(met.where(F.levenshtein("rest", "near_rest", 1) == 1).select("word", "near"))
        rows = sized.where("crowded")
        if rows.isEmpty():
            break
    found = stored(reduce(DataFrame.unionByName, pairs).distinct())
    return found.unionByName(found.selectExpr("near AS word", "word AS near"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead, for rows of ``word`` and ``form``.

    Each step doubles how far a word looks ahead.
    """
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        roots = stored(roots)
        ahead = roots.where("word <> root").selectExpr("word AS root", "root AS ahead")
        moved = stored(roots.join(ahead, "root").selectExpr("word", "ahead"))
        if moved.isEmpty():
            return roots
        roots = roots.join(moved, "word", "left").select("word", F.coalesce("ahead", "root").alias("root"))


def with_forms(docs: DataFrame, least_length: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """The words of all texts, each with the more usual spelling that it seems to stand for.

    Gives ``word``; ``form``, its most frequent near word (the first of equal
    ones) if that is at least ``dominance`` times as frequent, else null;
    ``root``, the last word reached by following forms; ``n``, its occurrences;
    ``n_near``, its number of near words; and ``form_n``, the form's occurrences.
    Only words of ``least_length`` letters and ``least_count`` occurrences count.

    Null and empty texts hold no words.  Rows that share a ``doc_id`` or repeat
    each other all count.  Other columns of ``docs`` are not read.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    near = near_words(words).join(words.selectExpr("word AS near", "n AS near_n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    usual = -F.col("best.minus_n") >= dominance * F.col("n")
    out = stored(joined.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(usual, -F.col("best.minus_n")).alias("form_n")))
    return out.join(last_forms(out), "word").select("word", "form", "root", "n", "n_near", "form_n")
