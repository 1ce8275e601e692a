"""Phrases whose words occur together more than their own frequencies suggest, by Toivonen's method.

A phrase can be frequent only if all shorter phrases in it are.  A sample of
the texts proposes which phrases are frequent.  One full pass then counts
exactly what was proposed, and with it the negative border: phrases that were
not proposed but whose parts all were.  The border is never listed; each text
shows which of its phrases belong to it.  Where a phrase of the border turns
out to be frequent, the sample was wrong: further passes count only what can
grow from such phrases, until no new one is found.

What is proposed is handed to the tasks as bits of a fixed number, found by
hash.  A wrong bit makes a task count a phrase in vain and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored
from churnscope.llm.skew import join_to_counted
from churnscope.llm.text_hashes import mix, slices, text_bytes

#: One in so many documents is in the sample.
SAMPLE = 16
#: Times the expected count of a barely frequent phrase that the sample must show
#: to propose one.  A phrase missed costs a count of what can grow from it in the
#: next pass; one proposed wrongly makes all tasks count in vain.
SURE = 5
#: Bits of the hashes that phrases are first counted by; fewer bits are less to shuffle.
KEY_BITS = 40
#: Bits that hold what is proposed; fixes what is sent to every task (8 MB).
PROPOSED_BITS = 26
#: Distinct phrases that a task adds up before it hands them on.
TASK_PHRASES = 400_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _BREAK = np.zeros((2, 256), bool)
_SPACE[[0x20, 0x09]] = True
_BREAK[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BUCKET = 32768


def _word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of some distinct words."""
    data, bounds = text_bytes(words)
    if not len(data):
        return np.zeros(len(words), np.uint64)
    lengths = np.diff(bounds)
    powers = np.cumprod(np.full(lengths.max(), _BASE | np.uint64(1), np.uint64))
    return mix(np.add.reduceat(mix(data.astype(np.uint64) + np.uint64(1)) * powers[np.arange(len(data)) - np.repeat(bounds[:-1], lengths)], bounds[:-1]))


class Words:
    """The words of some texts in order, and the hashes of the phrases that start at each."""

    def __init__(self, texts: pa.Array, langs: pa.Array, longest: int) -> None:
        data, bounds = text_bytes(texts)
        data = _LOWER[data]
        inside = ~(_SPACE[data] | _BREAK[data])
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts_text = bounds[:-1][bounds[:-1] < len(data)]
        first[starts_text] = inside[starts_text]
        where = np.flatnonzero(inside)
        begins = np.flatnonzero(first[where])
        offsets = np.append(begins, len(where)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(data[where]))
        coded = words.dictionary_encode()
        self.words, self.word = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        owner = np.searchsorted(bounds, where[begins], "right") - 1
        coded = langs.dictionary_encode()
        self.langs, self.lang = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[owner]
        salt = np.array([zlib.crc32(lang.encode("utf-8")) for lang in self.langs.to_pylist()], np.uint64)
        # Words of one piece of one text have the same number of breaks and text ends before them.
        piece = np.cumsum(_BREAK[data])[where[begins]] + owner
        self.follows = np.append(piece[1:] == piece[:-1], False)[:len(piece)]
        key = mix(_word_keys(self.words)[self.word] + salt[self.lang] * _BASE)
        self.keys = [key]
        for size in range(2, longest + 1):
            self.keys.append(mix(self.keys[-1] * _BASE + _ahead(key, size - 1)))

    def counted_with(self, proposed: np.ndarray | None) -> list[np.ndarray]:
        """For each size, where a phrase starts that is proposed or in the border of what is; all phrases for None."""
        starts = [np.full(len(self.word), True)]
        for size in range(1, len(self.keys)):
            good = starts[-1] if proposed is None else starts[-1] & _has(proposed, _places(self.keys[size - 1]))
            starts.append(good & _ahead(good, 1) & self.follows)
        return starts

    def distinct(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One start of each distinct phrase of ``size`` words among ``starts``, and how often it occurs there."""
        key = self.lang[starts]
        for ahead in range(size):
            if ahead > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.words) + self.word[starts + ahead]
        _, one, n = np.unique(key, return_index=True, return_counts=True)
        return starts[one], n


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Values moved so that each place shows what stands ``by`` places later; the end is filled with zeros."""
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PROPOSED_BITS)).astype(np.int64)


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _bits(phrases: DataFrame, longest: int | None = None) -> dict[bool, np.ndarray]:
    """The values of the column ``place`` as bits: under True those of phrases shorter than ``longest``, under False the others."""
    at = F.col("place") + 1
    short = F.lit(True) if longest is None else F.col("size") < longest
    rows = phrases.groupBy(short.alias("short"), F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    found = {kind: np.zeros((1 << PROPOSED_BITS) // 8, np.uint8) for kind in (True, False)}
    for kind, bucket, bits in rows.toLocalIterator():
        start = (bucket - 1) * _BUCKET // 8
        found[kind][start:start + _BUCKET // 8] = np.frombuffer(bits, np.uint8)
    return found


def _per_text_part(docs: DataFrame, function: Callable[[pa.Array, pa.Array], pa.Table], keys: list[str], schema: pa.Schema, returns: str) -> DataFrame:
    """Tables that ``function`` makes of parts of the texts and their languages, with ``n`` added up within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, rows = [], 0
        for batch in batches:
            langs = batch.column(0)
            for part in slices(batch.column(1)):
                made.append(function(part, langs[:len(part)]))
                langs = langs[len(part):]
                rows += len(made[-1])
                if rows > TASK_PHRASES:
                    total = added(made)
                    made, rows = [total], len(total)
                    if rows > TASK_PHRASES // 2:
                        yield from total.to_batches()
                        made, rows = [], 0
        if made:
            yield from added(made).to_batches()

    def added(made: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(made).group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"]).select(schema.names).cast(schema)

    return docs.select("lang", "text").mapInArrow(run, returns)


def _key_counts(docs: DataFrame, longest: int, chosen: Callable[[Words], list[np.ndarray]]) -> DataFrame:
    """Occurrences ``n`` of the chosen phrases by their hash ``key``, with ``place``, its bit, and ``size``."""
    def count(texts: pa.Array, langs: pa.Array) -> pa.Table:
        words = Words(texts, langs, longest)
        tables = []
        for size, (keys, starts) in enumerate(zip(words.keys, chosen(words)), 1):
            keys, n = np.unique(keys[starts] >> np.uint64(64 - KEY_BITS), return_counts=True)
            tables.append(pa.table([pa.array(np.full(len(keys), size, np.int8)), keys.view(np.int64), n], schema))
        return pa.concat_tables(tables)

    schema = pa.schema([("size", pa.int8()), ("key", pa.int64()), ("n", pa.int64())])
    counted = _per_text_part(docs, count, ["size", "key"], schema, "size tinyint, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n"))
    return counted.withColumn("place", F.shiftrightunsigned("key", KEY_BITS - PROPOSED_BITS))


def frequent_phrases(docs: DataFrame, longest: int, least_count: int) -> DataFrame:
    """All phrases of up to ``longest`` words with at least ``least_count`` occurrences in their language, counted exactly.

    ``docs`` has ``lang`` and ``text``, and ``in_sample``.  Gives ``lang``,
    ``phrase``, ``size`` and ``n``; the row of size 0 holds all words of the language.

    Passes count phrases by their hashes, which take little room.  The last one
    counts the words themselves, of phrases whose hash may be a frequent one.
    """
    context = docs.sparkSession.sparkContext
    in_sample = _key_counts(docs.where("in_sample"), longest - 1, lambda words: words.counted_with(None))
    proposed = _bits(in_sample.where(F.col("n") >= max(1, round(SURE * least_count / SAMPLE))))[True]
    before, frequent = None, np.zeros_like(proposed)
    while True:
        now, then = context.broadcast(proposed), None if before is None else context.broadcast(before)

        def uncounted(words: Words, now=now, then=then) -> list[np.ndarray]:
            counted = words.counted_with(now.value)
            return counted if then is None else [new & ~old for new, old in zip(counted, words.counted_with(then.value))]

        found = _bits(_key_counts(docs, longest, uncounted).where(F.col("n") >= least_count), longest)
        frequent |= found[True] | found[False]
        if not (found[True] & ~proposed).any():
            break
        before, proposed = proposed, proposed | found[True]
    likely = context.broadcast(frequent)

    def spell(texts: pa.Array, langs: pa.Array) -> pa.Table:
        words = Words(texts, langs, longest)
        n = np.bincount(words.lang, minlength=len(words.langs))
        tables = [(np.arange(len(n)), pa.array([""] * len(n), pa.large_string()), np.zeros(len(n), int), n)]
        for size, (keys, chosen) in enumerate(zip(words.keys, words.counted_with(now.value)), 1):
            starts, n = words.distinct(np.flatnonzero(chosen & _has(likely.value, _places(keys))), size)
            parts = [words.words.take(pa.array(words.word[starts + k])) for k in range(size)]
            phrases = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            tables.append((words.lang[starts], phrases, np.full(len(starts), size), n))
        return pa.concat_tables([pa.table([words.langs.take(pa.array(lang)), *rest], schema.names) for lang, *rest in tables]).cast(schema)

    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("n", pa.int64())])
    spelled = _per_text_part(docs, spell, ["lang", "phrase", "size"], schema, "lang string, phrase string, size int, n long")
    return spelled.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | (F.col("size") == 0))


def _words_from(first: int, n: Column | int) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def with_weakest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Add to each phrase ``l``, ``r`` and ``score`` of the cut into two parts that scores lowest.

    The score is a million times the squared count of the phrase over the
    product of its parts' counts, rounded down.  Products are decimals of 38
    digits, since they can pass 64 bits.
    """
    def key(phrase: str | Column) -> Column:  # no phrase holds a line break
        return F.concat_ws("\n", phrase, "lang")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = stored(cuts.select("lang", "phrase", "a", "cut", key(_words_from(1, F.col("cut"))).alias("left"),
                              key(F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ")).alias("right")))
    parts = stored(parts.select(key("phrase").alias("part"), "n"))
    cuts = stored(join_to_counted(cuts, parts.toDF("left", "l"), "left", "l"))
    cuts = join_to_counted(cuts, parts.toDF("right", "r"), "right", "r")
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumns({"above": (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"), "below": (left * right).cast("decimal(38,0)")})
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest"))
    return weakest.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _first_ranks(rows: DataFrame, order: list[Column], first: int) -> DataFrame:
    """``rank`` of the first rows of each language; parts of a language are ranked first, so no task sorts all of one."""
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= first)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= first)


def collocations(docs: DataFrame, longest: int = 3, least_count: int = 10, covered_percent: int = 50, first: int = 2000) -> DataFrame:
    """The ``first`` strongest phrases of 2 to ``longest`` words in each language.

    Words are what spaces and tabs separate, with A-Z in lower case; a phrase
    never crosses a punctuation mark or line break.  Only phrases with at least
    ``least_count`` occurrences count, and those of which a longer frequent
    phrase makes up at least ``covered_percent`` are left out for it.  Gives
    ``lang``, ``rank``, ``phrase``, its occurrences ``a``, those of its two
    parts where it is cut best (``l``, ``r``), ``n`` words of the language and
    ``score``.  Ties go to the more frequent phrase, then to the first by bytes.

    A null or empty text has no phrases and a null language counts as ``und``.
    Repeated rows all count.  Other columns of ``docs`` than ``doc_id``,
    ``lang`` and ``text`` are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", (F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).alias("in_sample"))
    frequent = stored(frequent_phrases(texts, longest, least_count))
    phrases = stored(frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words")))
    inner = phrases.where("size > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("inner"), "size")
    inner = inner.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("from"), F.col("inner")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    scored = with_weakest_cut(kept, frequent.where((F.col("size") > 0) & (F.col("size") < longest)))
    ranked = _first_ranks(scored, [F.desc("score"), F.desc("a"), F.asc("phrase")], first)
    sizes = F.broadcast(frequent.where("size = 0").select("lang", "n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
