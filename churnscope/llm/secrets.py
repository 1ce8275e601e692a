"""Credentials in texts, judged by who else in the corpus holds the same value.

Patterns find candidates.  The value of each is then counted over the whole
corpus, by distinct repositories and distinct owners: what many owners hold is
a copied example, such as a key from a manual, and what one or two hold looks
like a live credential.  Bare keys, which nothing near them marks as secret,
count only if their ownership does.

Everything is built-in Spark: values are compared by their SHA-256, so no
secret leaves the scan of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.scratch import stored
from churnscope.llm.skew import join_to_counted

#: A value held by more owners than this is a copied example.
MOST_OWNERS = 2

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the value and its least length.  A key is bare
#: if it starts outside an assignment and mixes lower case, upper case and digits.
PATTERNS = [
    ("assign", _ASSIGNMENT, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    ("bare", _ASSIGNMENT + r"|((?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,})", 2, 20),
]
KINDS = [kind for kind, *_ in PATTERNS]
_MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"
_BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... n numbers of an array.

    Sums are made block by block, since appending to one long array copies it each time.
    """
    def appended(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def over(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        return F.flatten(F.zip_with(blocks, F.slice(appended(totals, F.lit(0)), F.lit(1), F.size(blocks)),
                                    lambda block, start: F.slice(appended(block, start), 2, _BLOCK)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(numbers, b * _BLOCK + 1, F.lit(_BLOCK)))
    return F.when(F.size(numbers) > 0, _let(blocks, over)).otherwise(F.array().cast("array<int>"))


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Start, end (in characters, end exclusive), kind and hashed value of each match whose value is long enough."""
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    lengths = F.transform(found, F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(lengths)), lengths, lambda gap, length: gap + length)
    rows = F.transform(F.arrays_zip(running_sums(steps).alias("end"), lengths.alias("length"), values.alias("value")),
                       lambda m: F.struct((m["end"] - m["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                          m["end"].alias("end"), m["value"].alias("value")))
    good = F.filter(rows, lambda m: (F.length(m["value"]) >= least) & (m["value"].rlike(_MIXED) if kind == "bare" else F.lit(True)))
    hashed = F.transform(good, lambda m: F.struct(m["start"], m["kind"], m["end"], F.sha2(m["value"], 256).alias("value")))
    # Most texts have no match; they take one look.
    least_run = pattern if kind in ("assign", "bare") else f"{pattern[:-1]}{{{least - (4 if kind == 'access' else 0)},}}"
    return F.when(text.rlike(least_run), hashed).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per value: its occurrences, distinct repositories and distinct owners, over all candidates.

    Every step is summed within the tasks first, so a value copied to a third
    of all texts costs a row per repository once, and then a row per task.
    A missing repository or owner is one of its own.
    """
    held = candidates.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    owned = held.groupBy("value", "owner").agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
    return owned.groupBy("value").agg(F.sum("n").alias("occurrences"), F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def with_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = MOST_OWNERS) -> DataFrame:
    """The secrets of every row of ``docs``, in place of its text.

    Gives ``doc_id``, the number of spans of each marked kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` of their listing, ``spans`` (the
    listing with the bare keys, as kind:start:end by start), ``n_live`` (spans
    whose value at most ``most_owners`` owners hold) and ``n_copied`` (the others).

    A null or empty text has no spans.  Repeated rows each get their result and
    count as one repository.  Other columns of ``docs`` are not read.
    """
    spans = F.concat(*[matches(F.col("text"), *p) for p in PATTERNS])
    rows = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
                       F.coalesce("text", F.lit("")).alias("text"))
    found = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", spans.alias("spans")))
    candidates = found.select("row", "repository", "owner", F.inline("spans"))
    known = stored(ownership(candidates))
    judged = join_to_counted(candidates.select("row", "start", "kind", "end", "value"), known, "value", "occurrences")
    live = F.col("owners") <= most_owners
    kept = judged.where(live | (F.col("kind") < KINDS.index("bare")))
    per_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("kept"),
                                      F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"))
    out = found.select("row", "doc_id").join(per_row, "row", "left").withColumn("kept", F.coalesce("kept", F.array().cast(per_row.schema["kept"].dataType)))
    base = F.filter("kept", lambda s: s["kind"] < KINDS.index("bare"))
    counts = [_count_kind(F.col("kept"), kind).alias(f"n_{kind}") for kind in KINDS if kind != "bare"]
    return out.select("doc_id", *counts, F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("kept")).alias("spans"),
                      F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
