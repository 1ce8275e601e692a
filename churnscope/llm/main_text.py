"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as one sequence: words score positive, tags negative.  The run
with the highest sum, found in one linear scan, is the article.  The scores are
log ratios of how often words and each tag occur inside and outside the
article, counted on pages whose markup marks it.  Menus, adverts, forms,
comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashes import text_function

#: Pages with a marked article that the scores are learned from.
LABELLED_PAGES = 20_000
#: Elements that never hold article text.
BOILERPLATE = frozenset("nav footer aside form button select dialog menu iframe object svg canvas head title".split())
#: Words in a class, id or role that mark an element as no article text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|sidebar|side-bar|"
    r"menu|nav(?:bar|igation)?|breadcrumbs?|footer|masthead|comments?|disqus|replies|newsletter|subscribe|signup|share|sharing|"
    r"social|related|recommended|widget|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)|"
    r"<(/?[a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = "word"
#: Stands for a tag of an element that was left out inside a marked article.
_CUT = "cut"


def page_parts(page: str) -> list[tuple[str, str]]:
    """A page as (tag, "") and ("", text) parts in order, without scripts, styles and comments.

    Elements that hold no article text lose their content, and their tags too
    inside a marked article, so an advert there does not end the article.
    """
    parts: list[tuple[str, str]] = []
    at, skipping, depth, kept, inside = 0, "", 0, 0, 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not skipping:
            parts.append(("", page[at:token.start()]))
        at = token.end()
        tag = (token[2] or "").lower()
        name = tag.lstrip("/")
        if not tag:
            continue
        if skipping:
            depth += (name == skipping) * (-1 if tag[0] == "/" else 1)
            if depth == 0 or tag in ("/article", "/main", "/body"):
                skipping = ""
                parts.append((_CUT if inside > 0 and depth == 0 else tag, ""))
                inside -= tag in ("/article", "/main")
            continue
        parts.append((tag, ""))
        if name in ("article", "main"):
            inside += -1 if tag[0] == "/" else 1
        if tag[0] != "/" and name not in _VOID and name not in ("html", "body", "article", "main"):
            names = " ".join(filter(None, (x for m in _NAMES.findall(token[3]) for x in m)))
            if name in BOILERPLATE or name == "header" and inside <= 0 or names and BOILERPLATE_NAMES.search(names):
                skipping, depth = name, 1
                parts[-1] = (_CUT if inside > 0 else tag, "")
    if at < len(page) and not skipping:
        parts.append(("", page[at:]))
    return parts


def tag_counts(parts: list[tuple[str, str]]) -> Counter:
    """How often words and each tag occur inside (True) and outside the marked article of a page."""
    tags = [t for t, _ in parts]
    mark = "article" if "article" in tags else "main"
    if tags.count(mark) != 1 or tags.count("/" + mark) != 1:
        return Counter()
    first, last = tags.index(mark), tags.index("/" + mark)
    counts: Counter = Counter()
    for at, (tag, text) in enumerate(parts):
        counts[tag or _WORD, first < at < last] += 1 if tag else len(text.split())
    return counts


def learn_scores(pages: DataFrame, rows: int = LABELLED_PAGES) -> dict[str, float]:
    """Scores of words and tags from about ``rows`` pages with one marked article, repeated pages counted once.

    Pages are chosen by a hash of their text and counted where they are read.
    Tags never score above a small negative value, and words never below a
    small positive one, so pages without any marked article still work.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total += tag_counts(page_parts(page))
        keys = list(total)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()),
                                          pa.array([total[k] for k in keys], pa.int64())], ["token", "inside", "n"])

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, rows / max(pages.count(), 1))
    sample = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = sample.dropDuplicates(["html"])
    found = (sample.mapInArrow(count, "token string, inside boolean, n long").groupBy("token")
             .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inner"),
                  F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outer")).collect())
    inner, outer = (sum(r[c] for r in found) + 1 for c in ("inner", "outer"))
    ratio = {r["token"]: math.log((r["inner"] + 0.5) / inner) - math.log((r["outer"] + 0.5) / outer) for r in found}
    return {t: min(s, -0.01) for t, s in ratio.items()} | {_WORD: min(max(ratio.get(_WORD, 0.0), 0.1), 0.3)}


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and stop of the contiguous run with the highest positive sum; (0, 0) if there is none."""
    best, run, start, found = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if run <= 0:
            run, start = 0.0, at
        run += score
        if run > best:
            best, found = run, (start, at + 1)
    return found


def main_text(page: str, scores: dict[str, float]) -> str:
    """The article of a page: character references decoded, blocks joined by one space."""
    parts = [(tag, html.unescape(text)) for tag, text in page_parts(page)]
    unknown = -0.1
    start, stop = best_run([scores.get(tag, unknown) if tag else scores[_WORD] * len(text.split()) for tag, text in parts])
    line = "".join(text if not tag else "" if tag.lstrip("/") in INLINE else " " for tag, text in parts[start:stop])
    return " ".join(line.split())


def with_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its length in characters.

    Null, empty and wordless pages have an empty text.  Columns of these names
    that are there already are replaced.
    """
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page or "", scores) for page in column.to_pylist()], pa.string())

    return (pages.withColumn("text", text_function(extract, "string")("html"))
            .withColumn("n_chars", F.length("text").cast("long")))
