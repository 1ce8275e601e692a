"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnscope.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, n string, size string"


def expected(rows, least=10, first=2000):
    counts, total = Counter(), Counter()
    for _, lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    for (lang, *words), a in candidates.items():
        longer = [b for (other, *more), b in candidates.items() if other == lang and len(more) > len(words) == 2 and words in (more[:2], more[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1))


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


def made_up(seed, n, words="A b c d, e é the the the\tof of. f***  g !".split(" ")):
    draw = random.Random(seed)
    return [(i, draw.choice(["en", "en", "de", None, "und"]), " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(n)]


def test_phrases_equal_plain_counts(spark):
    rows = made_up(1, 300) + [(None, "fr", None), (1, "fr", ""), (2, "fr", "un deux trois " * 40_000)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows, first=3) == expected(rows, first=3)


@pytest.mark.parametrize("sure", [0, 1000])
def test_wrong_samples_change_nothing(spark, monkeypatch, sure):
    """A sample that proposes everything, and one that proposes nothing, so all phrases are border failures."""
    monkeypatch.setattr(collocations, "SURE", sure)
    rows = made_up(2, 200)
    assert found(spark, rows) == expected(rows)


def test_scores_of_large_counts_are_exact(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_013
    phrases = spark.createDataFrame([("en", "x y", 2, a, ["x", "y"])], "lang string, phrase string, size int, a long, words array<string>")
    parts = spark.createDataFrame([("en", "x", left), ("en", "y", right)], "lang string, phrase string, n long")
    assert collocations.with_weakest_cut(phrases, parts).select("score").first()[0] == 1_000_000 * a * a // (left * right)


def test_no_rows(spark):
    assert found(spark, []) == [] and found(spark, [(1, "en", None)]) == []
