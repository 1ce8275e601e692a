"""Spelling variants against a comparison of every two words."""

import random
import re
import zlib
from collections import Counter

from churnscope.llm import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, near string, form string"


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word if code % 97 else word[:code % len(word)] + word[code % len(word) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, n_near = {}, {}
    for w in words:
        others = sorted((-words[o], o) for o in words if near(w, o))
        n_near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, n_near[w], words.get(form[w], 0)) for w, n in words.items())


def found(spark, rows):
    docs = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA)
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants.with_forms(docs).collect())


def test_forms_equal_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(900)] + ["STRASSE", "straße", "x" * 70, "x" * 71]
    rows = [(i, " ".join(draw.choices(words, k=300)) + "-Ĉabcde,😀") for i in range(60)]
    rows += [(None, "colour colour colour color"), (None, None), (1, ""), (1, rows[1][1]), (1, rows[1][1]), (99, "hello " * 200_000)]
    assert found(spark, rows) == expected(rows)


def test_crowded_buckets_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BUCKET_ROWS", 4)
    draw = random.Random(6)
    rows = [(1, " ".join(3 * ["begin" + "".join(draw.choices("xyz", k=draw.randint(1, 5))) for _ in range(300)]))]
    assert found(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert found(spark, []) == [] and found(spark, [(1, None)]) == []
