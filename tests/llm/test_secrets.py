"""Secret scans against a plain search, on rows made up for the test; no credential here is real."""

import hashlib
import random
import re

from churnscope.llm import secrets
from churnscope.llm.skew import join_to_counted

SCHEMA = "doc_id long, text string, source string, row string, value string, spans string"
BASE = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
]


def searched(text):
    spans = [(m.start(), at, m.end()) for at, (_, pattern, group, least) in enumerate(BASE)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{BASE[at][0]}:{start}:{end}" for start, at, end in sorted(spans))


def found(spark, rows):
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)
    return secrets.with_secrets(docs).collect()


def test_base_spans_equal_a_plain_search(spark):
    parts = ["password", "Token", "apikey", "API_KEY", "ſecret", "secret", '"', "'", " ", "=", ":", "AKIA", "AKIAABCDEFGHIJKL", "0f" * 16,
             "abc", "ABCDEFGH", "é", "😀", "\n", "12345678", "a" * 40]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(300)] + [None, "", "token=abcdefgh " * 3000]
    rows = {r["doc_id"]: r for r in found(spark, [(i, text, "s") for i, text in enumerate(texts)])}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        listing = searched(text)
        assert rows[i]["base_sha256"] == hashlib.sha256(listing.encode()).hexdigest(), text
        assert [rows[i][f"n_{kind}"] for kind, *_ in BASE] == [listing.count(f"{kind}:") for kind, *_ in BASE]
        assert ",".join(s for s in rows[i]["spans"].split(",") if not s.startswith("bare")) == listing


def test_ownership_tells_live_keys_from_copied_examples(spark):
    live, example = "Zk3vQ9xLm2Rt7Yp1Ws5B", "Ex4mpleKeyFromManual01"
    rows = [(1, f"see {live}", "anna"), (2, f"password: {live}", "anna"), (3, "nothing", None)]
    rows += [(10 + i, f"{example} secret=changeme1", f"owner {i}") for i in range(4)]
    got = {r["doc_id"]: r for r in found(spark, rows)}
    assert got[1]["spans"] == "bare:4:24" and got[1]["n_live"] == 1
    assert got[2]["spans"] == "assign:0:30" and got[2]["n_live"] == 1
    assert got[3]["spans"] == ""
    for i in range(4):  # the example key goes, the assignment stays but counts as copied
        assert got[10 + i]["spans"] == "assign:23:39" and (got[10 + i]["n_live"], got[10 + i]["n_copied"]) == (0, 1)


def test_odd_rows(spark):
    text = "token = 'abcdefgh1'"
    got = found(spark, [(None, text, None), (7, text, "a"), (7, text, "a"), (7, None, None)])
    assert sorted((r["doc_id"] or 0, r["n_assign"], r["n_live"]) for r in got) == [(0, 1, 1), (7, 0, 0), (7, 1, 1), (7, 1, 1)]
    assert found(spark, []) == []


def test_join_keeps_rows_of_frequent_and_rare_keys(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "id")
    counted = rows.groupBy("k").count()
    assert join_to_counted(rows, counted, "k", "count").groupBy("k", "count").count().where("k = -1").first()[1:] == (1000, 1000)
    assert join_to_counted(rows, counted, "k", "count").count() == 3000
