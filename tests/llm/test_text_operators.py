"""Operators that work text by text, against libraries, round trips and brute force."""

import hashlib
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import bpe_codec, decontamination, importance_resampling, main_text, toxicity, warc
from churnscope.llm.token_counts import with_token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LONG = "lorem ipsum dolor " * 30_000
TEXTS = [None, "", " \n\t ", "Hello  World's END", "a <|endoftext|> b<|startoftext|>", "<|EndOfText|>", "aaaaaaa hahahaha aaa",
         "ΣΑΣ naïve ² ½ 你好 🙂🙂 I'LL don't", "x\x1c\x1dy\x85z　!!", "12345 3.14", LONG, "tie tie", "tie tie"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, n_tokens int")


def test_tokens_equal_the_library(docs):
    library = Tokenizer.from_file(PATH)
    coded = bpe_codec.decode(bpe_codec.encode(docs, PATH), PATH)
    rows = with_token_counts(coded, PATH, limit=5).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.over_limit, row.n_bytes) == (len(ids), len(ids) > 5, len((text or "").encode()))


def test_tokens_of_no_rows(docs):
    assert bpe_codec.encode(docs.limit(0), PATH).count() == 0
    assert with_token_counts(docs.limit(0), PATH).count() == 0


def test_toxicity_learns_insults_and_their_context(spark):
    # Made up for the test: "zorp" is an insult, all other words are neutral.
    rows = []
    for i in range(900):
        other = f"n{i % 7} n{i % 11} n{i % 13}"
        rows.append((i, f"{other}. you {other} zorp {other}." if i % 3 == 0 else f"{other}. you {other}.", int(i % 3 == 0)))
    grammar = toxicity.learn_grammar(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert "zorp" in grammar.words
    new = spark.createDataFrame([(1, "You zorp!", 5), (2, "a fine day", 5), (3, None, 5), (4, "", 5), (5, LONG, 5)], "doc_id long, text string, score int")
    scored = {r.doc_id: r for r in toxicity.with_toxicity(new, grammar).collect()}
    assert scored[1].predicted == 1 and scored[1].score > 0.5
    assert [scored[i].predicted for i in (2, 3, 4, 5)] == [0, 0, 0, 0]


def test_composed_transducers():
    assert toxicity.composed("ToI") == [(2, 1)]
    assert toxicity.composed("NoI") == [(2, 2)]
    assert toxicity.composed("NooooI") == [(5, 0)]
    assert toxicity.composed("RTNK") == [(3, 7)]


def test_words_threaten_only_after_intent():
    assert toxicity.composed("WoHooH") == [(2, 0)]
    assert toxicity.composed("HTooWTHoI") == [(6, 1), (8, 1)]


def test_composition_equals_rules_by_hand():
    """Every clause of up to five symbols, against the meaning of each notion written out."""
    for length in range(6):
        for clause in map("".join, itertools.product("oTNRWHIK", repeat=length)):
            near = lambda at, symbol: symbol in clause[max(at - 3, 0):at]
            expected = [(at, ("T" in clause) + 2 * near(at, "N") + 4 * ("R" in clause[:at]))
                        for at, symbol in enumerate(clause) if symbol in "IK" or symbol == "H" and near(at, "W")]
            assert toxicity.composed(clause) == expected


def test_toxicity_learns_threats(spark):
    # Made up for the test: "florb" is harmless by itself and a threat after "will"; every text holds it.
    rows = [(i, f"n{i % 7} n{i % 11} florb n{i % 5}. I will {'florb you' if i % 3 == 0 else 'go there'} n{i % 13}.", int(i % 3 == 0)) for i in range(900)]
    grammar = toxicity.learn_grammar(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, label int"))
    assert "florb" in grammar.threats and "florb" not in grammar.words
    new = spark.createDataFrame([(1, "We will florb you"), (2, "you florb n1"), (2, "you florb n1")], "doc_id long, text string")
    assert sorted((r.doc_id, r.predicted) for r in toxicity.with_toxicity(new, grammar).collect()) == [(1, 1), (2, 0), (2, 0)]
    assert toxicity.with_toxicity(new.limit(0), grammar).count() == 0


def test_toxicity_without_labels(spark):
    grammar = toxicity.learn_grammar(spark.createDataFrame([], "doc_id long, text string, label int"))
    row = toxicity.with_toxicity(spark.createDataFrame([(1, "any")], "doc_id long, text string"), grammar).first()
    assert row.score == 0.5


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies on this site</div><article><h1>A&nbsp;title &amp; more</h1><p>First <b>bold</b>ly
 put.<br>Next</p><script>var x="</p>";</script><div class="ad">Buy this now</div><p>Last one.</p><section id="comments"><p>I disagree</p></section>
</article><aside>Related things</aside><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, 0), (2, None, 0), (3, "", 0), (4, "<p>no words", 0), (5, "<div><<>", 0)], "page_id long, html string, text int")
    found = {r.page_id: r for r in main_text.with_main_text(pages, main_text.learn_scores(pages)).collect()}
    assert found[1].text == "A title & more First boldly put. Next Last one."
    assert (found[2].text, found[2].n_chars, found[3].text) == ("", 0, "")
    assert found[4].text == "no words"
    assert main_text.learn_scores(pages.limit(0))["word"] > 0


def test_main_text_of_repeated_long_and_no_pages(spark):
    long = "<article>" + "<p>word</p>" * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, long), (1, long), (2, PAGE)], "page_id long, html string")
    articles = pages.where("page_id = 2")
    scores = main_text.learn_scores(articles)
    assert sorted(r.n_chars for r in main_text.with_main_text(pages, scores).collect()) == [47, 249_999, 249_999]
    assert scores == main_text.learn_scores(articles.unionByName(articles))
    assert main_text.with_main_text(pages.limit(0), scores).count() == 0


def test_best_run():
    assert main_text.best_run([-1, 2, -1, 3, -5, 4]) == (1, 4)
    assert main_text.best_run([-1, -2]) == (0, 0)
    assert main_text.best_run([]) == (0, 0)


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 200
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c/", None), (4, "http://d/", None), (5, "http://a/e", LONG), (6, "http://f/\r\nX: y", "short")]
    records = spark.createDataFrame(rows, "record_no long, target_uri string, payload string").withColumn("payload", F.encode("payload", "utf-8"))
    warc.write_archives(records.repartition(3), str(tmp_path / "out"))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(found) == 6
    for number, _, text in rows:
        row, payload = found[f"urn:record:{number}"], (text or "").encode()
        assert (row.payload_digest, row.payload_length) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", "urn:record:1", None) if number == 2 else ("response", None, payload))


def test_archive_filters_reach_the_reader(spark, tmp_path):
    records = spark.createDataFrame([(i, f"http://h{i % 2}/", b"x" * 200) for i in range(10)], "record_no long, target_uri string, payload binary")
    warc.write_archives(records, str(tmp_path / "out"))
    found = warc.read_archives(spark, str(tmp_path / "out"))
    assert found.where("record_type = 'response'").count() == 1
    assert found.where("record_type = 'revisit' AND target_uri LIKE 'http://h1%'").select("record_id").count() == 5
    reader = warc.WarcReader(str(tmp_path / "out"), found.schema)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_length",), 1)])) == [warc.EqualTo(("payload_length",), 1)]


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(spark, tmp_path, packed):
    import gzip
    row = {"payload": b"hello", "record_id": "urn:x:1", "refers_to": None, "target_uri": "http://a/"}
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:0>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    records = [info, warc.record_bytes(row, "2020-01-01T00:00:00Z"), warc.record_bytes(row | {"record_id": "urn:x:2"}, "2020-01-01T00:00:00Z")]
    (tmp_path / f"a.warc{'.gz' * packed}").write_bytes(b"".join(map(gzip.compress, records) if packed else records))
    found = warc.read_archives(spark, str(tmp_path))
    assert [(r.record_id, r.payload) for r in found.where("record_type = 'response'").orderBy("record_id").collect()] == [("urn:x:1", b"hello"), ("urn:x:2", b"hello")]
    assert found.count() == 3


def test_leaked_items(spark):
    words = [f"w{i}" for i in range(400)]
    item, other = " ".join(words[100:140]), " ".join(f"v{i}" for i in range(30))
    changed = item.replace("w120", "zzz")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, changed), (3, " ".join(words[:100])), (4, None), (5, ""), (6, item.upper() + "!"), (7, LONG + item), (8, "two words")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, other), (12, None), (13, ""), (14, "two words"), (15, item)], "item_id long, text string")
    found = decontamination.with_contained_items(docs, items).select("doc_id", F.inline("contained_items")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d in (1, 2, 6, 7) for i in (10, 15)} | {(8, 14)}
    assert next(r.containment for r in found if r.doc_id == 2) == pytest.approx(31 / 36)
    assert decontamination.with_contained_items(docs, items.limit(0)).where("size(contained_items) > 0").count() == 0


def test_leaked_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", 10)
    texts = [" ".join(f"t{i}x{j}" for j in range(9)) for i in range(7)]
    docs = spark.createDataFrame([(0, " ".join(texts))], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert len(decontamination.with_contained_items(docs, items).first().contained_items) == 7


def test_resampling_prefers_target_texts(spark):
    rows = [(i, "a calm clear sentence about rivers and hills" if i % 2 else "BUY!!! NOW!!! $$$ ###", None) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, draw int")
    drawn = importance_resampling.resample(docs, docs.where("doc_id < 100 AND doc_id % 2 = 1"), 0.4).collect()
    assert len(drawn) == round(0.4 * 202) == len({r.doc_id for r in drawn})
    assert all(r.doc_id % 2 for r in drawn)
    assert importance_resampling.resample(docs.limit(0), docs, 0.5).count() == 0


def test_resampling_repeated_and_long_texts(spark):
    docs = spark.createDataFrame([(1, LONG), (2, "a b c"), (2, "a b c"), (3, "d e f")], "doc_id long, text string")
    drawn = importance_resampling.resample(docs, docs.where("doc_id = 2"), 1.0).collect()
    assert sorted(r.doc_id for r in drawn) == [1, 2, 2, 3] and sorted(r.draw for r in drawn) == [1, 2, 3, 4]
