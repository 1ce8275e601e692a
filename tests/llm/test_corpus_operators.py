"""Operators that compare texts or codes with each other, against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnscope.llm import near_duplicates
from churnscope.llm.components import connected
from churnscope.llm.hamming_search import nearest_codes
from churnscope.llm.near_duplicates import with_classes
from churnscope.llm.phrases import SEGMENT_BYTES
from churnscope.llm.repeated_text import without_repeats


def covered(texts: list[str | None], length: int) -> list[bytes]:
    """What is left of the texts, by marking every repeated string."""
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append(bytes(x for x, y in zip(b, gone) if not y))
    return out


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_strings(spark, length):
    rng = random.Random(length)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(3000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = some(80), [None, "", "short", "aa" * 400, "ab" * 300, "x" * (length - 1), "x" * length]
    for _ in range(25):
        at = rng.randint(0, 200)
        texts += [some(60), some(20) + passage[at:at + rng.randint(length - 3, 2 * length)] + some(20)]
    texts += [texts[-1], texts[-1][:-5] + "other"]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").repartition(5)
    found = {r.doc_id: r for r in without_repeats(docs, length).collect()}
    for i, kept in enumerate(covered(texts, length)):
        assert bytes(found[i].kept) == kept
        assert found[i].n_removed == len((texts[i] or "").encode()) - len(kept)


def test_repeat_across_segments_of_a_long_text(spark):
    """A passage is found although the text is handled in segments and one of them ends inside it."""
    letters = np.random.default_rng(3).choice(list("abcdefghijklmnopqrstuvwxyz"), 2 * SEGMENT_BYTES + 1_000)
    long = "".join(letters)
    docs = spark.createDataFrame([(1, long), (2, long[SEGMENT_BYTES - 150:SEGMENT_BYTES + 250])], "doc_id long, text string")
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in without_repeats(docs).collect()} == {1: (400, 1), 2: (400, 1)}


def test_split_characters_go_whole(spark):
    """A cut inside a character leaves valid text where that is asked for."""
    shared = "€" * 100
    docs = spark.createDataFrame([(1, "ab" + shared), (2, "é" + shared + "x"), (3, "plain")], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode("utf-8") for r in without_repeats(docs, 100, whole_characters=True).collect()}
    assert kept[1] == "ab" and kept[2] == "éx" and kept[3] == "plain"


def test_repeated_rows_are_texts_of_their_own(spark):
    docs = spark.createDataFrame([(1, "abcdefghij" * 30)] * 2 + [(None, "unlike anything else " * 2)], "doc_id long, text string")
    assert sorted(r.n_removed for r in without_repeats(docs).collect()) == [0, 300, 300]
    assert without_repeats(docs.limit(0)).count() == 0
    with_owner = without_repeats(docs.withColumn("owner", F.lit("x")))
    assert with_owner.columns[:3] == ["doc_id", "text", "owner"] and with_owner.where("n_removed = 300").count() == 2


def test_repeats_are_cut_once_for_filter_and_result(spark):
    docs = spark.createDataFrame([(1, "abcdefghij" * 30)], "doc_id long, text string")
    plan = without_repeats(docs).where("n_removed < n_bytes")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_near_duplicate_classes(spark):
    rng = random.Random(5)
    rows, expected, number = [], {}, 0
    for group in range(12):
        base = [f"g{group}w{rng.randint(0, 500)}" for _ in range(200)]
        first = number
        for copy in range((1, 2, 30)[group % 3]):
            text = list(base)
            if copy:
                text[rng.randint(0, 199)] = f"new{number}"
            rows.append((number, " ".join(text), 0))
            expected[number] = first
            number += 1
    for text, root in ((None, 900), ("", 900), ("One", 902), ("one!", 902), ("???", 904), (" ".join(base[:20]), 905)):
        rows.append((900 + len(rows) - number, text, 0))
        expected[rows[-1][0]] = root
    rows += [rows[0], (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    found = with_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert with_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [20_000, 10**6])
def test_near_copies_among_texts_of_one_template(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    template = words(170)
    texts = [template + words(25) for _ in range(150)]
    texts += [text[:-15] + words(15) for text in texts[::3]]
    rng.shuffle(texts)
    bags = [{tuple(text[i:i + 5]) for i in range(len(text) - 4)} for text in texts]
    expected = {i: next(j for j in range(i + 1) if len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j])) for i in range(len(texts))}
    assert len(set(expected.values())) == 150
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in with_classes(docs).collect()} == expected


def test_connected_chain_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    nodes = spark.range(200)
    found = dict(map(tuple, connected(nodes, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 if i <= 60 else 100 if 100 <= i < 160 else i for i in range(200)}


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 48))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, []), (None, vectors[0].tolist()), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_codes(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    bits = vectors.astype(np.float32) > 0
    for query in range(0, 400, 50):
        best = sorted((int((bits[i] != bits[query]).sum()), i) for i in range(400) if i != query)[:5]
        assert [(r.distance, r.neighbor_id) for r in found if r.query_id == query] == best
    assert len(found) == 40
    assert nearest_codes(table, table.limit(0)).count() == 0


def test_repeated_vector_leaves_room_for_equal_codes(spark):
    rows = [(1, [1.0, 1.0])] * 20 + [(i, [1.0, 1.0]) for i in (2, 3, 4)] + [(5, [1.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_codes(table, table.where("vec_id = 4"), k=3).orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance) for r in found] == [(1, 0), (2, 0), (3, 0)]


def test_vectors_of_different_lengths(spark):
    """Vectors encoded beside longer ones are still the same rows, and short ones end in zeros."""
    rows = [(1, [1.0, -1.0]), (2, [1.0] * 100), (3, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    table = table.unionByName(spark.createDataFrame([(1, [1.0, -1.0]), (4, [-1.0])], table.schema))
    found = nearest_codes(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance) for r in found] == [(3, 0), (4, 1), (2, 99)]
    assert nearest_codes(table.limit(0), table).count() == 0


def test_pipeline_stages_keep_columns_and_clean_texts(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: " ".join(f"u{rng.randint(0, 10**6)}" for _ in range(60))
    shared, item = text(), text()
    rows = [(i, text(), "en", "s", 0) for i in range(20)]
    rows += [(20, rows[3][1], "en", "s", 0), (21, text() + " " + shared, "en", "s", 0), (22, text() + " " + shared, "en", "s", 0), (23, text() + " " + item, "en", "s", 0)]
    # Made up for the test: "zorp" stands for an insult.
    rows += [(100 + i, f"{text()} you zorp", "en", "s", 0) for i in range(60)] + [(200, None, "en", "s", 0), (201, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", F.lit(1).alias("quality"), F.col("doc_id").between(100, 199).cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(20), 21, 22, 200}
    assert found[21].n_tokens < found[5].n_tokens * 1.2


def test_all_documents_stay_without_toxicity_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one text"), (2, "another"), (3, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3


def test_similar_texts_share_a_rare_shingle():
    """Made-up texts of one vocabulary: whatever the frequencies say, no pair above the threshold is lost."""
    draw = np.random.default_rng(4)
    base = draw.integers(0, 50, 80)
    texts = pa.array([" ".join(f"w{x}" for x in np.where(draw.random(80) < change, draw.integers(0, 50, 80), base)) for change in np.repeat([0, .01, .03, .1], 15)])
    idf = draw.random(1 << near_duplicates.SKETCH_BITS).astype(np.float32) + np.float32(0.1)
    rare = [set(x) for x in near_duplicates.rarest_shingles(texts, idf, 0.8).to_pylist()]
    left, right = np.triu_indices(len(texts), 1)
    alike = near_duplicates.similarities(texts.take(pa.array(left)), texts.take(pa.array(right)), idf).to_numpy()
    assert (alike >= 0.8).sum() > 50
    assert all(rare[a] & rare[b] for a, b in zip(left[alike >= 0.8], right[alike >= 0.8]))
