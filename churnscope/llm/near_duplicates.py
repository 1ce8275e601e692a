"""Near-duplicate texts by improved consistent weighted sampling.

Every text is a bag of five-word shingles weighted by TF-IDF.  Each sample of a
bag picks one shingle so that two bags agree with a chance equal to their
weighted Jaccard similarity.  Bands of samples bring similar texts into the
same bucket, and links inside buckets are verified by the exact weighted
Jaccard similarity.  Linked texts form classes.

Members of a bucket are first compared with two of its texts, in rounds, until
no round finds a new link.  That joins large groups of copies at little cost.
What is left are texts of one bucket but different classes, many of them alike
only by a passage that all share.  Two similar texts also share one of their
rarest shingles, which make up just over the part of a text in which they may
differ.  So only texts that have such a shingle in common with a text of another
class are compared, and no link is lost.  Equal texts are handled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.llm.components import connected
from churnscope.llm.scratch import stored
from churnscope.llm.text_hashes import mix, shingle_hashes, slices, text_function, word_hashes

#: Bands and samples in each; at similarity 0.8 one pair in 4,600 shares no band.
BANDS, ROWS = 16, 4
#: How much more a unique shingle weighs than one in every text.  Kept small, so
#: that similarity stays close to the share of common text in very large groups,
#: whose common shingles are frequent because of the copies themselves.
IDF_SPAN = 0.1
#: Buckets of the document-frequency sketch; fixes what is sent to every task.
SKETCH_BITS = 16
#: Text in a block of a bucket's members; two blocks are compared at once.
BLOCK_BYTES = 250_000
_SKETCH_SHIFT = np.uint64(64 - SKETCH_BITS)
_TABLE_BITS = 16
_PLACE_BITS = 24


def _random_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the sampling scheme: r, beta and ln c - r, with r and c from Gamma(2, 1)."""
    random = np.random.default_rng(7)
    r, c = random.gamma(2, 1, (2, 1 << _TABLE_BITS))
    return r.astype(np.float32), random.random(1 << _TABLE_BITS, np.float32), (np.log(c) - r).astype(np.float32)


_R, _BETA, _LOG_C_R = _random_table()
_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, how often each occurs, and the bounds of the texts."""
    shingles, bounds = shingle_hashes(*word_hashes(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.flatnonzero(np.append(True, (np.diff(shingles) != 0) | (np.diff(owner) != 0))[:len(shingles)])
    return shingles[new], np.diff(np.append(new, len(shingles))), np.searchsorted(owner[new], np.arange(len(texts) + 1))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight factor by sketch bucket, from the number of texts that hold each shingle.

    Each task sends one count per bucket.  What an average bucket holds is
    taken off, so frequent shingles stand out whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << SKETCH_BITS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for part in slices(batch.column(0)):
                total += np.bincount((bags(part)[0] >> _SKETCH_SHIFT).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows))], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = found.set_index("bucket")["n"]
    texts = float(counts.get(-1, 0))
    frequency = np.zeros(1 << SKETCH_BITS)
    buckets = counts.drop(-1, errors="ignore")
    frequency[buckets.index.to_numpy(np.int64)] = buckets.to_numpy(float)
    frequency = np.clip(frequency - np.median(frequency), 1, max(texts, 1))
    return (1 + IDF_SPAN * np.log((1 + texts) / frequency) / np.log(2 + texts)).astype(np.float32)


def signatures(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band values of each text (texts x bands), and which texts have any word."""
    shingles, times, bounds = bags(texts)
    filled = np.flatnonzero(np.diff(bounds))
    bands = np.zeros((len(texts), BANDS), np.uint64)
    if not len(filled):
        return bands, filled
    log_weight = np.log(times * idf[shingles >> _SKETCH_SHIFT]).astype(np.float32)
    place = np.arange(len(shingles), dtype=np.int64)
    for k, factor in enumerate(_FACTORS):
        at = (shingles * factor) >> np.uint64(64 - _TABLE_BITS)
        r, beta = _R[at], _BETA[at]
        level = np.floor(log_weight / r + beta)
        score = _LOG_C_R[at] - r * (level - beta)
        packed = (score * 65536).astype(np.int64) << _PLACE_BITS | place
        best = np.minimum.reduceat(packed, bounds[filled]) & ((1 << _PLACE_BITS) - 1)
        sample = mix(shingles[best] ^ mix(level[best].astype(np.int64).astype(np.uint64) + factor))
        bands[filled, k // ROWS] = mix(bands[filled, k // ROWS] + sample)
    return bands, filled


def similarities(left: pa.Array, right: pa.Array, idf: np.ndarray) -> pa.Array:
    """Weighted Jaccard similarity of texts, pair by pair; texts without words are like nothing."""
    out = np.zeros(len(left))
    a, a_times, a_bounds = bags(left)
    b, b_times, b_bounds = bags(right)
    a_weight, b_weight = (t * idf[s >> _SKETCH_SHIFT] for s, t in ((a, a_times), (b, b_times)))
    for i in range(len(left)):
        x, y = slice(a_bounds[i], a_bounds[i + 1]), slice(b_bounds[i], b_bounds[i + 1])
        _, in_x, in_y = np.intersect1d(a[x], b[y], assume_unique=True, return_indices=True)
        common = np.minimum(a_weight[x][in_x], b_weight[y][in_y]).sum()
        out[i] = common / max(a_weight[x].sum() + b_weight[y].sum() - common, 1e-9)
    return pa.array(out)


def rarest_shingles(texts: pa.Array, idf: np.ndarray, threshold: float) -> pa.Array:
    """The rarest shingles of each text, as many as make up more than ``1 - threshold`` of its weight.

    All texts order their shingles alike, from rare to common.  If two texts
    have none of these in common, what they do have in common weighs less than
    ``threshold`` of one of them, so they are less similar than that.
    """
    shingles, times, bounds = bags(texts)
    factor, owner = idf[shingles >> _SKETCH_SHIFT].astype(float), np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((shingles, -factor, owner))
    weight = (times * factor)[order]
    before = np.cumsum(weight) - weight
    total = np.bincount(owner, weight, len(texts))
    before -= (np.cumsum(total) - total)[owner]
    kept = before <= (1 - threshold) * total[owner] + 1e-6
    sizes = np.bincount(owner[kept], minlength=len(texts))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(shingles[order][kept].view(np.int64)))


def class_links(texts: pa.Array, classes: np.ndarray, first: np.ndarray, idf: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join the classes of similar texts, from comparing the texts at ``first`` with all others."""
    shingles, times, bounds = bags(texts)
    places = np.unique(shingles, return_inverse=True)[1]
    owner, factor = np.repeat(np.arange(len(texts)), np.diff(bounds)), idf[shingles >> _SKETCH_SHIFT]
    weight = np.bincount(owner, times * factor, len(texts))
    classes, own, links = classes.copy(), np.zeros(len(shingles), np.int64), []
    for i in first:
        bag = slice(bounds[i], bounds[i + 1])
        own[places[bag]] = times[bag]
        common = np.bincount(owner, np.minimum(own[places], times) * factor, len(texts))
        own[places[bag]] = 0
        similar = common >= threshold * np.maximum(weight[i] + weight - common, 1e-9)
        found = np.unique(classes[similar & (classes != classes[i])])
        links += [(int(classes[i]), int(other)) for other in found]
        classes[np.isin(classes, found)] = classes[i]
    return links


def with_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of each document: the smallest ``doc_id`` of all texts it is linked to.

    Texts that are equal but for case and punctuation, or similar by at least
    ``threshold``, are linked.  Null and empty texts are equal to each other.
    A document without an id has no class; rows that share an id are one
    document.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    idf = docs.sparkSession.sparkContext.broadcast(document_frequencies(texts))

    def sign(column: pa.Array) -> pa.Array:
        bands, filled = signatures(column, idf.value)
        words, bounds = word_hashes(column)
        digests = [words[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for i in set(range(len(column))) - set(filled.tolist()):
            digests[i] = b"-" + (column[i].as_py() or "").encode("utf-8")
        lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        mask = pa.array(np.isin(np.arange(len(column)), filled))
        return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), lists, mask], ["words", "bands", "filled"])

    signed = texts.withColumn("s", text_function(sign, "words binary, bands array<bigint>, filled boolean")("text"))
    signed = stored(signed.select("doc_id", F.unhex(F.sha2("s.words", 256)).alias("digest"), F.when(F.col("s.filled"), F.col("s.bands")).alias("bands")))
    leaders = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("one"))
    copies = signed.select("doc_id", "digest").join(leaders.select("digest", F.col("one.doc_id").alias("leader")), "digest").select("doc_id", "leader")
    banded = leaders.select("one.doc_id", F.posexplode("one.bands").alias("band", "value"))
    crowded = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1").select("band", "value")
    banded = stored(banded.join(crowded, ["band", "value"]))

    def weigh(left: pa.Array, right: pa.Array) -> pa.Array:
        step = 200
        return pa.concat_arrays([similarities(left.slice(i, step), right.slice(i, step), idf.value) for i in range(0, max(len(left), 1), step)])

    similarity = F.arrow_udf(weigh, "double")
    # Only texts that share a bucket are compared; the others are shuffled once, here.
    texts = stored(texts.join(banded.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    roots = banded.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("root")).distinct()
    links = None
    kind = banded.schema["doc_id"].dataType

    def compare(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        roots = block["root"].combine_chunks().dictionary_encode()
        first = np.flatnonzero(block["place"].to_numpy() == key[2].as_py())
        found = class_links(block["text"].combine_chunks(), roots.indices.to_numpy(), first, idf.value, threshold)
        sides = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table([roots.dictionary.take(pa.array(side)) for side in sides], ["doc_id", "hub"])

    compared = None
    while True:
        pairs = candidate_pairs(banded, roots)
        pairs = stored(pairs if compared is None else pairs.join(compared, ["hub", "doc_id"], "left_anti"))
        compared = pairs if compared is None else compared.unionByName(pairs)
        sides = (pairs.join(texts.withColumnRenamed("text", "left_text"), "doc_id")
                 .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("right_text")), "hub"))
        found = stored(sides.where(similarity("left_text", "right_text") >= threshold).select("doc_id", "hub"))
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        roots = connected(banded.select("doc_id").distinct(), links)
    rarest = text_function(lambda column: rarest_shingles(column, idf.value, threshold), "array<bigint>")
    left = members_and_hubs(banded, roots).where("doc_id <> first.doc_id AND doc_id <> last.doc_id").select("doc_id").distinct()
    rare = texts.join(left, "doc_id").select("doc_id", F.explode(rarest("text")).alias("value"))
    rare = stored(rare.join(roots, F.col("doc_id") == F.col("node")).select("doc_id", "value", "root"))
    several = rare.groupBy("value").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first <> last")
    able = stored(rare.join(several, "value", "left_semi").select("doc_id").distinct())
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    blocks = uncompared_blocks(banded.join(able, "doc_id", "left_semi"), roots, sizes).join(texts, "doc_id")
    found = stored(blocks.groupBy("band", "value", "left", "right").applyInArrow(compare, T.StructType([T.StructField("doc_id", kind), T.StructField("hub", kind)])))
    if not found.isEmpty():
        roots = connected(banded.select("doc_id").distinct(), found if links is None else links.unionByName(found))
    classes = copies.join(roots, F.col("leader") == F.col("node"), "left")
    return classes.select("doc_id", F.coalesce("root", "leader").alias("class_id"))


def members_and_hubs(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of each bucket of several classes, with one text of the bucket's first class and one of its last.

    Which member speaks for its class depends on the band, so a class shows a
    different face in each.
    """
    member = banded.join(roots, F.col("doc_id") == F.col("node")).select("band", "value", "doc_id", "root")
    face = F.struct("root", F.when(F.col("root") == F.col("doc_id"), 0).otherwise(F.xxhash64("band", "doc_id")).alias("turn"), "doc_id")
    hubs = member.groupBy("band", "value").agg(F.min(face).alias("first"), F.max(face).alias("last")).where("first.root <> last.root")
    return member.join(hubs, ["band", "value"])


def candidate_pairs(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs to compare first: members of a bucket with its two hubs, if they are of different classes."""
    sides = F.explode(F.array("first", "last"))
    pairs = members_and_hubs(banded, roots).select("doc_id", "root", sides.alias("hub")).where("root <> hub.root")
    return pairs.select(F.least("doc_id", "hub.doc_id").alias("hub"), F.greatest("doc_id", "hub.doc_id").alias("doc_id")).distinct()


def uncompared_blocks(banded: DataFrame, roots: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members of each bucket of several classes, dealt into pairs of blocks.

    Every two members of different classes meet in a pair (``left``, ``right``)
    of blocks; ``place`` is the block of the member itself.  The largest class
    of a bucket has blocks of its own, which are not paired with each other, so
    a large group of copies is read once for each block of other texts.
    """
    rest = members_and_hubs(banded, roots).select("band", "value", "doc_id", "root")
    rest = stored(rest.join(sizes, "doc_id"))
    classes = rest.groupBy("band", "value", "root").agg(F.sum("size").alias("size"))
    buckets = classes.groupBy("band", "value").agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("n")).where("n > 1")
    buckets = buckets.selectExpr("band", "value", "main.root AS main", f"1 + (size - main.size) div {BLOCK_BYTES} AS others", f"1 + main.size div {BLOCK_BYTES} AS mains")
    placed = rest.join(buckets, ["band", "value"]).withColumn(
        "place", F.expr("IF(root = main, others + pmod(xxhash64(doc_id), mains), pmod(xxhash64(doc_id), others))"))
    partners = placed.withColumn("partner", F.expr("explode(sequence(0L, IF(root = main, others, others + mains) - 1))")).where("partner <> place")
    return partners.select("band", "value", "doc_id", "root", "place", F.least("place", "partner").alias("left"), F.greatest("place", "partner").alias("right"))
