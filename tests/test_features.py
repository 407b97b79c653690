"""Term statistics, vocabulary, hashing and IDF on hand-built documents."""

import math
import os
import struct

import pytest
from pyspark.sql import functions as F

from polarix.operators import features as fx
from polarix.plans.common import documents


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test as a brute-force check."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, n: int = 20000) -> int:
    return murmur3_32(term.encode("utf-8")) % n


DOCS = [
    (1, "train", 1.0, ["good", "good", "good", "cheap"]),
    (2, "train", 1.0, ["good", "bad"]),
    (3, "train", 0.0, ["bad", "cheap"]),
    (4, "train", 0.0, ["rare", "rare", "rare", "rare", "rare"]),
    (5, "train", 0.0, []),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, split string, label double, filtered array<string>")


def test_term_stats(docs):
    stats = {r["term"]: (r["df"], r["total"]) for r in fx.term_stats(docs).collect()}
    assert stats == {"good": (2, 4), "cheap": (2, 2), "bad": (2, 2), "rare": (1, 5)}


def test_class_term_stats(docs):
    stats = {(r["term"], r["label"]): (r["df"], r["total"]) for r in fx.term_stats(docs, by=("label",)).collect()}
    assert stats[("good", 1.0)] == (2, 4)
    assert stats[("bad", 0.0)] == (1, 1)
    assert ("good", 0.0) not in stats


def test_vocabulary_threshold_and_ties(docs):
    vocab = fx.fit_vocabulary(fx.term_stats(docs), size=2, min_df=2)
    assert vocab.terms == ["good", "bad"]
    rows = [r["features"].toArray().tolist() for r in fx.count_vectors(docs, vocab).orderBy("doc_id").collect()]
    assert rows == [[3.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_empty_vocabulary_is_an_error(docs):
    with pytest.raises(ValueError):
        fx.fit_vocabulary(fx.term_stats(docs), min_df=10)


def test_vocabulary_cut_keeps_exact_top(spark):
    # Many terms with distinct and tied totals: the histogram cut must not change the top-k.
    rows = [(f"t{i:04d}", 5, (i * 7919) % 97 + 1) for i in range(3000)]
    stats = spark.createDataFrame(rows, "term string, df bigint, total bigint")
    vocab = fx.fit_vocabulary(stats, size=500, min_df=5)
    want = sorted(rows, key=lambda r: (-r[2], r[0]))[:500]
    assert vocab.terms == [r[0] for r in want]


def test_hash_buckets_known_values(spark):
    terms = spark.createDataFrame([(t,) for t in ["a", "bad", "good", "great", "spark", "excellent"]], "term string")
    got = {r["term"]: r["bucket"] for r in fx.term_buckets(terms).collect()}
    assert got == {"a": 6467, "bad": 17956, "good": 6168, "great": 750, "spark": 3286, "excellent": 8185}


def test_hash_buckets_match_brute_force(spark, data_dir):
    docs = documents(spark, os.path.join(data_dir, "sf0.001"))
    terms = docs.select(F.explode("filtered").alias("term")).distinct()
    for r in fx.term_buckets(terms).collect():
        assert r["bucket"] == bucket(r["term"]), r["term"]


def test_hashed_counts_add_colliding_words(spark):
    df = spark.createDataFrame([(1, ["good", "good", "bad"])], "doc_id long, filtered array<string>")
    rows = fx.long_form(fx.hashed_counts(df), "raw", ["doc_id"], "bucket", "count").collect()
    assert {(r["bucket"], r["count"]) for r in rows} == {(6168, 2.0), (17956, 1.0)}


def test_idf_weights(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense([1, 1, 2]),), (Vectors.dense([1, 0, 1]),), (Vectors.dense([1, 0, 0]),), (Vectors.dense([1, 0, 0]),)]
    df = spark.createDataFrame(rows, ["raw"])
    model = fx.fit_idf(df, min_doc_freq=2)
    weights = model.idf.toArray().tolist()
    assert weights[0] == pytest.approx(0.0)
    assert weights[1] == 0.0
    assert weights[2] == pytest.approx(math.log(5 / 3))
    table = fx.idf_table(df, min_doc_freq=2, num_buckets=3).orderBy("bucket").collect()
    assert [(r["bucket"], r["df"]) for r in table] == [(0, 4), (1, 1), (2, 2)]
    assert [r["idf"] for r in table] == pytest.approx(weights)
