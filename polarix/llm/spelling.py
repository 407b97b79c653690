"""Spelling variants: words of the corpus one edit apart, grouped under their most frequent form.

Near words are found by composing finite-state machines (see ``acceptor``): an acceptor of the vocabulary, a
transducer that makes one edit, and the acceptor again.  The composition is cut by the state in which
both words are after their first ``HEAD`` characters:

* no edit so far: both words begin alike, and one task composes the acceptor of all endings of that beginning;
* the edit is made: what follows is equal in both words, and the acceptor of all beginnings before that ending is
  composed.

Either part holds a small share of the vocabulary, and each pair of words lies in one of them.  A word's form is
its most frequent near word, if that is ``RATIO`` times as frequent as the word itself; following forms
leads to the root of a group of variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarix.llm.acceptor import Acceptor
from polarix.llm.tables import settle

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
HEAD = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n: the maximal runs of letters, A to Z in lower case, that are long and frequent enough."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{MIN_LETTERS},}})"))).alias("word"))
    counts = found.groupBy("word").agg(F.count("*").alias("n"))
    lowered = F.when(F.col("word").rlike("[A-Z]"), F.translate("word", UPPER, LOWER)).otherwise(F.col("word"))
    return counts.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each part; rows come ordered by part and piece."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("begins", "shared", "piece", "n"))))
    out = []
    for (begins, shared), members in groupby(rows, key=lambda r: r[:2]):
        counts = {piece: n for _, _, piece, n in members}
        if len(counts) < 2:
            continue
        whole = (lambda x: shared + x) if begins else (lambda x: x + shared)
        for a, b in Acceptor(counts).near_pairs():
            # Beginnings of one length over HEAD belong to a longer ending, and words that begin alike to their beginning.
            if begins or (min(len(a), len(b)) == HEAD and a[:HEAD] != b[:HEAD]):
                out += [(whole(a), whole(b), counts[b]), (whole(b), whole(a), counts[a])]
            if len(out) > 1 << 16:
                yield _pairs(out)
                out = []
    yield _pairs(out)


def _pairs(rows: list[tuple[str, str, int]]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, kinds.values())], names=list(kinds))


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two words (word, n) one edit apart, both ways."""
    def part(begins: bool, shared: Column, piece: Column) -> Column:
        return F.struct(F.lit(begins).alias("begins"), shared.alias("shared"), piece.alias("piece"))

    word = F.col("word")
    cut = lambda at: (F.substring(word, 1, at), F.substr(word, F.lit(at + 1)))
    head, tail = cut(HEAD)
    longer, shorter = cut(HEAD + 1)
    pieces = words.select(F.explode(F.array(part(True, head, tail), part(False, tail, head), part(False, shorter, longer))).alias("part"), "n")
    order = ("begins", "shared", "piece")
    dealt = pieces.select("part.*", "n").repartition("begins", "shared").sortWithinPartitions(*order)
    return dealt.mapInArrow(_compose, "word string, near string, near_n long")


def word_forms(docs: DataFrame) -> DataFrame:
    """word, n, n_near (its near words), form, form_n and root of every word of the texts."""
    words = settle(vocabulary(docs), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))
    takes = F.col("near_n") >= RATIO * F.col("n")
    known = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(takes, F.col("near")).alias("form"),
        F.when(takes, F.col("near_n")).alias("form_n")), "forms")
    # Each round doubles the distance between a word and the one it points to.
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settle(steps.join(ahead, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            break
    return known.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
