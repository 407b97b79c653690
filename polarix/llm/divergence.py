"""Quality rules by distribution divergence.

A document is compared with its language: the histogram of its character
classes and the histogram of the language's common words, each by the
Jensen-Shannon distance (base 2, between 0 and 1).  Prose stays close to the
reference; tables, shouting, symbol litter and word salad do not.

The references are the pooled histograms of all documents of a language that
pass the plain length and repetition rules.  A common word has at least
``COMMON_SHARE`` of the words of those documents.  Such words are found in two passes over them:
any word over that share keeps at least half of it after dropping, block by
block, the words under half of it, so the candidates sent to the tasks number
at most ``2 / COMMON_SHARE`` per language.

A language has a reference once those documents hold ``REFERENCE_WORDS`` words,
whatever else is in the table.  Where it has none, the plain rules alone decide:
another language's letters and words say nothing about the text.

Null texts have no words and fail the length rule.  A document whose language is
null is held against the nearest reference, if there is any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.stats import CLASSES, block_stats, class_counts
from polarix.llm.tables import map_batches, read_table
from polarix.llm.textblocks import Spans, owner, text_blocks, words

#: A word is common when it makes up this share of a language's words.
COMMON_SHARE = 0.002
#: A language has a reference when its documents that pass the plain rules hold so many words.
REFERENCE_WORDS = 5000
#: Rules on plain counts: fewer words, or a larger part of words in repeated windows, fail.
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Largest distances that pass.  The word histogram needs a longer text to be judged.
MAX_CLASS_DISTANCE = 0.32
MAX_WORD_DISTANCE = 0.42
MIN_WORDS_FOR_WORD_DISTANCE = 60


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (stats["n_repeat_words"] > MAX_REPEATED * stats["n_words"])


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of each row of counts ``p`` from the shares ``q``; 1 for an empty row."""
    total = p.sum(axis=1, keepdims=True)
    p = p / np.maximum(total, 1)
    m = (p + q) / 2

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    distance = np.sqrt(np.clip(entropy(m) - (entropy(p) + entropy(q)) / 2, 0, 1))
    return np.where(total[:, 0] > 0, distance, 1.0)


def _languages(batch: pa.RecordBatch, a: int, b: int) -> np.ndarray:
    return np.array([x or "" for x in batch.column("lang")[a:b].to_pylist()], dtype=object)


def _candidate_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Per block and language, of texts that pass the plain rules: all words, and those with half the common share."""
    for a, b, data, offsets in text_blocks(batch.column("text")):
        languages = _languages(batch, a, b)
        starts, ends, first = words(data, offsets)
        hashes = Spans(data, lower=True).hash(starts, ends)
        word_text, good = owner(first), ~base_failed(block_stats(data, offsets))
        out = []
        for language in set(languages[good]):
            found, counts = np.unique(hashes[(good & (languages == language))[word_text]], return_counts=True)
            keep = counts >= max(1, COMMON_SHARE / 2 * counts.sum())
            out += [(language, None, int(counts.sum()))]
            out += [(language, int(w), int(c)) for w, c in zip(found[keep].view(np.int64), counts[keep])]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()))],
                                             names=["lang", "word", "n"])


def common_word_candidates(docs: DataFrame) -> dict[str, np.ndarray]:
    """At most ``2 / COMMON_SHARE`` word hashes for each language with enough words for a reference."""
    counts = map_batches(docs.where("lang <> ''").select("text", "lang"), _candidate_words,
                         "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    all_words = counts.where("word is null").where(F.col("n") >= REFERENCE_WORDS).select("lang", F.col("n").alias("total"))
    kept = counts.join(F.broadcast(all_words), "lang").where(F.col("word").isNull() | (F.col("n") >= COMMON_SHARE / 2 * F.col("total")))
    found: dict[str, list[int]] = {}
    for r in kept.collect():
        found.setdefault(r["lang"], []).extend([] if r["word"] is None else [r["word"]])
    return {k: np.sort(np.array(v, dtype=np.int64).view(np.uint64)) for k, v in found.items()}


def word_histogram(hashes: np.ndarray, text_of: np.ndarray, n: int, common: np.ndarray) -> np.ndarray:
    """Texts x (common words and, last, all others)."""
    k = len(common)
    slot = np.searchsorted(common, hashes)
    known = slot < k
    known[known] = common[slot[known]] == hashes[known]
    slot[~known] = k
    return np.bincount(text_of * (k + 1) + slot, minlength=n * (k + 1)).reshape(n, k + 1)


def fit_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: common words (hashes), their shares, and class shares."""
    candidates = common_word_candidates(docs)
    if not candidates:
        return {}

    def pooled(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b, data, offsets in text_blocks(batch.column("text")):
            languages = _languages(batch, a, b)
            good = ~base_failed(block_stats(data, offsets))
            starts, ends, first = words(data, offsets)
            hashes = Spans(data, lower=True).hash(starts, ends)
            word_text = owner(first)
            classes = class_counts(data, offsets)
            rows = []
            for language in set(languages) & set(candidates):
                own = good & (languages == language)
                common = candidates[language]
                counts = word_histogram(hashes[own[word_text]], 0, 1, common)[0] if own.any() else np.zeros(len(common) + 1, np.int64)
                rows += [(language, "word", i, int(c)) for i, c in enumerate(counts) if c]
                rows += [(language, "class", i, int(c)) for i, c in enumerate(classes[own].sum(axis=0)) if c]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                    names=["lang", "kind", "slot", "n"])

    sums = map_batches(docs.select("text", "lang"), pooled, "lang string, kind string, slot int, n long")
    found = {k: (np.zeros(len(v) + 1), np.zeros(len(CLASSES))) for k, v in candidates.items()}
    for r in sums.groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).collect():
        found[r["lang"]][r["kind"] == "class"][r["slot"]] = r["n"]
    references = {}
    for language, (counts, classes) in found.items():
        if counts.sum() >= REFERENCE_WORDS:
            share = counts / counts.sum()
            keep = share[:-1] >= COMMON_SHARE
            kept = share[:-1][keep]
            references[language] = (candidates[language][keep], np.append(kept, 1 - kept.sum()), classes / classes.sum())
    return references


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (doc_id, text, lang)."""
    references = fit_references(docs)

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b, data, offsets in text_blocks(batch.column("text")):
            stats = block_stats(data, offsets)
            failed = base_failed(stats)
            languages = _languages(batch, a, b)
            starts, ends, first = words(data, offsets)
            hashes = Spans(data, lower=True).hash(starts, ends)
            word_text = owner(first)
            classes = class_counts(data, offsets)
            n = b - a
            unknown = languages == ""
            compared = np.isin(languages, list(references)) | (unknown & bool(references))
            by_class, by_word = (np.where(compared, np.inf, 0.0) for _ in range(2))
            for language, (common, word_share, class_share) in references.items():
                own = unknown | (languages == language)
                if own.any():
                    place = np.cumsum(own) - 1
                    mine = own[word_text]
                    histogram = word_histogram(hashes[mine], place[word_text[mine]], int(own.sum()), common)
                    by_word[own] = np.minimum(by_word[own], jensen_shannon(histogram, word_share))
                    by_class[own] = np.minimum(by_class[own], jensen_shannon(classes[own], class_share))
            far = (by_class > MAX_CLASS_DISTANCE) | (
                (by_word > MAX_WORD_DISTANCE) & (stats["n_words"] >= MIN_WORDS_FOR_WORD_DISTANCE))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a:b]] + [pa.array(stats[k].astype(np.int64)) for k in COUNTS]
                + [pa.array(failed), pa.array(~failed & ~far), pa.array(by_class), pa.array(by_word)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance"])

    return map_batches(docs.select("doc_id", "text", "lang"), judge,
                       "doc_id long, " + ", ".join(f"{k} long" for k in COUNTS)
                       + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts, distances and verdict for every document."""
    return judge_documents(read_table(spark, folder, "documents"))
