"""Quality classifier: histogram gradient-boosted trees over document statistics.

Each text becomes a row of length-free statistics (shares of character classes,
word lengths, repetition).  Trees are grown on the driver from at most
``MAX_FIT_ROWS`` labelled rows, chosen by a hash of the id, on features cut
into ``BINS`` quantile bins.  The trees are complete binary trees flattened
into arrays, so a block of documents walks each level of all trees at once.

Null and empty texts have all statistics at zero and get a score like any other
text.  Without labels of both classes every score is the share of label 1 (0.5
if there are no labels).  Repeated labels of a document count once; the smaller
one holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.stats import CLASSES, block_stats, class_counts, per_text, repeats_in_text
from polarix.llm.tables import map_batches, read_table
from polarix.llm.textblocks import Spans, owner, text_blocks, words

MAX_FIT_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, L2, MIN_ROWS = 0.15, 1.0, 20


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x statistics; nothing but the text enters."""
    stats = block_stats(data, offsets)
    classes = class_counts(data, offsets)
    starts, ends, first = words(data, offsets)
    word_text = owner(first)
    _, earlier = repeats_in_text(Spans(data, lower=True).hash(starts, ends), word_text)
    lengths = ends - starts
    n_words = np.maximum(stats["n_words"], 1)
    n_lines = np.maximum(stats["n_lines"], 1)
    columns = [classes[:, i] / np.maximum(np.diff(offsets), 1) for i in range(len(CLASSES))]
    columns += [
        np.log1p(stats["n_words"]),
        stats["word_chars"] / n_words,
        stats["n_symbols"] / n_words,
        stats["n_repeat_words"] / n_words,
        stats["n_dup_lines"] / n_lines,
        stats["n_words"] / n_lines,
        per_text(earlier, first) / n_words,
        per_text(lengths <= 2, first) / n_words,
        per_text(lengths >= 12, first) / n_words,
    ]
    return np.column_stack(columns)


@dataclass
class Forest:
    """Flattened trees: node ``i`` has children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray) -> Forest:
    """Boost trees on the logistic loss with second-order gains."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = y.mean() if len(y) else 0.5
    if len(y) == 0 or share in (0.0, 1.0):
        base = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return Forest(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    n, k = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], x[:, j], side="left") for j in range(k)], axis=1)
    slots = binned + np.arange(k) * BINS
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    all_features, all_thresholds, all_values = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, np.maximum(p * (1 - p), 1e-9)
        feature, threshold = np.zeros(inner, dtype=int), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for depth in range(DEPTH):
            low, width = 2**depth - 1, 2**depth
            keys = ((node - low)[:, None] * (k * BINS) + slots).ravel()

            def histogram(weights: np.ndarray | None) -> np.ndarray:
                spread = None if weights is None else np.repeat(weights, k)
                return np.bincount(keys, spread, width * k * BINS).reshape(width, k, BINS).cumsum(axis=2)

            g, h, c = histogram(gradient), histogram(hessian), histogram(None)
            g_all, h_all, c_all = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + L2) + (g_all - g) ** 2 / (h_all - h + L2) - g_all**2 / (h_all + L2)
            gain[(c < MIN_ROWS) | (c_all - c < MIN_ROWS)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, slot in enumerate(best):
                j, cut = divmod(int(slot), BINS)
                if gain[i, j, cut] > 1e-6 and cut < BINS - 1:
                    feature[low + i], threshold[low + i] = j, cuts[cut, j]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - inner
        value = LEARNING_RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, hessian, leaves) + L2)
        margin += value[leaf]
        all_features.append(feature)
        all_thresholds.append(threshold)
        all_values.append(value)
    return Forest(base, np.array(all_features), np.array(all_thresholds), np.array(all_values))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest:
    """Fit on labelled documents; ``labels`` has doc_id and quality (0 or 1)."""
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_FIT_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b, data, offsets in text_blocks(batch.column("text")):
            x = features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a:b], batch.column("quality")[a:b].cast(pa.int32()), pa.array(list(x), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "x"])

    found = map_batches(rows, describe, "doc_id long, quality int, x array<double>").toArrow().sort_by("doc_id")
    if not len(found):
        return fit_forest(np.zeros((0, 1)), np.zeros(0))
    return fit_forest(np.array(found["x"].to_pylist()), found["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``."""

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b, data, offsets in text_blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a:b], pa.array(forest.score(features(data, offsets)))], names=["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def keep_good(docs: DataFrame, forest: Forest) -> DataFrame:
    """``docs`` without those scored under one half; all columns pass through."""
    place = docs.columns.index("text")

    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        good = [forest.score(features(data, offsets)) >= 0.5 for _, _, data, offsets in text_blocks(batch.column(place))]
        if good:
            yield batch.filter(pa.array(np.concatenate(good)))

    return map_batches(docs, keep, docs.schema)


def in_fold(column: str, folds: int, fold: int) -> F.Column:
    """Whether the id's checksum falls in one fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from the labels outside one fold of three."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~in_fold("doc_id", 3, 1))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
