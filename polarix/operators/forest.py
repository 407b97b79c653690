"""Random forests on sparse vectors, grown level by level.

Spark ML's trees keep a number for every feature of every document, stored or not: 80 KB a document at 20,000
features.  Here documents lie in cached blocks, feature by feature, with stored entries only.  A level is
one job: each block counts, for every open node, the classes by value of that node's candidate features; the
counts are added tree by tree in the cluster, where the best splits are also chosen, and only these reach the driver.

The rules are those of Spark ML: bootstrap samples by Poisson weights, the square root of the features as candidates at each
node, at most ``bins`` value ranges a feature with bounds from a sample of documents, Gini impurity, and leaves
merged where both sides answer alike.  The result is a Spark ML model.
"""

from __future__ import annotations

import math
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.operators.features import long_form

#: Documents, at least, whose values set the bounds of the value ranges.
LEAST_SAMPLE = 10_000


def _bounds(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Bounds between ranges of one feature's sorted values: all, or those nearest to equal shares."""
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) < bins:
        return middles
    stride = counts.sum() / bins
    chosen, target, seen = [], stride, np.cumsum(counts)
    for i in range(len(middles)):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(middles[i])
            target += stride
    return np.array(chosen)


class Ranges:
    """Value ranges of every feature.  A value is in range ``i`` if ``i`` of its feature's bounds are smaller."""

    def __init__(self, bounds: list[np.ndarray]) -> None:
        self.count = np.array([len(b) + 1 for b in bounds])
        self.first = np.cumsum(self.count - 1) - (self.count - 1)
        self.bounds = np.concatenate(bounds)
        self.of_zero = self.place(np.arange(len(bounds)), np.zeros(len(bounds)))

    def place(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        found = np.zeros(len(features), dtype=np.int32)
        above = np.arange(len(features))
        for i in range(self.count.max() - 1):
            above = above[self.count[features[above]] > i + 1]
            above = above[values[above] > self.bounds[self.first[features[above]] + i]]
            found[above] += 1
        return found


def find_ranges(train: DataFrame, features: str, rows: int, width: int, bins: int, seed: int) -> Ranges:
    wanted = max(bins**2, LEAST_SAMPLE)
    sample = (train.sample(wanted / rows, seed) if wanted < rows else train).select(features).persist()
    try:
        size = sample.count()
        found = long_form(sample, features, [], "feature", "value").groupBy("feature", "value").count().toArrow()
    finally:
        sample.unpersist()
    feature, value, count = (found.column(c).to_numpy() for c in ("feature", "value", "count"))
    stored = np.bincount(feature, count, width)
    absent = np.flatnonzero(stored < size)
    feature, value = np.append(feature, absent), np.append(value, np.zeros(len(absent)))
    count = np.append(count, size - stored[absent])
    order = np.lexsort((value, feature))
    ends = np.cumsum(np.bincount(feature, minlength=width))[:-1]
    return Ranges([_bounds(v, c, bins) for v, c in zip(np.split(value[order], ends), np.split(count[order], ends))])


@dataclass(frozen=True)
class Split:
    """``left`` and ``right`` hold the weight of each class; ``place`` is the last value range that goes left."""

    feature: int
    place: int
    gain: float
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Growth:
    """What all blocks need to know: the value ranges, and how nodes draw their candidates.  Nodes are numbered from the
    root, 1; the sides of node ``i`` are ``2 * i`` and ``2 * i + 1``."""

    ranges: Ranges
    trees: int
    seed: int

    def candidates(self, tree: int, node: int) -> np.ndarray:
        width = len(self.ranges.count)
        wanted = math.ceil(math.sqrt(width)) if self.trees > 1 else width
        return np.sort(np.random.default_rng((self.seed, 1, tree, node)).choice(width, wanted, replace=False))

    def layout(self, tree: int, nodes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Candidates of all nodes in turn, the position of each one's node, and where its counts begin."""
        features = [self.candidates(tree, node) for node in nodes]
        owner = np.repeat(np.arange(len(nodes)), [len(f) for f in features])
        features = np.concatenate(features)
        sizes = self.ranges.count[features]
        return features, owner, np.cumsum(sizes) - sizes

    def best(self, tree: int, nodes: list[int], counts: np.ndarray) -> tuple[np.ndarray, dict[int, Split]]:
        """The weight of each class in each node, and the best split of each node that has one."""
        totals, counts = counts[: len(nodes)], counts[len(nodes) :].copy()
        features, owner, first = self.layout(tree, nodes)
        counts[first + self.ranges.of_zero[features]] += totals[owner] - np.add.reduceat(counts, first)
        sizes = self.ranges.count[features]
        candidate = np.repeat(np.arange(len(features)), sizes)
        sums = np.cumsum(counts, axis=0)
        left = sums - (sums[first] - counts[first])[candidate]
        whole = totals[owner[candidate]]
        right = whole - left
        n, a, b = whole.sum(axis=1), left.sum(axis=1), right.sum(axis=1)
        splits = np.flatnonzero((a > 0) & (b > 0))
        gain = np.zeros(len(counts))
        gain[splits] = (gini(whole[splits]) - a[splits] / n[splits] * gini(left[splits]) - b[splits] / n[splits] * gini(right[splits]))
        found, ends = {}, np.searchsorted(owner[candidate], np.arange(len(nodes) + 1))
        for node, begin, end in zip(nodes, ends, ends[1:]):
            at = begin + int(np.argmax(gain[begin:end]))
            if gain[at] > 0:
                chosen = candidate[at]
                found[node] = Split(int(features[chosen]), int(at - first[chosen]), float(gain[at]), left[at], right[at])
        return totals, found


def gini(weights: np.ndarray) -> np.ndarray:
    return 1 - ((weights / weights.sum(axis=-1, keepdims=True)) ** 2).sum(axis=-1)


class Block:
    """Documents by feature: the rows that hold each feature, and the range of its value there."""

    def __init__(self, part: int, label: np.ndarray, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, ranges: Ranges) -> None:
        order = np.argsort(indices, kind="stable")
        self.part, self.label = part, label.astype(np.int8)
        self.rows = np.repeat(np.arange(len(label), dtype=np.int32), lengths)[order]
        places = ranges.place(indices, values)[order]
        self.places = places.astype(np.min_scalar_type(int(ranges.count.max())))
        self.begins = np.searchsorted(indices[order], np.arange(len(ranges.count) + 1))

    def sample(self, seed: int, tree: int) -> np.ndarray:
        """How often each document is in the tree's bootstrap sample."""
        return np.random.default_rng((seed, 0, tree, self.part)).poisson(1.0, len(self.label)).astype(float)

    def nodes(self, splits: dict[int, Split], ranges: Ranges) -> np.ndarray:
        """The node that each document has reached."""
        at = np.ones(len(self.label), dtype=np.int32)
        level = [1] if 1 in splits else []
        while level:
            onward = np.arange(2 * level[-1] + 2, dtype=np.int32)
            for node in level:
                onward[node] = 2 * node + (ranges.of_zero[splits[node].feature] > splits[node].place)
            reached = onward[at]
            for node in level:
                split = splits[node]
                column = slice(self.begins[split.feature], self.begins[split.feature + 1])
                here = at[self.rows[column]] == node
                reached[self.rows[column][here]] = 2 * node + (self.places[column][here] > split.place)
            at = reached
            level = [side for node in level for side in (2 * node, 2 * node + 1) if side in splits]
        return at

    def count(self, growth: Growth, tree: int, splits: dict[int, Split], nodes: list[int]) -> np.ndarray:
        """Weight of each class in each node, then in each value range of its candidates; unstored zeros are left out."""
        weight = self.sample(growth.seed, tree)
        position = np.full(max(2 * max(splits, default=0) + 2, 2), -1, dtype=np.int32)
        position[nodes] = np.arange(len(nodes))
        at = position[self.nodes(splits, growth.ranges)]
        inside = at >= 0
        totals = np.bincount(2 * at[inside] + self.label[inside], weight[inside], 2 * len(nodes))
        features, owner, first = growth.layout(tree, nodes)
        begins, lengths = self.begins[features], self.begins[features + 1] - self.begins[features]
        entries = np.arange(lengths.sum()) + np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
        rows = self.rows[entries]
        here = at[rows] == np.repeat(owner, lengths)
        rows = rows[here]
        place = np.repeat(first, lengths)[here] + self.places[entries[here]]
        counts = np.bincount(2 * place + self.label[rows], weight[rows], 2 * growth.ranges.count[features].sum())
        return np.concatenate((totals, counts)).reshape(-1, 2)


def _blocks(train: DataFrame, features: str, label: str, ranges: Ranges) -> RDD:
    given = train.sparkSession.sparkContext.broadcast(ranges)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("label").to_numpy(), pc.list_value_length(b.column("indices")).to_numpy(),
                  b.column("indices").flatten().to_numpy(), b.column("values").flatten().to_numpy()) for b in batches]
        if parts:
            block = Block(TaskContext.get().partitionId(), *(np.concatenate(column) for column in zip(*parts)), given.value)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.large_binary())], names=["block"])

    vector = F.unwrap_udt(features)
    indices = F.when(vector["type"] == 1, F.sequence(F.lit(0), F.size(vector["values"]) - 1)).otherwise(vector["indices"])
    rows = train.select(F.col(label).cast("double").alias("label"), indices.alias("indices"), vector["values"].alias("values"))
    return rows.mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r["block"]))


def _grow_level(blocks: RDD, growth: RDD, splits: list[dict[int, Split]], nodes: dict[int, list[int]]) -> dict[int, tuple]:
    given = blocks.context.broadcast((splits, nodes))

    def count(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        splits, nodes = given.value
        for tree, wanted in nodes.items():
            yield tree, block.count(growth.value, tree, splits[tree], wanted)

    counts = blocks.flatMap(count).reduceByKey(np.add)
    try:
        return dict(counts.map(lambda c: (c[0], growth.value.best(c[0], given.value[1][c[0]], c[1]))).collect())
    finally:
        given.unpersist()


def fit(train: DataFrame, features: str, label: str, trees: int, depth: int, bins: int, seed: int) -> RandomForestClassificationModel:
    """A forest for labels 0 and 1.  Bootstrap samples follow from each document's partition and place in it."""
    spark = train.sparkSession
    rows, width = train.select(F.count("*"), F.first(_width(features))).first()
    ranges = find_ranges(train, features, rows, width, min(bins, rows), seed)
    growth = spark.sparkContext.broadcast(Growth(ranges, trees, seed))
    splits: list[dict[int, Split]] = [{} for _ in range(trees)]
    roots = {}
    blocks = _blocks(train, features, label, ranges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        nodes = {tree: [1] for tree in range(trees)}
        for level in range(max(depth, 1)):
            found = _grow_level(blocks, growth, splits, nodes)
            if level == 0:
                roots = {tree: totals[0] for tree, (totals, _) in found.items()}
            if depth == 0:
                break
            nodes = {}
            for tree, (_, best) in sorted(found.items()):
                splits[tree] |= best
                if sides := [2 * node + side for node in sorted(best) for side, weights in enumerate((best[node].left, best[node].right)) if weights.all()]:
                    nodes[tree] = sides
            if not nodes:
                break
    finally:
        blocks.unpersist()
        growth.unpersist()
    return _model(spark, splits, [roots[tree] for tree in range(trees)], ranges, width).setFeaturesCol(features)


def _width(features: str) -> F.Column:
    vector = F.unwrap_udt(features)
    return F.coalesce(vector["size"], F.size(vector["values"]))


def _model(spark: SparkSession, splits: list[dict[int, Split]], roots: list[np.ndarray], ranges: Ranges, width: int) -> RandomForestClassificationModel:
    gateway, ml = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.spark.ml
    impurity = spark.sparkContext._jvm.org.apache.spark.mllib.tree.impurity

    def grown(tree: dict[int, Split], node: int, weights: np.ndarray) -> tuple:
        """The node and, if it is a leaf, its answer."""
        stats = gateway.new_array(gateway.jvm.double, 2)
        stats[0], stats[1] = map(float, weights)
        calculator = impurity.GiniCalculator(stats, int(weights.sum()))
        answer, impure = float(np.argmax(weights)), float(gini(weights)) if weights.any() else 0.0
        if node in tree:
            split = tree[node]
            (left, left_answer), (right, right_answer) = grown(tree, 2 * node, split.left), grown(tree, 2 * node + 1, split.right)
            if left_answer is None or left_answer != right_answer:
                bound = ml.tree.ContinuousSplit(split.feature, float(ranges.bounds[ranges.first[split.feature] + split.place]))
                return ml.tree.InternalNode(answer, impure, split.gain, left, right, bound, calculator), None
        return ml.tree.LeafNode(answer, impure, calculator), answer

    classes = ml.classification
    array = gateway.new_array(classes.DecisionTreeClassificationModel, len(splits))
    for i, (tree, weights) in enumerate(zip(splits, roots)):
        array[i] = classes.DecisionTreeClassificationModel(f"tree_{i}", grown(tree, 1, weights)[0], width, 2)
    return RandomForestClassificationModel(classes.RandomForestClassificationModel(f"forest_{uuid.uuid4().hex[:12]}", array, width, 2))
