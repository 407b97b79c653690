"""The linear support vector machine, fitted to its exact minimum.

It minimises the mean hinge loss plus ``(reg / 2) * sum_j (s_j w_j)^2`` with a free intercept, where ``s_j`` is the
standard deviation of feature ``j``.  The hinge has a kink, on which quasi-Newton steps stall, so the fit uses the method of
multipliers: each document has a multiplier between 0 and 1, which holds its hinge to a smooth curve, and
after each smooth problem, solved by Newton steps with conjugate gradients, the multipliers move to where that curve's slope
is.  How far a multiplier may move follows from the length of its document's vector, so long documents do not slow the
fit down.  The multipliers are also a point of the dual problem: it ends once the duality gap is small enough.

Documents lie in blocks.  Every step is a sum over all blocks of what one block contributes, at most a few
numbers per feature.  Up to ``ENTRIES_PER_TASK`` vector entries make one block, and then one task takes all the steps; more
are dealt over blocks that stay in the cluster, at least one for each core, and each step is one job over them.  Every step reads the
blocks anew, so a block holds each vector entry once, in 12 bytes.

Most documents are far from where their hinge bends, and there their part of the gradient is fixed.  So between two steps over all
documents, one task solves the smooth problem for those near the bend, as many as it may hold, with the others' part as it
is.  That gives the direction of the next step, whose length is chosen over all documents.  While even the bending
documents are too many for one task, the direction comes from jobs over all blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarix.operators.features import vector_sum

ENTRIES_PER_TASK = 8_000_000
#: Vector entries summed at once, so that what is computed for them stays in the processor's cache.
PIECE = 100_000
#: Up to this many blocks' sums are added on the driver; more are added in the cluster first.
PARTS_AT_ONCE = 64
#: Largest duality gap, as a share of the objective.
TOLERANCE = 1e-9
MAX_ROUNDS = 60
MAX_NEWTON_STEPS = 50
MAX_GRADIENT_STEPS = 200
FIRST_PENALTY, PENALTY_GROWTH = 10.0, 1.5
STEPS = 0.5 ** np.arange(20)
#: How far beyond the bend documents may lie to be solved for in one task, in widths of the bend.
REACHES = (0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, 1000.0)


class Block:
    """Documents with their vectors (divided by each feature's deviation), sides (1 good, -1 bad) and multipliers."""

    def __init__(self, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, side: np.ndarray, width: int) -> None:
        self.side, self.width = side, width
        self.lengths, self.indices, self.values = lengths, indices, values
        ends = np.cumsum(lengths, dtype=np.int64)
        begins = ends - lengths
        cuts = np.searchsorted(ends, np.arange(PIECE, ends[-1] + 1, PIECE)) if len(side) else []
        self.pieces = []  # documents, their entries, those that have any, and where theirs begin
        for a, b in pairwise(np.unique([0, *cuts, len(side)]).tolist()):
            filled = a + np.flatnonzero(lengths[a:b])
            if len(filled):
                self.pieces.append((slice(a, b), slice(begins[a], ends[b - 1]), filled, begins[filled] - begins[a]))
        self.size = np.ones(len(side))
        for _, entries, filled, begins in self.pieces:
            self.size[filled] += np.add.reduceat(values[entries] ** 2, begins)
        self.multipliers = np.full(len(side), 0.5)
        self._seen: tuple = (None, None)
        self._bent: tuple = (None, None, None)

    def part(self, chosen: np.ndarray) -> Block:
        """Some of the documents."""
        entries = np.repeat(chosen, self.lengths)
        part = Block(self.lengths[chosen], self.indices[entries], self.values[entries], self.side[chosen], self.width)
        part.multipliers = self.multipliers[chosen]
        return part

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each document's vector times the weights; the last weight is the intercept."""
        out = np.full(len(self.side), weights[-1])
        for _, entries, filled, begins in self.pieces:
            out[filled] += np.add.reduceat(self.values[entries] * weights[self.indices[entries]], begins)
        return out

    def total(self, per_document: np.ndarray) -> np.ndarray:
        """Sum of all vectors, each times its document's number; the last entry sums the numbers."""
        sums = np.zeros(self.width + 1)
        for documents, entries, _, _ in self.pieces:
            each = np.repeat(per_document[documents], self.lengths[documents])
            sums[:-1] += np.bincount(self.indices[entries], self.values[entries] * each, self.width)
        sums[-1] = per_document.sum()
        return sums

    def _slack(self, weights: np.ndarray) -> np.ndarray:
        if self._seen[0] is not weights:
            self._seen = (weights, 1 - self.side * self.times(weights))
        return self._seen[1]

    def _slopes(self, slack: np.ndarray, penalty: float) -> np.ndarray:
        return np.clip(self.multipliers + penalty / self.size * slack, 0, 1)

    def _loss(self, slack: np.ndarray, penalty: float) -> float:
        slopes = self._slopes(slack, penalty)
        return float((slopes * slack - (slopes - self.multipliers) ** 2 * self.size / (2 * penalty)).sum())

    def pull(self, weights: np.ndarray, penalty: float) -> np.ndarray:
        """The loss's gradient."""
        return -self.total(self._slopes(self._slack(weights), penalty) * self.side)

    def bend(self, weights: np.ndarray, penalty: float, direction: np.ndarray) -> np.ndarray:
        """How the gradient changes along a direction."""
        if self._bent[0] is not weights or self._bent[1] != penalty:
            on_bend = self._is_near(weights, penalty, 0)
            self._bent = (weights, penalty, (on_bend, self.part(on_bend)))
        on_bend, part = self._bent[2]
        change = np.zeros(len(self.side))
        change[on_bend] = penalty / part.size * part.times(direction)
        sums = part.total(change[on_bend])
        sums[-1] = change.sum()  # in the order of all documents, so that rounding doesn't depend on who bends
        return sums

    def _is_near(self, weights: np.ndarray, penalty: float, reach: float) -> np.ndarray:
        place = self.multipliers + penalty / self.size * self._slack(weights)
        return (place > -reach) & (place < 1 + reach)

    def near(self, weights: np.ndarray, penalty: float, reach: float) -> Block:
        """The documents on the bend of their hinge or up to ``reach`` of its widths beyond."""
        return self.part(self._is_near(weights, penalty, reach))

    def entries_near(self, weights: np.ndarray, penalty: float) -> np.ndarray:
        """Vector entries of the documents within each of ``REACHES``."""
        return np.array([self.lengths[self._is_near(weights, penalty, reach)].sum() for reach in REACHES])

    def losses(self, weights: np.ndarray, penalty: float, direction: np.ndarray) -> np.ndarray:
        """The loss here and after each of ``STEPS`` along a direction."""
        slack, change = self._slack(weights), self.side * self.times(direction)
        return np.array([self._loss(slack - step * change, penalty) for step in (0, *STEPS)])

    def move(self, weights: np.ndarray, penalty: float) -> Block:
        self.multipliers = self._slopes(self._slack(weights), penalty)
        self._bent = (None, None, None)
        return self

    def gap_parts(self, weights: np.ndarray) -> np.ndarray:
        """Hinge loss, multipliers, and the vectors that the multipliers hold, each summed."""
        hinge = np.maximum(0, self._slack(weights)).sum()
        return np.concatenate(([hinge, self.multipliers.sum()], self.total(self.multipliers * self.side)))


class OneBlock:
    """All documents in this task."""

    def __init__(self, block: Block) -> None:
        self.block = block

    def sum(self, step: Callable, *args) -> np.ndarray:
        return step(self.block, *args)

    def move(self, *args) -> None:
        self.block.move(*args)

    def directions(self, problem: Smooth, weights: np.ndarray, gradient: np.ndarray, goal: float) -> Iterator[np.ndarray]:
        yield problem.newton(self, weights, gradient)


class ManyBlocks:
    """Documents in cached blocks across the cluster."""

    def __init__(self, blocks, entries_per_task: int = ENTRIES_PER_TASK) -> None:
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.entries_per_task = entries_per_task

    def sum(self, step: Callable, *args) -> np.ndarray:
        given = self.blocks.context.broadcast(args)
        parts = self.blocks.map(lambda block: step(block, *given.value))
        try:
            return parts.reduce(np.add) if parts.getNumPartitions() <= PARTS_AT_ONCE else parts.treeReduce(np.add)
        finally:
            given.unpersist()

    def move(self, *args) -> None:
        before = self.blocks
        self.blocks = before.map(lambda block: block.move(*args)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.blocks.count()
        before.unpersist()

    def directions(self, problem: Smooth, weights: np.ndarray, gradient: np.ndarray, goal: float) -> Iterator[np.ndarray]:
        """First the way to the minimum for the documents near the bend, if one task can hold them, then Newton's over all."""
        entries = self.sum(Block.entries_near, weights, problem.penalty)
        fitting = [(reach, n) for reach, n in zip(REACHES, entries) if n <= self.entries_per_task]
        if fitting:
            enough = [reach for reach, n in fitting if reach >= 3 and n >= self.entries_per_task / 8]
            yield self._near_direction(problem, weights, gradient, goal, enough[0] if enough else fitting[-1][0])
        yield problem.newton(self, weights, gradient)

    def _near_direction(self, problem: Smooth, weights: np.ndarray, gradient: np.ndarray, goal: float, reach: float) -> np.ndarray:
        given = self.blocks.context.broadcast((problem, weights, gradient))

        def solve(parts: Iterator[Block]) -> Iterator[np.ndarray]:
            problem, weights, gradient = given.value
            near = OneBlock(joined(list(parts)))
            if reach == 0:  # With the bending documents alone, only a Newton step is sure to lead on.
                yield problem.newton(near, weights, gradient)
                return
            far = (gradient - problem.own * weights) * problem.count - near.sum(Block.pull, weights, problem.penalty)
            solved = replace(problem, far=far).descend(near, weights, max(goal / 2, np.linalg.norm(gradient) / 10))
            yield solved - weights

        near = self.blocks.map(lambda block: block.near(given.value[1], given.value[0].penalty, reach))
        try:
            return near.coalesce(1, shuffle=True).mapPartitions(solve).first()
        finally:
            given.unpersist()

    def release(self) -> None:
        self.blocks.unpersist()


def joined(parts: list[Block]) -> Block:
    lengths, indices, values, side, multipliers = (
        np.concatenate([getattr(part, name) for part in parts]) for name in ("lengths", "indices", "values", "side", "multipliers"))
    block = Block(lengths, indices, values, side, parts[0].width)
    block.multipliers = multipliers
    return block


def _direction(bend: Callable[[np.ndarray], np.ndarray], gradient: np.ndarray) -> np.ndarray:
    """Newton's direction by conjugate gradients, to a third of the gradient's length."""
    found, rest = np.zeros_like(gradient), -gradient
    ahead, size = rest, rest @ rest
    goal = size * 0.09
    for _ in range(MAX_GRADIENT_STEPS):
        bent = bend(ahead)
        step = size / (ahead @ bent)
        found = found + step * ahead
        rest = rest - step * bent
        before, size = size, rest @ rest
        if size < goal:
            break
        ahead = rest + size / before * ahead
    return found


@dataclass(frozen=True)
class Smooth:
    """The smooth problem for one set of multipliers.  ``own`` is each weight's regularisation, and ``far`` the fixed
    gradient of documents that are not among the given ones."""

    own: np.ndarray
    count: int
    penalty: float
    far: np.ndarray

    def newton(self, documents: OneBlock | ManyBlocks, weights: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        return _direction(lambda ahead: (self.own + 1e-12) * ahead + documents.sum(Block.bend, weights, self.penalty, ahead) / self.count, gradient)

    def descend(self, documents: OneBlock | ManyBlocks, weights: np.ndarray, goal: float) -> np.ndarray:
        """Weights with a gradient shorter than ``goal``."""
        for _ in range(MAX_NEWTON_STEPS):
            gradient = self.own * weights + (documents.sum(Block.pull, weights, self.penalty) + self.far) / self.count
            if np.linalg.norm(gradient) < goal:
                break
            for ahead in documents.directions(self, weights, gradient, goal):
                values = documents.sum(Block.losses, weights, self.penalty, ahead) / self.count
                values += [self.own @ (weights + step * ahead) ** 2 / 2 + step * (self.far @ ahead) / self.count for step in (0, *STEPS)]
                falls = values[1:] <= values[0] + 1e-4 * STEPS * (gradient @ ahead) + 1e-15
                if falls[:4].any():  # else it leads too far
                    break
            weights = weights + STEPS[np.argmax(falls) if falls.any() else -1] * ahead
        return weights


def minimise(documents: OneBlock | ManyBlocks, count: int, width: int, reg: float) -> np.ndarray:
    """The best weights; the last one is the intercept."""
    weights, penalty, goal = np.zeros(width + 1), FIRST_PENALTY * reg * count, 1e-3
    own = np.full(width + 1, reg)
    own[-1] = 0  # the intercept is free
    for _ in range(MAX_ROUNDS):
        weights = Smooth(own, count, penalty, np.zeros(width + 1)).descend(documents, weights, goal)
        documents.move(weights, penalty)
        hinge, multipliers, *held = documents.sum(Block.gap_parts, weights) / count
        objective = hinge + own @ weights**2 / 2
        if objective - multipliers + np.dot(held[:-1], held[:-1]) / (2 * reg) <= TOLERANCE * objective:
            break
        penalty, goal = penalty * PENALTY_GROWTH, goal * 0.3
    return weights


def _block(scale: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Block | None:
    sides, lengths, indices, values = [], [], [], []
    for batch in batches:
        sides.append(batch.column("side").to_numpy())
        for name, parts in (("indices", indices), ("values", values)):
            parts.append(batch.column(name).flatten().to_numpy())
        lengths.append(pc.list_value_length(batch.column("indices")).to_numpy())
    if not sides:
        return None
    places = np.concatenate(indices)
    return Block(np.concatenate(lengths), places, np.concatenate(values) * scale[places], np.concatenate(sides), len(scale))


class LinearSvm:
    """A fitted margin ``intercept + coefficients . x``."""

    def __init__(self, coefficients: np.ndarray, intercept: float, features: str) -> None:
        self.coefficients, self.intercept, self.features = DenseVector(coefficients), float(intercept), features

    def margins(self, docs: DataFrame, margin: str = "margin") -> DataFrame:
        weighted = ElementwiseProduct(scalingVec=self.coefficients, inputCol=self.features, outputCol="_weighted").transform(docs)
        return weighted.withColumn(margin, vector_sum("_weighted") + self.intercept).drop("_weighted")


def fit(train: DataFrame, features: str, label: str, reg: float, entries_per_task: int = ENTRIES_PER_TASK) -> LinearSvm:
    stats = train.select(Summarizer.metrics("std", "numNonZeros", "count").summary(F.col(features)).alias("s")).select("s.*").first()
    deviation = stats["std"].toArray()
    scale = np.where(deviation > 1e-9, 1 / np.where(deviation > 1e-9, deviation, 1), 0)
    count, width, entries = stats["count"], len(scale), int(stats["numNonZeros"].toArray().sum())
    vector = F.unwrap_udt(features)
    indices = F.when(vector["type"] == 1, F.sequence(F.lit(0), F.lit(width - 1))).otherwise(vector["indices"])
    rows = train.select((2 * F.col(label) - 1).alias("side"), indices.alias("indices"), vector["values"].alias("values"))
    if entries <= entries_per_task:
        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _block(scale, batches)
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([minimise(OneBlock(block), count, width, reg)])], names=["weights"])

        weights = np.array(rows.repartition(1).mapInArrow(solve, "weights array<double>").first()["weights"])
    else:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _block(scale, batches)
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.large_binary())], names=["block"])

        blocks = max(-(-entries // entries_per_task), train.sparkSession.sparkContext.defaultParallelism)
        dealt = rows.repartition(blocks).mapInArrow(pack, "block binary")
        documents = ManyBlocks(dealt.rdd.map(lambda r: pickle.loads(r["block"])), entries_per_task)
        try:
            weights = minimise(documents, count, width, reg)
        finally:
            documents.release()
    return LinearSvm(weights[:-1] * scale, weights[-1], features)
