"""Nearest neighbours by inner product through randomly rotated one-bit codes.

Every vector is scaled to length one, turned by a fixed random rotation and kept
as one sign bit per dimension, with two scalars: its length and the inner product
of the turned vector with its own code.  From these a query's inner product is
estimated without bias, and the estimate's error is bounded with high probability
by ``CONFIDENCE`` standard deviations.  Only vectors whose upper bound reaches the
k-th best lower bound are compared exactly.

Queries and vectors are cut into blocks of bounded size and each pair of blocks is
one group, so no task holds more than one block of each.  The best k of every
group are merged per query.

Vectors that are null, zero, of another than the most common dimension, or that hold
a null or non-finite component take no part, neither as query nor as candidate.
Equal scores are ranked by the smaller id.  Rows that repeat an id count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarix.llm.tables import map_batches, read_table, settle

NEIGHBOURS = 20
CONFIDENCE = 3.0
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
SEED = 11


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(SEED)).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(x: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and inner products of turned vectors with their codes."""
    length = np.linalg.norm(x, axis=1)
    turned = (x / length[:, None]) @ turn
    fit = np.abs(turned).sum(axis=1) / np.sqrt(x.shape[1])
    return np.packbits(turned > 0, axis=1), length, fit


def estimate(codes: np.ndarray, length: np.ndarray, fit: np.ndarray, queries: np.ndarray,
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x vectors) and their error bounds."""
    d = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    guess = ((queries @ turn).astype(np.float32) @ signs.T) * (length / (fit * np.sqrt(d))).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - fit**2, 0)) / (fit * np.sqrt(max(d - 1, 1)))
    bound = CONFIDENCE * np.linalg.norm(queries, axis=1)[:, None] * spread
    return guess, bound.astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
             .where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"]))
    common = sound.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return sound.where(F.size("embedding") == (common["d"] if common else 0))


def build_index(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding, code, length and fit of every usable vector."""

    def code(batch: pa.RecordBatch):
        if len(batch):
            x = matrix(batch.column("embedding"))
            codes, length, fit = encode(x, rotation(x.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(length), pa.array(fit)], names=["vec_id", "embedding", "code", "length", "fit"])

    kept = usable(vectors)
    kind = dict(kept.dtypes)["embedding"]
    return settle(map_batches(kept, code, f"vec_id long, embedding {kind}, code binary, length double, fit double"), "codes")


def search(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest other vectors of each query (vec_id, embedding)."""
    parts = -(-index.count() // VECTORS_PER_BLOCK) or 1
    query_parts = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))

    def best(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(vectors) and len(wanted):
            ids, query_ids = vectors["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
            x, q = matrix(vectors["embedding"]), matrix(wanted["embedding"])
            turn = rotation(x.shape[1])
            codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), dtype=np.uint8).reshape(len(x), -1)
            length, fit = vectors["length"].to_numpy(), vectors["fit"].to_numpy()
            for a in range(0, len(q), 64):
                guess, bound = estimate(codes, length, fit, q[a : a + 64], turn)
                for i in range(len(guess)):
                    others = ids != query_ids[a + i]
                    low = np.where(others, guess[i] - bound[i], -np.inf)
                    least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero(others & (guess[i] + bound[i] >= least))
                    score = np.einsum("ij,j->i", x[near], q[a + i])
                    order = np.lexsort((ids[near], -score))[:k]
                    out[0].append(np.full(len(order), query_ids[a + i]))
                    out[1].append(ids[near][order])
                    out[2].append(score[order])
        joined = [np.concatenate(o) if o else np.empty(0) for o in out]
        return pa.table({"query_id": pa.array(joined[0].astype(np.int64)), "vec_id": pa.array(joined[1].astype(np.int64)),
                         "score": pa.array(joined[2].astype(np.float64))})

    left = dealt(index, "part", parts, "query_part", query_parts).groupBy("part", "query_part")
    right = dealt(queries.select("vec_id", "embedding"), "query_part", query_parts, "part", parts).groupBy("part", "query_part")
    found = left.cogroup(right).applyInArrow(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every twentieth vector's nearest others among all embeddings."""
    index = build_index(read_table(spark, folder, "embeddings"))
    return search(index, index.where("vec_id % 20 = 0"))
