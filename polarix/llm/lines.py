"""Line deduplication: a segment-partition edit join over all lines of the corpus.

A line goes if an earlier line (by document, then place) equals it or differs by at
most ``MAX_EDITS`` edits of single bytes.  Lines under ``MIN_BYTES`` bytes always stay.

Two lines within ``e`` edits share, when one is cut into ``e + 1`` segments, at least one
segment as a substring near the same place of the other.  So every line is indexed by
its segments and probes, for its own and each slightly smaller length, the few substrings
where a segment may have moved.  Lines that meet must also agree in the bytes of one
of ``2 * e + 1`` classes of byte values, as ``e`` edits touch at most ``2 * e`` of them; that parts
lines with another word in one place.

A pair is verified only if it passes a test that all near pairs pass.  Take how often each byte
value occurs, odd or even, in what stands before some place of both lines.  An edit there
changes the count of at most two values, counting the byte that it moves across the place, so at
most ``2 * e`` differ.  The same holds for what stands after the place.  The test is made at
``MARKS`` places spread over the line.

Of a bucket's lines, each is verified against the earliest one, and only those that are
not near it against all earlier ones.  Distances are verified with a banded
bit-parallel automaton.

Null texts stay null and have no lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.collisions import shared_buckets
from polarix.llm.tables import map_batches, read_table, settle
from polarix.llm.textblocks import BASE, BYTE_VALUES, Spans, lines, mix, owner, text_blocks

MAX_EDITS = 2
MIN_BYTES = 20
CLASSES = 2 * MAX_EDITS + 1
MARKS = 16
SHAPE = "struct<step: long, parities: array<long>>"


def segments(length: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Start and end of each segment of lines of the given lengths."""
    cuts = [length * i // (MAX_EDITS + 1) for i in range(MAX_EDITS + 2)]
    return list(zip(cuts, cuts[1:]))


def shifts(segment: int, longer: int) -> range:
    """Where a segment may stand in a line ``longer`` bytes longer: edits before it move it by
    at most their number, and edits after it make up for the rest."""
    before, after = segment, MAX_EDITS - segment
    return range(max(-before, longer - after), min(before, longer + after) + 1)


def _buckets(spans: Spans, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    length = ends - starts
    for longer in range(MAX_EDITS + 1):
        other = length - longer
        for i, (a, b) in enumerate(segments(other)):
            for shift in shifts(i, longer):
                yield mix(spans.hash(starts + a + shift, starts + b + shift) * BASE + (other * (MAX_EDITS + 1) + i).astype(np.uint64))


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]).astype(np.int32)), pa.array(rows.ravel()))


def shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StructArray:
    """For each line the distance of its marks, and which byte values occur an odd number of times
    before each; the last mark is the line's end."""
    odd = np.concatenate(([np.uint64(0)], np.bitwise_xor.accumulate(np.uint64(1) << (data & 63).astype(np.uint64))))
    step = np.int64(1) << np.maximum(0, np.frexp(ends - starts)[1].astype(np.int64) - int(np.log2(MARKS)))
    marks = np.minimum(starts[:, None] + step[:, None] * np.arange(1, MARKS + 1), ends[:, None])
    return pa.StructArray.from_arrays([pa.array(step), _lists((odd[marks] ^ odd[starts][:, None]).view(np.int64))], names=["step", "parities"])


def byte_bags(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """For each line a hash of its bytes of each class, whatever their order."""
    bags = []
    for c in range(CLASSES):
        values = np.where(np.arange(256) % CLASSES == c, BYTE_VALUES, np.uint64(0))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data], dtype=np.uint64)))
        bags.append((sums[ends] - sums[starts]).view(np.int64))
    return _lists(np.stack(bags, axis=1))


def _lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b, data, offsets in text_blocks(batch.column("text")):
        starts, ends, first = lines(data, offsets)
        text_of = owner(first)
        number = np.arange(len(starts)) - first[text_of]
        long = ends - starts >= MIN_BYTES
        if not long.any():
            continue
        starts, ends, text_of, number = starts[long], ends[long], text_of[long], number[long]
        spans = Spans(data)
        buckets = np.stack([x.view(np.int64) for x in _buckets(spans, starts, ends)], axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(a + text_of)), pa.array(number), pa.array(spans.hash(starts, ends).view(np.int64)), _lists(buckets)],
            names=["doc_id", "line", "content", "buckets"])


def within(a: bytes, b: bytes, edits: int = MAX_EDITS) -> bool:
    """Whether two strings are within some edits: one automaton per number of edits, whose bits
    are the diagonals of the band."""
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    padded = [-1] * edits + list(a) + [-1] * edits
    room = [((1 << (edits + len(a) - j + 1)) - 1) & band if len(a) - j < edits else band for j in range(len(b) + 1)]
    states = [(((1 << (e + 1)) - 1) << edits) & room[0] for e in range(edits + 1)]  # e bytes of a skipped
    for j, byte in enumerate(b):
        match = sum(1 << k for k in range(2 * edits + 1) if j + k < len(padded) and padded[j + k] == byte)
        new = [states[0] & match]
        for e in range(1, edits + 1):
            new.append(((states[e] & match) | states[e - 1] | (states[e - 1] >> 1) | (new[e - 1] << 1)) & room[j + 1])
        if not new[-1]:
            return False
        states = new
    end = edits + len(a) - len(b)
    return bool(states[-1] >> end & 1)


def trimmed(a: bytes, b: bytes) -> tuple[bytes, bytes]:
    """Both strings without their common start and end, which never add to their distance."""
    n = min(len(a), len(b))
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    differ = np.flatnonzero(x[:n] != y[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(x[len(a) - n + head :][::-1] != y[len(b) - n + head :][::-1])
    tail = int(differ[0]) if len(differ) else n - head
    return a[head : len(a) - tail], b[head : len(b) - tail]


def _verify(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    near = [within(*trimmed(a, b)) for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())]
    yield pa.RecordBatch.from_arrays([batch.column("member").filter(pa.array(near, pa.bool_()))], names=["member"])


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, with what tells them apart from others."""
    rows = []
    for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
        parts = text.encode().split(b"\n")
        rows += [(w["member"], parts[w["line"]]) for w in wanted]
    found = pa.array([r[1] for r in rows], pa.binary())
    for a, b, data, offsets in text_blocks(found):
        starts, ends = offsets[:-1], offsets[1:]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows[a:b]], pa.int64()), found[a:b], shapes(data, starts, ends), byte_bags(data, starts, ends)],
                                         names=["member", "bytes", "shape", "bags"])


def may_be_near(shape: str, other: str) -> Column:
    """False only for lines that are not near.  Marks at other distances can't be compared but for
    the last."""
    differ = [F.col(f"{shape}.parities")[i].bitwiseXOR(F.col(f"{other}.parities")[i]) for i in range(MARKS)]
    few = lambda bits: F.bit_count(bits) <= 2 * MAX_EDITS
    before_and_after = reduce(and_, [few(x) & few(x.bitwiseXOR(differ[-1])) for x in differ[:-1]])
    return few(differ[-1]) & ((F.col(f"{shape}.step") != F.col(f"{other}.step")) | before_and_after)


def near_earlier(docs: DataFrame, distinct: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct lines (member) with an earlier one within the edits.  ``distinct`` has each line's
    first place, ``found`` its buckets."""
    met = settle(shared_buckets(found).join(distinct.select(F.col("content").alias("member"), "at"), "member"), "met")
    wanted = met.select("member", "at").distinct().groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("member", "at.line")).alias("wanted"))
    content = settle(map_batches(docs.select("doc_id", "text").join(wanted, "doc_id"), _cut,
                                 f"member long, bytes binary, shape {SHAPE}, bags array<long>"), "lines")
    finer = met.join(content.select("member", "shape", "bags"), "member").select("member", "at", "shape", F.posexplode("bags").alias("class", "bag"), "bucket")
    finer = finer.select("member", "at", "shape", F.xxhash64("bucket", "class", "bag").alias("bucket"))
    heads = finer.groupBy("bucket").agg(F.min("at").alias("head_at"), F.max("at").alias("last_at"), F.min_by("member", "at").alias("head"),
                                        F.min_by("shape", "at").alias("head_shape"))
    grouped = settle(finer.join(heads.where("head_at < last_at").drop("last_at"), "bucket").distinct(), "grouped")

    def verify(pairs: DataFrame) -> DataFrame:
        a = content.select("member", F.col("bytes").alias("a"))
        b = content.select(F.col("member").alias("other"), F.col("bytes").alias("b"))
        return map_batches(pairs.distinct().join(a, "member").join(b, "other"), _verify, "member long").distinct()

    first = settle(verify(grouped.where("head <> member").where(may_be_near("shape", "head_shape")).select("member", F.col("head").alias("other"))), "near")
    unclear = grouped.where("head <> member").join(first, "member", "left_anti")
    earlier = grouped.where("head <> member").select("bucket", F.col("member").alias("other"), F.col("at").alias("other_at"),
                                                           F.col("shape").alias("other_shape"))
    second = unclear.join(earlier, "bucket").where("other_at < at").where(may_be_near("shape", "other_shape")).select("member", "other")
    return first.unionByName(verify(second))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and the numbers of its lines that go."""
    found = settle(map_batches(docs.select("doc_id", "text"), _lines, "doc_id long, line long, content long, buckets array<long>"), "line-index")
    distinct = found.groupBy("content").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.count("*").alias("n"))
    buckets = found.select(F.explode("buckets").alias("bucket"), F.col("content").alias("member"))
    near = near_earlier(docs, distinct, buckets).select(F.col("member").alias("content"), F.lit(True).alias("near"))
    going = distinct.join(near, "content", "left").where("n > 1 or near").select("content", "at", "near")
    return found.select("doc_id", "line", "content").join(going, "content").where(
        F.col("near").isNotNull() | (F.struct("doc_id", "line") != F.col("at"))).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))


def remove_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; documents left without text by
    that go.  Any other columns pass through."""
    going = repeated_lines(docs)
    gone = going["gone"]
    kept = F.array_join(F.filter(F.split(docs["text"], "\n", -1), lambda line, i: ~F.array_contains(gone, i.cast("long"))), "\n")
    joined = docs.join(going, docs["doc_id"] == going["doc_id"], "left").where(gone.isNull() | (F.trim(kept) != ""))
    return joined.select(*[F.when(gone.isNull(), docs[c]).otherwise(kept).alias(c) if c == "text" else docs[c] for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones, exactly or nearly, and how
    many lines it had and lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    parts = F.split("text", "\n", -1)
    kept = F.filter(parts, lambda line, i: ~F.array_contains("gone", i.cast("long")))
    return docs.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))
