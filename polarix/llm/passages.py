"""Substring deduplication by words: seed and extend.

A window of ``WINDOW`` words goes if the same words also start earlier: in a document with a smaller
id, or further up in the same one.  Windows are judged on the input, so the first copy stays.

1. Seeds.  Each window is named by its anchor, the run of ``ANCHOR`` words in it with the smallest hash, so equal
   windows have equal anchors in equal places.  Only anchors that occur twice go on, each with the
   ``SLACK`` words before and after it.
2. Extension.  All occurrences of an anchor meet; each is extended both ways against the earliest one, as far as the words
   agree.  Matches of ``WINDOW`` words or more repeat, and matches of neighbouring anchors join up to
   maximal ones.
3. Windows that are not in the earliest occurrence may still repeat one in between.  These few are compared
   with each other by hash.

An anchor with more than a small share of all occurrences is dealt over many groups by document, each
with its own earliest occurrence.  The windows of these also take part in the last step, which settles what
repeats across groups.  Groups pass through a task as a stream; only the earliest occurrence is held.

Words are runs of bytes other than white space, compared as they are, in the context by 32 bits of their hashes.  Null texts
have no words.  Documents without id stay as they are; rows with the same id count as one document and must have one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.repeats import sliding_least
from polarix.llm.slots import holds, slot_map, slots_of
from polarix.llm.tables import map_batches, read_table, settle
from polarix.llm.textblocks import BASE, Spans, mix, owner, text_blocks, words

WINDOW = 20
ANCHOR = 12
SLACK = WINDOW - ANCHOR
SLOT_BITS = 26
#: Anchors with more than one in so many of all occurrences are split; there are at most as many of them.
GROUPS = 4096
SEED = "anchor long, part int, doc_id long, at int, before byte, after byte, context binary"
FOUND = "doc_id long, start int, end int, window long"


class Seeds:
    """The anchors of one block: hash, text and place of each, and how many of the words before and
    after it belong to windows that it names."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        starts, ends, first = words(data, offsets)
        self.first, n = first, len(starts)
        self.hashes = Spans(data).hash(starts, ends)
        if n < WINDOW:
            self.anchor = self.text = self.place = self.before = self.after = np.empty(0, dtype=np.int64)
            return
        joined = self.hashes[: n - ANCHOR + 1].copy()
        for j in range(1, ANCHOR):
            joined = joined * BASE + self.hashes[j : n - ANCHOR + 1 + j]
        joined = mix(joined)
        half = np.uint64(32)  # order by half of the hash, then take the first place
        least = sliding_least((joined >> half << half) | np.arange(len(joined), dtype=np.uint64), SLACK + 1)
        place = (least << half >> half).astype(np.int64)
        text_of = owner(first)
        whole = text_of[: len(place)] == text_of[WINDOW - 1 :]
        new = np.ones(len(place) + 1, dtype=bool)
        new[1:-1] = (place[1:] != place[:-1]) | ~whole[:-1]
        begins = np.flatnonzero(new[:-1] & whole)
        last = np.flatnonzero((new[1:] | np.append(~whole[1:], True)) & whole)
        self.place = place[begins]
        self.anchor, self.text = joined[self.place], text_of[begins]
        self.before, self.after = self.place - begins, last + SLACK - self.place

    def context(self, chosen: np.ndarray) -> np.ndarray:
        """Marks of the words around the chosen anchors: those before, nearest first, then those after; 0 beyond the text."""
        step = np.arange(SLACK)
        at = self.place[chosen][:, None] + np.concatenate((-1 - step, ANCHOR + step))
        text = self.text[chosen]
        inside = (at >= self.first[text][:, None]) & (at < self.first[text + 1][:, None])
        marks = np.maximum(self.hashes >> np.uint64(32), 1).astype(np.uint32)
        return np.where(inside, marks[np.where(inside, at, 0)], np.uint32(0))


def _anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for _, _, data, offsets in text_blocks(batch.column("text")):
        keys, counts = np.unique(Seeds(data, offsets).anchor, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["anchor", "n"])


def _packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(rows.tobytes())])


def seeds(docs: DataFrame) -> DataFrame:
    """Every occurrence of every anchor that occurs twice or more, with the words around it."""
    counts = map_batches(docs.select("text"), _anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    counts = settle(counts, "anchors")
    share = (counts.agg(F.sum("n")).first()[0] or 0) // GROUPS + 1
    frequent = sorted((r["anchor"], -(-r["n"] // share)) for r in counts.where(F.col("n") > share).collect())
    anchors, parts = (np.array(x, dtype=np.int64) for x in (zip(*frequent) if frequent else ([], [])))
    known = docs.sparkSession.sparkContext.broadcast((slot_map(counts, "anchor", SLOT_BITS), anchors, parts))

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shared, split, parts = known.value
        ids = batch.column("doc_id").to_numpy()
        for a, _, data, offsets in text_blocks(batch.column("text")):
            found = Seeds(data, offsets)
            chosen = np.flatnonzero(holds(shared, slots_of(found.anchor, SLOT_BITS)))
            anchor, doc = found.anchor[chosen].view(np.int64), ids[a + found.text[chosen]]
            part = np.full(len(chosen), -1, dtype=np.int32)
            if len(split) and len(chosen):
                at = np.minimum(np.searchsorted(split, anchor), len(split) - 1)
                part = np.where(split[at] == anchor, mix(doc.view(np.uint64)) % parts[at].view(np.uint64), -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(part), pa.array(doc), pa.array((found.place - found.first[found.text])[chosen].astype(np.int32)),
                 pa.array(found.before[chosen].astype(np.int8)), pa.array(found.after[chosen].astype(np.int8)), _packed(found.context(chosen))],
                names=["anchor", "part", "doc_id", "at", "before", "after", "context"])

    return map_batches(docs, cut, SEED)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each occurrence of an anchor with the first of its group; rows come in order."""
    held = None
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in ("anchor", "part", "doc_id", "at", "before", "after")]
        rows.append(np.frombuffer(b"".join(batch.column("context").to_pylist()), dtype=np.uint32).reshape(-1, 2 * SLACK))
        if not len(batch):
            continue
        if held is not None:
            rows = [np.concatenate((h, r)) for h, r in zip(held, rows)]
        anchor, part, doc, at, before, after, context = rows
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        same = (context == context[first]) & (context != 0)
        left, right = (np.minimum.accumulate(s, axis=1).sum(axis=1) for s in (same[:, :SLACK], same[:, SLACK:]))
        later = (doc != doc[first]) | (at != at[first])
        # Windows by the number of words that they hold before the anchor.
        step = np.arange(SLACK + 1)
        own = (step >= SLACK - after[:, None]) & (step <= before[:, None])
        match = own & (step <= left[:, None]) & (SLACK - step <= right[:, None]) & later[:, None]
        open_ = own & ~match & (later | (new & (part >= 0)))[:, None]
        if held is not None:
            match[0] = open_[0] = False
        hit = np.flatnonzero(match.any(axis=1))
        most, least = SLACK - np.argmax(match[hit][:, ::-1], axis=1), np.argmax(match[hit], axis=1)
        yield _found(doc[hit], at[hit] - most, at[hit] - least + WINDOW, None)
        row, step = np.nonzero(open_)
        if len(row):
            needed, place = np.unique(row, return_inverse=True)
            sides = np.zeros((2, len(needed), SLACK + 1), dtype=np.uint64)
            for j in range(SLACK):
                for s in (0, 1):
                    sides[s, :, j + 1] = sides[s, :, j] * BASE + context[needed, s * SLACK + j]
            named = mix(mix(sides[0, place, step] + step.astype(np.uint64)) * BASE + sides[1, place, SLACK - step] ^ anchor[row].view(np.uint64))
            yield _found(doc[row], at[row] - step, at[row] - step + WINDOW, named.view(np.int64))
        held = [r[first[-1] : first[-1] + 1] for r in rows]


def _found(doc: np.ndarray, start: np.ndarray, end: np.ndarray, window: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                                       pa.nulls(len(doc), pa.int64()) if window is None else pa.array(window)], names=["doc_id", "start", "end", "window"])


def _later_windows(windows: DataFrame) -> DataFrame:
    """doc_id, start and end of all windows but the earliest of each kind."""
    place = F.struct("doc_id", "start")
    kinds = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n")).where("first < last")
    kinds = settle(kinds.drop("last"), "windows")
    # Kinds with a large share of all windows, at most GROUPS of them, are looked up without a shuffle.
    share = (kinds.agg(F.sum("n")).first()[0] or 0) // GROUPS
    frequent = F.broadcast(kinds.where(F.col("n") > share).select("window", F.col("first").alias("known")))
    looked_up = windows.join(frequent, "window", "left")
    others = looked_up.where("known is null").drop("known").join(kinds.where(F.col("n") <= share), "window").where(place > F.col("first"))
    return looked_up.where(place > F.col("known")).select("doc_id", "start", "end").unionByName(others.select("doc_id", "start", "end"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of words (start, end) that repeat earlier ones; spans may overlap."""
    dealt = seeds(docs.where("doc_id is not null").select("doc_id", "text")).repartition("anchor", "part")
    found = settle(dealt.sortWithinPartitions("anchor", "part", "doc_id", "at").mapInArrow(_extend, FOUND), "matches")
    spans = found.where("window is null").drop("window").unionByName(_later_windows(found.where("window is not null")))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    counts, removed, kept = [], [], []
    for text, spans in zip(batch.column("text"), batch.column("spans")):
        found = (text.as_py() or "").encode().split()
        edges = np.zeros(len(found) + 1, dtype=np.int64)
        if spans.is_valid:
            for name, sign in (("start", 1), ("end", -1)):
                np.add.at(edges, spans.values.field(name).to_numpy(), sign)
        gone = np.cumsum(edges[:-1]) > 0
        counts.append(len(found))
        removed.append(int(gone.sum()))
        kept.append(b" ".join([w for w, g in zip(found, gone.tolist()) if not g] if removed[-1] else found).decode())
    yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                     names=["doc_id", "n_words", "n_removed", "kept"])


def cut_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by spaces, of every document."""
    texts = docs.select("doc_id", "text")
    return map_batches(texts.join(repeated_passages(texts), "doc_id", "left"), _keep, "doc_id long, n_words long, n_removed long, kept string")


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once all passages that repeat earlier ones are gone."""
    found = cut_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
