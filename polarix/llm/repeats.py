"""Suffix-array deduplication: remove every byte inside a long string that also
starts elsewhere, in the same text or another.

All windows of ``WINDOW`` bytes are compared, but only those sorted that may repeat:

1. Each window is named by its anchor, the run of ``ANCHOR`` bytes in it with the
   smallest hash.  Equal windows have equal anchors.  Neighbouring windows with the
   same anchor form one stretch, so a text becomes one stretch per hundred bytes or so.
2. Equal stretches are counted once.  A stretch whose anchor occurs nowhere else
   cannot repeat; where all stretches of an anchor are equal, all their windows repeat.
3. The rest, stretches with one anchor and different surroundings, are dealt out by
   anchor and sorted in shards (see ``induced``); windows whose common prefix with a
   neighbour in suffix order is long enough repeat.  An anchor with more bytes around it
   than a shard holds is split as far as it goes: each of its windows is a group of its own,
   found by its hash and counted, so no task has to hold what surrounds a common passage.
4. Every stretch gets its repeated windows back, and every text loses their bytes.

Strings are judged on the input, so all copies go, the first one too.  Texts are UTF-8;
null texts are empty.  Removal may cut a character, so the kept text is bytes.
A document id names one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.induced import Sorter
from polarix.llm.tables import map_batches, read_table, settle, shuffle_width
from polarix.llm.textblocks import Spans, owner, text_blocks

WINDOW = 400
ANCHOR = 200
#: Bytes sorted at once: anchors are packed into shards of about this size.
SHARD_BYTES = 8 << 20
#: Bytes of text cut into stretches at once; each takes about a hundred bytes of memory.
STRETCH_BLOCK = 512 << 10


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[:n] = x
    cells = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(cells, axis=1).ravel()
    behind = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b, data, offsets in text_blocks(batch.column("text"), STRETCH_BLOCK):
        n = len(data)
        if n < WINDOW:
            continue
        spans = Spans(data)
        at = np.arange(n - ANCHOR + 1)
        hashes = spans.hash(at, at + ANCHOR)
        half = np.uint64(32)  # order by half of the hash, then take the first place
        least = sliding_least((hashes >> half << half) | at.astype(np.uint64), WINDOW - ANCHOR + 1)
        anchor = (least << half >> half).astype(np.int64)
        text_of = owner(offsets)
        whole = text_of[: len(anchor)] == text_of[WINDOW - 1 :]
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
        begins = np.flatnonzero(new & whole)
        last = np.ones(len(anchor), dtype=bool)
        last[:-1] = new[1:] | ~whole[1:]
        ends = np.flatnonzero(last & whole) + WINDOW
        row, names, content = text_of[begins], hashes[anchor[begins]].view(np.int64), spans.hash(begins, ends).view(np.int64)
        order = np.lexsort((begins, content, names, row))  # equal stretches of a text share a row
        begins, ends, row, names, content = (x[order] for x in (begins, ends, row, names, content))
        other = np.ones(len(row), dtype=bool)
        other[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1]) | (content[1:] != content[:-1])
        first = np.flatnonzero(other)
        starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(begins - offsets[row]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(a + row[first])), starts, pa.array((ends - begins)[first].astype(np.int32)),
             pa.array(names[first]), pa.array(content[first])], names=["doc_id", "starts", "length", "anchor", "content"])


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
        raw = text.encode()
        rows = [(w["anchor"], w["content"], raw[w["start"] : w["start"] + w["length"]]) for w in wanted]
        for i in range(0, len(rows), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i : i + 4096]), (pa.int64(), pa.int64(), pa.binary()))],
                                             names=["anchor", "content", "bytes"])


def _windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The hash of every window of the wanted stretches, with its place in the stretch."""
    for cut in _cut(batch):
        for i in range(0, len(cut), 512):
            rows = cut.slice(i, 512)
            strings = rows.column("bytes").to_pylist()
            counts = np.array([len(x) for x in strings]) - WINDOW + 1
            row = np.repeat(np.arange(len(strings)), counts)
            begins = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            at = begins + np.cumsum([0] + [len(x) for x in strings])[row]
            hashes = Spans(np.frombuffer(b"".join(strings), dtype=np.uint8)).hash(at, at + WINDOW)
            yield pa.RecordBatch.from_arrays([rows.column("anchor").take(pa.array(row)), rows.column("content").take(pa.array(row)),
                                              pa.array(begins), pa.array(hashes.view(np.int64))], names=["anchor", "content", "begin", "window"])


def _join_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Spans of neighbouring windows of each stretch."""
    rows = []
    for anchor, content, begins in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "begins"))):
        marks = np.zeros(max(begins) + 1, dtype=bool)
        marks[begins] = True
        rows += [(anchor, content, int(a), int(b) - 1 + WINDOW) for a, b in zip(*true_runs(marks))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 4], names=["anchor", "content", "begin", "end"])


def true_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort stretches, which come ordered by anchor, a shard of whole anchors at a time."""

    def finish(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join([r[2] + b"\xff" for r in rows]), dtype=np.uint8)
        bounds = np.cumsum([0] + [len(r[2]) + 1 for r in rows])
        marks = Sorter(data, WINDOW).repeated()
        marks &= np.arange(len(data)) + WINDOW < np.repeat(bounds[1:], np.diff(bounds))  # not past the string's end
        starts, ends = true_runs(marks)
        row = np.searchsorted(bounds, starts, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in row], pa.int64()), pa.array([rows[i][1] for i in row], pa.int64()),
             pa.array(starts - bounds[row]), pa.array(ends - 1 + WINDOW - bounds[row])], names=["anchor", "content", "begin", "end"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "bytes"))):
            if size > SHARD_BYTES and row[0] != rows[-1][0]:
                yield finish(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield finish(rows)


def _texts_with(docs: DataFrame, strings: DataFrame) -> DataFrame:
    """The texts that hold the first of each of the given stretches, and where."""
    wanted = strings.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("at.start", "at.length", "anchor", "content")).alias("wanted"))
    return docs.select("doc_id", "text").join(wanted, "doc_id")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the list of spans (begin, end) inside repeated strings; spans may overlap."""
    stretches = settle(map_batches(docs.select("doc_id", "text"), _stretches,
                                   "doc_id long, starts array<long>, length int, anchor long, content long"), "stretches")
    place = F.struct("doc_id", F.col("starts")[0].alias("start"), "length")
    strings = stretches.groupBy("anchor", "content").agg(F.sum(F.size("starts")).alias("n"), F.min(place).alias("at"))
    by_anchor = strings.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total"), F.sum("at.length").alias("size")).where("total > 1")
    strings = settle(strings.join(by_anchor, "anchor"), "strings")
    equal = strings.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("begin"), F.col("at.length").cast("long").alias("end"))
    mixed = strings.where("kinds > 1")
    texts = map_batches(_texts_with(docs, mixed.where(F.col("size") <= SHARD_BYTES)), _cut, "anchor long, content long, bytes binary")
    shards = texts.repartition(shuffle_width(docs.sparkSession), "anchor").sortWithinPartitions("anchor")
    sorted_out = shards.mapInArrow(_sort_shards, "anchor long, content long, begin long, end long")
    found = equal.unionByName(sorted_out)
    large = mixed.where(F.col("size") > SHARD_BYTES)
    if not large.isEmpty():
        windows = settle(map_batches(_texts_with(docs, large), _windows, "anchor long, content long, begin long, window long"), "windows")
        repeated = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
        begins = windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "content").agg(F.collect_list("begin").alias("begins"))
        found = found.unionByName(map_batches(begins, _join_windows, "anchor long, content long, begin long, end long"))
    found = found.groupBy("anchor", "content").agg(F.collect_set(F.struct("begin", "end")).alias("parts"))
    spans = F.flatten(F.transform("starts", lambda start: F.transform("parts", lambda part: F.struct(
        (start + part["begin"]).alias("begin"), (start + part["end"]).alias("end")))))
    return stretches.join(found, ["anchor", "content"]).groupBy("doc_id").agg(F.flatten(F.collect_list(spans)).alias("spans"))


def _keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    out = []
    for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
        raw = (text or "").encode()
        kept, removed, runs, end = [], 0, 0, 0
        for begin, stop in sorted((s["begin"], s["end"]) for s in spans or ()):
            if begin > end or not runs:
                kept.append(raw[end:begin])
                runs += 1
                removed += stop - begin
            else:
                removed += max(0, stop - end)
            end = max(end, stop)
        kept.append(raw[end:])
        out.append((doc_id, len(raw), removed, runs, b"".join(kept)))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 5, kinds)],
                                     names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every document."""
    texts = docs.select("doc_id", "text")
    return map_batches(texts.join(repeated_spans(texts), "doc_id", "left"), _keep,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text``, as well as the rest of any character
    cut by that; documents left without text go.  Any other columns pass through."""

    names = docs.columns
    place = names.index("text")

    def rewrite(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts, spans = batch.column(place), batch.column(batch.num_columns - 1)
        kept = _keep(pa.RecordBatch.from_arrays([pa.nulls(len(batch), pa.int64()), texts, spans], names=["doc_id", "text", "spans"]))
        new = [k.decode("utf-8", "ignore") if n else t for k, n, t in zip(*(x.to_pylist() for x in _columns(kept)), texts.to_pylist())]
        columns = batch.columns[:-1]
        columns[place] = pa.array(new, pa.string())
        left = pa.array([s is None or bool(t.strip()) for s, t in zip(spans.to_pylist(), new)], pa.bool_())
        yield pa.RecordBatch.from_arrays(columns, names=names).filter(left)

    found = repeated_spans(docs)
    joined = docs.join(found, docs["doc_id"] == found["doc_id"], "left").select(
        *[docs[c].alias(f"given_{i}") for i, c in enumerate(docs.columns)], found["spans"])
    return map_batches(joined, rewrite, docs.schema)


def _columns(kept: Iterator[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    batch = next(kept)
    return batch.column("kept"), batch.column("n_removed")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once all long repeated strings are gone."""
    found = cut_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
