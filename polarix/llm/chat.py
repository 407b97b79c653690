"""Chat formatting with a prefix tree.

Conversations become training sequences in which turns shared from the start are
written once.  All distinct conversations are sorted by the chain of their turns'
hashes, which is the depth-first order of the prefix tree; each sorted partition is
then read as a stream and cut into sequences of about ``SEQUENCE_CHARS``
characters, or as many as the shared beginning has if that is longer, which itself is
not counted.  A shared beginning is written once per sequence, so a first turn that very
many conversations share costs a little repetition instead of one huge group.

A sequence is its text and one segment per turn: where it starts and ends, the
position id of its first character (positions count along the conversation, not
along the sequence), the intervals of its ancestors, which its characters may
attend to besides earlier ones of their own turn, and the part under the loss mask
(an assistant's text).

Template: ``<|turn|>role<|text|>text</s>``.  Control strings inside roles and texts get
a backslash after their first character, which reading back removes.

Rows are ordered by turn, then role and text; null roles and texts are empty.
Repeated rows stay, as turns of their own.  A conversation has to fit one task, as its formatted
text does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarix.llm.tables import map_batches, settle

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
ASSISTANT = "assistant"
SEQUENCE_CHARS = 65_536

CONTROL = r"(?=/?s>|/?INST\]|</?SYS>>|\|[A-Za-z_]+\|>)"
TO_ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
TO_RESTORE = re.compile(r"([<\[])\\(\\*)" + CONTROL)

SEGMENT = ("struct<node:string, start:long, end:long, position:long, loss_start:long, loss_end:long, closes:boolean,"
           " ancestors:array<struct<start:long, end:long>>>")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\1\\\2", text)


def restore(text: str) -> str:
    return TO_RESTORE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn and the part of it under the loss mask."""
    head = TURN + escape(role) + TEXT
    body = escape(text)
    learnt = len(body) if role == ASSISTANT else 0
    return head + body + END, len(head), len(head) + learnt


def read_turn(formatted: str) -> tuple[str, str]:
    role, _, text = formatted[len(TURN) : -len(END)].partition(TEXT)
    return restore(role), restore(text)


def gather_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, the conversation's turns in order, and their chain of hashes."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    gathered = gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))

    def chain(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chains = []
        for turns in batch.column("turns").to_pylist():
            digest, nodes = hashlib.sha256(), []
            for t in turns:
                for part in (t["role"], t["text"]):
                    raw = part.encode()
                    digest.update(len(raw).to_bytes(8, "little") + raw)
                nodes.append(digest.hexdigest()[:32])
            chains.append(nodes)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chains, pa.list_(pa.string()))], names=["conv_id", "turns", "chain"])

    return map_batches(gathered, chain, "conv_id long, turns array<struct<role:string, text:string>>, chain array<string>").withColumn(
        "leaf", F.element_at("chain", -1))


@dataclass
class Sequence:
    """A sequence being written, with the path from the root to the last turn."""

    parts: list[str] = field(default_factory=list)
    segments: list[dict] = field(default_factory=list)
    path: list[dict] = field(default_factory=list)
    length: int = 0

    def shared(self, chain: list[str]) -> int:
        n = 0
        while n < min(len(chain), len(self.path)) and self.path[n]["node"] == chain[n]:
            n += 1
        return n

    def add(self, turns: list[dict], chain: list[str]) -> None:
        del self.path[self.shared(chain) :]
        for t, node in list(zip(turns, chain))[len(self.path) :]:
            formatted, loss_start, loss_end = format_turn(t["role"], t["text"])
            parent = self.path[-1] if self.path else None
            ancestors: list[dict] = []
            if parent:
                ancestors = [dict(x) for x in parent["ancestors"]]
                if ancestors and ancestors[-1]["end"] == parent["start"]:
                    ancestors[-1]["end"] = parent["end"]
                else:
                    ancestors.append({"start": parent["start"], "end": parent["end"]})
            segment = {
                "node": node, "start": self.length, "end": self.length + len(formatted),
                "position": parent["position"] + parent["end"] - parent["start"] if parent else 0,
                "loss_start": self.length + loss_start, "loss_end": self.length + loss_end, "closes": False, "ancestors": ancestors}
            self.parts.append(formatted)
            self.segments.append(segment)
            self.path.append(segment)
            self.length += len(formatted)
        self.path[-1]["closes"] = True


def format_conversations(gathered: DataFrame) -> DataFrame:
    """Sequences (text, segments) of all distinct conversations of ``gather_turns``."""
    distinct = gathered.groupBy("leaf").agg(F.first("turns").alias("turns"), F.first("chain").alias("chain"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(s: Sequence) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"text": "".join(s.parts), "segments": s.segments}], schema=SEQUENCE_SCHEMA)

        current = Sequence()
        for batch in batches:
            for r in batch.to_pylist():
                n = current.shared(r["chain"])
                common = current.path[n - 1]["position"] + current.path[n - 1]["end"] - current.path[n - 1]["start"] if n else 0
                new = sum(len(t["text"]) for t in r["turns"][n:])
                if current.parts and current.length - common + new > max(SEQUENCE_CHARS, common):
                    yield row(current)
                    current = Sequence()
                current.add(r["turns"], r["chain"])
        if current.parts:
            yield row(current)

    return distinct.orderBy("chain").mapInArrow(write, f"text string, segments array<{SEGMENT}>")


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
SEQUENCE_SCHEMA = pa.schema([("text", pa.string()), ("segments", pa.list_(pa.struct([
    ("node", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("loss_start", pa.int64()),
    ("loss_end", pa.int64()), ("closes", pa.bool_()), ("ancestors", pa.list_(_SPAN))])))])


def read_back(sequences: DataFrame) -> DataFrame:
    """Digest every conversation as its sequence holds it, by following the ancestors
    of each closing turn: leaf, turns, text under the loss mask, formatted length."""

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for row in batch.to_pylist():
            starts = {s["start"]: s for s in row["segments"]}
            for last in row["segments"]:
                if not last["closes"]:
                    continue
                turns, learnt, length = hashlib.sha256(), [], 0
                n = 0
                for span in [*last["ancestors"], last]:
                    at = span["start"]
                    while at < span["end"]:
                        s = starts[at]
                        role, text = read_turn(row["text"][s["start"] : s["end"]])
                        turns.update(f"{role}\n{text}\n".encode())
                        if s["loss_end"] > s["loss_start"]:
                            learnt.append(restore(row["text"][s["loss_start"] : s["loss_end"]]))
                        length += s["end"] - s["start"]
                        at, n = s["end"], n + 1
                mask = "".join(learnt)
                out.append((last["node"], n, turns.hexdigest(), len(mask), hashlib.sha256(mask.encode()).hexdigest(), length))
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         names=["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return map_batches(sequences, read, "leaf string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest each one as read back from the sequences."""
    gathered = settle(gather_turns(conversations), "turns")
    return gathered.select("conv_id", "leaf").join(read_back(format_conversations(gathered)), "leaf").drop("leaf")
