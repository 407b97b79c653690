"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Documents are encoded once; only piece lengths are shuffled.  Pieces are dealt by
hash into groups of about ``GROUP_TOKENS`` tokens and each group is packed on its
own, which costs at most about one partly filled sequence in ``GROUP_TOKENS /
capacity``.  Within a group the longest pieces go first, each into the open
sequence with the least room that still takes it, found by a segment tree over
remaining capacities.

Null and empty texts hold only the closing id.  A document longer than a
sequence is cut into full pieces and one shorter rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from polarix.llm.ranks import merger, plain_bytes, token_bytes
from polarix.llm.tables import map_batches, read_table, settle
from polarix.llm.textblocks import Spans, text_blocks, words

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
GROUP_TOKENS = 8_000_000
#: Words that a Python process remembers before it starts anew; about 200 bytes each.
CACHED_WORDS = 1_000_000
#: How the vocabulary splits a word into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
PLAIN = plain_bytes()


class WordEncoder:
    """Encodes words one by one and remembers them.

    Right for vocabularies that lower-case, drop white space before splitting and
    mark word ends, so that no token spans two words.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = token_bytes(self.tokenizer.get_vocab(), added, b"\0")
        self.merger = merger(ranks, r"[^\x00]*\x00")
        self.ends_piece = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.ends_piece[[i for b, i in ranks.items() if len(b) > 1 and b[-1] == 0]] = True
        self.known: dict[int, bytes] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, each closed by ``CLOSING_ID``, and their offsets."""
        starts, ends, first = words(data, offsets)
        unique, at, number = np.unique(Spans(data).hash(starts, ends), return_index=True, return_inverse=True)
        coded = list(map(self.known.get, unique.tolist()))
        new = np.array([i for i, x in enumerate(coded) if x is None], dtype=np.int64)
        if len(new):
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for i, key, ids in zip(new.tolist(), unique[new].tolist(), self._encode_words(data, starts[at[new]], ends[at[new]])):
                coded[i] = self.known[key] = ids
        coded.append(np.array([CLOSING_ID], dtype="<u4").tobytes())
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), dtype="<u4")
        begins = np.cumsum(sizes) - sizes
        items = np.insert(number, first[1:], len(coded) - 1)  # each text's words, then the closing id
        lengths = sizes[items]
        stops = np.cumsum(lengths)
        places = np.repeat(begins[items] - (stops - lengths), lengths)
        places += np.arange(len(places))
        last = first[1:] + np.arange(len(first) - 1)
        return flat[places], np.concatenate(([0], stops[last]))

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        odd = np.concatenate(([0], np.cumsum(~PLAIN[data])))
        odd = odd[ends] > odd[starts]
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        out: list[bytes] = [b""] * len(texts)
        hard = np.flatnonzero(odd).tolist()
        for i, found in zip(hard, self.tokenizer.encode_batch_fast([texts[i] for i in hard], add_special_tokens=False)):
            out[i] = np.array(found.ids, dtype="<u4").tobytes()
        easy = np.flatnonzero(~odd).tolist()
        pieces = [PIECES.findall(texts[i].lower()) for i in easy]
        marked = "".join(["\0".join(p) + "\0" for p in pieces if p])
        ids = np.array(self.merger.encode_ordinary(marked), dtype="<u4")
        piece_ends = np.concatenate(([0], np.flatnonzero(self.ends_piece[ids]) + 1)) * 4
        stops = piece_ends[np.cumsum([len(p) for p in pieces], dtype=np.int64)].tolist() if pieces else []
        flat, begin = ids.tobytes(), 0
        for i, stop in zip(easy, stops):
            out[i] = flat[begin:stop]
            begin = stop
        return out


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder, with its remembered words, for each Python process."""
    return WordEncoder(path)


def cut_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and checksum of each piece of every document."""

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, _, data, offsets in text_blocks(batch.column("text")):
            ids, bounds = word_encoder(path).encode(data, offsets)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            begin = bounds[row] + start
            view = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
            checks = [zlib.crc32(view[4 * i : 4 * (i + n)]) for i, n in zip(begin.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(a + row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths must not increase."""
    size = 1 << capacity.bit_length()
    tree = [0] * (2 * size)  # open sequences under each node; leaf = room left
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        node = size + length
        while node > 1 and not tree[node]:
            while node & 1:  # no more room to the right under this parent
                node >>= 1
            node = node + 1 if node else 1
        if node > 1:
            while node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - size
            at = open_at[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            room, at = capacity, made
            made += 1
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            open_at[room - length].append(at)
            node = size + room - length
            while node:
                tree[node] += 1
                node >>= 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (settled, as it is read twice)."""
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (rows["pack_group"].to_numpy() << 32) + sequence
        return rows.assign(offset=offset).drop(columns="pack_group")

    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, path: str) -> DataFrame:
    return pack_pieces(settle(cut_pieces(docs, path), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document with the vocabulary in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
