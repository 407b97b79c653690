"""Byte-level BPE encoding and decoding of whole texts.

The tokenizer's own split keeps pieces short in ordinary text, and such texts are
encoded directly.  A piece without a split for ``LONG_PIECE`` characters (base64,
long runs of one sign) is encoded as a tree: its halves, down to ``LEAF``
characters, are encoded together, and each join is mended by re-encoding a
growing window around it until both sides agree.

They agree when the window's outer tokens and their neighbours stay apart if
encoded alone.  A sequence of BPE tokens is the text's encoding exactly when
every two neighbours do, so the joined result equals the direct one.

Null texts are empty; an empty text has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from polarix.llm.ranks import merger, plain_bytes, token_bytes
from polarix.llm.stats import per_text
from polarix.llm.tables import map_batches, read_table
from polarix.llm.textblocks import text_blocks

VOCABULARY = "byte_bpe_50k.json"
LONG_PIECE = 4096
LEAF = 1024
#: How the vocabulary splits a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN = plain_bytes()


class TreeEncoder:
    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.piece = Tokenizer(self.whole.model)
        added = [t["content"] for t in json.loads(self.whole.to_str())["added_tokens"]]
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.unsplit = re.compile(rf"\S{{{LONG_PIECE},}}|\s{{{LONG_PIECE},}}")
        self.apart = lru_cache(1 << 16)(self._apart)
        ranks = token_bytes(self.whole.get_vocab(), set(added))
        self.merger = merger(ranks, PATTERN)
        spelled = {i: b for b, i in ranks.items()} | {self.whole.token_to_id(t): t.encode() for t in added}
        self.sizes = np.array([len(spelled.get(i, b"")) for i in range(max(spelled) + 1)])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(max(spelled) + 1)), dtype=np.uint8)

    def encode(self, texts: list[str], plain: np.ndarray) -> list[list[int]]:
        """``plain`` marks the texts that hold only plain bytes."""
        long = {i for i, t in enumerate(texts) if len(t) >= LONG_PIECE and self.unsplit.search(t)}
        other = [i for i in np.flatnonzero(~plain).tolist() if i not in long]
        found = dict(zip(other, self.whole.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)))
        return [self._encode_long(t) if i in long else found[i].ids if i in found else self.merger.encode_ordinary(t)
                for i, t in enumerate(texts)]

    def decode(self, ids: list[int]) -> str:
        numbers = np.array(ids, dtype=np.int64)
        sizes = self.sizes[numbers]
        places = np.repeat(self.begins[numbers] - (np.cumsum(sizes) - sizes), sizes)
        return self.letters[places + np.arange(len(places))].tobytes().decode("utf-8", "replace")

    def _encode_long(self, text: str) -> list[int]:
        out: list[int] = []
        for n, part in enumerate(self.added.split(text) if self.added else [text]):
            if n % 2:
                out.append(self.whole.token_to_id(part))
                continue
            pieces = [p for p, _ in self.whole.pre_tokenizer.pre_tokenize_str(part)]
            short = iter(self.piece.encode_batch_fast([p for p in pieces if len(p) < LONG_PIECE], add_special_tokens=False))
            for p in pieces:
                out += next(short).ids if len(p) < LONG_PIECE else self.encode_piece(p)
        return out

    def encode_piece(self, piece: str) -> list[int]:
        """Encode one unsplit piece, written in the vocabulary's byte alphabet."""
        leaves = [piece[i : i + LEAF] for i in range(0, len(piece), LEAF)]
        level = [e.ids for e in self.piece.encode_batch_fast(leaves, add_special_tokens=False)]
        while len(level) > 1:
            joined = [self._join(a, b) for a, b in zip(level[::2], level[1::2])]
            level = joined + level[len(joined) * 2 :]
        return level[0] if level else []

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            window = self._encode_tokens((*a, *b))
            if (width >= len(left) or self.apart(left[-width - 1], window[0])) and (
                width >= len(right) or self.apart(window[-1], right[width])
            ):
                return left[:-width] + window + right[width:]
            width *= 2

    def _encode_tokens(self, ids: tuple[int, ...]) -> list[int]:
        return self.piece.encode("".join(map(self.piece.id_to_token, ids)), add_special_tokens=False).ids

    def _apart(self, a: int, b: int) -> bool:
        return self._encode_tokens((a, b)) == [a, b]


@cache
def encoder(path: str) -> TreeEncoder:
    """One encoder for each Python process."""
    return TreeEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, token ids and decoded text of every row."""

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, ids, decoded in _coded(batch, path):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a : a + len(ids)], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded)],
                names=["doc_id", "ids", "decoded"])

    return map_batches(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>, decoded string")


def digest_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, token count and digests of the ids and of the decoded text, for
    comparing encodings without keeping them."""

    def digest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, ids, decoded in _coded(batch, path):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[a : a + len(ids)], pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(np.array(x, dtype="<u4").tobytes()).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select("doc_id", "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(batch: pa.RecordBatch, path: str) -> Iterator[tuple[int, list[list[int]], list[str]]]:
    coder = encoder(path)
    texts = batch.column("text")
    for a, b, data, offsets in text_blocks(texts):
        ids = coder.encode([t or "" for t in texts[a:b].to_pylist()], per_text(~PLAIN[data], offsets) == 0)
        yield a, ids, [coder.decode(x) for x in ids]


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in TOKENIZER_DIR."""
    return digest_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
