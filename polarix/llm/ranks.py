"""Byte-pair vocabularies as merge ranks.

A ``tokenizers`` vocabulary whose ids follow the order of its merges can be run by
``tiktoken``, which merges several times faster.  Only text whose split and
normalisation need no Unicode tables beyond Latin letters takes that way (see
``plain_bytes``); the rest goes through ``tokenizers`` itself.
"""

from __future__ import annotations

import numpy as np
import tiktoken

WORD_END = "</w>"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(vocabulary: dict[str, int], added: set[str], word_end: bytes = b"") -> dict[bytes, int]:
    """Every ordinary token's bytes with its id; a word-end mark becomes ``word_end``."""
    byte_of = byte_alphabet()
    out = {}
    for token, number in vocabulary.items():
        if token not in added:
            ends = bool(word_end) and token.endswith(WORD_END)
            body = token[: -len(WORD_END)] if ends else token
            out[bytes(byte_of[c] for c in body) + (word_end if ends else b"")] = number
    return out


def merger(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def plain_bytes() -> np.ndarray:
    """Bytes of text that needs no further Unicode rules: ASCII without control
    characters and ``<`` (which opens the added tokens), and letters below U+0300."""
    plain = np.ones(256, dtype=bool)
    plain[:32] = False
    plain[[9, 10, 11, 12, 13]] = True
    plain[[ord("<"), 127]] = False
    plain[0xCC:] = False
    return plain
