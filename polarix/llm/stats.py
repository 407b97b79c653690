"""Per-document text statistics, computed for a whole block at a time."""

from __future__ import annotations

import numpy as np

from polarix.llm.textblocks import IS_SPACE, Spans, cut_spans, lines, mix, owner, windows

SYMBOLS = b"#*$%&|<>"

#: Byte classes of the character histogram, in order.  Every byte has one class.
CLASSES = ("lower", "upper", "digit", "space", "line_break", "stop", "quote", "bracket", "symbol",
           "other_ascii", "accented", "continued")


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("other_ascii"), dtype=np.uint8)
    for name, members in (
        ("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)),
        ("space", (32, 9, 11, 12, 13)), ("line_break", (10,)), ("stop", b".,;:!?"), ("quote", b"'\"-"),
        ("bracket", b"()[]{}"), ("symbol", SYMBOLS), ("accented", range(192, 256)), ("continued", range(128, 192)),
    ):
        table[list(members)] = CLASSES.index(name)
    return table


CLASS_OF = _class_table()


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of a per-byte (or per-item) array over each text."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def class_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x classes: how many bytes of each class a text has."""
    n, k = len(offsets) - 1, len(CLASSES)
    if n <= 1 or len(data) / n > 4096:
        return np.array([np.bincount(CLASS_OF[data[a:b]], minlength=k) for a, b in zip(offsets[:-1], offsets[1:])],
                        dtype=np.int64).reshape(n, k)
    keys = owner(offsets) * k
    keys += CLASS_OF[data]
    return np.bincount(keys, minlength=n * k).reshape(n, k)


def repeats_in_text(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether an equal one exists in the same text, and whether
    an equal one comes earlier in it."""
    if not len(hashes):
        return np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    keys = hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return shared, later


def block_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text: words, code points in words, symbols, repeated lines and
    words inside repeated three-word windows."""
    inside = ~IS_SPACE[data]
    starts, ends = cut_spans(inside, offsets)
    first = np.searchsorted(starts, offsets)
    spans = Spans(data)
    hashes = spans.hash(starts, ends)

    line_starts, line_ends, first_line = lines(data, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_of = owner(first_line)[filled]
    _, repeated_line = repeats_in_text(spans.hash(line_starts[filled], line_ends[filled]), line_of)

    grams, at = windows(hashes, first, 3)
    word_text = owner(first)
    repeated, _ = repeats_in_text(grams, word_text[at])
    in_repeat = np.zeros(len(starts), dtype=bool)
    for j in range(3):
        in_repeat[at[repeated] + j] = True

    continued = (data & 0xC0) == 0x80
    n = len(offsets) - 1
    return {
        "n_words": np.diff(first),
        "word_chars": per_text(inside & ~continued, offsets),
        "n_symbols": per_text(CLASS_OF[data] == CLASSES.index("symbol"), offsets),
        "n_lines": np.bincount(line_of, minlength=n),
        "n_dup_lines": np.bincount(line_of[repeated_line], minlength=n),
        "n_repeat_words": per_text(in_repeat, first),
    }
