"""Repeated substrings by induced suffix sorting with common-prefix values.

Suffixes smaller than their left neighbour's but not than their right one's (the
*stars*, about a third) are named and sorted recursively; all others follow by
induction: a suffix is its first character and the suffix after it.  Induction runs over
one priority queue per direction, keyed by first character and the order of the inducing
suffixes.  As inducers arrive in order, a queue is one run per character; runs
beyond ``MEMORY`` bytes move to an unlinked scratch file of the task and come back when their
character is due.  Every tuple carries its inducer's place, from which the common
prefix of neighbours is one more than the smallest value between their inducers.

Orders and common prefixes are exact up to the wanted depth, which is all that is used.
"""

from __future__ import annotations

import tempfile

import numpy as np

from polarix.llm.textblocks import Spans

#: Between strings; not a byte of UTF-8.
SEPARATOR = 0xFF
#: Bytes of queued tuples kept in memory.
MEMORY = 128 << 20


class Queue:
    """Tuples (position, inducer's place) by first character, in order of arrival."""

    def __init__(self) -> None:
        self.runs: dict[int, list] = {}
        self.held = 0
        self.file = None

    def push(self, keys: np.ndarray, positions: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        tuples = np.stack([positions[order], places[order]])
        cuts = np.flatnonzero(np.diff(keys, prepend=-1)).tolist() + [len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            self.runs.setdefault(int(keys[a]), []).append(tuples[:, a:b])
        self.held += tuples.nbytes
        if self.held > MEMORY:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for run in self.runs.values():
            for i, part in enumerate(run):
                if isinstance(part, np.ndarray):
                    at = self.file.seek(0, 2)
                    self.file.write(np.ascontiguousarray(part).tobytes())
                    run[i] = (at, part.shape[1])
        self.held = 0

    def pop(self, key: int) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for part in self.runs.pop(key, []):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(16 * part[1]), dtype=np.int64).reshape(2, -1)
            else:
                self.held -= part.nbytes
            parts.append(part)
        return tuple(np.concatenate(parts, axis=1)) if parts else (np.empty(0, np.int64),) * 2


class Sorter:
    def __init__(self, data: np.ndarray, depth: int) -> None:
        """``data``: strings, each closed by ``SEPARATOR``."""
        self.depth = depth
        self.spans = Spans(data)
        text = np.empty(len(data) + 1, dtype=np.int16)
        text[:-1] = data
        text[:-1] += 2
        text[:-1][data == SEPARATOR] = 1
        text[-1] = 0
        self.text, n = text, len(text)
        change = np.sign(np.diff(text.astype(np.int32), append=0))
        change[-1] = 1  # the end counts as smaller than what follows it
        at = np.where(change != 0, np.arange(n), n)
        self.rises = change[np.minimum.accumulate(at[::-1])[::-1]] > 0
        self.stars = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of suffix pairs, up to the depth."""
        limit = np.minimum(self.depth, len(self.text) - 1 - np.maximum(a, b))
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans.hash(a, a + middle) == self.spans.hash(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def induce(self, seeds: np.ndarray, seed_common: np.ndarray | None, falling: bool, others: dict) -> dict:
        """One sweep over the characters.  ``seeds`` (first sweep) or ``others`` (second)
        hold the sorted suffixes of the kind that is not induced here.  Returns, for each
        character, the induced suffixes and each one's common prefix with the one before."""
        text, carry = self.text, seed_common is not None
        queue, out = Queue(), {}
        history = np.zeros(len(text) + 1, dtype=np.int16)  # common prefixes in the order of the sweep
        place = 0
        present = np.flatnonzero(np.bincount(text))
        for c in present if falling else present[::-1]:
            block, places = queue.pop(int(c))
            found, values = [], []
            while len(block):
                value = np.zeros(len(block), dtype=np.int16)
                if carry:
                    if len(block) > 1:
                        least = np.minimum.reduceat(history[: places[-1] + 1], places[:-1] + 1)
                        value[1:] = np.minimum(least + 1, self.depth)
                    if found:
                        value[:1] = self.common(found[-1][-1:], block[:1])
                found.append(block)
                values.append(value)
                history[place : place + len(block)] = value
                before = block - 1
                ours = (before >= 0) & (self.rises[before] != falling) & (text[before] == c)
                block, places = before[ours], (place + np.arange(len(block)))[ours]
                place += len(value)
            if found:
                out[int(c)] = np.concatenate(found), np.concatenate(values)
            rest, rest_values = others.get(int(c), (seeds[:0], history[:0]))
            if len(rest):
                history[place : place + len(rest)] = rest_values
                if carry and found:
                    history[place] = self.common(found[-1][-1:], rest[:1])[0]
                place += len(rest)
            every = np.concatenate([*found, rest])
            before = every - 1
            ours = (before >= 0) & (self.rises[before] != falling) & (text[before] != c)
            if ours.any():
                queue.push(text[before[ours]].astype(np.int64), before[ours], (place - len(every) + np.arange(len(every)))[ours])
        return out

    def sweep(self, stars: np.ndarray, values: np.ndarray | None) -> tuple[dict, dict]:
        """Both sweeps from stars in order: falling suffixes upwards, rising ones downwards."""
        first = self.text[stars]
        cuts = np.flatnonzero(np.diff(first, prepend=-1)).tolist() + [len(stars)]
        known = np.zeros(len(stars), dtype=np.int16) if values is None else values
        seeds = {int(first[a]): (stars[a:b], known[a:b]) for a, b in zip(cuts, cuts[1:])}
        falling = self.induce(stars, values, True, seeds)
        downwards = {c: (p[::-1], np.append(v[:0], np.roll(v, -1)[::-1])) for c, (p, v) in falling.items()}
        return falling, self.induce(stars, values, False, downwards)

    def sort_stars(self) -> np.ndarray:
        """Stars in suffix order: name the substrings between them, then sort the names."""
        stars, m = self.stars, len(self.stars)
        _, rising = self.sweep(stars[np.argsort(self.text[stars], kind="stable")], None)
        is_star = np.zeros(len(self.text), dtype=bool)
        is_star[stars] = True
        ordered = np.concatenate([np.array([stars[-1]])] + [p[::-1][is_star[p[::-1]]] for _, (p, _) in sorted(rising.items())])
        ordered = ordered[np.concatenate(([True], ordered[1:] != stars[-1]))]
        number = np.searchsorted(stars, ordered)
        ends = np.minimum(np.append(stars[1:], stars[-1]) + 1, len(self.text) - 1)
        content = self.spans.hash(np.minimum(stars, ends), ends)[number]
        names = np.empty(m, dtype=np.int64)
        names[number] = np.cumsum(np.concatenate(([0], content[1:] != content[:-1])))
        width = 1
        while 2 * width < 2 * self.depth and names.max() < m - 1:
            follower = np.zeros(m, dtype=np.int64)
            follower[:-width or None] = names[width:] + 1
            names = np.unique(names * (m + 1) + follower, return_inverse=True)[1]
            width *= 2
        return stars[np.argsort(names, kind="stable")]

    def repeated(self) -> np.ndarray:
        """For each byte whether ``depth`` bytes from there on also start elsewhere."""
        stars = self.sort_stars()
        values = np.zeros(len(stars), dtype=np.int16)
        values[1:] = self.common(stars[:-1], stars[1:])
        falling, rising = self.sweep(stars, values)
        marks = np.zeros(len(self.text), dtype=bool)
        for c in {*falling, *rising}:
            for positions, value in (x[c] for x in (falling, rising) if c in x):
                deep = np.flatnonzero(value >= self.depth)
                marks[positions[deep]] = True
                marks[positions[deep - 1]] = True
            if c in falling and c in rising:
                pair = falling[c][0][-1:], rising[c][0][-1:]
                if self.common(*pair)[0] >= self.depth:
                    marks[pair[0]] = marks[pair[1]] = True
        return marks[:-1]
