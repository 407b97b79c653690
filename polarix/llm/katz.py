"""Katz backoff language model over a whole corpus, and the scores it gives.

A history ``h`` is the last words before ``w``, up to one less than the model's order.
``P(w | h)`` is the discounted share of ``w`` among all that follows ``h`` if training has
``h w``, else ``alpha(h) * P(w | h')``, where ``h'`` is ``h`` without its first word; a history that
training lacks is shortened at no cost.  Counts of 1 to ``K`` are discounted by
Good-Turing; larger ones lose as much as a count of ``K``, so every context keeps mass
for backing off.  ``alpha(h)`` is exactly what makes the probabilities after ``h`` sum to
one, and ``P(w)`` is the add-one share ``(c + 1) / (N + V + 1)``, whose last part stands
for all unknown words.

Vocabulary and n-grams grow with the corpus, so nothing is broadcast but a few totals:

1. Texts are dealt into chunks.  A chunk sends its distinct n-grams of every size, as sorted
   64-bit hashes with their training counts, to tables partitioned by hash range.
2. Each partition adds up the counts and answers every chunk in the order it asked.
   One chunk is named the owner of each n-gram, so that later sums see it once.  Answers also tell which
   n-grams occur in a text that training leaves out: only such a text can back off, so no other context needs an ``alpha``.
3. Chunks score their texts but for the ``alpha`` of each step that a token backs off.  From the n-grams
   that they own they add up what each context lost by discounting.
4. Each chunk asks once for every distinct context that it backs off from, and is answered in the same way.

Words are runs without white space, A-Z lower-cased; each text closes with an end token,
which is counted and scored.  Null and empty texts are just that token.  With nothing to learn from,
every token has the probability 1.  Repeated rows are counted and scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.llm.stats import per_text
from polarix.llm.tables import read_table, release_shuffles, settle
from polarix.llm.textblocks import BASE, Spans, mix, text_blocks, words

#: Words in the longest n-grams.
ORDER = 3
K = 5
CHUNK_BYTES = 4 << 20
#: Text for each range of hashes, so that a range's n-grams fit one worker whatever the size of the corpus.
RANGE_BYTES = 8 << 20
START, END = np.uint64(1), np.uint64(2)

ANSWERS = "chunk int, size int, part int, counts binary, owned binary, unlearnt binary, totals array<long>"


def tokenise(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a chunk, and each text's first token's number."""
    tokens, sizes = [], []
    for _, _, data, offsets in text_blocks(texts):
        starts, ends, first = words(data, offsets)
        tokens.append(np.insert(Spans(data, lower=True).hash(starts, ends), first[1:], END))
        sizes.append(np.diff(first) + 1)
    return np.concatenate(tokens), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def grams_of(tokens: np.ndarray, first: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size up to ``order``, the n-gram that ends at each token and the context before its
    last word.  Texts open with as many start tokens as the context needs."""
    grams, context, opening = tokens, np.zeros_like(tokens), np.array([START])
    yield grams, context
    for _ in range(1, order):
        context = np.concatenate((opening, grams[:-1]))
        context[first[:-1]] = opening
        grams = mix(context * BASE + tokens)
        yield grams, context
        opening = mix(opening * BASE + START)


def range_cuts(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted hashes pass from one of ``parts`` equal ranges to the next."""
    borders = [np.uint64((i << 64) // parts) for i in range(1, parts)]
    return np.concatenate(([0], np.searchsorted(grams, np.array(borders, dtype=np.uint64)), [len(grams)]))


def discounts(ones_up: np.ndarray) -> np.ndarray:
    """Factor for each count 0 to K, from how many n-grams occur 1 to K+1 times.  Where these
    numbers are too uneven for Good-Turing, half a count is taken off."""
    r = np.arange(1, K + 1)
    factors = (r - 0.5) / r
    if (ones_up > 0).all():
        tail = (K + 1) * ones_up[K] / ones_up[0]
        turing = ((r + 1) * ones_up[1:] / ones_up[:-1] / r - tail) / (1 - tail) if tail != 1 else factors
        factors = np.where((turing > 0) & (turing < 1), turing, factors)
    return np.concatenate(([0.0], factors))


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return np.where(counts <= K, factors[np.minimum(counts, K)] * counts, counts - K * (1 - factors[K]))


def pack(values: np.ndarray) -> bytes:
    """Numbers by byte position, all first bytes before all second ones, so that Spark's compression
    takes out the positions that hold only zeros."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending hashes by their distances, which are small where there are many."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, "u8"), dtype=np.uint64)


def unpack_bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=size).astype(bool)


def count_grams(chunks: DataFrame, parts: int, sizes: range) -> DataFrame:
    """Corpus-wide counts of every chunk's n-grams of some sizes, in the order of their hashes."""

    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        tokens, first = tokenise(texts["text"])
        learnt = np.repeat(texts["learnt"].to_numpy().astype(bool), np.diff(first))
        rows = []
        for size, (grams, _) in enumerate(grams_of(tokens, first, sizes[-1]), 1):
            if size not in sizes:
                continue
            found, number = np.unique(grams, return_inverse=True)
            counts = np.bincount(number[learnt], minlength=len(found))
            unlearnt = np.bincount(number[~learnt], minlength=len(found)) > 0
            cuts = range_cuts(found, parts)
            rows += [(key[0].as_py(), size, i, pack_sorted(found[a:b]), pack(counts[a:b]), np.packbits(unlearnt[a:b]).tobytes())
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["chunk", "size", "part", "grams", "counts", "unlearnt"])

    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        grams = [unpack_sorted(x) for x in asked["grams"].to_pylist()]
        counts = np.concatenate([unpack(x, "i8") for x in asked["counts"].to_pylist()])
        found, number = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(number, counts, len(found)).astype(np.int64)
        owned = np.zeros(len(number), dtype=bool)
        owned[np.unique(number, return_index=True)[1]] = True
        lengths = [len(g) for g in grams]
        cuts = np.cumsum([0] + lengths)
        unlearnt = np.zeros(len(found), dtype=bool)
        unlearnt[number[np.concatenate([unpack_bits(x, n) for x, n in zip(asked["unlearnt"].to_pylist(), lengths)])]] = True
        size, part = (k.as_py() for k in key)
        rows = [(chunk, size, part, pack(total[number[a:b]]), np.packbits(owned[a:b]).tobytes(), np.packbits(unlearnt[number[a:b]]).tobytes(), None)
                for chunk, a, b in zip(asked["chunk"].to_pylist(), cuts, cuts[1:])]
        rows.append((-1, size, part, None, None, None, [int(total.sum()), int((total > 0).sum()), *np.bincount(np.minimum(total, K + 2), minlength=K + 3)[1 : K + 2].tolist()]))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["chunk", "size", "part", "counts", "owned", "unlearnt", "totals"])

    asked = chunks.groupBy("chunk").applyInArrow(ask, "chunk int, size int, part int, grams binary, counts binary, unlearnt binary")
    return settle(asked.groupBy("size", "part").applyInArrow(answer, ANSWERS), "ngrams")


TEXT, ASKED, MASS = 0, 1, 2
#: Parts of one in which the mass below a context is sent.
FINE = float(1 << 44)
SCORES = pa.schema([
    ("kind", pa.int32()), ("chunk", pa.int32()), ("part", pa.int32()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
    ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("steps", pa.binary()), ("contexts", pa.binary()),
    ("lost", pa.binary()), ("below", pa.binary())])
SCORED = ("kind int, chunk int, part int, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
          "steps binary, contexts binary, lost binary, below binary")


def _rows(kind: int, n: int, **given) -> pa.Table:
    given["kind"] = np.full(n, kind)
    return pa.table({f.name: pa.array(given[f.name], f.type) if f.name in given else pa.nulls(n, f.type) for f in SCORES})


def score_chunks(chunks: DataFrame, answers: DataFrame, totals: dict[int, np.ndarray], learnt_texts: int, parts: int) -> DataFrame:
    """Rows of three kinds: texts with their scores but for alphas, and the numbers of the contexts they back off
    from; these contexts, each once a chunk, by range; contexts that some text may back off from, with the mass that discounting takes from what
    follows them and the mass that the shorter context gives the same words, by range."""
    all_tokens, vocabulary = (float(x) for x in totals[1][:2])
    factors = {size: discounts(n[2:]) for size, n in totals.items()}

    def by_range(kind: int, chunk: int, contexts: np.ndarray, **values: np.ndarray) -> pa.Table:
        cuts = range_cuts(contexts, parts)
        spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return _rows(kind, len(spans), chunk=[chunk] * len(spans), part=[i for i, _, _ in spans],
                     contexts=[pack_sorted(contexts[a:b]) for _, a, b in spans], **{k: [pack(v[a:b]) for _, a, b in spans] for k, v in values.items()})

    def score(texts: pa.Table, answered: pa.Table) -> pa.Table:
        tokens, first = tokenise(texts["text"])
        chunk = texts["chunk"][0].as_py()
        answered = answered.sort_by([("size", "ascending"), ("part", "ascending")])
        sums = lambda x: np.add.reduceat(x, first[:-1])
        out, left, places = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size, (grams, context) in enumerate(grams_of(tokens, first, len(totals)), 1):
            mine = answered.filter(pc.equal(answered["size"], size))
            counts = [unpack(c, "i8") for c in mine["counts"].to_pylist()]
            owned, unlearnt = (np.concatenate([unpack_bits(x, len(c)) for x, c in zip(mine[name].to_pylist(), counts)]) for name in ("owned", "unlearnt"))
            counts = np.concatenate(counts)
            _, at, number_of_token = np.unique(grams, return_index=True, return_inverse=True)
            count = counts[number_of_token]
            if size == 1:
                share = (count + 1) / (all_tokens + vocabulary + 1)
                logs = base = np.log10(share)
                known = count > 0
            else:
                before = np.concatenate(([0], shorter[:-1]))
                before[first[:-1]] = learnt_texts
                kept = discounted(count, factors[size])
                below, share, lost = share, kept / np.maximum(before, 1), (count - kept) / np.maximum(before, 1)
                logs = np.where(count > 0, np.log10(np.where(count > 0, share, 1)), logs)
                back = np.flatnonzero((count == 0) & (before > 0))
                left.append(context[back])
                places.append(back)
                needed = np.concatenate(([True], wanted[:-1]))
                needed[first[:-1]] = True
                at = at[owned & (counts > 0) & needed[at]]
                contexts, number = np.unique(context[at], return_inverse=True)
                lost, below = (np.bincount(number, x[at], len(contexts)) for x in (lost, below))
                out.append(by_range(MASS, chunk, contexts, lost=lost.astype(np.float32), below=np.rint(below * FINE).astype(np.int64)))
            shorter, wanted = count, unlearnt[number_of_token]
        asked, number = np.unique(np.concatenate(left), return_inverse=True)
        out.append(by_range(ASKED, chunk, asked))
        places = np.concatenate(places)
        order = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[order], first)
        steps = number[order].astype(np.int32)
        out.append(_rows(TEXT, len(texts), chunk=texts["chunk"], doc_id=texts["doc_id"], held_out=~texts["learnt"].to_numpy().astype(bool),
                         n_tokens=np.diff(first), n_known=per_text(known, first), base=sums(base), score=sums(logs),
                         steps=[steps[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]))
        return pa.concat_tables(out)

    return settle(chunks.groupBy("chunk").cogroup(answers.where("chunk >= 0").groupBy("chunk")).applyInArrow(score, SCORED), "scores")


def backoff_weights(scores: DataFrame) -> DataFrame:
    """The logarithms of the alphas that each chunk asked for, in its order."""

    def weigh(rows: pa.Table) -> pa.Table:
        mass, asked = (rows.filter(pc.equal(rows["kind"], kind)) for kind in (MASS, ASKED))
        contexts, number = np.unique(np.concatenate([np.empty(0, np.uint64)] + [unpack_sorted(x) for x in mass["contexts"].to_pylist()]), return_inverse=True)
        lost, below = (np.bincount(number, np.concatenate([np.empty(0)] + [unpack(x, kind) for x in mass[name].to_pylist()]), len(contexts))
                       for name, kind in (("lost", "f4"), ("below", "i8")))
        alphas = np.append(np.log10(lost / (1 - below / FINE)), 0.0)
        found = []
        for wanted in asked["contexts"].to_pylist():
            wanted = unpack_sorted(wanted)
            at = np.searchsorted(contexts, wanted)
            known = np.append(contexts, 0)[at] == wanted
            found.append(alphas[np.where(known, at, -1)].tobytes())
        return pa.table([asked["chunk"], asked["part"], pa.array(found, pa.binary())], names=["chunk", "part", "alphas"])

    return scores.where(F.col("kind") != TEXT).select("kind", "chunk", "part", "contexts", "lost", "below").groupBy("part").applyInArrow(
        weigh, "chunk int, part int, alphas binary")


def _complete(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """Each text's score with the weights of all its steps."""
    weights = weights.sort_by("part")
    alphas = np.concatenate([np.empty(0)] + [np.frombuffer(x, dtype="f8") for x in weights["alphas"].to_pylist()])
    extra = [alphas[np.frombuffer(x, dtype=np.int32)].sum() for x in texts["steps"].to_pylist()]
    return texts.select(COMPLETE).append_column("full", pc.add(texts["score"], pa.array(extra, pa.float64())))


COMPLETE = ["doc_id", "held_out", "n_tokens", "n_known", "base"]


def score_documents(docs: DataFrame, learnt: F.Column, order: int = ORDER) -> DataFrame:
    """Learn n-grams of up to ``order`` words from the documents where ``learnt`` holds and score all of them."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(-(-size // CHUNK_BYTES) or 1)).cast("int")
    chunks = docs.select("doc_id", "text", learnt.alias("learnt"), chunk.alias("chunk"))
    parts = -(-size // RANGE_BYTES) or 1
    # One pass for each longer size: its n-grams needn't lie on disk together with the others.
    answers = count_grams(chunks, parts, range(1, min(order, 2) + 1))
    for longer in range(3, order + 1):
        release_shuffles(docs.sparkSession)
        answers = answers.union(count_grams(chunks, parts, range(longer, longer + 1)))
    totals = {k: np.zeros(K + 3, dtype=np.int64) for k in range(1, order + 1)}
    position = answers.where("chunk = -1").select("size", F.posexplode("totals")).groupBy("size", "pos").agg(F.sum("col").alias("n"))
    for r in position.collect():
        totals[r["size"]][r["pos"]] = r["n"]
    learnt_texts = docs.where(learnt).count()
    release_shuffles(docs.sparkSession)
    scores = score_chunks(chunks, answers, totals, learnt_texts, parts)
    release_shuffles(docs.sparkSession)
    texts = scores.where(F.col("kind") == TEXT).select("chunk", *COMPLETE, "score", "steps").groupBy("chunk")
    full = texts.cogroup(backoff_weights(scores).groupBy("chunk")).applyInArrow(
        _complete, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, full double")
    return full.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(totals[1][0])).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), F.col("full").alias("score"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of those outside one fold of seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, folder, "documents"), ~held_out)
