"""Phrase collocations by dynamic itemset counting.

A phrase is a run of 2 to ``LONGEST`` words inside one piece of a text; pieces end at punctuation and
line breaks.  Everything is counted per language.  Documents are dealt over ``SHARDS`` shards, which are
scanned in turn, again and again.  Words are counted from the first scan on.  A longer phrase
becomes active as soon as both phrases that it consists of, without its last and without its first word, have
been seen ``threshold`` times, and stays active for one full cycle of shards, so its count is exact.
Counting thus starts on longer phrases while shorter ones are still being counted, and phrases with a rare part
are never counted.

Which phrases have reached the threshold, and in which scan, is kept in a table of ``2 ** SLOT_BITS``
slots addressed by the phrase's hash.  Phrases that share a slot may start early, which costs time but
changes no count: a phrase starts with the latest slot of all phrases in it, and slots never change once set.

Texts that are null have no words, a null language counts as ``und``, and repeated rows count each time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarix.llm.slots import holds, slot_map, slots_of
from polarix.llm.tables import map_batches, read_table, settle
from polarix.llm.textblocks import BASE, LOWER, Spans, cut_spans, mix, text_blocks
from polarix.sources.workspace import new_folder

THRESHOLD = 30
LONGEST = 4
TOP = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
ABSORBED = 80
SHARDS = 3
SLOT_BITS = 24
ADDRESS_BITS = 24
NEVER = 255
UNKNOWN_LANGUAGE = "und"

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
IS_WORD = ~IS_BREAK
IS_WORD[[9, 32]] = False


def _language_hashes(column: pa.Array) -> np.ndarray:
    encoded = column.fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    known = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in encoded.dictionary.to_pylist()]
    return np.array(known, dtype=np.uint64)[encoded.indices.to_numpy()] if known else np.empty(0, np.uint64)


class Phrases:
    """The phrases of one block of texts.  A phrase's key names its words in its language; the lowest bits hold
    their number.  The key of no words stands for the language alone."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> None:
        self.data, self.languages = data, languages
        self.starts, self.ends = cut_spans(IS_WORD[data], offsets)
        self.text_of = np.searchsorted(offsets, self.starts, side="right") - 1
        self.piece = np.cumsum(IS_BREAK[data])[self.starts] + self.text_of
        self.hashes = Spans(data, lower=True).hash(self.starts, self.ends)
        self.together = (self.starts[1:] == self.ends[:-1] + 1) & (data[self.ends[:-1]] == 32) if len(self.starts) else np.empty(0, bool)

    def words_by_language(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, first text and number of words of each language."""
        known, first, place = np.unique(self.languages, return_index=True, return_inverse=True)
        counts = np.bincount(place[self.text_of], minlength=len(known))
        return self._key(known, 0), first, counts

    @staticmethod
    def _key(values: np.ndarray, k: int) -> np.ndarray:
        return mix(values) & ~np.uint64(7) | np.uint64(k)

    def levels(self, reached: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each number of words: the first words of all phrases whose parts have been reached, their keys, and
        since when all of them have been.  ``reached`` says since when a key's slot has been, or NEVER."""
        n, joined = len(self.hashes), self.hashes
        since, places = np.zeros(n, dtype=np.uint8), np.arange(n)
        for k in range(1, LONGEST + 1):
            if k > 1:
                joined = joined[:-1] * BASE + self.hashes[k - 1 :]
                since = np.maximum(level[:-1], level[1:])
                places = np.flatnonzero((since != NEVER) & (self.piece[: len(since)] == self.piece[k - 1 :]))
            keys = self._key(mix(joined[places]) ^ self.languages[self.text_of[places]], k)
            yield k, places, keys, since[places]
            if len(joined) < 2 or k == LONGEST:
                break
            level = np.full(len(joined), NEVER, dtype=np.uint8)
            # A shared slot may be older than the phrase's own start, but nothing around the phrase was seen before that.
            level[places] = np.maximum(reached(keys), since[places])

    def texts(self, places: np.ndarray, k: int) -> list[str]:
        """The ``k`` words from each place on, joined by spaces."""
        lowered = LOWER[self.data].tobytes()
        out = [lowered[a:b].decode() for a, b in zip(self.starts[places].tolist(), self.ends[places + k - 1].tolist())]
        apart = np.zeros(len(places), dtype=bool)
        for j in range(k - 1):
            apart |= ~self.together[places + j]
        for i in np.flatnonzero(apart).tolist():
            out[i] = " ".join(w for w in re.split("[ \t]+", out[i]))
        return out


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Phrases]]:
    languages = _language_hashes(batch.column("lang"))
    for a, b, data, offsets in text_blocks(batch.column("text")):
        yield a, Phrases(data, offsets, languages[a:b])


def _address() -> Column:
    """A short hash by which a text is found again."""
    return F.shiftrightunsigned(F.xxhash64("text"), 64 - ADDRESS_BITS)


def _scan(docs: DataFrame, step: int, known: Broadcast) -> DataFrame:
    """key, seen and n of the phrases active in this scan.  ``seen`` holds the scan a phrase became active in and,
    in its lowest ``ADDRESS_BITS``, the address of a text with it."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        addresses = batch.column("address").to_numpy()

        def rows(keys: np.ndarray, start: np.ndarray, texts: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            seen = (start.astype(np.int64) << ADDRESS_BITS) | addresses[texts]
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(seen), pa.array(n)], names=["key", "seen", "n"])

        for a, block in _blocks(batch):
            if step < SHARDS:
                keys, first, n = block.words_by_language()
                yield rows(keys, np.zeros(len(keys)), a + first, n)
            for _, places, keys, start in block.levels(lambda x: known.value[slots_of(x, SLOT_BITS)]):
                now = step - SHARDS < start.astype(np.int16)
                keys, first, n = np.unique(keys[now], return_index=True, return_counts=True)
                yield rows(keys, start[now][first], a + block.text_of[places[now][first]], n)

    return map_batches(docs, count, "key long, seen long, n long")


def _length(key: str = "key") -> Column:
    return F.col(key).bitwiseAND(F.lit(7))


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """key, n and the address of a text with it for every phrase, single words included, with at least ``threshold``
    occurrences, and for all words of each language under the key of no words."""
    spark = docs.sparkSession
    dealt = new_folder(spark, "phrase-shards")
    docs.select("lang", "text", _address().alias("address"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard")).write.partitionBy("shard").parquet(dealt)
    texts = spark.read.schema("lang string, text string, address long, shard int").parquet(dealt)
    since = np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8)
    counted, step, last = None, 0, 0
    while step < last + SHARDS:
        known = spark.sparkContext.broadcast(since)
        found = _scan(texts.where(F.col("shard") == step % SHARDS).drop("shard"), step, known)
        rows = found if counted is None else found.unionByName(counted)
        frequent = (F.col("n") >= threshold) | (_length() == 0)
        open_still = F.shiftright("seen", ADDRESS_BITS) + SHARDS > step + 1
        counted = settle(rows.groupBy("key").agg(F.min("seen").alias("seen"), F.sum("n").alias("n")).where(frequent | open_still), "phrase-counts")
        known.destroy()
        parts = counted.where((F.col("n") >= threshold) & _length().between(1, LONGEST - 1))
        reached = np.unpackbits(slot_map(parts, "key", SLOT_BITS), bitorder="little").view(bool) & (since == NEVER)
        step += 1
        if reached.any():
            since[reached] = last = step
    return counted.select("key", "n", F.col("seen").bitwiseAND(F.lit((1 << ADDRESS_BITS) - 1)).alias("address"))


def phrase_names(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """key, lang, phrase (its words joined by spaces) and words (their number) of every counted phrase, taken from the text
    that its count points at.  Only texts that share an address may name one twice."""
    held = docs.sparkSession.sparkContext.broadcast(slot_map(counts, "key", SLOT_BITS))

    def rows(languages: pa.Array, keys: np.ndarray, texts: np.ndarray, phrases: list[str], k: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), languages.take(pa.array(texts)), pa.array(phrases, pa.string()),
                                           pa.array(np.full(len(keys), k, dtype=np.int32))], names=["key", "lang", "phrase", "words"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.empty(0, dtype=np.uint64)
        for batch in batches:
            languages = batch.column("lang").fill_null(UNKNOWN_LANGUAGE)
            for a, block in _blocks(batch):
                wanted = batch.column("wanted").slice(a, len(block.languages)).flatten().to_numpy().view(np.uint64)
                wanted = np.setdiff1d(wanted, done)
                keys, first, _ = block.words_by_language()
                new = np.isin(keys, wanted)
                named = [keys[new]]
                yield rows(languages, keys[new], a + first[new], [""] * len(named[0]), 0)
                for k, places, keys, _ in block.levels(lambda x: np.where(holds(held.value, slots_of(x, SLOT_BITS)), 0, NEVER)):
                    new = np.flatnonzero(np.isin(keys, wanted))
                    keys, first = np.unique(keys[new], return_index=True)
                    places = places[new[first]]
                    named.append(keys)
                    yield rows(languages, keys, a + block.text_of[places], block.texts(places, k), k)
                done = np.concatenate([done, *named])

    here = counts.groupBy("address").agg(F.collect_list("key").alias("wanted"))
    texts = docs.select("lang", "text", _address().alias("address")).join(here, "address")
    return texts.select("lang", "text", "wanted").mapInArrow(name, "key long, lang string, phrase string, words int")


def _named(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, phrase, words and n of every counted phrase."""
    once = phrase_names(docs, counts).groupBy("key").agg(*(F.min(c).alias(c) for c in ("lang", "phrase", "words")))
    return once.join(counts.select("key", "n"), "key").drop("key")


def _inner(words: Column, length: Column) -> Column:
    """The phrases of 2 or more words inside one of ``length`` words."""
    spans = [(i, k) for k in range(2, LONGEST) for i in range(1, LONGEST - k + 2)]
    inside = [F.when((length > k) & (length >= i + k - 1), F.array_join(F.slice(words, i, k), " ")) for i, k in spans]
    return F.array_compact(F.array(*inside))


def collocations(docs: DataFrame, threshold: int = THRESHOLD, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` both sides of the cut where it holds together least, and ``n`` all words;
    the score is two millionfold ``a / (l + r)``, rounded down.  Phrases that mostly occur inside a longer one go.
    """
    known = settle(_named(docs, frequent_phrases(docs, threshold)), "phrases")
    words, length = F.split("phrase", " "), F.col("words")
    found = known.where(length > 1)
    cuts = [F.when(length > k, F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"),
                                        F.array_join(F.slice(words, k + 1, LONGEST), " ").alias("right"))) for k in range(1, LONGEST)]
    cut = found.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.array_compact(F.array(*cuts))).alias("cut"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cut = cut.select("lang", "phrase", "a", "cut.*").join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    scored = cut.withColumn("score", F.expr("cast(2000000 as decimal(38, 0)) * a div (l + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    around = found.select("lang", F.col("n").alias("longer"), F.explode(_inner(words, length)).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = weakest.join(around, ["lang", "phrase"], "left").where(
        f"longer is null or cast(100 as decimal(38, 0)) * longer < cast({ABSORBED} as decimal(38, 0)) * a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = known.where(length == 0).select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's strongest phrases over all documents."""
    return collocations(read_table(spark, folder, "documents"))
