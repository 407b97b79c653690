"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of five-word shingles overlap by at least
``THRESHOLD``.  The join finds every link's component without listing all links:

1. Equal sets are one set.  Under the order of hashes, two linked sets share at
   least k shingles within their first ``n - t*n + k``; sets with fewer shared ones
   there link with nothing and leave.
2. Among the sets left, shingles are put in order: unshared, rare, then frequent
   (in more than ``FREQUENT`` sets).  Linked sets whose first common shingle is rare
   share it as a key of their prefix.  Otherwise all their common shingles are
   frequent, and as the sets overlap by more than half, some two common shingles
   stand next to each other in both.  Linked sets have at least ``n / 2 - 1`` such pairs
   in common, so the smallest of a set's pairs, all but that many, are its keys.
3. Every set is compared with one set of each of its keys, the likely origin.  Sets that then
   lie in different components although they share a key are compared too, unless
   bitmaps of their shingles prove that they differ in too many.  A large
   group of near copies thus costs one comparison a member, not one a pair.

Words are runs without white space, A-Z lower-cased.  A document of one to four
words is one shingle; a null text, or one without words, has an empty set, links
with nothing and is its own component.  Repeated rows of a document count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarix.llm.collisions import shared_buckets
from polarix.llm.components import components
from polarix.llm.tables import map_batches, read_table, settle
from polarix.llm.textblocks import BASE, Spans, mix, owner, text_blocks, windows, words

SHINGLE_WORDS = 5
#: Linked sets share this part of their union, in hundredths; the keys need more than half.
THRESHOLD = 75
FREQUENT = 50
#: 64-bit words of a set's bitmap, which tells for each residue of hashes whether their number is odd.
BITMAP_WORDS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and each text's first one's number."""
    starts, ends, first = words(data, offsets)
    hashes = Spans(data, lower=True).hash(starts, ends)
    grams, at = windows(hashes, first, SHINGLE_WORDS)
    text_of = owner(first)[at]
    counts = np.diff(first)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        joined = np.full(1, counts[i], dtype=np.uint64)
        for j in range(first[i], first[i + 1]):
            joined = joined * BASE + hashes[j : j + 1]
        grams, text_of = np.append(grams, mix(joined)), np.append(text_of, i)
    order = np.lexsort((grams, text_of))
    grams, text_of = grams[order], text_of[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
    grams, text_of = grams[new], text_of[new]
    return grams, np.searchsorted(text_of, np.arange(len(offsets)))


def spare(n: np.ndarray) -> np.ndarray:
    """How many shingles of a set of n may be missing from a linked set."""
    return n - (THRESHOLD * n + 99) // 100


def extension(n: np.ndarray) -> np.ndarray:
    return np.maximum(1, n // 12)


def set_keys(grams: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(salt)), dtype=np.uint64)))
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _summaries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b, data, offsets in text_blocks(batch.column("text")):
        grams, first = shingle_sets(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id")[a:b], pa.array(np.diff(first)), *(pa.array(set_keys(grams, first, salt)) for salt in (1, 2))],
            names=["doc_id", "n", "key", "check"])


def _heads(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, as buckets that hold the set's key."""
    for _, _, data, offsets in text_blocks(batch.column("text")):
        grams, first = shingle_sets(data, offsets)
        n = np.diff(first)
        size = np.minimum(n, spare(n) + extension(n))
        places = np.repeat(first[:-1] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        yield pa.RecordBatch.from_arrays([pa.array(grams[places].view(np.int64)), pa.array(np.repeat(set_keys(grams, first, 1), size))],
                                         names=["bucket", "member"])


def possible_sets(docs: DataFrame, summaries: DataFrame) -> DataFrame:
    """doc_id of one document for every distinct set that may link with another."""
    rows = map_batches(docs.select("text"), _heads, "bucket long, member long")
    shared = shared_buckets(rows).groupBy(F.col("member").alias("key")).agg(F.count("*").alias("shared"))
    distinct = summaries.where("n > 0").groupBy("key", "check").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * THRESHOLD / 100) / 12))
    return distinct.join(shared, "key").where(F.col("shared") >= least).select("doc_id", "n")


def _tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for a, b, data, offsets in text_blocks(batch.column("text")):
        grams, first = shingle_sets(data, offsets)
        row = pa.array(a + owner(first))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("n").take(row), pa.array(grams.view(np.int64))],
                                         names=["doc_id", "n", "h"])


def bitmap(tokens: list[int]) -> np.ndarray:
    """Two sets differ in at least as many shingles as their bitmaps do in bits."""
    at = mix(np.array(tokens, dtype=np.int64).view(np.uint64)) % np.uint64(64 * BITMAP_WORDS)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=64 * BITMAP_WORDS) % 2 == 1).view(np.int64)


def _keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Index keys and bitmap of each set from its shared shingles."""
    out = []
    for n, rare, often in zip(*(batch.column(c).to_pylist() for c in ("n", "rare", "often"))):
        room = int(spare(np.int64(n))) - (n - len(rare) - len(often))
        keys = np.array(sorted(rare)[: max(0, room + 1)], dtype=np.int64)
        if room >= len(rare):
            often = np.sort(np.array(often, dtype=np.int64)).view(np.uint64)
            pairs = np.sort(mix(often[:-1] * BASE + often[1:]).view(np.int64))
            keys = np.append(keys, pairs[: max(0, len(often) - (n + 1) // 2 + 1)])
        out.append(keys)
    tokens = [sorted(r + o) for r, o in zip(batch.column("rare").to_pylist(), batch.column("often").to_pylist())]
    yield pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("n"), pa.array(tokens, pa.list_(pa.int64())), pa.array(out, pa.list_(pa.int64())),
         pa.array([bitmap(t) for t in tokens], pa.list_(pa.int64()))],
        names=["doc_id", "n", "tokens", "keys", "bitmap"])


def index_sets(docs: DataFrame, possible: DataFrame) -> DataFrame:
    """doc_id, n, shared shingles, index keys and bitmap of each set that may link."""
    wanted = docs.select("doc_id", "text").join(possible, "doc_id").dropDuplicates(["doc_id"])
    tokens = map_batches(wanted, _tokens, "doc_id long, n long, h long")
    counted = tokens.withColumn("df", F.count("*").over(Window.partitionBy("h"))).where("df > 1")
    often = F.col("df") > FREQUENT
    sets = counted.groupBy("doc_id", "n").agg(F.collect_list(F.when(~often, F.col("h"))).alias("rare"),
                                              F.collect_list(F.when(often, F.col("h"))).alias("often"))
    sets = sets.where((F.size("rare") + F.size("often")) * 100 >= F.col("n") * THRESHOLD)
    return settle(map_batches(sets, _keys, "doc_id long, n long, tokens array<long>, keys array<long>, bitmap array<long>"), "sets")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that link."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * THRESHOLD).select("a", "b")


def may_link() -> Column:
    """Whether sizes and bitmaps of two sets leave room for a link.  The cheapest tests come first, so that most pairs end there:
    sizes, then a quarter of the bitmap, then all of it."""
    both = F.col("n") + F.col("n_a")
    fits = F.least("shared", "shared_a") * (100 + THRESHOLD) >= both * THRESHOLD
    differ = both - F.col("shared") - F.col("shared_a")
    for i in range(BITMAP_WORDS):
        differ = differ + F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("bitmap_a")[i]))
        if i + 1 in (BITMAP_WORDS // 4, BITMAP_WORDS):
            fits = fits & (differ * (100 + THRESHOLD) <= both * (100 - THRESHOLD))
    return fits


def link_sets(sets: DataFrame) -> DataFrame:
    """node and component of all sets that link with another."""
    shared = F.size("tokens")
    keyed = sets.select(F.explode("keys").alias("key"), "doc_id", "n", shared.alias("shared"), (F.col("n") - shared).alias("own"))
    # The set with the fewest shingles of its own is most likely the origin of a group's copies.
    groups = keyed.groupBy("key").agg(F.min(F.struct("own", "doc_id")).alias("head"), F.count_distinct("doc_id").alias("m")).where("m > 1")
    keyed = settle(keyed.drop("own").join(groups.select("key", F.col("head.doc_id").alias("head")), "key").distinct(), "keyed")
    first = settle(verify(keyed.where("head <> doc_id").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct(), sets), "pairs")
    placed = settle(place_sets(keyed, first), "placed")
    split = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                      F.max(F.when(F.col("doc_id") == F.col("head"), F.col("component"))).alias("main")).where("least < most")
    open_keys = placed.join(split.select("key", "main"), "key").join(sets.select("doc_id", "bitmap"), "doc_id")
    outside = open_keys.where("component <> main").select("key", F.col("doc_id").alias("a"), F.col("n").alias("n_a"),
                                                          F.col("shared").alias("shared_a"), F.col("component").alias("of_a"), F.col("bitmap").alias("bitmap_a"))
    inside = open_keys.where("doc_id <> head").select("key", F.col("doc_id").alias("b"), "n", "shared", "component", "main", "bitmap")
    apart = (F.col("of_a") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("b")))
    second = outside.join(inside, "key").where(apart & may_link()).select("a", "b").distinct()
    return components(first.unionByName(verify(second, sets)))


def place_sets(keyed: DataFrame, links: DataFrame) -> DataFrame:
    """``keyed`` with each set's component so far."""
    found = components(links).withColumnRenamed("node", "doc_id")
    return keyed.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text)."""
    summaries = settle(map_batches(docs.select("doc_id", "text"), _summaries, "doc_id long, n long, key long, check long"), "summaries")
    found = link_sets(index_sets(docs, possible_sets(docs, summaries)))
    equal = summaries.where("n > 0").groupBy("key", "check").agg(F.min("doc_id").alias("node"))
    place = equal.join(found, "node", "left").select("key", "check", F.coalesce("component", "node").alias("component"))
    return summaries.join(place, ["key", "check"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of each component; all its columns pass through."""
    found = near_duplicates(docs)
    first = found.where("doc_id = component_id").select("doc_id")
    return docs.join(first, docs["doc_id"] == first["doc_id"], "left_semi")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
