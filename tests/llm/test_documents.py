"""Operators on documents against plain calculations over small made-up tables."""

import collections
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from polarix.llm import bytebpe, divergence, induced, jaccard, katz, lines, packing, quality, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, extra int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, null, empty and blank ones, odd signs."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    made = [" ".join(word() for _ in range(rng.randint(1, 220))) for _ in range(60)]
    passage = " ".join(word() for _ in range(140))
    out = list(made)
    for t in made[:25]:
        parts = t.split(" ")
        for _ in range(rng.randint(0, max(1, len(parts) // 30))):
            parts[rng.randrange(len(parts))] = word()
        out.append(" ".join(parts))
    out += [made[3], made[3].upper(), made[5] + "\n" + passage + "\n" + made[6], passage + " " + made[7]]
    out += [None, "", " \n\t ", "a", "A b", "a b", "x y   z 😀", "0" * 5000, "<|endoftext|> b", "word " * 900]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, None) for i, t in texts.items()], SCHEMA).repartition(4).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shingle_components(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = {k: min(a, b) if c in (a, b) else c for k, c in component.items()}
    found = by_id(jaccard.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert len(set(component.values())) < len(sets) - 10


def test_group_of_near_copies_with_only_frequent_shingles(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(jaccard.FREQUENT * 3):
        copy = list(base)
        copy[rng.randrange(60)] = "other"
        rows.append((i, " ".join(copy)))
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def check_repeats(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    size = repeats.WINDOW
    counts = collections.Counter(x[i : i + size] for x in raw.values() for i in range(len(x) - size + 1))
    found = by_id(repeats.cut_repeats(docs))
    for i, x in raw.items():
        gone = np.zeros(len(x) + 1, dtype=int)
        for j in range(len(x) - size + 1):
            if counts[x[j : j + size]] > 1:
                gone[j] += 1
                gone[j + size] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, g in zip(x, gone) if not g)
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(x), gone.sum(), len(repeats.true_runs(gone)[0]), kept)


def test_repeated_strings(docs, texts):
    check_repeats(docs, texts)


def test_no_shard_grows_with_a_common_passage(spark, monkeypatch):
    """Made-up texts around one passage: more of them than a shard holds."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(5))
    around = lambda: " ".join(word() for _ in range(rng.randint(30, 60)))
    passages = [" ".join(word() for _ in range(n)) for n in (45, 75, 120)]
    texts = {i: around() + passages[i % 3][rng.randint(0, 3) :] + around() for i in range(90)}
    texts |= {90: texts[0], 91: texts[1][50:], 92: "a" * 3000, 93: texts[2] + texts[2]}
    limit, sort = 4000, repeats._sort_shards

    def watched(batches):
        batches, sizes = list(batches), collections.Counter()
        for b in batches:
            for anchor, x in zip(b.column("anchor").to_pylist(), b.column("bytes").to_pylist()):
                sizes[anchor] += len(x)
        if sizes and max(sizes.values()) > limit:
            raise MemoryError("an anchor outgrows its shard")
        yield from sort(iter(batches))

    monkeypatch.setattr(repeats, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeats, "_sort_shards", watched)
    check_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4), texts)


def test_induced_sorting_finds_all_repeats(monkeypatch):
    monkeypatch.setattr(induced, "MEMORY", 500)  # most queue runs pass through the scratch file
    rng = random.Random(4)
    for depth in (3, 5, 9) * 15:
        letters = rng.choice(["ab", "abcd", "a", "aéß"])
        strings = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))).encode() for _ in range(rng.randint(1, 8))]
        data = b"".join(s + b"\xff" for s in strings)
        counts = collections.Counter(data[i : i + depth] for i in range(len(data) - depth + 1))
        want = [i for i in range(len(data) - depth + 1) if counts[data[i : i + depth]] > 1 and 255 not in data[i : i + depth]]
        marks = induced.Sorter(np.frombuffer(data, np.uint8), depth).repeated()
        assert [i for i in np.flatnonzero(marks) if i + depth <= len(data) and 255 not in data[i : i + depth]] == want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_automaton():
    rng = random.Random(6)
    for _ in range(3000):
        a, b = (bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
        near = edits(a, b) <= lines.MAX_EDITS
        assert lines.within(a, b) == near and lines.within(*lines.trimmed(a, b)) == near


def test_near_lines_pass_the_count_test(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(400):
        a = bytes(rng.choice(b"abcdefgh ") for _ in range(rng.choice([20, 31, 32, 33, 64, 127, 300, 1025])))
        b = a
        for _ in range(lines.MAX_EDITS):
            p = rng.randrange(len(b))
            b = rng.choice([b[:p] + b"q" + b[p:], b[:p] + b[p + 1 :], b[:p] + b"z" + b[p + 1 :]])
        both = lines.shapes(np.frombuffer(a + b, np.uint8), np.array([0, len(a)]), np.array([len(a), len(a + b)]))
        rows.append([tuple(x.values()) for x in both.to_pylist()])
    found = spark.createDataFrame(rows, f"a {lines.SHAPE}, b {lines.SHAPE}")
    assert found.where(lines.may_be_near("a", "b")).count() == len(rows)


def test_repeated_lines(spark):
    rng = random.Random(7)
    made, rows = [], []
    for i in range(60):
        text = []
        for _ in range(rng.randint(0, 6)):
            line = rng.choice(made) if made and rng.random() < 0.5 else "".join(rng.choice("abcdef ") for _ in range(rng.randint(0, 60)))
            for _ in range(rng.randint(0, 3) if made else 0):
                p = rng.randint(0, len(line))
                line = rng.choice([line[:p] + "q" + line[p:], line[:p] + line[p + 1 :], line[:p] + "é" + line[p + 1 :]])
            text.append(line)
            made.append(line)
        rows.append((i, None if i == 20 else "\n".join(text), i))
    df = spark.createDataFrame(rows, "doc_id long, text string, gone int").repartition(3)
    want, seen = {}, []
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            raw = line.encode()
            if len(raw) < lines.MIN_BYTES or not any(abs(len(raw) - len(s)) <= 2 and edits(raw, s) <= 2 for s in seen):
                kept.append(line)
            if len(raw) >= lines.MIN_BYTES:
                seen.append(raw)
        new = None if text is None else "\n".join(kept)
        if new is None or new == text or new.strip(" "):
            want[i] = new
    assert {r["doc_id"]: r["text"] for r in lines.remove_lines(df).collect()} == want


def test_backoff_scores(docs, texts):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    held_out = {i: i % 5 == 0 for i in texts}
    single, pair, n = collections.Counter(), collections.Counter(), 0
    for i, w in tokens.items():
        if not held_out[i]:
            single.update(w)
            pair.update(zip([0, *w], w))
            n += 1
    total = sum(single.values())
    factors = katz.discounts(np.array([sum(c == k for c in pair.values()) for k in range(1, katz.K + 2)]))
    below = lambda w: (single[w] + 1) / (total + len(single) + 1)
    count = lambda h: n if h == 0 else single[h]
    seen = lambda h, w: float(katz.discounted(np.array([pair[h, w]]), factors)[0]) / count(h)
    mass = collections.defaultdict(lambda: [0.0, 0.0])
    for h, w in pair:
        mass[h][0] += seen(h, w)
        mass[h][1] += below(w)
    alpha = lambda h: (1 - mass[h][0]) / (1 - mass[h][1]) if count(h) else 1.0
    found = by_id(katz.score_documents(docs, F.col("doc_id") % 5 != 0, order=2))
    for i, w in tokens.items():
        score = sum(math.log10(seen(h, x) if pair[h, x] else alpha(h) * below(x)) for h, x in zip([0, *w], w))
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(w), sum(single[x] > 0 for x in w), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(below(x)) for x in w))
        assert r["score"] == pytest.approx(score)


@pytest.mark.parametrize("order", [3, 4])
def test_backoff_from_longer_histories(spark, order):
    """Made-up texts of few words, so that n-grams of every size repeat."""
    rng = random.Random(13)
    texts = {i: [*rng.choices("abcdefgh", [30, 20, 9, 5, 3, 2, 1, 1], k=rng.randint(0, 40)), None] for i in range(80)}
    texts[80] = ["a", "unseen", "b", "a", "b", None]
    after = collections.defaultdict(collections.Counter)
    for i, words in texts.items():
        if i % 5:
            padded = [0] * (order - 1) + words
            for j, w in enumerate(words, order - 1):
                for k in range(order):
                    after[tuple(padded[j - k : j])][w] += 1
    factors = {k: katz.discounts(np.array([sum(c == n for h, x in after.items() if len(h) == k for c in x.values()) for n in range(1, katz.K + 2)]))
               for k in range(1, order)}

    def share(h, w):
        seen = after.get(h, {})
        if not h:
            return (seen.get(w, 0) + 1) / (sum(seen.values()) + len(seen) + 1)
        if w in seen:
            return float(katz.discounted(np.array([seen[w]]), factors[len(h)])[0]) / sum(seen.values())
        return share(h[1:], w) * (1 - sum(share(h, x) for x in seen)) / (1 - sum(share(h[1:], x) for x in seen))

    df = spark.createDataFrame([(i, " ".join(t[:-1])) for i, t in texts.items()], "doc_id long, text string").repartition(3)
    found = by_id(katz.score_documents(df, F.col("doc_id") % 5 != 0, order=order))
    for i, words in texts.items():
        padded = [0] * (order - 1) + words
        want = sum(math.log10(share(tuple(padded[j : j + order - 1]), w)) for j, w in enumerate(words))
        assert found[i]["score"] == pytest.approx(want)


def test_rule_counts(docs, texts):
    found = by_id(divergence.judge_documents(docs))
    for i, t in texts.items():
        w = WORD.findall(t or "")
        grams = list(zip(w, w[1:], w[2:]))
        counts = collections.Counter(grams)
        inside = {k for j, g in enumerate(grams) if counts[g] > 1 for k in (j, j + 1, j + 2)}
        filled = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert [r[c] for c in divergence.COUNTS] == [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(filled) - len(set(filled)), len(inside)]
        assert r["base_failed"] == (len(w) < 50 or 2 * len(inside) > len(w))
        assert not (r["base_failed"] and r["kept"])


def test_clean_text_of_rare_languages_is_kept(spark):
    """Made-up words: much Latin text, and little text in two other scripts, one with too few words for a reference."""
    rng = random.Random(11)

    def texts_of(letters, n, size):
        known = ["".join(rng.choice(letters) for _ in range(rng.randint(4, 8))) for _ in range(30)]
        return [" ".join(rng.choice(known) for _ in range(size)) for _ in range(n)]

    rows = [(t, "en") for t in texts_of("abcdefghijklmnopqrstuvwxyz", 3000, 100)]
    rows += [(t, "ru") for t in texts_of("абвгдежзиклмнопрст", 10, 600)] + [("# | $ 12 % " * 9 + " ".join(map(str, range(60))), "ru")]
    rows += [(t, "el") for t in texts_of("αβγδεζηθικλμνξοπρσ", 3, 100)]
    df = spark.createDataFrame([(i, t, language) for i, (t, language) in enumerate(rows)], "doc_id long, text string, lang string")
    dropped = {i for i, r in by_id(divergence.judge_documents(df)).items() if not r["kept"]}
    assert dropped == {3010}


def test_quality_learns_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = quality.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95


def test_encoding_matches_the_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bytebpe.VOCABULARY)
    whole = Tokenizer.from_file(path)
    found = by_id(bytebpe.encode_documents(docs, path))
    for i, t in texts.items():
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, whole.decode(ids, skip_special_tokens=False))


def test_packing_is_whole_and_tight(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).toPandas()
    for i, t in texts.items():
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, packing.CLOSING_ID], dtype="<u4")
        rows = found[found["doc_id"] == i].sort_values("piece")
        assert rows["length"].sum() == len(ids)
        for r in rows.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    placed = found.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    sizes = found.groupby("sequence_id")["length"].sum()
    assert sizes.max() <= packing.SEQUENCE_TOKENS and len(sizes) <= -(-sizes.sum() // packing.SEQUENCE_TOKENS) + 1


def test_empty_tables(docs):
    none = docs.limit(0)
    tokenizers = os.environ["TOKENIZER_DIR"]
    for found in (jaccard.near_duplicates(none), repeats.cut_repeats(none), lines.remove_lines(none), katz.score_documents(none, F.lit(True)),
                  divergence.judge_documents(none), bytebpe.encode_documents(none, os.path.join(tokenizers, bytebpe.VOCABULARY)),
                  packing.pack_documents(none, os.path.join(tokenizers, packing.VOCABULARY))):
        assert found.count() == 0


def test_verdicts_do_not_depend_on_how_documents_are_spread(spark, tmp_path):
    """Made-up documents, most of which fail the plain rules and would hide common words if they counted."""
    rng = random.Random(21)
    common, rare = [f"{"abcdefgh"[i % 8]}{"ouie"[i % 4]}{"rstlnm"[i % 6]}" for i in range(24)], lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    rows = [(i, " ".join(rng.choice(common) for _ in range(120)), "xx") for i in range(60)]
    rows += [(100 + i, " ".join(rare() for _ in range(40)), "xx") for i in range(1500)]
    rows += [(5000, " ".join(rare() for _ in range(120)), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = []
    for files in (1, 7):
        path = str(tmp_path / str(files))
        docs.repartition(files).write.parquet(path)
        judged = divergence.judge_documents(spark.read.parquet(path)).collect()
        found.append({r["doc_id"]: (r["kept"], round(r["word_distance"], 9), round(r["class_distance"], 9)) for r in judged})
    assert found[0] == found[1]
    assert found[0][0][0] and not found[0][5000][0]

    def distance(p, q):
        m = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in {*p, *q}}
        apart = lambda x: sum(v * math.log2(v / m[k]) for k, v in x.items() if v)
        return math.sqrt((apart(p) + apart(q)) / 2)

    def shares(texts, known):
        counts = collections.Counter(w if w in known else None for t in texts for w in t.split())
        return {k: n / counts.total() for k, n in counts.items()}

    good = [t for _, t, _ in rows if len(t.split()) >= 50]
    every = shares(good, {w for t in good for w in t.split()})
    known = {w for w, share in every.items() if share >= divergence.COMMON_SHARE}
    for i in (0, 5000):
        text = next(t for j, t, _ in rows if j == i)
        assert found[0][i][1] == pytest.approx(distance(shares([text], known), shares(good, known)), abs=1e-6)


def test_packed_numbers_come_back():
    for numbers in ([0, 7], [3, (1 << 32) + 5, 1 << 50], []):
        given = np.array(numbers, dtype=np.int64)
        assert katz.unpack(katz.pack(given), "i8").tolist() == numbers
        assert katz.unpack_sorted(katz.pack_sorted(given.view(np.uint64))).tolist() == numbers


def test_the_pair_test_passes_all_links_and_few_others(spark):
    rng = np.random.default_rng(4)
    rows, linked = [], []
    for _ in range(400):
        a = set(rng.integers(0, 1 << 60, rng.integers(5, 300)).tolist())
        gone, added = rng.choice([0.0, 0.1, 0.2, 1.0]), rng.integers(0, 1 + len(a) // 8)
        b = {x for x in a if rng.random() >= gone} | set(rng.integers(0, 1 << 60, added).tolist())
        if b:
            rows.append((len(b), len(b), jaccard.bitmap(list(b)).tolist(), len(a), len(a), jaccard.bitmap(list(a)).tolist()))
            linked.append(100 * len(a & b) >= 75 * len(a | b))
    pairs = spark.createDataFrame(rows, "n long, shared long, bitmap array<long>, n_a long, shared_a long, bitmap_a array<long>")
    found = [r[0] for r in pairs.select(jaccard.may_link()).collect()]
    assert sum(linked) > 50 and all(f for f, link in zip(found, linked) if link)
    assert sum(found) < sum(linked) + 40


def test_stretches_take_little_memory():
    """Several tasks share an executor, so each may only hold a small part of its texts as arrays.  Made-up text."""
    rng = np.random.default_rng(2)
    texts = [bytes(rng.integers(97, 123, 4000, dtype=np.uint8)).decode() for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(len(x) for x in repeats._stretches(batch))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > 1000
    assert peak < 120 << 20, peak


def test_a_passage_repeated_within_a_text_is_joined_once():
    """Equal stretches of a text share a row, so a common passage doesn't multiply the rows of a join.  Made-up letters."""
    rng = np.random.default_rng(4)
    passage = bytes(rng.integers(97, 123, 700, dtype=np.uint8)).decode()
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([passage * 40, passage * 40])], names=["doc_id", "text"])
    rows = [row for found in repeats._stretches(batch) for row in found.to_pylist()]
    assert len(rows) < 40 < max(len(row["starts"]) for row in rows) + 2
    for row in rows:
        assert len({(passage * 40)[start : start + row["length"]] for start in row["starts"]}) == 1
