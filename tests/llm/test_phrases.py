"""Phrase collocations against plain counting."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from polarix.llm import phrases


def plain(rows, threshold, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= threshold}
    out = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        def holds(longer):
            return any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(g == lang and len(w) > len(words) and 100 * f >= 80 * a and holds(w) for (g, w), f in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        out[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
            for lang, found in out.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])}


def made_texts():
    """Made-up texts over few words, with phrases that recur, odd spacing and signs."""
    rng = random.Random(3)
    fixed = ["New York city", "on the other hand", "ça va bien", "aa aa aa", "the the"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("the a of Hand york x1 é ça".split()) for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for p in parts)))
    return rows + [("en", None), ("en", ""), (None, " \n"), ("de", "only"), ("fr", "word " * 3000), ("en", "z" * 50000)] + rows[:5]


def test_collocations_equal_plain_counting(spark):
    rows = made_texts()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(5)
    found = phrases.collocations(docs, threshold=12, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain(rows, 12, 40)


def test_a_phrase_starts_with_its_latest_part_even_if_slots_are_shared():
    """The slot of "a b" was set early, by another phrase, while its word "a" was reached in scan 4 only."""
    (_, block), = phrases._blocks(pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["a b c"]}))
    reached = {1: [4, 1, 1], 2: [1, 1]}
    starts = {k: since.tolist() for k, _, _, since in block.levels(lambda keys: np.array(reached[int(keys[0]) & 7], dtype=np.uint8))}
    assert starts == {1: [0, 0, 0], 2: [4, 1], 3: [4]}


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_task_names_each_phrase_once(spark):
    text = "one two three four " * 40_000
    docs = spark.createDataFrame([("en", text)] * 6, "lang string, text string").coalesce(1)
    names = [r["phrase"] for r in phrases.phrase_names(docs, phrases.frequent_phrases(docs)).where("words > 0").collect()]
    assert len(names) == len(set(names)) == 16


def test_each_phrase_is_named_once_however_many_tasks_there_are(spark):
    """Made-up texts with the same phrases in every partition."""
    docs = spark.createDataFrame([("en", f"one two three four x{i}") for i in range(80)], "lang string, text string").repartition(8)
    names = [r["phrase"] for r in phrases.phrase_names(docs, phrases.frequent_phrases(docs)).where("words > 0").collect()]
    assert len(names) == len(set(names)) == 10
