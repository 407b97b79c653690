"""Repeated passages against a comparison of all windows."""

import random
import re

import pytest

from polarix.llm import passages


def plain(texts):
    """Kept words of each text, from a table of all windows in order."""
    seen, out = set(), {}
    for i in sorted(texts):
        words = re.findall("[^ \t-\r]+", texts[i] or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        out[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def made_texts():
    """Made-up texts: copies, near copies that share their changes, passages in other surroundings, odd rows."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "é", "1", "😀"]) + str(rng.randrange(30))
    make = lambda n: [word() for _ in range(n)]
    base, passage = make(300), make(60)
    changed = base[:100] + make(1) + base[101:]
    out = [make(rng.randint(1, 80)) for _ in range(30)]
    out += [base, base[:], changed, changed[:], changed[50:150], base[90:110], base[:19], base[:20]]
    for _ in range(80):
        copy = list(rng.choice([base, changed]))
        copy[rng.randrange(300)] = word()
        out.append(copy)
    out += [make(5) + passage[rng.randint(0, 20) : rng.randint(41, 60)] + make(5) for _ in range(60)]
    out += [["x"] * 500, ["x"] * 30, ["a", "b"] * 60, passage + passage]
    texts = [rng.choice([" ", "\n", " \t"]).join(t) for t in out] + [None, "", " \n "]
    rng.shuffle(texts)
    return {i - 5: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("groups", [passages.GROUPS, 10**9])
def test_kept_words_equal_those_of_a_full_comparison(spark, monkeypatch, groups):
    """With many groups, every anchor is split."""
    monkeypatch.setattr(passages, "GROUPS", groups)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, spans int").repartition(6)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in passages.cut_passages(docs).collect()}
    assert found == plain(texts)


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    found = passages.cut_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 50)]


def test_no_documents(spark):
    assert passages.cut_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
