"""Spelling variants against comparing every two words."""

import collections
import random
import re

from polarix.llm import spelling
from polarix.llm.acceptor import Acceptor


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_acceptor_finds_every_pair_once():
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("aabc") for _ in range(rng.randint(0, 7))) for _ in range(300)})
    machine = Acceptor(words)
    found = [tuple(sorted(p)) for p in machine.near_pairs()]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b)]
    assert len(machine.moves) < sum(map(len, words)) / 4


def made_texts():
    """Made-up words that differ in few letters, some much more frequent than others, in odd surroundings."""
    rng = random.Random(9)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randint(5, 8))) for _ in range(150)] + ["Straßen", "STRASSEN", "mañanas", "mananas", "aaaaaaa", "aaaaaaaa"]
    weights = [6 ** rng.randint(0, 4) for _ in words]
    texts = [rng.choice([" ", "1", "\n", "’", "ō"]).join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(500)]
    return texts + [None, "", "7 7", "b" * 20000] + ["c" * 3000] * 5 + ["hhhhhi " * 5, "hhhhii " * 30, "hhhiii " * 200]


def plain(texts):
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    out, forms = {}, {}
    for w, n in counts.items():
        close = [(-m, v) for v, m in counts.items() if near(w, v)]
        best = min(close, default=None)
        forms[w] = best[1] if best and -best[0] >= 5 * n else None
        out[w] = [n, len(close), forms[w], counts.get(forms[w])]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {(w, *values) for w, values in out.items()}


def test_forms_equal_those_of_comparing_all_words(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(5)
    found = {tuple(r) for r in spelling.word_forms(docs).collect()}
    assert found == plain(texts)
    assert any(r[3] and r[3] != r[5] for r in found)  # some forms have a form themselves


def test_no_documents(spark):
    assert spelling.word_forms(spark.createDataFrame([], "text string")).collect() == []
