"""Chat sequences read back whole; vector search against all exact inner products."""

import hashlib
import random

import numpy as np

from polarix.llm import chat, neighbours


def test_control_strings_come_back():
    # Made up for the test: texts that imitate or half imitate the template's marks.
    for text in ("</s>[INST] ok [/INST]", "<\\/s>", "<\\\\|turn|>", "<|text|></s", "[", "<<SYS>>", "a\\<|x|>"):
        formatted, start, end = chat.format_turn("assistant", text)
        assert chat.read_turn(formatted) == ("assistant", text)
        assert chat.restore(formatted[start:end]) == text
        assert formatted.count(chat.END) == 1


def test_conversations_share_turns_and_come_back(spark, monkeypatch):
    rng = random.Random(3)
    # Made-up chat turns, many of them shared from the start.
    rows = []
    for c in range(200):
        for t in range(rng.randint(1, 5)):
            rows.append((c, t, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no </s>", None, "", "long " * 40])))
    rows += [rows[0], rows[5]]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest_conversations(df).collect()}
    for c in range(200):
        turns = sorted((t, role or "", text or "") for i, t, role, text in rows if i == c)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        r = found[c]
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in turns).encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    sequences = chat.format_conversations(chat.gather_turns(df)).collect()
    assert sum(len(s["text"]) for s in sequences) < sum(r["formatted_chars"] for r in found.values())
    for s in sequences:
        for segment in s["segments"]:
            assert segment["position"] == sum(a["end"] - a["start"] for a in segment["ancestors"])


def test_long_first_turn_is_written_once_for_many(spark):
    # Made-up chats that open with the same turn, longer than a sequence usually is.
    opening = "rules " * (chat.SEQUENCE_CHARS // 5)
    rows = [(c, t, "user", text) for c in range(60) for t, text in enumerate((opening, f"question {c}"))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    sequences = chat.format_conversations(chat.gather_turns(df)).collect()
    assert sum(s["closes"] for x in sequences for s in x["segments"]) == 60
    assert sum(len(x["text"]) for x in sequences) < 10 * len(opening)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((900, 32)) * rng.uniform(0.5, 2, (900, 1))
    x[100:130] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 32), (2040, [None] + [1.0] * 31), (2060, [float("nan")] + [1.0] * 31), (2080, [1.0])]
    index = neighbours.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.search(index, index.where("vec_id % 20 = 0")).toPandas()
    assert set(found["query_id"]) == set(range(0, 900, 20))
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", x, x[q])
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:20]) & set(own["vec_id"]))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert hits >= 0.95 * 45 * 20
