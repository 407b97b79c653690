"""The corpus pipeline: every stage keeps the documents' columns, and its decisions take effect."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, good and bad by their labels, with copies, a shared passage and odd rows."""
    rng = random.Random(31)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    prose = lambda n: ". ".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(n)) + "."
    passage = prose(8)
    rows = [(i, prose(rng.randint(12, 20)), 1) for i in range(60)]
    rows += [(100 + i, " ".join(rng.choice(["$$", "##", "buy", "1"]) for _ in range(80)), 0) for i in range(60)]
    rows += [(200, rows[3][1], 1), (201, rows[3][1] + " end", 1)] + [(300 + i, f"{prose(6)}\n{passage} {prose(6)}", 1) for i in range(4)]
    rows += [(400, None, None), (401, "", None)]
    path = tmp_path_factory.mktemp("tables")
    docs = [(i, t, None if i % 7 == 0 else "en", "web", len(t or ""), i) for i, t, _ in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, spans int").write.parquet(str(path / "documents.parquet"))
    labels = [(i, q, 0) for i, _, q in rows if q is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_stages_and_whole_run(spark, folder):
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, folder), name)
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert all(r["text"] is None or r["n_chars"] == len(r["text"]) for r in docs.collect())
    assert set(range(60)) <= set(kept["quality_classifier"]) and not set(range(100, 160)) & set(kept["quality_classifier"])
    assert len({3, 200, 201} & set(kept["near_duplicates"])) == 1
    assert set(range(60)) <= set(kept["repeated_strings"])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == set(kept["repeated_strings"])


def test_no_documents(spark, folder, tmp_path):
    none = corpus_pipeline.read_table(spark, folder, "documents").limit(0)
    none.write.parquet(str(tmp_path / "documents.parquet"))
    os.symlink(os.path.join(folder, "labels.parquet"), str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
