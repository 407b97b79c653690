"""The comparison started from text files through its command line."""

import bz2
import os

import pytest
from polarix.operators import corpus as corpus_ops
from polarix.sources import lines as src
from polarix.sources.workspace import new_folder


def write(folder, name, lines, compressed):
    os.makedirs(folder, exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode()
    with open(os.path.join(folder, name + (".csv.bz2" if compressed else ".csv")), "wb") as f:
        f.write(bz2.compress(data) if compressed else data)


def values(spark, folder, split):
    lines = src.read_train(spark, folder) if split == "train" else src.read_test(spark, folder)
    return [r["value"] for r in src.distinct_lines(lines).select("value").collect()]


def test_lines_end_at_line_feeds_and_equal_lines_stay_apart(spark, tmp_path):
    lines = ["1,t,bad", "1,t,bad", '2,t,"one\rtwo"', "2,t,good\r", "", "3,t,x"]
    write(str(tmp_path), "a", lines, True)
    read = src.read_text_lines(spark, str(tmp_path), "train")
    assert sorted(r["value"] for r in read.collect()) == sorted(lines)
    docs, rejected = corpus_ops.land_corpus(spark, read, new_folder(spark, "corpus"), repeats=False)
    assert sorted(r["text"] for r in docs.collect()) == ["bad", "bad", "good", "one two"]
    assert docs.select("doc_id").distinct().count() == 4
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_label", "too_few_fields"]
