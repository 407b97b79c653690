"""Line parsing, labels and text cleaning on hand-built lines, including odd ones."""

import pytest
from pyspark.sql import functions as F

from polarix.functions import records
from polarix.functions.text import STOP_WORDS, normalize, remove_stop_words, tokenize
from polarix.operators import corpus as corpus_ops

LINES = [
    # value, csv (status, label, text, product), split (status, label, text)
    ('"2","Nice","Works well"', ("ok", "2", "Works well", None), ("ok", "2", '"Works well"')),
    ('"2","Nice","Works well, buy it"', ("ok", "2", "Works well, buy it", None), ("ok", "2", '"Works well')),
    ('"1","Bad, sad","Broke ""fast"""', ("ok", "1", 'Broke "fast"', None), ("ok", "1", ' sad"')),
    ("1,,", ("ok", "1", "", None), ("ok", "1", "")),
    ('"2","only two"', ("too_few_fields", None, None, None), ("too_few_fields", None, None)),
    ("", ("too_few_fields", None, None, None), ("too_few_fields", None, None)),
    ('"2","x","unclosed', ("malformed", None, None, None), ("ok", "2", '"unclosed')),
    ('2,a"b,c', ("malformed", None, None, None), ("ok", "2", "c")),
    ('"2","t","x","PRD-ABCDEFGH"', ("ok", "2", "x", "PRD-ABCDEFGH"), ("ok", "2", '"x"')),
    ('"2","t","x","PRD-1",extra', ("ok", "2", "x", "PRD-1"), ("ok", "2", '"x"')),
    ("\ufeff2,t,x\r", ("ok", "2", "x", None), ("ok", "\ufeff2", "x\r")),
    ('"2","t","a\r"\r', ("ok", "2", "a\r", None), ("ok", "2", '"a\r"\r')),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(LINES)], "line_id long, value string")
    csv = corpus_ops.parse_lines(df, corpus_ops.CSV).orderBy("line_id").collect()
    split = corpus_ops.parse_lines(df, corpus_ops.SPLIT).orderBy("line_id").collect()
    return csv, split


def test_csv_reading(parsed):
    csv, _ = parsed
    for row, (_, want, _) in zip(csv, LINES):
        assert (row["status"], row["label_raw"], row["text"], row["product"]) == want, row["value"]


def test_split_reading(parsed):
    _, split = parsed
    for row, (_, _, want) in zip(split, LINES):
        assert (row["status"], row["label_raw"], row["text"]) == want, row["value"]


def test_long_line_parses_in_linear_time(spark):
    text = '""quoted"" word, ' * 20000
    value = f'"2","t","{text}","PRD-X"'
    df = spark.createDataFrame([(1, value)], "line_id long, value string")
    row = corpus_ops.parse_lines(df).first()
    assert row["status"] == "ok"
    assert row["text"] == text.replace('""', '"')
    assert row["product"] == "PRD-X"


@pytest.mark.parametrize(
    "label,valid,encoded",
    [("2", True, 1.0), (" 2", True, 1.0), ("2.0", True, 1.0), ("1", True, 0.0), ("3", False, None),
     ("0", False, None), ("two", False, None), ("", False, None), ("label", False, None), (None, False, None)],
)
def test_labels(spark, label, valid, encoded):
    df = spark.createDataFrame([(label,)], "l string")
    row = df.select(records.is_valid_label(F.col("l")).alias("v"), records.encode_label(F.col("l")).alias("e")).first()
    assert row["v"] is valid
    if valid:
        assert row["e"] == encoded


def test_validation_reasons(spark):
    rows = [(1, "x", 'a"b,c'), (2, "x", '"2","one"'), (3, "x", '"3","a","b"'), (4, "x", '"2","a",""')]
    df = spark.createDataFrame(rows, "line_id long, split string, value string")
    df = df.withColumn("file_name", F.lit("f")).withColumn("line_no", F.col("line_id"))
    reasons = {r["line_id"]: r["reason"] for r in corpus_ops.validated_lines(df).collect()}
    assert reasons == {1: "malformed", 2: "too_few_fields", 3: "bad_label", 4: None}


@pytest.mark.parametrize(
    "text,norm,filtered",
    [
        ("Don't BUY-it 4 café_x", "don t buy it   caf  x", ["buy", "caf", "x"]),
        ("not good, not good", "not good  not good", ["good", "good"]),
        ("I would, I won", "i would  i won", ["would"]),
        ("123", "   ", []),
        ("", "", []),
        ("İstanbul", "i stanbul", ["stanbul"]),
        ("ＦＵＬＬ ﬁne 😀 x", " " * 6 + "ne   x", ["ne", "x"]),
    ],
)
def test_normalise_and_filter(spark, text, norm, filtered):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(normalize(F.col("t")).alias("n")).select(
        "n", remove_stop_words(tokenize(F.col("n"))).alias("f")
    ).first()
    assert row["n"] == norm
    assert row["f"] == filtered


def test_stop_list():
    assert len(STOP_WORDS) == 179
    assert len([w for w in STOP_WORDS if "'" in w]) == 26
    assert {"no", "nor", "not", "won", "y"} <= set(STOP_WORDS)
