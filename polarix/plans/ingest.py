"""Jobs over the landed lines: scanning, parsing, validation and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.functions import records
from polarix.functions.text import normalize
from polarix.operators import corpus as corpus_ops
from polarix.plans.common import corpus, labelled_lines
from polarix.sources import lines as src
from polarix.sources.workspace import landed, new_folder


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both labelled inputs as one table of raw lines, one row per line id, tagged by split."""
    lines = src.distinct_lines(labelled_lines(spark, folder))
    return lines.select("line_id", "split", "file_name", "line_no", "value")


def _parsed(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    lines = src.distinct_lines(labelled_lines(spark, folder).select("line_id", "split", "value"))
    return corpus_ops.parse_lines(lines, mode).select("line_id", "split", "label_raw", "text", "status")


def parse_lines_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Quote-aware reading of every line: raw label, review text and a parse status."""
    return _parsed(spark, folder, corpus_ops.CSV)


def parse_lines_split(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-split reading of every line, as the original job read its files."""
    return _parsed(spark, folder, corpus_ops.SPLIT)


def land(spark: SparkSession, folder: str, mode: str = corpus_ops.CSV):
    """Write the cleaned corpus and the quarantine of rejected lines; return both."""
    out = new_folder(spark, "corpus")
    return corpus_ops.land_corpus(spark, labelled_lines(spark, folder), out, mode)


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled line that cannot become a document, with the reason, as written
    to the quarantine table."""
    return landed(corpus_ops.to_quarantine(corpus_ops.validated_lines(labelled_lines(spark, folder))), "quarantine")


def prepare_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus (quote-aware reading), written once with its quarantine."""
    docs, _ = land(spark, folder)
    return docs.select("doc_id", "split", "label", "text")


def prepare_corpus_split_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus read the original job's way, cutting lines at every comma."""
    return corpus(spark, folder, corpus_ops.SPLIT).select("doc_id", "split", "label", "text")


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and landed rows per split and outcome ('ok' or the reject reason).

    Copies are counted as rows but not as lines.  Only ids, split and outcome
    are shuffled, never the text.
    """
    lines = labelled_lines(spark, folder).select("line_id", "split", "value")
    judged = corpus_ops.reject_reason(corpus_ops.parse_lines(lines, corpus_ops.CSV))
    per_line = judged.groupBy("split", F.coalesce("reason", F.lit(records.OK)).alias("outcome"), "line_id").count()
    return per_line.groupBy("split", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("count").cast("bigint").alias("rows")
    )


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """The 0/1 label of every valid line: bad (1) gives 0.0, good (2) gives 1.0."""
    return corpus(spark, folder).select(F.col("doc_id").alias("line_id"), "split", "label")


def assign_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """A generated unique 64-bit id for every valid line."""
    rows = corpus_ops.assign_row_id(corpus(spark, folder))
    return rows.select(F.col("doc_id").alias("line_id"), "split", "row_id")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text of every valid line: lower-cased, non a-z blanked."""
    return corpus(spark, folder).select(F.col("doc_id").alias("line_id"), "split", "text")


def parse_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the two readings treat differently: kept by one only, or a different
    label or text.

    Both readings are computed side by side on each line, so no join is needed.
    """
    lines = src.distinct_lines(labelled_lines(spark, folder).select("line_id", "split", "value"))
    csv = records.csv_columns(records.strip_line(F.col("value")))
    split = records.split_columns(F.col("value"))

    def kept(cols):
        return (cols["status"] == F.lit(records.OK)) & records.is_valid_label(cols["label_raw"])

    both = lines.select(
        F.col("line_id").alias("doc_id"),
        "split",
        F.when(kept(csv), records.encode_label(csv["label_raw"])).alias("csv_label"),
        F.when(kept(split), records.encode_label(split["label_raw"])).alias("split_label"),
        F.when(kept(csv), normalize(csv["text"])).alias("csv_text"),
        F.when(kept(split), normalize(split["text"])).alias("split_text"),
    )
    differs = ~(F.col("csv_label").eqNullSafe(F.col("split_label")) & F.col("csv_text").eqNullSafe(F.col("split_text")))
    return both.where(differs)


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fit or validation part of every train document, from a seeded hash of its id."""
    train = corpus(spark, folder, splits=(src.TRAIN,))
    return corpus_ops.train_validation_split(train).select("doc_id", "part")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 corpus rows with the smallest ids of each split, numbered."""
    docs = corpus(spark, folder).select("doc_id", "split", "label", "text")
    return corpus_ops.preview(docs).select("doc_id", "split", "label", "text", "n")
