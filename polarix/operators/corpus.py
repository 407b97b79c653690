"""From landed lines to the labelled corpus.

The corpus has one row per valid line: ``doc_id`` (the line id), ``split``
('train' or 'test'), ``label`` (0.0 bad, 1.0 good), normalised ``text`` and the
reviewed ``product`` (null when the line has none).  Invalid lines go to a
quarantine table with the reason instead of stopping the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.functions import records
from polarix.functions.text import normalize
from polarix.sources.lines import distinct_lines

CSV = "csv"
SPLIT = "split"


def parse_lines(lines: DataFrame, mode: str = CSV) -> DataFrame:
    """Add ``status``, ``label_raw`` and ``text`` (and ``product`` in CSV mode).

    CSV mode first drops one byte-order mark and one trailing carriage return,
    then reads the line as an RFC 4180 record.  Split mode reads the line
    unchanged, cutting it at every comma.
    """
    if mode == CSV:
        columns = records.csv_columns(records.strip_line(F.col("value")))
    elif mode == SPLIT:
        columns = records.split_columns(F.col("value"))
    else:
        raise ValueError(f"unknown parse mode {mode!r}")
    return lines.withColumns(columns)


def reject_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: the parse status of unparsable lines, 'bad_label' for a label
    other than 1 or 2, null for a valid line.  Empty text is valid."""
    reason = (
        F.when(F.col("status") != F.lit(records.OK), F.col("status"))
        .when(~records.is_valid_label(F.col("label_raw")), F.lit(records.BAD_LABEL))
    )
    return parsed.withColumn("reason", reason)


def validated_lines(lines: DataFrame, mode: str = CSV, repeats: bool = True) -> DataFrame:
    """One row per distinct line id with its parse and its reject reason.

    Repeats are dropped first, on the raw line: the shuffle then spreads the
    regular-expression work over all cores even when the input arrives in a
    few large row groups, and copies are never parsed twice.  Lines read from
    text files have no repeats: each is a line of its own.
    """
    kept = lines.select("line_id", "split", "file_name", "line_no", "value")
    return reject_reason(parse_lines(distinct_lines(kept) if repeats else kept, mode))


def to_corpus(validated: DataFrame, mode: str = CSV) -> DataFrame:
    """Valid lines as corpus rows: doc_id, split, label, normalised text, product.

    Fields are read again from the raw line without the parse-status guards:
    the rows are already known to be valid, and this keeps the optimiser from
    evaluating the record pattern twice (once for the filter, once here).
    """
    valid = validated.where(F.col("reason").isNull())
    if mode == CSV:
        line = records.strip_line(F.col("value"))
        label_raw = records.csv_field(line, 0)
        text = records.csv_field(line, 2)
        product = F.when(records.has_fields(line, 3), records.csv_field(line, 3))
    else:
        label_raw, text, product = F.col("label_raw"), F.col("text"), F.lit(None).cast("string")
    return valid.select(
        F.col("line_id").alias("doc_id"),
        "split",
        records.encode_label(label_raw).alias("label"),
        normalize(text).alias("text"),
        product.alias("product"),
    )


def to_quarantine(validated: DataFrame) -> DataFrame:
    """Rejected lines with their reason, raw fields kept for inspection."""
    return validated.where(F.col("reason").isNotNull()).select(
        "line_id", "split", "file_name", "line_no", "value", "reason"
    )


def prepare_corpus(lines: DataFrame, mode: str = CSV) -> DataFrame:
    """The corpus as a lazy plan, without writing the quarantine."""
    return to_corpus(validated_lines(lines, mode), mode)


CORPUS_COLUMNS = ["doc_id", "split", "label", "text", "product"]
QUARANTINE_COLUMNS = ["line_id", "split", "file_name", "line_no", "value", "reason"]


def land_corpus(spark: SparkSession, lines: DataFrame, folder: str, mode: str = CSV,
                repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned corpus and the quarantine in one pass over the lines.

    One table, ``folder/lines``, is partitioned by ``outcome``: 'ok' holds the
    corpus rows, every other value (the reject reason) the quarantined raw
    lines.  A single scan, shuffle and write produce both, with nothing cached;
    the returned DataFrames read the written partitions back, so later stages
    start from a short lineage that survives the loss of executors.
    """
    valid = F.col("reason").isNull()
    product = F.col("product") if mode == CSV else F.lit(None).cast("string")
    judged = validated_lines(lines, mode, repeats).select(
        "line_id", "split",
        F.when(valid, records.encode_label(F.col("label_raw"))).alias("label"),
        F.when(valid, normalize(F.col("text"))).alias("text"),
        F.when(valid, product).alias("product"),
        *[F.when(~valid, F.col(c)).alias(c) for c in ("file_name", "line_no", "value")],
        "reason", F.coalesce("reason", F.lit(records.OK)).alias("outcome"),
    )
    path = os.path.join(folder, "lines")
    judged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    written = spark.read.parquet(path)
    docs = written.where(F.col("outcome") == F.lit(records.OK)).select(
        F.col("line_id").alias("doc_id"), "split", "label", "text", "product"
    )
    quarantine = written.where(F.col("outcome") != F.lit(records.OK)).select(*QUARANTINE_COLUMNS)
    return docs, quarantine


def assign_row_id(corpus: DataFrame) -> DataFrame:
    """A unique 64-bit id per row for inputs that carry no key.

    The ids are unique and increasing within a partition but neither
    consecutive nor stable across layouts.
    """
    return corpus.withColumn("row_id", F.monotonically_increasing_id())


def hash_bucket(column: str, buckets: int = 100, seed: int = 2018):
    """A number below ``buckets`` from the md5 of '<seed>:<value>'.

    The first eight hex digits of the digest, read as an unsigned integer, decide,
    so the number never depends on partitioning, row order or the run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(column).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def hash_split(doc_id, seed: int = 2018, train_percent: int = 70):
    """'fit' or 'validation' by the hash bucket of the key."""
    return F.when(hash_bucket(doc_id, 100, seed) < train_percent, F.lit("fit")).otherwise(F.lit("validation"))


def train_validation_split(train_corpus: DataFrame, seed: int = 2018, train_percent: int = 70,
                           method: str = "hash") -> DataFrame:
    """Add ``part`` ('fit' or 'validation') to the train documents.

    ``method='hash'`` (the default) decides by a seeded hash of the key, the same
    on every layout.  ``method='random'`` uses Spark's seeded ``randomSplit``,
    whose result depends on how the rows are partitioned.
    """
    if method == "hash":
        return train_corpus.withColumn("part", hash_split("doc_id", seed, train_percent))
    if method == "random":
        fit, valid = train_corpus.randomSplit([train_percent / 100, 1 - train_percent / 100], seed)
        return fit.withColumn("part", F.lit("fit")).unionByName(valid.withColumn("part", F.lit("validation")))
    raise ValueError(f"unknown split method {method!r}")


def preview(corpus: DataFrame, splits=("train", "test"), n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest doc_id per split, numbered from 1.

    Each split is a bounded top-n (per-partition top n, then one merge), so no
    task ever holds a whole split.
    """
    parts = [corpus.where(F.col("split") == s).orderBy("doc_id").limit(n) for s in splits]
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    from pyspark.sql import Window

    order = Window.partitionBy("split").orderBy("doc_id")
    return top.withColumn("n", F.row_number().over(order))
