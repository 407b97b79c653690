"""Landed review lines: the raw input of every job.

Lines land as Parquet tables with one row per raw line.  The labelled files
become ``train_lines`` and ``test_lines`` (``line_id, file_name, line_no,
value``); the stream lands in ``incoming_lines`` (``event_id, value,
event_time, arrival_time``).  Every read uses an explicit schema, so a changed
file never silently changes a column type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polarix.sources.workspace import anything_matches

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

TRAIN = "train"
TEST = "test"

TRAIN_TABLE = "train_lines"
TEST_TABLE = "test_lines"
INCOMING_TABLE = "incoming_lines"


def table_path(folder: str, table: str) -> str:
    """Location of a landed table inside a folder of Parquet tables."""
    return os.path.join(folder, f"{table}.parquet")


def read_lines(spark: SparkSession, path: str, split: str) -> DataFrame:
    """One landed labelled-line table, tagged with its split."""
    return spark.read.schema(LINE_SCHEMA).parquet(path).withColumn("split", F.lit(split))


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, TRAIN_TABLE), TRAIN)


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, TEST_TABLE), TEST)


def read_text_lines(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Text files, plain or compressed, as landed lines: a file, or all files under a folder.

    Lines end at line feeds only.  Text files carry no key, so each line gets a generated 64-bit id and
    equal lines stay apart; the line's position in its file is not tracked.
    """
    return (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value"),
        )
        .withColumn("split", F.lit(split))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id.

    Re-landed chunks repeat a row exactly, so any copy is the line.  The
    deduplication aggregates map-side first, so even a line id repeated across a
    third of the input reaches its reducer at most once per map task.  Line ids
    of the train and test tables never overlap, so keying on the split as well
    changes nothing but lets a filter on the split reach the scan: a job over
    one split never reads the other table.
    """
    return lines.dropDuplicates(["line_id", "split"])


def read_incoming_stream(spark: SparkSession, folder: str, table: str = INCOMING_TABLE,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The incoming-message table of a folder as a file stream.

    The table is a Parquet file or a folder of them.  The source watches every entry named like
    the table, so files landed later, beside or inside it, arrive as new micro-batches.
    """
    pattern = os.path.join(folder, f"{table}*.parquet")
    if not anything_matches(spark, pattern):
        raise FileNotFoundError(f"no table {pattern}")
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
