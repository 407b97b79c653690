"""Reading the landed tables and settling intermediate ones.

Intermediate results that are read more than once are written as Parquet under
the shared folder of the session, so that an executor lost later costs no
recomputation and every executor can read them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from polarix.sources.lines import table_path
from polarix.sources.workspace import new_folder


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


#: Deletes a job's shuffle files as it ends, not when the driver happens to collect its plan.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and return it as read from there.  The shuffle files go once it is written."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Apply a function to every Arrow batch of a DataFrame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from make(batch)

    return df.mapInArrow(run, schema)


def shuffle_width(spark: SparkSession) -> int:
    """The partition count the session uses for shuffles."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now: it does so once their plans are garbage,
    which a driver with free memory notices late."""
    spark.sparkContext._jvm.System.gc()
