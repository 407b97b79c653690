"""Where jobs put the tables they write.

Jobs write their quarantine tables, cleaned corpora, reports and streaming
checkpoints under the shared folder named by ``spark.checkpoint.dir``, which
on a cluster must be reachable from every executor.  A local session without
that setting gets a fresh temporary folder; a cluster session without it is an
error, since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="polarix-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_folder(spark), "polarix", f"{name}-{uuid.uuid4().hex}")


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several passes read to the shared folder, and return it as read from there."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def anything_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches a glob."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hadoop_path))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in a written folder (markers and hidden files skipped)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
