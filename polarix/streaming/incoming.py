"""Incoming review messages: clean, score and evaluate them as they arrive.

The stream is read with Structured Streaming and parsed with the same column
expressions as the batch jobs.  Lateness of ``event_time`` never drops a
message, and nothing assumes the messages arrive in order.

Redeliveries are exact copies of a message, so a copy carries the same
``event_id`` and the same ``arrival_time`` as the original.  Outputs are
partitioned by batch and by arrival day; each micro-batch drops repeats within
itself and then anti-joins its ids with the ids earlier batches wrote for the
arrival days and arrival-time range it touches.  Partition pruning and Parquet
row-group statistics keep that lookup to a narrow slice of one id column; it
needs no streaming state that grows with the stream and stays exact however far
out of order a copy arrives.

Each micro-batch is written by ``foreachBatch`` into a folder named after its
batch id, replacing whatever an interrupted attempt left there.  A restart from
the checkpoint replays the unfinished batch under the same id, so outputs have
neither gaps nor duplicates.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarix.functions import records
from polarix.functions.text import normalize
from polarix.operators import features as fx
from polarix.operators import metrics, models
from polarix.plans.common import COUNTS, Featurizer, documents, persisted
from polarix.sources import lines as src
from polarix.sources.workspace import anything_matches, new_folder, path_exists

def parse_events(events: DataFrame) -> DataFrame:
    """Quote-aware parse of each message: label (null when unlabelled), normalised text, reason.

    An empty label marks a message that is not labelled yet; any other label
    must read as 1 or 2, else the message is rejected as 'bad_label'.
    """
    parsed = events.withColumns(records.csv_columns(records.strip_line(F.col("value"))))
    blank = records.is_blank(F.col("label_raw"))
    reason = (
        F.when(F.col("status") != F.lit(records.OK), F.col("status"))
        .when(~blank & ~records.is_valid_label(F.col("label_raw")), F.lit(records.BAD_LABEL))
    )
    return parsed.select(
        "event_id",
        "value",
        F.when(~blank, records.encode_label(F.col("label_raw"))).alias("label"),
        normalize(F.coalesce(F.col("text"), F.lit(""))).alias("text"),
        "event_time",
        "arrival_time",
        reason.alias("reason"),
    )


def utc_day(time: str) -> F.Column:
    """Calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def clean_events(events: DataFrame) -> DataFrame:
    return parse_events(events).withColumn("arrival_day", utc_day("arrival_time").cast("string"))


def _previous_ids(spark: SparkSession, tables: list[str], batch_id: int, days: list[str],
                  first: int, last: int) -> DataFrame | None:
    """Ids that earlier batches wrote for the given arrival days and time range (microseconds)."""
    seen = None
    for table in tables:
        try:
            written = spark.read.parquet(table)
        except Exception as err:  # nothing written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                continue
            raise
        ids = written.where(
            (F.col("batch_id") < batch_id)
            & F.col("arrival_day").isin(days)
            & F.col("arrival_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        ).select("event_id")
        seen = ids if seen is None else seen.unionByName(ids)
    return seen


def fresh_messages(spark: SparkSession, batch: DataFrame, batch_id: int, tables: list[str]) -> DataFrame:
    """The messages of a micro-batch that no earlier batch has written."""
    unique = batch.dropDuplicates(["event_id"])
    arrival = F.unix_micros("arrival_time")
    span = unique.groupBy("arrival_day").agg(F.min(arrival).alias("a"), F.max(arrival).alias("b")).collect()
    if not span:
        return unique
    days = [r["arrival_day"] for r in span]
    seen = _previous_ids(spark, tables, batch_id, days, min(r["a"] for r in span), max(r["b"] for r in span))
    return unique if seen is None else unique.join(seen, "event_id", "left_anti")


@dataclass
class StreamOutputs:
    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")


# Messages per write task.  Each task writes one range of arrival times, so it touches few days and
# the number of files per batch stays small.
MESSAGES_PER_TASK = 100_000


def _by_arrival(df: DataFrame, rows: int) -> DataFrame:
    tasks = -(-rows // MESSAGES_PER_TASK)
    return df.repartitionByRange(tasks, "arrival_time", "event_id") if tasks > 1 else df.coalesce(1)


def _overwrite(df: DataFrame, table: str, batch_id: int, rows: int | None = None) -> None:
    writer = (_by_arrival(df, rows) if rows is not None else df).write.mode("overwrite")
    if rows is not None:
        writer = writer.partitionBy("arrival_day")
    writer.parquet(os.path.join(table, f"batch_id={batch_id}"))


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table written batch by batch, without its batch folder column."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    try:
        return spark.read.parquet(table).select(*cols)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


CLEAN_SCHEMA = "event_id bigint, label double, text string, event_time timestamp, arrival_time timestamp"
QUARANTINE_SCHEMA = "event_id bigint, value string, reason string, arrival_time timestamp"
SCORE_SCHEMA = "event_id bigint, margin double, probability double, prediction double"
AREA_SCHEMA = "metric string, value double, docs bigint, positives bigint"


def run_ingest(spark: SparkSession, events: DataFrame, out: StreamOutputs, trigger: dict | None = None):
    """Append clean messages to ``clean`` and rejected ones to ``quarantine``."""
    clean_table, quarantine_table = out.path("clean"), out.path("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_messages(spark, batch, batch_id, [clean_table, quarantine_table])
        with persisted(fresh, StorageLevel.MEMORY_AND_DISK) as b:
            rows = b.count()
            clean_cols = [c.split(" ")[0] for c in CLEAN_SCHEMA.split(", ")] + ["arrival_day"]
            _overwrite(b.where(F.col("reason").isNull()).select(*clean_cols), clean_table, batch_id, rows)
            _overwrite(b.where(F.col("reason").isNotNull()).select("event_id", "value", "reason", "arrival_time", "arrival_day"),
                       quarantine_table, batch_id, rows)

    query = (
        clean_events(events).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query


REJECTED_SCHEMA = "event_id bigint, reason string, arrival_day date, deliveries bigint"


def run_quarantine_counts(spark: SparkSession, events: DataFrame, out: StreamOutputs, trigger: dict | None = None):
    """Append each micro-batch's rejected messages with their number of deliveries to ``rejected``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("event_id", "reason", "arrival_day").agg(F.count("*").alias("deliveries"))
        _overwrite(counted, out.path("rejected"), batch_id)

    rejected = parse_events(events).where(F.col("reason").isNotNull())
    return (
        rejected.select("event_id", "reason", utc_day("arrival_time").alias("arrival_day"))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def quarantine_summary(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """Rejected messages and their deliveries so far, per reason and arrival day."""
    per_message = read_table(spark, out.path("rejected"), REJECTED_SCHEMA).groupBy("reason", "arrival_day", "event_id").agg(
        F.sum("deliveries").alias("deliveries"))
    return per_message.groupBy("reason", "arrival_day").agg(F.count("*").alias("messages"), F.sum("deliveries").alias("deliveries"))


class IncomingScorer:
    """The count-feature Bayes model fitted once on the training lines."""

    def __init__(self, spark: SparkSession, folder: str):
        docs = documents(spark, folder, splits=(src.TRAIN,))
        with persisted(docs.select("doc_id", "label", "filtered")) as train:
            self.features = Featurizer(COUNTS, train)
            self.model = models.fit_bayes(self.features.transform(train))

    def score(self, events: DataFrame) -> DataFrame:
        docs = fx.add_filtered(events)
        return models.score_bayes(self.model, self.features.transform(docs))


def run_scoring(spark: SparkSession, events: DataFrame, scorer: IncomingScorer, out: StreamOutputs,
                trigger: dict | None = None, running_areas: bool = False):
    """Score every kept message; optionally keep the areas over labelled ones up to date.

    Each batch appends its scores and, for labelled messages, its score points
    (rounded margin with positive and negative counts).  The areas are then
    recomputed from all points so far: one row per distinct score, not per
    message.
    """
    scores_table, points_table, areas_table = out.path("scores"), out.path("points"), out.path("areas")
    kept = clean_events(events).where(F.col("reason").isNull())
    scored = scorer.score(kept)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_messages(spark, batch, batch_id, [scores_table])
        cols = ["event_id", "label", "margin", "probability", "prediction", "arrival_time", "arrival_day"]
        with persisted(fresh.select(*cols)) as b:
            _overwrite(b.drop("label"), scores_table, batch_id, b.count())
            if running_areas:
                labelled = b.where(F.col("label").isNotNull())
                points = metrics.score_points(labelled, metrics.rounded("margin"), "label")
                with persisted(merge_points(spark, points_table, batch_id, points)) as merged:
                    _overwrite(merged, points_table, batch_id)
                    _overwrite(area_rows(spark, merged), areas_table, batch_id)

    query = (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query


DAY_SCHEMA = ("event_day date, events bigint, good bigint, words bigint, known bigint, labelled bigint, labelled_good bigint, "
              "right bigint")


def run_daily_quality(spark: SparkSession, events: DataFrame, scorer: IncomingScorer, out: StreamOutputs, trigger: dict | None = None):
    """Append each micro-batch's counts per event day to ``days``, and the ids counted to ``counted``."""
    counted_table = out.path("counted")
    scored = scorer.score(clean_events(events).where(F.col("reason").isNull())).select(
        "event_id", "arrival_time", "arrival_day", utc_day("event_time").alias("event_day"), "label", "prediction",
        F.size("filtered").alias("words"), fx.vector_sum("features").alias("known"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(fresh_messages(spark, batch, batch_id, [counted_table])) as b:
            _overwrite(b.select("event_id", "arrival_time", "arrival_day"), counted_table, batch_id, b.count())
            days = b.groupBy("event_day").agg(
                F.count("*").alias("events"), F.count_if(F.col("prediction") == 1).alias("good"), F.sum("words").alias("words"),
                F.sum("known").cast("bigint").alias("known"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("labelled_good"),
                F.count_if(F.col("label") == F.col("prediction")).alias("right"))
            _overwrite(days, out.path("days"), batch_id)

    return (
        scored.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", out.checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def daily_quality(spark: SparkSession, out: StreamOutputs) -> DataFrame:
    """The days so far; messages without an event time share a row with a null day."""
    names = ("events", "good", "words", "known", "labelled", "labelled_good", "right")
    days = read_table(spark, out.path("days"), DAY_SCHEMA).groupBy("event_day").agg(*(F.sum(c).alias(c) for c in names))
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return days.select("event_day", "events", share("good", "events").alias("predicted_good"), share("known", "words").alias("coverage"), "labelled",
                       share("labelled_good", "labelled").alias("labelled_good"), share("right", "labelled").alias("accuracy"))


def _previous_batch(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """Folder of the latest batch before ``batch_id`` in a batch-partitioned table."""
    if not path_exists(spark, table):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    earlier = [i for i in ids if i < batch_id]
    return os.path.join(table, f"batch_id={max(earlier)}") if earlier else None


def merge_points(spark: SparkSession, points_table: str, batch_id: int, points: DataFrame) -> DataFrame:
    """All score points so far: the previous batch's merged points plus this batch's.

    Each batch folder holds the compacted points up to that batch, so a batch
    reads one folder (one row per distinct score) instead of every batch.
    """
    previous = _previous_batch(spark, points_table, batch_id)
    if previous is not None:
        points = spark.read.parquet(previous).select(metrics.SCORE, metrics.POS, metrics.NEG).unionByName(points)
    return points.groupBy(metrics.SCORE).agg(F.sum(metrics.POS).alias(metrics.POS), F.sum(metrics.NEG).alias(metrics.NEG))


def area_rows(spark: SparkSession, points: DataFrame) -> DataFrame:
    """PR and ROC rows over merged score points (zeros before any labelled message)."""
    out = metrics.areas_from_points(points)
    pr = out.select(F.lit("pr").alias("metric"), F.col("pr").alias("value"), "docs", "positives")
    auc = out.select(F.lit("auc").alias("metric"), F.col("auc").alias("value"), "docs", "positives")
    empty = spark.createDataFrame([("pr", 0.0, 0, 0), ("auc", 0.0, 0, 0)], AREA_SCHEMA)
    return pr.unionByName(auc) if points.limit(1).count() else empty


def latest_areas(spark: SparkSession, areas_table: str) -> DataFrame:
    """The areas row pair of the most recent batch."""
    if not anything_matches(spark, os.path.join(areas_table, "batch_id=*")):  # no batch written yet
        return spark.createDataFrame([("pr", 0.0, 0, 0), ("auc", 0.0, 0, 0)], AREA_SCHEMA)
    table = spark.read.parquet(areas_table)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).select("metric", "value", "docs", "positives")


def stream_ingest_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the folder's incoming messages; return the clean table."""
    out = StreamOutputs(new_folder(spark, "incoming"))
    run_ingest(spark, src.read_incoming_stream(spark, folder), out).awaitTermination()
    return read_table(spark, out.path("clean"), CLEAN_SCHEMA)


def stream_score_incoming(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's incoming messages as a stream with the count-feature Bayes model."""
    out = StreamOutputs(new_folder(spark, "scores"))
    scorer = IncomingScorer(spark, folder)
    run_scoring(spark, src.read_incoming_stream(spark, folder), scorer, out).awaitTermination()
    return read_table(spark, out.path("scores"), SCORE_SCHEMA)


def stream_running_areas(spark: SparkSession, folder: str) -> DataFrame:
    """PR and ROC areas over the labelled incoming messages, as of the end of the stream."""
    out = StreamOutputs(new_folder(spark, "areas"))
    scorer = IncomingScorer(spark, folder)
    run_scoring(spark, src.read_incoming_stream(spark, folder), scorer, out, running_areas=True).awaitTermination()
    return latest_areas(spark, out.path("areas"))


def stream_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected incoming messages per reason and arrival day: the health report of the stream."""
    out = StreamOutputs(new_folder(spark, "rejected"))
    run_quarantine_counts(spark, src.read_incoming_stream(spark, folder), out).awaitTermination()
    return quarantine_summary(spark, out)


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, what the incoming messages are like and how well the Bayes model answers them: a
    fall in coverage or accuracy says that it needs retraining."""
    out = StreamOutputs(new_folder(spark, "daily-quality"))
    scorer = IncomingScorer(spark, folder)
    run_daily_quality(spark, src.read_incoming_stream(spark, folder), scorer, out).awaitTermination()
    return daily_quality(spark, out)
