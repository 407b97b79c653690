"""The incoming stream: parsing, redeliveries, quarantine and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from polarix.sources import lines as src
from polarix.streaming import incoming as inc


def land_chunks(source: str, folder: str, parts: list[int]) -> None:
    """Write the rows of ``source`` as consecutive files of the given sizes."""
    table = pq.read_table(source)
    start = 0
    for i, n in enumerate(parts):
        pq.write_table(table.slice(start, n), os.path.join(folder, f"incoming_lines-{i:03d}.parquet"))
        start += n


def expected_clean(spark, source: str):
    static = spark.read.schema(src.EVENT_SCHEMA).parquet(source).dropDuplicates(["event_id"])
    return inc.parse_events(static)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_ingest_survives_restart_without_loss_or_duplicates(spark, data_dir, scale):
    source = os.path.join(data_dir, scale, "incoming_lines.parquet")
    rows = pq.read_metadata(source).num_rows
    parts = [rows // 4, rows // 4, rows // 4, rows - 3 * (rows // 4)]
    landing = tempfile.mkdtemp(prefix="incoming-")
    land_chunks(source, landing, parts[:2])
    out = inc.StreamOutputs(tempfile.mkdtemp(prefix="stream-out-"))
    stream = src.read_incoming_stream(spark, landing, max_files_per_trigger=1)
    inc.run_ingest(spark, stream, out).awaitTermination()
    first = inc.read_table(spark, out.path("clean"), inc.CLEAN_SCHEMA).count()
    assert first > 0
    # More files land; the job restarts from its checkpoint.
    land_chunks(source, landing, parts)
    stream = src.read_incoming_stream(spark, landing, max_files_per_trigger=1)
    inc.run_ingest(spark, stream, out).awaitTermination()
    clean = inc.read_table(spark, out.path("clean"), inc.CLEAN_SCHEMA)
    want = expected_clean(spark, source)
    assert clean.count() == clean.select("event_id").distinct().count()
    got = {tuple(r) for r in clean.collect()}
    expect = {tuple(r) for r in want.where(F.col("reason").isNull()).select(*clean.columns).collect()}
    assert got == expect
    quarantined = inc.read_table(spark, out.path("quarantine"), inc.QUARANTINE_SCHEMA)
    assert quarantined.count() == want.where(F.col("reason").isNotNull()).count()


def test_unlabelled_messages_are_kept_with_null_label(spark):
    rows = [(1, ',t,"no label yet"', None), (2, '"2","t","good"', None), (3, '"two","t","x"', None),
            (4, '"1","t"', None), (1, ',t,"no label yet"', None)]
    df = spark.createDataFrame(rows, "event_id long, value string, event_time timestamp").withColumn(
        "arrival_time", F.lit("2026-03-01 00:00:00").cast("timestamp")
    )
    parsed = {r["event_id"]: (r["label"], r["reason"]) for r in inc.parse_events(df).collect()}
    assert parsed[1] == (None, None)
    assert parsed[2] == (1.0, None)
    assert parsed[3] == (None, "bad_label")
    assert parsed[4][1] == "too_few_fields"


def test_scores_and_running_areas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    scores = inc.stream_score_incoming(spark, folder)
    assert scores.count() == scores.select("event_id").distinct().count()
    areas = {r["metric"]: r for r in inc.stream_running_areas(spark, folder).collect()}
    assert set(areas) == {"pr", "auc"}
    assert 0.0 <= areas["pr"]["value"] <= 1.0 and areas["auc"]["docs"] > 0


def test_running_areas_over_several_batches_and_a_restart(spark, data_dir):
    from polarix.operators import metrics

    folder = os.path.join(data_dir, "sf0.001")
    source = os.path.join(folder, "incoming_lines.parquet")
    rows = pq.read_metadata(source).num_rows
    parts = [rows // 4, rows // 4, rows // 4, rows - 3 * (rows // 4)]
    landing = tempfile.mkdtemp(prefix="incoming-")
    out = inc.StreamOutputs(tempfile.mkdtemp(prefix="areas-out-"))
    scorer = inc.IncomingScorer(spark, folder)
    land_chunks(source, landing, parts[:2])
    stream = src.read_incoming_stream(spark, landing, max_files_per_trigger=1)
    inc.run_scoring(spark, stream, scorer, out, running_areas=True).awaitTermination()
    land_chunks(source, landing, parts)
    stream = src.read_incoming_stream(spark, landing, max_files_per_trigger=1)
    inc.run_scoring(spark, stream, scorer, out, running_areas=True).awaitTermination()
    got = {r["metric"]: r for r in inc.latest_areas(spark, out.path("areas")).collect()}
    clean = expected_clean(spark, source).where(F.col("reason").isNull())
    scored = scorer.score(clean).where(F.col("label").isNotNull())
    want = metrics.areas(scored.withColumn("s", metrics.rounded("margin")), "s").first()
    assert got["auc"]["docs"] == want["docs"] and got["pr"]["positives"] == want["positives"]
    assert got["pr"]["value"] == pytest.approx(want["pr"], abs=1e-12)
    assert got["auc"]["value"] == pytest.approx(want["auc"], abs=1e-12)


def test_table_may_be_a_folder_that_grows(spark, data_dir, tmp_path):
    source = os.path.join(data_dir, "sf0.001", "incoming_lines.parquet")
    table = tmp_path / "incoming_lines.parquet"
    table.mkdir()
    rows = pq.read_table(source)
    pq.write_table(rows.slice(0, 30), table / "part-0.parquet")
    out = inc.StreamOutputs(tempfile.mkdtemp(prefix="polarix-tests-"))
    for start in (30, 40):
        inc.run_ingest(spark, src.read_incoming_stream(spark, str(tmp_path)), out).awaitTermination()
        if start == 30:
            pq.write_table(rows.slice(30), table / "part-1.parquet")
    clean = inc.read_table(spark, out.path("clean"), inc.CLEAN_SCHEMA)
    want = expected_clean(spark, source).where("reason is null")
    assert {r["event_id"] for r in clean.collect()} == {r["event_id"] for r in want.collect()}


def test_missing_stream_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        src.read_incoming_stream(spark, str(tmp_path))


def test_quarantine_summary_over_a_restart_in_any_time_zone(spark, data_dir):
    source = os.path.join(data_dir, "odd", "incoming_lines.parquet")
    rows = pq.read_metadata(source).num_rows
    landing = tempfile.mkdtemp(prefix="incoming-")
    out = inc.StreamOutputs(tempfile.mkdtemp(prefix="rejected-out-"))
    for parts, zone in (([rows // 2], "UTC"), ([rows // 2, rows - rows // 2], "Asia/Tokyo")):
        land_chunks(source, landing, parts)
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            inc.run_quarantine_counts(spark, src.read_incoming_stream(spark, landing, max_files_per_trigger=1), out).awaitTermination()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    judged = inc.parse_events(spark.read.schema(src.EVENT_SCHEMA).parquet(source)).where("reason is not null")
    want = judged.groupBy("reason", F.to_date("arrival_time").alias("arrival_day")).agg(
        F.count_distinct("event_id").alias("messages"), F.count("*").alias("deliveries"))
    got = {tuple(r) for r in inc.quarantine_summary(spark, out).collect()}
    assert got and got == {tuple(r) for r in want.collect()}


def test_daily_quality_over_a_restart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    source = os.path.join(data_dir, "odd", "incoming_lines.parquet")
    rows = pq.read_metadata(source).num_rows
    landing = tempfile.mkdtemp(prefix="incoming-")
    out = inc.StreamOutputs(tempfile.mkdtemp(prefix="daily-out-"))
    scorer = inc.IncomingScorer(spark, folder)
    for parts in ([rows // 2], [rows // 2, rows - rows // 2]):
        land_chunks(source, landing, parts)
        inc.run_daily_quality(spark, src.read_incoming_stream(spark, landing, max_files_per_trigger=1), scorer, out).awaitTermination()
    known = set(scorer.features.names)
    want = {}
    for r in scorer.score(expected_clean(spark, source).where("reason is null")).select("event_time", "label", "prediction", "filtered").collect():
        want.setdefault(r["event_time"] and r["event_time"].date(), []).append(r)
    got = {r["event_day"]: tuple(r[1:]) for r in inc.daily_quality(spark, out).collect()}
    assert got.keys() == want.keys()
    share = lambda found: sum(found) / len(found) if found else None
    for day, found in want.items():
        labelled = [r for r in found if r["label"] is not None]
        expect = (len(found), share([r["prediction"] for r in found]), share([w in known for r in found for w in r["filtered"]]), len(labelled),
                  share([r["label"] for r in labelled]), share([r["label"] == r["prediction"] for r in labelled]))
        assert got[day] == pytest.approx(expect)


def test_large_batches_are_written_in_ranges_of_arrival(spark, tmp_path, monkeypatch):
    """No task writes a whole batch, and each file holds one range of arrival times.  Made-up messages of two days."""
    monkeypatch.setattr(inc, "MESSAGES_PER_TASK", 100)
    rows = spark.range(1000).select(
        F.col("id").alias("event_id"), F.timestamp_seconds(F.col("id") * 7919 % 1000 * 170).alias("arrival_time"))
    rows = rows.withColumn("arrival_day", inc.utc_day("arrival_time").cast("string")).repartition(6)
    inc._overwrite(rows, str(tmp_path), 0, 1000)
    written = spark.read.parquet(str(tmp_path)).groupBy(F.input_file_name().alias("file")).agg(
        F.min("arrival_time").alias("a"), F.max("arrival_time").alias("b"), F.count("*").alias("n")).orderBy("a").collect()
    assert sum(r["n"] for r in written) == 1000 and max(r["n"] for r in written) <= 200
    assert all(r["b"] < s["a"] for r, s in zip(written, written[1:]))
