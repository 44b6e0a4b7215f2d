"""Stream equals batch across several micro-batches and a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridlytics.operators.timeseries import window_agg
from gridlytics.plans import messages as plans
from gridlytics.schema import MESSAGE_SCHEMA
from gridlytics.sources.messages import decode_messages, read_topic_stream
from gridlytics.streaming import jobs
from gridlytics.streaming.enrich import PROCESSED_VALUE_SCHEMA, read_processed
from tests.oracle import _close, assert_same, normalise


@pytest.fixture(scope="module")
def landing(spark, small):
    """The small topic cut into four files by offset, landed in two rounds."""
    msgs = plans.raw_messages(spark, small)
    root = tempfile.mkdtemp(prefix="topic-")
    parts = msgs.withColumn("_part", F.pmod(F.col("offset"), F.lit(4))).cache()
    staged = []
    for p in range(4):
        path = os.path.join(root, "staged", f"part-{p}")
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return root, staged, msgs


def _land(spark, root, staged, which):
    for p in which:
        df = spark.read.parquet(staged[p])
        df.coalesce(1).write.mode("append").parquet(os.path.join(root, "topic"))


def _run_twice(spark, landing, start, name):
    root, staged, msgs = landing
    base = tempfile.mkdtemp(prefix=name + "-")
    topic = os.path.join(base, "topic")
    _land(spark, base, staged, [0, 1])
    src = read_topic_stream(spark, topic, max_files_per_trigger=1)
    start(src, f"{base}/out", f"{base}/ck").awaitTermination()
    _land(spark, base, staged, [2, 3])
    src = read_topic_stream(spark, topic, max_files_per_trigger=1)
    start(src, f"{base}/out", f"{base}/ck").awaitTermination()
    return base, msgs


def test_enrich_stream_equals_batch_across_restart(spark, landing):
    base, msgs = _run_twice(spark, landing, jobs.start_enrich, "enrich")
    got = read_processed(spark.read.parquet(f"{base}/out")).toPandas()
    want = plans.enriched_batch(msgs).toPandas()
    assert normalise(got) == normalise(want[got.columns])


def test_outlier_flags_do_not_depend_on_micro_batches(spark, landing, small):
    """Four micro-batches, each with messages older than ones already flagged, and a restart."""
    base, _ = _run_twice(spark, landing, jobs.start_outliers, "outliers")
    assert_same(jobs.current_outliers(spark, f"{base}/out"), small, plans.OUTLIER_MONITOR_SQL)


def test_processed_points_equal_batch_across_restart(spark, landing):
    base, msgs = _run_twice(spark, landing, jobs.start_processed_points, "ppoints")
    got = jobs.current_processed_points(spark, f"{base}/out").toPandas()
    once = tempfile.mkdtemp(prefix="ppoints-once-")
    _land(spark, once, landing[1], [0, 1, 2, 3])
    jobs.start_processed_points(read_topic_stream(spark, os.path.join(once, "topic")),
                                f"{once}/out", f"{once}/ck").awaitTermination()
    want = jobs.current_processed_points(spark, f"{once}/out").toPandas()
    assert normalise(got) == normalise(want[got.columns])


def test_raw_points_equal_one_merge_across_restart(spark, landing, small):
    base, _ = _run_twice(spark, landing, jobs.start_raw_points, "rpoints")
    assert_same(jobs.current_raw_points(spark, f"{base}/out"), small, plans.RAW_POINTS_INGEST_SQL)


def test_running_counts_equal_batch_across_restart(spark, landing):
    base, msgs = _run_twice(spark, landing, jobs.start_temperature_counts, "tcounts")
    got = jobs.latest_in_log(spark.read.parquet(f"{base}/out"), ["Temperature"]).toPandas()
    from gridlytics.sources.messages import decode_messages
    want = jobs.temperature_counts(decode_messages(msgs, keep=())).toPandas()
    assert normalise(got) == normalise(want[got.columns])


def test_watermark_dedup_drops_repeats_and_late_messages(spark, tmp_path):
    import datetime as dt
    import json
    from gridlytics.schema import MESSAGE_SCHEMA

    def msg(offset, when, zone1, sent):
        # Made-up readings for the test.
        value = {"Datetime": f"{when.month}/{when.day}/{when.year} {when.hour}:{when.minute:02d}",
                 "PowerConsumption_Zone1": str(zone1), "Meter": "7", "Site": "S"}
        return (None, json.dumps(value).encode(), "t", 0, offset, sent, 0)

    t0 = dt.datetime(2017, 5, 1, 12, 0)
    first = [msg(0, t0, 1.0, t0), msg(1, t0, 1.0, t0), msg(2, t0 + dt.timedelta(days=2), 2.0, t0)]
    second = [msg(3, t0 + dt.timedelta(days=2), 2.0, t0), msg(4, t0 - dt.timedelta(days=1), 3.0, t0),
              msg(5, t0 + dt.timedelta(days=2, hours=1), 4.0, t0)]
    topic = tmp_path / "topic"
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(topic))
        src = read_topic_stream(spark, str(topic), max_files_per_trigger=1)
        jobs.start_late_dedup(src, str(tmp_path / "out"), str(tmp_path / "ck"), delay="6 hours").awaitTermination()
    got = sorted(r["PowerConsumption_Zone1"] for r in spark.read.parquet(str(tmp_path / "out")).collect())
    # The repeat of 1.0 and of 2.0 collapse; 3.0 is a day behind the watermark and is dropped.
    assert got == [1.0, 2.0, 4.0]


def test_compacted_update_log_gives_the_same_result(spark, landing, tmp_path):
    base, msgs = _run_twice(spark, landing, jobs.start_temperature_counts, "tcompact")
    log = spark.read.parquet(f"{base}/out")
    last = jobs.compact_update_log(spark, f"{base}/out", ["Temperature"], str(tmp_path / "snapshot"))
    snap = spark.read.parquet(str(tmp_path / "snapshot"))
    assert last == log.agg(F.max("batch_id")).collect()[0][0]
    got = jobs.latest_in_log(snap, ["Temperature"]).toPandas()
    want = jobs.latest_in_log(log, ["Temperature"]).toPandas()
    assert normalise(got) == normalise(want[got.columns])


@pytest.mark.parametrize("agg", ["avg", "sum", "min", "max", "last"])
def test_windows_of_a_watermarked_stream_come_once_and_equal_the_batch(spark, tmp_path, agg):
    """Made-up points arrive in order over three files; the last file closes the windows before it."""
    start = dt.datetime(2017, 5, 1)
    rows = [("m", f"S{i % 2}", i % 2, "load", start + dt.timedelta(minutes=10 * i), float(i * i % 17)) for i in range(600)]
    schema = "measurement string, site string, meter_id long, field string, ts timestamp, value double"
    for part in range(3):
        spark.createDataFrame(rows[200 * part:200 * (part + 1)], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "points"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "points")).withWatermark("ts", "1 hour")
        (window_agg(stream, "12 hours", agg).writeStream.outputMode("append").option("checkpointLocation", str(tmp_path / "checkpoint"))
         .trigger(availableNow=True).format("parquet").start(str(tmp_path / "out")).awaitTermination())
    got = spark.read.parquet(str(tmp_path / "out")).toPandas()
    closed = rows[-1][4] - dt.timedelta(hours=1)
    want = window_agg(spark.createDataFrame(rows, schema), "12 hours", agg).where(F.col("window_end") <= F.lit(closed.isoformat()).cast("timestamp"))
    assert len(got) == 2 * 8 and normalise(got) == normalise(want.toPandas()[got.columns])


RESULTS = {
    "raw documents": (jobs.start_raw_documents, lambda spark, out: spark.read.schema("partition int, offset long, document string").json(out)),
    "processed documents": (jobs.start_processed_documents, lambda spark, out: spark.read.schema(PROCESSED_VALUE_SCHEMA).json(out)),
    "diffuse counts": (jobs.start_diffuse_counts, lambda spark, out: jobs.latest_in_log(spark.read.parquet(out), [])),
    "running description": (jobs.start_running_describe, lambda spark, out: jobs.describe_columns(jobs.latest_in_log(spark.read.parquet(out), []))),
    "count-min totals": (jobs.start_count_min, lambda spark, out: jobs.latest_in_log(spark.read.parquet(out), ["key"]).select("key", "true_total")),
    "hourly means": (jobs.start_window_means, lambda spark, out: jobs.latest_in_log(spark.read.parquet(out), ["Meter", "field", "window_start"])),
}


@pytest.mark.parametrize("name", sorted(RESULTS))
def test_a_restart_gives_the_values_of_one_run(spark, landing, tmp_path, name):
    start, result = RESULTS[name]
    base, _ = _run_twice(spark, landing, start, "restart")
    _land(spark, str(tmp_path), landing[1], [0, 1, 2, 3])
    start(read_topic_stream(spark, str(tmp_path / "topic")), str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    got, want = result(spark, f"{base}/out").toPandas(), result(spark, str(tmp_path / "out")).toPandas()
    rows, same = normalise(got), normalise(want[got.columns])
    assert len(rows) and len(rows) == len(same) and all(map(_close, rows, same))


def test_console_takes_every_row_of_a_stream(spark, landing):
    source = read_topic_stream(spark, landing[1][0])
    query = jobs.start_console(source.select("partition", "offset"), every="1 second")
    query.processAllAvailable()
    progress = query.recentProgress
    query.stop()
    assert "Console" in progress[0]["sink"]["description"]
    assert sum(p["numInputRows"] for p in progress) == spark.read.parquet(landing[1][0]).count()


def test_quarantine_takes_each_broken_message_once(spark, tmp_path):
    for offset, value in enumerate([b'{"Meter": "1"}', b'{"Meter": "1', b"[1]"]):  # made up for the test
        row = (None, value, "t", 0, offset, dt.datetime(2017, 5, 1), 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        source = read_topic_stream(spark, str(tmp_path / "topic"))
        jobs.start_quarantine(source, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2]
