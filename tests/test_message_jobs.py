"""Topic jobs (batch and streaming) against the same results stated in DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from gridlytics.plans import messages
from tests.oracle import assert_same, duck_rows

CASES = {
    "message_validation_report": (messages.message_validation_report, messages.MESSAGE_VALIDATION_REPORT_SQL),
    "stream_enrich": (messages.stream_enrich, messages.STREAM_ENRICH_SQL),
    "processed_documents_ingest": (messages.processed_documents_ingest, messages.PROCESSED_DOCUMENTS_INGEST_SQL),
    "raw_documents_ingest": (messages.raw_documents_ingest, messages.RAW_DOCUMENTS_INGEST_SQL),
    "raw_points_ingest": (messages.raw_points_ingest, messages.RAW_POINTS_INGEST_SQL),
    "processed_points_ingest": (messages.processed_points_ingest, messages.PROCESSED_POINTS_INGEST_SQL),
    "temperature_count_stream": (messages.temperature_count_stream, messages.TEMPERATURE_COUNT_STREAM_SQL),
    "diffuse_class_monitor": (messages.diffuse_class_monitor, messages.DIFFUSE_CLASS_MONITOR_SQL),
    "outlier_monitor": (messages.outlier_monitor, messages.OUTLIER_MONITOR_SQL),
    "stream_window_mean": (messages.stream_window_mean, messages.STREAM_WINDOW_MEAN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_topic_job_matches_sql(spark, medium, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium), medium, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_topic_job_matches_sql_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def test_count_min_monitor_laws(spark, medium):
    got = {r["key"]: (r["true_total"], r["estimate"]) for r in messages.count_min_monitor(spark, medium).collect()}
    _, want = duck_rows(medium, messages.COUNT_MIN_TRUE_TOTALS_SQL)
    want = dict(want)
    assert set(got) == set(want)
    for key, (true, est) in got.items():
        assert true == want[key]
        others = sum(abs(t) for k, (t, _e) in got.items() if k != key)
        assert abs(est - true) <= others
        if all(t >= 0 for t, _e in got.values()):
            assert est >= true


def test_running_describe_monitor(spark, medium):
    row = messages.running_describe_monitor(spark, medium).collect()[0]
    vals = sorted(r["v"] for r in messages.decoded_messages(spark, medium)
                  .select(F.col("PowerConsumption_Zone1").alias("v")).where("v is not null").collect())
    n = len(vals)
    assert row["count"] == n
    assert row["min"] == vals[0] and row["max"] == vals[-1]
    mean = sum(vals) / n
    assert abs(row["mean"] - mean) <= 1e-9 * abs(mean)
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        rank = sum(1 for v in vals if v <= row[name])
        assert abs(rank - q * n) <= 0.01 * n + 1


def test_late_message_dedup_drops_only_repeats_and_late(spark, medium):
    out = messages.late_message_dedup(spark, medium)
    decoded = messages.decoded_messages(spark, medium).where("ts is not null")
    payload = messages.PAYLOAD + ["ts"]
    assert out.count() <= decoded.select(*payload).distinct().count()
    assert out.select(*payload).distinct().count() == out.count()


def test_point_ingest_quarantines_messages_without_meter_or_time(spark, medium):
    import os
    from gridlytics.session import run_dir
    from gridlytics.sources.messages import read_topic_stream
    from gridlytics.streaming import jobs
    base = run_dir(spark, "quarantine-check")
    src = read_topic_stream(spark, f"{medium}/{{raw_messages.parquet}}")
    jobs.start_raw_points(src, f"{base}/out", f"{base}/ck", quarantine_path=f"{base}/q").awaitTermination()
    got = spark.read.parquet(f"{base}/q")
    _, want_bad = duck_rows(medium, "WITH" + messages.DECODED_SQL_VIEW +
                            "SELECT count(*) FROM decoded WHERE Meter IS NULL OR ts IS NULL")
    _, want_json = duck_rows(medium, "WITH" + messages.DECODED_SQL_VIEW +
                             "SELECT count(*) FROM msg WHERE NOT coalesce(json_type(TRY_CAST(s AS JSON)) = 'OBJECT', false)")
    counts = {r["problem"]: r["count"] for r in got.groupBy("problem").count().collect()}
    assert counts.get("not_json", 0) == want_json[0][0]
    assert counts.get("no_meter_or_time", 0) == want_bad[0][0]
    assert os.path.basename(base)


def test_topic_streams_read_a_table_stored_as_a_folder_of_parts(spark, small, tmp_path):
    spark.read.parquet(f"{small}/raw_messages.parquet").repartition(4).write.parquet(f"{tmp_path}/raw_messages.parquet")
    for job in (messages.raw_documents_ingest, messages.stream_enrich, messages.raw_points_ingest):
        one, parts = job(spark, small), job(spark, str(tmp_path))
        assert one.count() > 0 and one.exceptAll(parts).count() == 0 and parts.exceptAll(one).count() == 0


def test_only_single_json_objects_pass(spark):
    from pyspark.sql import functions as F

    from gridlytics.sources.messages import object_keys
    # Deliberately malformed values, made up for the test.
    good = ['{"a":"1"}', ' {"a":"1"} ', "{}"]
    bad = ['{"a":"1"} tail', '{"a":"1"}{"b":"2"}', '{"a":"1"},{"b":"2"}', '{"a":"1"},"b":2', "[1]", "5", "", '{"a":', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", object_keys(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)
