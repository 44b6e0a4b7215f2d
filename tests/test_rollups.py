"""Stored daily roll-ups after a batch of writes, and those of the topic across restarts and uneven reading."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlytics.operators.rollups import ROLLUP_KEY, ROLLUP_VALUES, changed_rollups, daily_rollups
from gridlytics.plans import rollups
from gridlytics.plans.common import point_writes, power_points
from gridlytics.plans.messages import raw_messages
from gridlytics.schema import MESSAGE_SCHEMA
from gridlytics.sources.messages import read_topic_stream
from gridlytics.sources.points import latest_writes, merge_writes, write_store
from gridlytics.streaming import daily
from tests.oracle import _close, assert_same, normalise


def test_refreshed_rollups_equal_new_ones_and_a_second_run_finds_nothing(spark, small, tmp_path):
    store, table = str(tmp_path / "store"), rollups.rollup_table(spark, str(tmp_path / "rollups"))
    points = power_points(spark, small)
    gone = points.where("measurement = 'powerConsumptionData'").orderBy("ts", "meter_id", "field").limit(1).drop("value", "seq")
    lone = gone.withColumn("date", F.date_sub("date", 400)).withColumn("ts", F.col("date").cast("timestamp"))
    # Made up for the test: a lone point that the batch deletes, so that its whole roll-up goes.
    points = points.unionByName(lone.withColumn("value", F.lit(1.0)).withColumn("seq", F.lit(1)))
    batch = point_writes(spark, small).unionByName(lone.withColumn("value", F.lit(None).cast("double")).withColumn("seq", F.lit(2)))
    write_store(latest_writes(points, keep_tombstones=True), store)
    rollups.merge_rollups(table, daily_rollups(latest_writes(points)))
    changes = rollups.refresh_rollups(spark, store, table, batch, str(tmp_path / "first"))
    removed = changes.where("change = 'removed'").collect()
    assert len(removed) == 1 and removed[0].points == 0 and removed[0]["mean"] is None and removed[0]["last"] is None
    want = daily_rollups(merge_writes(points, batch)).select(*ROLLUP_KEY, *ROLLUP_VALUES).toPandas()
    got, want = normalise(table.read().select(*want.columns).toPandas()), normalise(want)
    assert len(got) == len(want) and all(map(_close, got, want))
    assert rollups.refresh_rollups(spark, store, table, batch, str(tmp_path / "second")).count() == 0


def test_daily_rollups_of_the_topic_do_not_depend_on_how_it_is_read(spark, medium, tmp_path):
    """One half of the partitions runs ahead of the other, over four micro-batches and a restart."""
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    messages = raw_messages(spark, medium).withColumn("second", F.percent_rank().over(
        Window.partitionBy("partition").orderBy("offset")) > 0.5).persist()
    partitions = messages.select("partition").distinct().count()
    seen = []
    for parts in ([(0, False), (0, True)], [(1, False), (1, True)]):
        for odd, second in parts:
            (messages.where((F.col("partition") % 2 == odd) & (F.col("second") == second)).drop("second")
             .coalesce(1).write.mode("append").parquet(topic))
        source = read_topic_stream(spark, topic, max_files_per_trigger=1)
        daily.start_daily_rollups(source, out, str(tmp_path / "checkpoint"), partitions).awaitTermination()
        seen.append(set(map(tuple, daily.published_rollups(spark, out).collect())))
    daily.publish_closed_days(spark, out)
    result = daily.published_rollups(spark, out)
    assert_same(result, medium, rollups.STREAM_DAILY_ROLLUPS_SQL)
    assert not seen[0] and seen[1] and seen[1] <= set(map(tuple, result.collect()))


def test_late_messages_are_set_aside_and_closed_days_leave_the_state(spark, tmp_path):
    def message(offset, time, load, arrived):  # made up for the test
        value = f'{{"Datetime": "{time}", "PowerConsumption_Zone1": "{load}", "Meter": "7"}}'
        return (None, value.encode(), "t", 0, offset, arrived, 0)
    day = dt.datetime(2017, 5, 2)
    rows = [message(0, "5/1/2017 12:00", 1, day - dt.timedelta(hours=12)), message(1, "5/1/2017 12:00", 2, day + dt.timedelta(hours=1)),
            message(2, "5/1/2017 13:00", 9, day + dt.timedelta(hours=1, microseconds=1)), message(3, "5/2/2017 1:00", 5, day + dt.timedelta(hours=2))]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "topic"))
    out = str(tmp_path / "out")
    daily.start_daily_rollups(read_topic_stream(spark, str(tmp_path / "topic")), out, str(tmp_path / "checkpoint"), 1).awaitTermination()
    assert [(r.window_start, r.points, r["last"]) for r in daily.published_rollups(spark, out).collect()] == [(dt.datetime(2017, 5, 1), 1, 2.0)]
    assert [r.offset for r in spark.read.parquet(f"{out}/late").collect()] == [2]
    assert list(daily._table(spark, out, "open").manifest().folders) == ["2017-05-02"]


def test_changed_rollups_move_the_writes_once(spark, small):
    changes = changed_rollups(power_points(spark, small), point_writes(spark, small))
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
