"""Daily roll-ups of the raw topic, each published once, when its day is closed.

A message counts for the UTC day of its reading if it arrived at most ``GRACE`` after the day's
end, by its own time of arrival. So what counts does not depend on how messages are read.
Points of open days lie in a table by date, which a published day leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlytics.operators.rollups import ROLLUP_VALUES, rollup_values
from gridlytics.sources.dated_table import DatedTable
from gridlytics.sources.messages import decode_messages
from gridlytics.streaming import jobs

GRACE = dt.timedelta(hours=1)


def _table(spark: SparkSession, path: str, name: str) -> DatedTable:
    """A table of the job: the points of open days, how far each partition was read, or the published roll-ups."""
    if name == "open":
        return jobs.raw_point_table(spark, f"{path}/open")
    return DatedTable(spark, f"{path}/{name}", {
        "clocks": "date date, partition int, timestamp timestamp",
        "published": "date date, meter_id bigint, field string, points bigint, mean double, sum double, min double, max double, last double",
    }[name])


def _in_time(published: list[str]) -> Column:
    """True for messages that arrived while the day of their reading could still change."""
    closes = F.date_add(F.to_date("ts"), 1).cast("timestamp") + F.lit(GRACE)
    return (F.col("timestamp") <= closes) & ~F.to_date("ts").cast("string").isin(published)


def publish_closed_days(spark: SparkSession, path: str, partitions: int = 1) -> list[str]:
    """Publishes the open days that no further message can change; returns their dates.

    Messages of one partition arrive in order, so a day is closed once all ``partitions`` of the
    topic have been read beyond its end and the time of grace. At the end of a topic, when nothing is left to
    read, one partition is enough, which is the default.
    """
    clocks = sorted((r["timestamp"] for r in _table(spark, path, "clocks").read().select(F.unix_micros("timestamp").alias("timestamp")).collect()), reverse=True)
    if len(clocks) < partitions:
        return []
    reached = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=clocks[partitions - 1])
    closed = lambda day: dt.datetime.fromisoformat(day) + dt.timedelta(days=1) + GRACE < reached
    held, published = _table(spark, path, "open"), _table(spark, path, "published")
    days = sorted(filter(closed, held.manifest().folders))
    # A run that stopped after publishing has left these days open.
    fresh = sorted(set(days) - set(published.manifest().folders))
    if fresh:
        rollups = held.read(days=fresh).groupBy("date", "meter_id", "field").agg(*rollup_values())
        published.merge(rollups, lambda rows: rows, "meter_id")
    if days:
        held.drop(days)
    return fresh


def start_daily_rollups(messages: DataFrame, path: str, checkpoint: str, partitions: int, trigger: dict | None = None) -> StreamingQuery:
    """Rolls the raw topic, which has that many ``partitions``, up into daily values per meter and measure.

    Of several messages that write the same point, the latest in time counts. Below ``path``,
    messages that came too late are set aside in ``late`` and those without a reading in
    ``quarantine``. After a stop, a micro-batch that runs again counts once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        held, clocks = _table(spark, path, "open"), _table(spark, path, "clocks")
        df = df.persist()
        try:
            if held.manifest().merged.get(query, -1) < batch_id:
                in_time = _in_time(sorted(_table(spark, path, "published").manifest().folders))
                readings = decode_messages(df)
                jobs.unusable_messages(df).write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")
                late = readings.where(F.col("Meter").isNotNull() & F.col("ts").isNotNull() & ~in_time)
                late.write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")
                held.merge(jobs.raw_points(readings.where(in_time)), jobs.latest_write, "ts", query, batch_id)
            # One row per partition, all under one date, so that reading them never takes longer.
            furthest = lambda rows: rows.groupBy("date", "partition").agg(F.max("timestamp").alias("timestamp"))
            clocks.merge(furthest(df.withColumn("date", F.lit("1970-01-01").cast("date"))), furthest, "partition", query, batch_id)
            publish_closed_days(spark, path, partitions)
        finally:
            df.unpersist()
    return jobs._writer(messages, checkpoint, trigger).foreachBatch(write).start()


def published_rollups(spark: SparkSession, path: str) -> DataFrame:
    """The published daily values, one row per meter, measure and closed day."""
    start = F.col("date").cast("timestamp")
    return _table(spark, path, "published").read().select(
        "meter_id", "field", start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), *ROLLUP_VALUES)
