"""Stored daily roll-ups: kept up to date after batches of point writes, or published from the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators.rollups import ROLLUP_KEY, ROLLUP_VALUES, changed_rollups, daily_rollups
from gridlytics.plans.common import point_writes, power_points
from gridlytics.plans.messages import DECODED_SQL_VIEW, raw_messages, run_stream
from gridlytics.schema import MEASURES
from gridlytics.session import run_dir
from gridlytics.sources.dated_table import DatedTable
from gridlytics.sources.points import read_points, upsert_points, write_latest
from gridlytics.streaming import daily

_ROLLUPS = ("measurement string, meter_id bigint, field string, date date, points bigint, mean double, sum double, min double, "
            "max double, last double, version bigint")


def rollup_table(spark: SparkSession, path: str) -> DatedTable:
    """The stored roll-ups; ``version`` tells later values of a roll-up from earlier ones."""
    return DatedTable(spark, path, _ROLLUPS)


def merge_rollups(table: DatedTable, rollups: DataFrame) -> None:
    """Replaces roll-ups in the table; those without points leave it."""
    def newest(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*ROLLUP_KEY).agg(F.max_by(F.struct(*ROLLUP_VALUES, "version"), "version").alias("r"))
        return last.select(*ROLLUP_KEY, "r.*").where(F.col("points") > 0)
    table.merge(rollups.withColumn("version", F.lit(table.manifest().number + 1)), newest, "meter_id")


def refresh_rollups(spark: SparkSession, store: str, table: DatedTable, batch: DataFrame, work: str) -> DataFrame:
    """Merges a batch of writes into the point store and replaces the roll-ups that it changes, which are returned.

    Only the dates in the batch are read. The roll-ups are replaced before the store: if the job
    stops in between, the next run with the batch finds the same changes again.
    """
    days = [r["date"] for r in batch.select("date").distinct().collect()]  # bounded by the calendar
    changed_rollups(read_points(spark, store).where(F.col("date").isin(days)), batch).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    merge_rollups(table, changes)
    upsert_points(spark, store, batch, f"{work}/staging")
    return changes


def rollup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the points and their daily roll-ups, merges the later writes, and returns the roll-ups that changed."""
    base = run_dir(spark, "rollup-refresh")
    write_latest(power_points(spark, folder), f"{base}/store")
    table = rollup_table(spark, f"{base}/rollups")
    merge_rollups(table, daily_rollups(read_points(spark, f"{base}/store")))
    return refresh_rollups(spark, f"{base}/store", table, point_writes(spark, folder), f"{base}/refresh")


def _state_sql(source: str) -> str:
    return f"""SELECT measurement, meter_id, field, ts::DATE AS date, ts, arg_max_null(value, seq) AS value
  FROM {source} GROUP BY ALL HAVING arg_max_null(value, seq) IS NOT NULL AND NOT isnan(arg_max_null(value, seq))"""


ROLLUP_REFRESH_SQL = f"""
WITH writes AS (SELECT * FROM power_points UNION ALL SELECT * FROM point_writes),
before AS ({_state_sql("power_points")}),
after AS ({_state_sql("writes")}),
both_states AS (SELECT measurement, meter_id, field, date, ts, b.value AS old, a.value AS new
  FROM before AS b FULL JOIN after AS a USING (measurement, meter_id, field, date, ts))
SELECT measurement, meter_id, field, date,
  CASE WHEN count(old) = 0 THEN 'added' WHEN count(new) = 0 THEN 'removed' ELSE 'changed' END AS change,
  count(new) AS points, avg(new) AS mean, sum(new) AS sum, min(new) AS min, max(new) AS max, arg_max(new, ts) AS last
FROM both_states GROUP BY measurement, meter_id, field, date HAVING bool_or(old IS DISTINCT FROM new)
"""


def stream_daily_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Daily values per meter from the topic as a stream, each day published once, when it is closed."""
    partitions = raw_messages(spark, folder).select("partition").distinct().count()
    base = run_stream(spark, folder, "daily-rollups", lambda src, out, ck: daily.start_daily_rollups(src, out, ck, partitions))
    daily.publish_closed_days(spark, f"{base}/out")  # the topic has been read to its end
    return daily.published_rollups(spark, f"{base}/out")


STREAM_DAILY_ROLLUPS_SQL = "WITH" + DECODED_SQL_VIEW + f""",
m AS (SELECT *, date_trunc('day', ts) + INTERVAL 1 DAY AS window_end FROM decoded WHERE Meter IS NOT NULL AND ts IS NOT NULL),
p AS (UNPIVOT (SELECT Meter, ts, window_end, ("timestamp", "partition", "offset") AS arrival, {", ".join(MEASURES)} FROM m
               WHERE "timestamp" <= window_end + INTERVAL 1 HOUR) ON {", ".join(MEASURES)} INTO NAME field VALUE value),
w AS (SELECT Meter AS meter_id, field, ts, window_end, arg_max(value, arrival) AS value FROM p GROUP BY ALL)
SELECT meter_id, field, window_end - INTERVAL 1 DAY AS window_start, window_end, count(*) AS points, avg(value) AS mean,
       sum(value) AS sum, min(value) AS min, max(value) AS max, arg_max(value, ts) AS last
FROM w WHERE window_end + INTERVAL 1 HOUR < (SELECT max("timestamp") FROM raw_messages) GROUP BY meter_id, field, window_end
"""
