"""The time-series point store.

A point is ``(measurement, meter_id, field, ts)``. The store is an append-only
write log: every write carries a ``seq`` (larger is later) and the current value
of a point is the one from its row with the largest ``seq``; a null value is a
tombstone that deletes the point. The log is partitioned by measurement and UTC
date, so range filters prune folders and a batch rewrites only the dates it
touches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.schema import POINTS_SCHEMA

STORE_COLUMNS = [f.name for f in POINTS_SCHEMA.fields]


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """The store (or a batch of writes) with the point schema."""
    return spark.read.schema(POINTS_SCHEMA).parquet(path)


def as_timestamp(t: str | datetime | Column) -> Column:
    """A literal or column as a timestamp (text is read as UTC)."""
    if isinstance(t, Column):
        return t
    if isinstance(t, datetime):
        # Text is read in the session zone (UTC); a datetime object would be
        # read in the Python process's local zone instead.
        t = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(t).cast("timestamp")


def select_series(points: DataFrame, measurement: str | None = None,
                  fields: Sequence[str] | None = None,
                  start: str | datetime | None = None,
                  stop: str | datetime | None = None) -> DataFrame:
    """Rows of one measurement and some fields inside ``[start, stop)``.

    The range is also stated on the ``date`` partition column so that the scan
    prunes whole date folders before reading any file.
    """
    p = points
    if measurement is not None:
        p = p.where(F.col("measurement") == measurement)
    if fields:
        p = p.where(F.col("field").isin(list(fields)))
    if start is not None:
        p = p.where((F.col("ts") >= as_timestamp(start)) & (F.col("date") >= F.to_date(as_timestamp(start))))
    if stop is not None:
        p = p.where((F.col("ts") < as_timestamp(stop)) & (F.col("date") <= F.to_date(as_timestamp(stop))))
    return p


def latest_writes(points: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """The winning row of every point: the one with the largest ``seq``.

    Rows with equal ``seq`` are the same write. A meter belongs to one site and
    ``date`` is the UTC date of ``ts``, so both ride along as grouping keys; the
    aggregate buffers are then fixed-width and Spark uses a code-generated hash
    aggregate with map-side combining, so repeated deliveries of a write
    collapse before the shuffle.
    """
    win = points.groupBy("measurement", "site", "meter_id", "field", "ts", "date").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
    out = win.select(*STORE_COLUMNS)
    if not keep_tombstones:
        out = out.where(F.col("value").isNotNull())
    return out


def current_points(points: DataFrame, measurement: str | None = None,
                   fields: Sequence[str] | None = None,
                   start: str | datetime | None = None,
                   stop: str | datetime | None = None) -> DataFrame:
    """Current points (latest write, tombstones dropped) of the chosen series."""
    return latest_writes(select_series(points, measurement, fields, start, stop))


def to_points(rows: DataFrame, measurement: str, fields: Sequence[str],
              meter: str = "Meter", site: str = "Site", ts: str = "ts",
              order: Sequence[str] = ()) -> DataFrame:
    """Unpivot wide readings into one point per non-null field.

    ``order`` columns (for example the message arrival columns) are carried
    along so that a later write can be told from an earlier one.
    """
    stacked = rows.where(F.col(meter).isNotNull() & F.col(ts).isNotNull()).select(
        F.lit(measurement).alias("measurement"),
        F.col(site).alias("site"),
        F.col(meter).alias("meter_id"),
        F.col(ts).alias("ts"),
        *order,
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"))
                            for f in fields])).alias("_p"),
    )
    return stacked.select(
        "measurement", "site", "meter_id", F.col("_p.field").alias("field"), "ts",
        F.col("_p.value").alias("value"), *order,
    ).where(F.col("value").isNotNull())


def merge_writes(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Winning rows of the store and a batch of writes together.

    Tombstones are kept, so that applying the batch again, or in pieces in any
    order, gives the same store.
    """
    cols = STORE_COLUMNS
    return latest_writes(store.select(*cols).unionByName(batch.select(*cols)), keep_tombstones=True)


def upsert_points(spark: SparkSession, store_path: str, batch: DataFrame, staging_path: str) -> list:
    """Merge a batch of writes into a date-partitioned store in place.

    Only the date partitions the batch touches are read and rewritten. The
    merged rows are first written in full to ``staging_path``; the touched
    partitions are then replaced from there with dynamic partition overwrite, so
    a failure before the replace leaves the store unchanged and a rerun is
    idempotent. Returns the list of touched dates (bounded by the calendar).
    """
    touched = [r["date"] for r in batch.select("date").distinct().collect()]
    if not touched:
        return []
    current = read_points(spark, store_path).where(F.col("date").isin(touched))
    write_latest(current.select(*STORE_COLUMNS).unionByName(batch.select(*STORE_COLUMNS)), staging_path)
    staged = spark.read.parquet(staging_path).select(*STORE_COLUMNS)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.write.mode("overwrite").partitionBy("date").parquet(store_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return touched


def _by_date(points: DataFrame) -> DataFrame:
    """Range-partitioned by date (then meter), so each task writes few date folders
    and a large date is still split over several tasks."""
    return points.repartitionByRange("date", "measurement", "meter_id")


def write_store(points: DataFrame, path: str) -> None:
    """Write points as a store partitioned by UTC date."""
    _by_date(points.select(*STORE_COLUMNS)).write.mode("overwrite").partitionBy("date").parquet(path)


def write_latest(writes: DataFrame, path: str) -> None:
    """Write the latest write of every point, tombstones too, as a store partitioned by UTC date.

    The writes are laid out by date first. All writes of a point are then in one task, so
    taking the latest needs no second shuffle.
    """
    latest = latest_writes(_by_date(writes.select(*STORE_COLUMNS)), keep_tombstones=True)
    latest.write.mode("overwrite").partitionBy("date").parquet(path)


def line_protocol(current: DataFrame) -> DataFrame:
    """Line-protocol text of current points: one line per measurement, meter and time.

    ``measurement,site=S,meter_id=M f1=v1,f2=v2 <epoch nanoseconds>`` with the
    fields in byte order. Values are written in their shortest round-trip form.
    """
    pairs = current.groupBy("measurement", "meter_id", "ts").agg(
        F.first("site").alias("site"),
        F.array_sort(F.collect_list(F.struct("field", "value"))).alias("_fv"),
    )
    fields = F.array_join(
        F.transform("_fv", lambda p: F.concat(p["field"], F.lit("="), p["value"].cast("string"))), ","
    )
    nanos = (F.unix_micros("ts") * F.lit(1000)).cast("string")
    line = F.concat(
        F.col("measurement"), F.lit(",site="), F.col("site"), F.lit(",meter_id="),
        F.col("meter_id").cast("string"), F.lit(" "), fields, F.lit(" "), nanos,
    )
    return pairs.select("measurement", "meter_id", "ts", line.alias("line"))
