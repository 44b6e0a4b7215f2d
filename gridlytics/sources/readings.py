"""The exported readings: load, type, quarantine and publish.

An export row holds a meter, its site, the reading time as `M/d/yyyy H:mm` text
and the eight measures. Typed readings carry a UTC timestamp ``ts`` instead of
the text and never hold NaN.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlytics.functions.parsing import nan_to_null, reading_time
from gridlytics.schema import MEASURES, METER_READINGS_SCHEMA, TYPED_READINGS_COLUMNS


def read_meter_readings(spark: SparkSession, path: str) -> DataFrame:
    """Parquet export with the explicit readings schema (no inference)."""
    return spark.read.schema(METER_READINGS_SCHEMA).parquet(path)


def _file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of each header line. Like Spark's own file listing, this is one entry per file."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"))
    first = (lines.where("start = 0").withColumn("at", F.monotonically_increasing_id())
             .groupBy("file").agg(F.min_by("value", "at").alias("header")))
    files: dict[str, list[str]] = {}
    for row in first.collect():
        files.setdefault(row["header"], []).append(row["file"])
    return files


def read_readings_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """CSV exports matched by the column names of each file's header line.

    Files may order their columns differently, lack some (null) or have others (left
    out). One pass over the lines finds the headers; the files of a header are then read
    together. Quoted text may hold line breaks, so a file is read by one task; set
    ``line_breaks=False`` for very large files without any, which are then split.
    """
    types = {f.name: f.dataType for f in METER_READINGS_SCHEMA}
    out = spark.createDataFrame([], METER_READINGS_SCHEMA)
    for header, files in _file_headers(spark, path).items():
        names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), [])]
        schema = T.StructType([T.StructField(name, types[name]) if name in types and name not in names[:i]
                               else T.StructField(f"_other{i}", T.StringType()) for i, name in enumerate(names)])
        rows = spark.read.option("header", True).option("multiLine", line_breaks).schema(schema).csv(path)
        rows = rows.where(F.col("_metadata.file_path").isin(files))  # prunes the other files
        out = out.unionByName(rows.select(*[name for name in types if name in names]), allowMissingColumns=True)
    return out


def typed_readings(raw: DataFrame, keep_unreadable_time: bool = True) -> DataFrame:
    """Readings with ``ts`` parsed from ``Datetime`` and NaN measures as null.

    With ``keep_unreadable_time=False`` rows whose time is null or unreadable are
    left out (see :func:`quarantined_readings` for those rows).
    """
    typed = raw.select(
        "meter_id",
        "site",
        reading_time("Datetime").alias("ts"),
        *[nan_to_null(c).alias(c) for c in MEASURES],
    )
    if not keep_unreadable_time:
        typed = typed.where(F.col("ts").isNotNull())
    return typed.select(*TYPED_READINGS_COLUMNS)


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Export rows whose time is absent or does not read, with a reason."""
    return raw.where(reading_time("Datetime").isNull()).withColumn(
        "problem", F.when(F.col("Datetime").isNull(), "missing_datetime").otherwise("bad_datetime")
    )


def load_readings(raw: DataFrame, out_path: str | None = None,
                  quarantine_path: str | None = None) -> DataFrame:
    """Typed readings with readable time; optionally writes both outputs.

    The typed table is written partitioned by the UTC date so that time-range
    queries prune whole folders; rejected rows go to the quarantine table.
    """
    typed = typed_readings(raw, keep_unreadable_time=False)
    if quarantine_path:
        quarantined_readings(raw).write.mode("overwrite").parquet(quarantine_path)
    if out_path:
        # Arranged by date first, so that a date gets a few files and not one from every task.
        (typed.withColumn("date", F.to_date("ts")).repartitionByRange("date", "meter_id", "ts")
         .write.mode("overwrite").partitionBy("date").parquet(out_path))
    return typed


def load_readings_csv(spark: SparkSession, path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Loads CSV exports into the typed table, and returns that table as written."""
    load_readings(read_readings_csv(spark, path), out_path, quarantine_path)
    schema = T.StructType([T.StructField(c, T.TimestampType()) if c == "ts" else METER_READINGS_SCHEMA[c]
                           for c in TYPED_READINGS_COLUMNS])
    return spark.read.schema(schema).parquet(out_path).select(*TYPED_READINGS_COLUMNS)


def select_rename(df: DataFrame, mapping: dict[str, str], types: dict[str, str] | None = None) -> DataFrame:
    """Picks the columns in ``mapping`` (old name to new name), optionally casting by new name."""
    types = types or {}
    cols = []
    for old, new in mapping.items():
        c = F.col(old)
        if new in types:
            c = c.try_cast(types[new])
        cols.append(c.alias(new))
    return df.select(*cols)


def distinct_readings(typed: DataFrame) -> DataFrame:
    """Exactly repeated readings once; rows differing in any value all stay."""
    return typed.select(*TYPED_READINGS_COLUMNS).distinct()


def readings_as_messages(raw: DataFrame) -> DataFrame:
    """One unkeyed JSON message per export row, every value as text.

    Null columns are left out of the object. Doubles are written in their
    shortest round-trip form (NaN as ``NaN``), so reading a text back as a
    number gives the stored double; the meter id is written as its digits.
    """
    fields = [F.col(c).cast("string").alias(c) for c in raw.columns]
    return raw.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*fields)).alias("value"),
    )


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write messages onto a topic (``fmt="kafka"``) or into a landing folder."""
    writer = messages.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
