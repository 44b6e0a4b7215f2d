"""Table locations and the reading views shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlytics.session import configure
from gridlytics.sources.points import read_points
from gridlytics.sources.readings import read_meter_readings, typed_readings


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The meter export as stored."""
    configure(spark)
    return read_meter_readings(spark, table_path(folder, "meter_readings"))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the export (ts parsed, NaN as null), every row."""
    return typed_readings(meter_readings(spark, folder))


def power_points(spark: SparkSession, folder: str) -> DataFrame:
    """The point store's write log."""
    configure(spark)
    return read_points(spark, table_path(folder, "power_points"))


def point_writes(spark: SparkSession, folder: str) -> DataFrame:
    """A later batch of writes for the point store."""
    configure(spark)
    return read_points(spark, table_path(folder, "point_writes"))


# Typed readings in DuckDB, for the SQL statements that check the jobs: the
# time text read as M/d/yyyy H:mm (unpadded), NaN measures as null.
READINGS_SQL_VIEW = """
typed AS (
  SELECT meter_id, site,
         CASE WHEN regexp_matches(Datetime, '^\\s|\\s$') THEN NULL
              ELSE try_strptime(Datetime, '%m/%d/%Y %H:%M') END AS ts,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature,
         CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity,
         CASE WHEN isnan(WindSpeed) THEN NULL ELSE WindSpeed END AS WindSpeed,
         CASE WHEN isnan(GeneralDiffuseFlows) THEN NULL ELSE GeneralDiffuseFlows END AS GeneralDiffuseFlows,
         CASE WHEN isnan(DiffuseFlows) THEN NULL ELSE DiffuseFlows END AS DiffuseFlows,
         CASE WHEN isnan(PowerConsumption_Zone1) THEN NULL ELSE PowerConsumption_Zone1 END AS PowerConsumption_Zone1,
         CASE WHEN isnan(PowerConsumption_Zone2) THEN NULL ELSE PowerConsumption_Zone2 END AS PowerConsumption_Zone2,
         CASE WHEN isnan(PowerConsumption_Zone3) THEN NULL ELSE PowerConsumption_Zone3 END AS PowerConsumption_Zone3
  FROM meter_readings)
"""

# Current points in DuckDB: the largest-seq row of every point, tombstones dropped.
CURRENT_POINTS_SQL_VIEW = """
cur AS (
  SELECT measurement, meter_id, field, ts, arg_max_null(value, seq) AS value, arg_max_null(site, seq) AS site
  FROM power_points GROUP BY measurement, meter_id, field, ts
  HAVING arg_max_null(value, seq) IS NOT NULL)
"""
