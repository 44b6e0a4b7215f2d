"""The united reading history of every meter, and load forecasts made from it."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators.history import DAY_AHEAD_FEATURES, day_ahead_features, unite_readings
from gridlytics.operators.models import store_linear
from gridlytics.plans.common import READINGS_SQL_VIEW, point_writes, power_points, readings
from gridlytics.plans.messages import RAW_POINTS_INGEST_SQL, raw_messages
from gridlytics.schema import MEASURES, RAW_MEASUREMENT, ZONES
from gridlytics.session import run_dir
from gridlytics.sources.points import merge_writes, select_series
from gridlytics.streaming.jobs import latest_raw_points


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Unites the topic, the point store with its later writes, and the exports; stores the history by month."""
    store, batch = (select_series(p, RAW_MEASUREMENT) for p in (power_points(spark, folder), point_writes(spark, folder)))
    history = unite_readings(latest_raw_points(raw_messages(spark, folder)), merge_writes(store, batch), readings(spark, folder))
    path = run_dir(spark, "reading-history")
    (history.withColumn("month", F.trunc("ts", "month")).repartitionByRange("month", "meter_id", "ts")
     .write.partitionBy("month").parquet(path))
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


READING_HISTORY_SQL = "WITH" + READINGS_SQL_VIEW + f""",
writes AS (SELECT * FROM power_points UNION ALL SELECT * FROM point_writes),
exported AS (UNPIVOT (SELECT * FROM typed WHERE ts IS NOT NULL) ON {", ".join(MEASURES)} INTO NAME field VALUE value),
long AS (
  SELECT 0 AS rank, meter_id, ts, field, value, site FROM ({RAW_POINTS_INGEST_SQL})
  UNION ALL
  SELECT 1, meter_id, ts, field, arg_max_null(value, seq) AS v, arg_max_null(site, seq) FROM writes
  WHERE measurement = '{RAW_MEASUREMENT}' GROUP BY meter_id, ts, field HAVING v IS NOT NULL AND NOT isnan(v)
  UNION ALL
  SELECT 2, meter_id, ts, field, min(value), min(site) FROM exported GROUP BY meter_id, ts, field HAVING min(value) = max(value)),
pick AS (SELECT meter_id, ts, field, min(rank) AS rank, arg_min_null(value, rank) AS value, arg_min_null(site, rank) AS site
         FROM long GROUP BY meter_id, ts, field)
SELECT meter_id, min(site) AS site, ts, {", ".join(f"max(value) FILTER (field = '{m}') AS {m}" for m in MEASURES)},
       ['topic', 'store', 'exports'][min(rank) + 1] AS source
FROM pick GROUP BY meter_id, ts
"""


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts each meter's zone loads for the day after its latest reading, and for that reading's own day.

    One linear model per zone, shared by all meters, learns from everything more than a day
    older than the meter's latest reading. Models, forecasts and the errors on the last known day
    are stored side by side. A zone without a complete row to learn from gets no forecast.
    """
    base, history = run_dir(spark, "load-forecast"), reading_history(spark, folder)
    latest = history.groupBy("meter_id").agg(F.max("ts").alias("latest"))
    known = F.col("ts") <= F.col("latest") - F.expr("INTERVAL 24 HOURS")
    day_ahead_features(history, ZONES).join(latest, "meter_id").withColumn("known", known).write.partitionBy("field", "known").parquet(f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    parts = []
    for zone in ZONES:
        rows = features.where(F.col("field") == zone)
        train = rows.where(F.col("known") & F.col("actual").isNotNull())
        if train.isEmpty():
            continue
        store_linear(train, DAY_AHEAD_FEATURES, "actual", f"{base}/models/{zone}")
        # All features lie a day back, so no row is later than a day after the latest reading.
        parts.append(PipelineModel.load(f"{base}/models/{zone}").transform(rows.where(~F.col("known"))).select(
            "meter_id", "field", "ts", F.col("prediction").alias("predicted"), "actual"))
    schema = "meter_id bigint, field string, ts timestamp, predicted double, actual double"
    reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).write.parquet(f"{base}/forecasts")
    forecasts = spark.read.schema(schema).parquet(f"{base}/forecasts")
    forecast_errors(forecasts).write.parquet(f"{base}/errors")
    return forecasts


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per zone, how far the forecasts are from the loads that are known."""
    error = F.col("predicted") - F.col("actual")
    return forecasts.where(F.col("actual").isNotNull()).groupBy("field").agg(
        F.count("*").alias("points"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"))
