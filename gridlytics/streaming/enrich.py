"""Decoded messages to processed readings, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.functions.enrich import humidity_class, wind_class, zones_avg
from gridlytics.schema import HUMIDITY_CLASS, MEASURES, WIND_CLASS, ZONES_AVG
from gridlytics.sources.messages import PAYLOAD

PROCESSED_COLUMNS = ["Meter", "Site", "Datetime"] + MEASURES + [ZONES_AVG, HUMIDITY_CLASS, WIND_CLASS]
PROCESSED_VALUE_SCHEMA = (
    "Meter bigint, Site string, Datetime string, "
    + ", ".join(f"{c} double" for c in MEASURES)
    + f", {ZONES_AVG} double, {HUMIDITY_CLASS} string, {WIND_CLASS} string"
)


def enrich(decoded: DataFrame, min_temperature: float | None = None) -> DataFrame:
    """Adds zone average and the humidity and wind class codes ('1' to '3').

    ``min_temperature`` optionally keeps only readings warmer than it; off by
    default.
    """
    out = decoded.withColumn(ZONES_AVG, zones_avg()).withColumn(
        HUMIDITY_CLASS, humidity_class().cast("string")).withColumn(WIND_CLASS, wind_class().cast("string"))
    if min_temperature is not None:
        out = out.where(F.col("Temperature") > min_temperature)
    return out


def payload_id(cols: list[str] = PAYLOAD) -> F.Column:
    """A digest that tells two decoded payloads apart (nulls included)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def processed_messages(enriched: DataFrame) -> DataFrame:
    """Processed topic messages: key = JSON {Datetime}, value = JSON of the fields.

    Null fields are left out of the value; doubles are written as JSON numbers
    in their shortest round-trip form.
    """
    return enriched.select(
        F.to_json(F.struct("Datetime")).alias("key"),
        F.to_json(F.struct(*PROCESSED_COLUMNS)).alias("value"),
    )


def read_processed(messages: DataFrame) -> DataFrame:
    """Processed topic messages decoded back to typed columns."""
    return messages.select(F.from_json(F.col("value").cast("string"), PROCESSED_VALUE_SCHEMA).alias("_v")).select(
        *[F.col(f"_v.{c}").alias(c) for c in PROCESSED_COLUMNS])
