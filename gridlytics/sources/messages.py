"""The raw reading topic: read, decode, validate and quarantine.

A message value is a UTF-8 JSON object whose fields are all text: `Datetime`,
the eight measures, `Meter` and `Site`. Decoding never fails: a value that is not
a JSON object is quarantined, an unreadable measure becomes null, and the time is
null unless it reads as `M/d/yyyy H:mm`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.functions.parsing import decimal_text, is_padded, meter_text, reading_time
from gridlytics.schema import MEASURES, MESSAGE_FIELDS, MESSAGE_SCHEMA, MESSAGE_VALUE_SCHEMA

# Columns that give the arrival order of messages: broker time, then position.
ARRIVAL = ["timestamp", "partition", "offset"]
PAYLOAD = ["Meter", "Site", "Datetime"] + MEASURES


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic (Parquet with the Kafka envelope) as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder, or a pattern that matches it, as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to a live Kafka topic (needs the Spark Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )


def value_text(c: str = "value") -> Column:
    """The message value decoded as UTF-8 text."""
    return F.col(c).cast("string")


def object_keys(text: Column) -> Column:
    """Field names of a text that is one JSON object, and nothing after it; else null.

    Spark's JSON functions stop at the end of the first value. Inside an array or
    object of one entry, anything that follows would break it or add an entry.
    """
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)
    return F.when(alone, F.json_object_keys(text))


def _with_json(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_text", value_text()).withColumn("_keys", object_keys(F.col("_text")))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decoded readings of the messages whose value is a JSON object.

    Columns: the envelope columns in `keep`, then Meter (bigint), Site, Datetime
    (text as sent), ts (timestamp or null) and the eight measures (doubles).
    Missing fields are null. Works on batch and streaming DataFrames alike.
    """
    m = _with_json(messages).where(F.col("_keys").isNotNull())
    m = m.withColumn("_v", F.from_json(F.col("_text"), MESSAGE_VALUE_SCHEMA))
    return m.select(
        *keep,
        meter_text(F.col("_v.Meter")).alias("Meter"),
        F.col("_v.Site").alias("Site"),
        F.col("_v.Datetime").alias("Datetime"),
        reading_time(F.col("_v.Datetime")).alias("ts"),
        *[decimal_text(F.col(f"_v.{c}")).alias(c) for c in MEASURES],
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, kept whole for inspection."""
    return _with_json(messages).where(F.col("_keys").isNull()).drop("_text", "_keys")


def failing_messages(messages: DataFrame) -> DataFrame:
    """Messages that fail validation, whole, with their ``problems`` (problem and field).

    'not_json' (field '*') when the value is not a JSON object; otherwise per
    field: 'missing', 'not_numeric' for a measure that does not read as a
    number, 'bad_datetime' for unreadable time, and 'padded' for text with
    leading or trailing white space. Every message counts, repeats included.
    """
    named = lambda problem, field: F.struct(F.lit(problem).alias("problem"), F.lit(field).alias("field"))

    def problems(m: Column) -> Column:
        checks = []
        for field in MESSAGE_FIELDS:
            raw, present = m["value"][field], F.array_contains(m["keys"], field)
            checks.append(F.when(~present, named("missing", field)))
            if field in MEASURES:
                checks.append(F.when(present & decimal_text(raw).isNull(), named("not_numeric", field)))
            if field == "Datetime":
                checks.append(F.when(present & reading_time(raw).isNull(), named("bad_datetime", field)))
            checks.append(F.when(present & F.coalesce(is_padded(raw), F.lit(False)), named("padded", field)))
        return F.when(m["keys"].isNull(), F.array(named("not_json", "*"))).otherwise(F.array_compact(F.array(*checks)))

    # A function over an array of one element reads the parsed message from its variable,
    # and the generator drops sound messages: so each message is parsed once and not once per check.
    text = value_text()
    parsed = F.array(F.struct(object_keys(text).alias("keys"), F.from_json(text, MESSAGE_VALUE_SCHEMA).alias("value")))
    found = F.filter(F.transform(parsed, problems), lambda p: F.size(p) > 0)
    return messages.select(*messages.columns, F.explode(found).alias("problems"))


def validation_report(failing: DataFrame) -> DataFrame:
    """Message counts per (problem, field) of ``failing_messages``: the quarantine summary of ingestion."""
    return failing.select(F.inline("problems")).groupBy("problem", "field").agg(F.count(F.lit(1)).alias("messages"))
