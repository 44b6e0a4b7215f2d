"""Jobs over the raw reading topic: validation, enrichment, ingest and monitors.

Each streaming job reads the landed topic (``raw_messages.parquet`` in the
folder) as a stream, runs until every available message is processed, and
returns what its sink holds. Pointing the same ``start_*`` functions at a Kafka
source (``sources.messages.kafka_stream``) runs them continuously. Batch
equivalents of the stream results are given for checks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlytics.plans.common import table_path
from gridlytics.schema import MEASURES, MESSAGE_FIELDS
from gridlytics.session import configure, run_dir
from gridlytics.sources.messages import (
    PAYLOAD,
    decode_messages,
    failing_messages,
    read_topic_stream,
    read_topic_table,
    validation_report,
)
from gridlytics.streaming import jobs
from gridlytics.streaming.enrich import PROCESSED_COLUMNS, PROCESSED_VALUE_SCHEMA, enrich, read_processed


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed raw topic as a batch table."""
    configure(spark)
    return read_topic_table(spark, table_path(folder, "raw_messages"))


def run_stream(spark: SparkSession, folder: str, name: str,
               start: Callable[[DataFrame, str, str], StreamingQuery]) -> str:
    """Runs one streaming job over every available message; returns its folder."""
    configure(spark)
    base = run_dir(spark, name)
    # In braces the name is a pattern, which a stream reads whether the table is one file or a folder of parts.
    source = read_topic_stream(spark, f"{folder.rstrip('/')}/{{raw_messages.parquet}}")
    query = start(source, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return base


# ------------------------------------------------------------------ SQL views

def _decimal_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


# Decoded messages in DuckDB: JSON objects only, measures read as trimmed
# decimal text, time read as unpadded M/d/yyyy H:mm.
DECODED_SQL_VIEW = """
msg AS (SELECT "partition", "offset", "timestamp", decode(value) AS s FROM raw_messages),
obj AS (SELECT *, TRY_CAST(s AS JSON) AS j FROM msg WHERE coalesce(json_type(TRY_CAST(s AS JSON)) = 'OBJECT', false)),
decoded AS (SELECT "partition", "offset", "timestamp",
  CASE WHEN regexp_full_match(regexp_replace(j->>'Meter', '^\\s+|\\s+$', '', 'g'), '[0-9]+')
       THEN CAST(regexp_replace(j->>'Meter', '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS Meter,
  j->>'Site' AS Site, j->>'Datetime' AS Datetime,
  CASE WHEN regexp_matches(j->>'Datetime', '^\\s|\\s$') THEN NULL
       ELSE try_strptime(j->>'Datetime', '%m/%d/%Y %H:%M') END AS ts,
  """ + ",\n  ".join(f"{_decimal_sql(f"j->>'{c}'")} AS {c}" for c in MEASURES) + """
FROM obj)
"""


# ------------------------------------------------------------------ validation

def message_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the failing messages to a quarantine table and counts them per problem and field."""
    path = run_dir(spark, "quarantine")
    failing_messages(raw_messages(spark, folder)).write.parquet(path)
    return validation_report(spark.read.parquet(path))


def _validation_sql() -> str:
    parts = ["SELECT 'not_json' AS problem, '*' AS field, \"offset\", \"partition\" FROM msg "
             "WHERE NOT (coalesce(json_type(TRY_CAST(s AS JSON)) = 'OBJECT', false))"]
    for f in MESSAGE_FIELDS:
        present = f"json_exists(j, '$.{f}')"
        text = f"(j->>'{f}')"
        parts.append(f"SELECT 'missing', '{f}', \"offset\", \"partition\" FROM obj WHERE NOT {present}")
        if f in MEASURES:
            parts.append(f"SELECT 'not_numeric', '{f}', \"offset\", \"partition\" FROM obj "
                         f"WHERE {present} AND ({_decimal_sql(text)}) IS NULL")
        if f == "Datetime":
            parts.append(f"SELECT 'bad_datetime', '{f}', \"offset\", \"partition\" FROM obj WHERE {present} AND "
                         f"(regexp_matches({text}, '^\\s|\\s$') OR try_strptime({text}, '%m/%d/%Y %H:%M') IS NULL "
                         f"OR {text} IS NULL)")
        parts.append(f"SELECT 'padded', '{f}', \"offset\", \"partition\" FROM obj "
                     f"WHERE {present} AND coalesce(regexp_matches({text}, '^\\s|\\s$'), false)")
    return ("WITH" + DECODED_SQL_VIEW + ", p AS (" + "\nUNION ALL\n".join(parts) + ")\n"
            "SELECT problem, field, count(*) AS messages FROM p GROUP BY problem, field")


MESSAGE_VALIDATION_REPORT_SQL = _validation_sql()


# ------------------------------------------------------------------ enrichment

def enriched_batch(messages: DataFrame) -> DataFrame:
    """Batch form of the enrichment stream: distinct enriched payloads."""
    return enrich(decode_messages(messages, keep=())).dropDuplicates(PAYLOAD).select(*PROCESSED_COLUMNS)


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the enrichment stream into the processed topic and returns its readings."""
    def start(src: DataFrame, out: str, ck: str) -> StreamingQuery:
        jobs.start_quarantine(src, out + "-quarantine", ck + "-quarantine").awaitTermination()
        return jobs.start_enrich(src, out, ck)
    base = run_stream(spark, folder, "processed-topic", start)
    return read_processed(spark.read.parquet(f"{base}/out"))


STREAM_ENRICH_SQL = "WITH" + DECODED_SQL_VIEW + """, d AS (
  SELECT DISTINCT Meter, Site, Datetime, """ + ", ".join(MEASURES) + """ FROM decoded)
SELECT *, (PowerConsumption_Zone1 + PowerConsumption_Zone2 + PowerConsumption_Zone3) / 3
         AS PowerConsumption_Zones_AVG,
  CASE WHEN Humidity > 80 THEN '3' WHEN Humidity > 50 THEN '2' ELSE '1' END AS Humidity_Classification,
  CASE WHEN WindSpeed > 3.5 THEN '3' WHEN WindSpeed < 2 THEN '1' ELSE '2' END AS WindSpeed_Classification
FROM d
"""


def processed_documents_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every processed reading as a JSON document; returns the collection."""
    base = run_stream(spark, folder, "processed-documents", jobs.start_processed_documents)
    return spark.read.schema(PROCESSED_VALUE_SCHEMA).json(f"{base}/out").select(*PROCESSED_COLUMNS)


PROCESSED_DOCUMENTS_INGEST_SQL = STREAM_ENRICH_SQL


def raw_documents_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every raw JSON message unchanged as a document; returns the collection."""
    def start(src: DataFrame, out: str, ck: str) -> StreamingQuery:
        jobs.start_quarantine(src, out + "-quarantine", ck + "-quarantine").awaitTermination()
        return jobs.start_raw_documents(src, out, ck)
    base = run_stream(spark, folder, "raw-documents", start)
    return spark.read.schema("partition int, offset bigint, document string").json(f"{base}/out")


RAW_DOCUMENTS_INGEST_SQL = """
WITH msg AS (SELECT "partition", "offset", decode(value) AS document FROM raw_messages)
SELECT "partition", "offset", document FROM msg
WHERE coalesce(json_type(TRY_CAST(document AS JSON)) = 'OBJECT', false)
"""


# ------------------------------------------------------------------ point ingest

def raw_points_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the raw point store from the topic; returns the current points."""
    base = run_stream(spark, folder, "raw-points",
                      lambda src, out, ck: jobs.start_raw_points(src, out, ck, quarantine_path=out + "-quarantine"))
    return jobs.current_raw_points(spark, f"{base}/out")


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the topic, recovers readings from the messages it quarantined, and returns the points they now give."""
    base = run_stream(spark, folder, "quarantine-replay",
                      lambda src, out, ck: jobs.start_raw_points(src, out, ck, quarantine_path=out + "-quarantine"))
    points = jobs.replay_quarantine(spark, f"{base}/out", f"{base}/out-quarantine", f"{base}/out-unusable")
    return points.select("meter_id", "field", "ts", "value", "partition", "offset")


def _points_sql(measurement: str, fields: list[str], source: str) -> str:
    return ",\n".join(
        f"SELECT '{measurement}' AS measurement, Site AS site, Meter AS meter_id, '{f}' AS field, ts, "
        f"CAST({f} AS DOUBLE) AS value, \"timestamp\", \"partition\", \"offset\"{source}" for f in fields)


RAW_POINTS_INGEST_SQL = "WITH" + DECODED_SQL_VIEW + ", p AS (" + "\nUNION ALL\n".join(
    f"SELECT 'powerConsumptionData' AS measurement, Site AS site, Meter AS meter_id, '{f}' AS field, ts, "
    f"{f} AS value, \"timestamp\", \"partition\", \"offset\" FROM decoded "
    f"WHERE Meter IS NOT NULL AND ts IS NOT NULL AND {f} IS NOT NULL" for f in MEASURES) + """)
SELECT measurement, arg_max(site, ("timestamp", "partition", "offset")) AS site, meter_id, field, ts,
       arg_max(value, ("timestamp", "partition", "offset")) AS value
FROM p GROUP BY measurement, meter_id, field, ts
"""


def processed_points_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the processed point store from the enriched topic; returns the current points."""
    base = run_stream(spark, folder, "processed-points",
                      lambda src, out, ck: jobs.start_processed_points(src, out, ck, quarantine_path=out + "-quarantine"))
    return jobs.current_processed_points(spark, f"{base}/out")


_PROC_FIELDS = MEASURES + ["PowerConsumption_Zones_AVG", "Humidity_Classification"]

PROCESSED_POINTS_INGEST_SQL = "WITH" + DECODED_SQL_VIEW + """, e AS (
  SELECT *, (PowerConsumption_Zone1 + PowerConsumption_Zone2 + PowerConsumption_Zone3) / 3
           AS PowerConsumption_Zones_AVG,
         CAST(CASE WHEN Humidity > 80 THEN 3 WHEN Humidity > 50 THEN 2 ELSE 1 END AS DOUBLE)
           AS Humidity_Classification
  FROM decoded WHERE Meter IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT Meter, Site, Datetime, """ + ", ".join(MEASURES) + """,
  any_value(ts) AS ts, any_value(PowerConsumption_Zones_AVG) AS PowerConsumption_Zones_AVG,
  any_value(Humidity_Classification) AS Humidity_Classification,
  min(("timestamp", "partition", "offset")) AS first_seen
  FROM e GROUP BY Meter, Site, Datetime, """ + ", ".join(MEASURES) + """),
p AS (""" + "\nUNION ALL\n".join(
    f"SELECT 'processedPowerConsumptionData' AS measurement, Site AS site, Meter AS meter_id, '{f}' AS field, ts, "
    f"{f} AS value, first_seen FROM firsts WHERE {f} IS NOT NULL" for f in _PROC_FIELDS) + """)
SELECT measurement, arg_max(site, first_seen) AS site, meter_id, field, ts, arg_max(value, first_seen) AS value
FROM p GROUP BY measurement, meter_id, field, ts
"""


# ------------------------------------------------------------------ monitors

def _log(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/out")


def temperature_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of messages with a zone average per temperature value."""
    base = run_stream(spark, folder, "temperature-counts", jobs.start_temperature_counts)
    return jobs.latest_in_log(_log(spark, base), ["Temperature"]).select("Temperature", "summaries")


TEMPERATURE_COUNT_STREAM_SQL = "WITH" + DECODED_SQL_VIEW + """
SELECT Temperature, count((PowerConsumption_Zone1 + PowerConsumption_Zone2 + PowerConsumption_Zone3) / 3)
  AS summaries FROM decoded GROUP BY Temperature
"""


def diffuse_class_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running low, high and normal diffuse-flow counts as one row."""
    base = run_stream(spark, folder, "diffuse-classes", jobs.start_diffuse_counts)
    return jobs.latest_in_log(_log(spark, base), []).select("low", "high", "normal")


DIFFUSE_CLASS_MONITOR_SQL = "WITH" + DECODED_SQL_VIEW + """
SELECT count(*) FILTER (WHERE DiffuseFlows < 0.2) AS low, count(*) FILTER (WHERE DiffuseFlows > 100) AS high,
       count(*) FILTER (WHERE DiffuseFlows >= 0.2 AND DiffuseFlows <= 100) AS normal FROM decoded
"""


def running_describe_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Running count, mean, std, extremes and approximate quartiles of Zone1 load."""
    base = run_stream(spark, folder, "running-describe", jobs.start_running_describe)
    return jobs.describe_columns(jobs.latest_in_log(_log(spark, base), []))


def count_min_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count-min sketch of running ceiled sums and a message count, with estimates."""
    base = run_stream(spark, folder, "count-min", jobs.start_count_min)
    log = _log(spark, base)
    return jobs.latest_in_log(log, ["key"]).select("key", "true_total", "estimate")


COUNT_MIN_TRUE_TOTALS_SQL = "WITH" + DECODED_SQL_VIEW + """
SELECT 'temperature' AS key, CAST(sum(ceil(Temperature)) AS BIGINT) AS true_total FROM decoded
UNION ALL SELECT 'humidity', CAST(sum(ceil(Humidity)) AS BIGINT) FROM decoded
UNION ALL SELECT 'windSpeed', CAST(sum(ceil(WindSpeed)) AS BIGINT) FROM decoded
UNION ALL SELECT 'transaction', count(*) FROM decoded
"""


def outlier_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Zone1 outliers per meter flagged as messages arrive (state per meter)."""
    base = run_stream(spark, folder, "outliers", jobs.start_outliers)
    return jobs.current_outliers(spark, f"{base}/out")


OUTLIER_MONITOR_SQL = "WITH" + DECODED_SQL_VIEW + """,
r AS (SELECT "partition", "offset", "timestamp", Meter, PowerConsumption_Zone1 AS value FROM decoded
      WHERE Meter IS NOT NULL AND PowerConsumption_Zone1 IS NOT NULL),
i AS (SELECT *, row_number() OVER (PARTITION BY Meter ORDER BY "timestamp", "partition", "offset") - 1 AS idx FROM r),
blocks AS (SELECT Meter, idx // 6 AS blk, avg(value) AS mean, stddev_pop(value) AS std
           FROM i WHERE idx % 6 < 5 GROUP BY 1, 2 HAVING count(*) = 5),
u AS (SELECT *, (idx + 1) // 6 - 1 AS blk FROM i)
SELECT u."partition", u."offset", u.Meter, u.value, b.mean, b.std,
  CASE WHEN u.blk >= 0 THEN (u.value < b.mean - b.std OR u.value > b.mean + b.std) END AS outlier
FROM u LEFT JOIN blocks AS b ON u.Meter = b.Meter AND u.blk = b.blk
"""


def stream_window_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of each measure per meter by event time, late messages included."""
    base = run_stream(spark, folder, "window-means", jobs.start_window_means)
    return jobs.latest_in_log(_log(spark, base), ["Meter", "field", "window_start"]).select(
        "Meter", "field", "window_start", "window_end", "value", "n")


STREAM_WINDOW_MEAN_SQL = "WITH" + DECODED_SQL_VIEW + ", p AS (" + "\nUNION ALL\n".join(
    f"SELECT Meter, '{c}' AS field, ts, {c} AS value FROM decoded "
    f"WHERE Meter IS NOT NULL AND ts IS NOT NULL AND {c} IS NOT NULL" for c in MEASURES) + """)
SELECT Meter, field, date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       avg(value) AS value, count(*) AS n FROM p GROUP BY 1, 2, 3
"""


def late_message_dedup(spark: SparkSession, folder: str, delay: str = "6 hours") -> DataFrame:
    """Payloads de-duplicated within an event-time watermark; later messages dropped."""
    base = run_stream(spark, folder, "late-dedup",
                      lambda src, out, ck: jobs.start_late_dedup(src, out, ck, delay=delay))
    return spark.read.parquet(f"{base}/out")


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable message, decoded (batch)."""
    return decode_messages(raw_messages(spark, folder))

