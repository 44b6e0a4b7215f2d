"""Streaming jobs: enrichment, point and document ingest, monitors and windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlytics.functions.enrich import diffuse_class, zones_avg
from gridlytics.functions.parsing import meter_text, reading_time
from gridlytics.operators.anomaly import against_blocks
from gridlytics.operators.sketches import cms_cell
from gridlytics.schema import (
    MEASURES,
    MESSAGE_SCHEMA,
    MESSAGE_VALUE_SCHEMA,
    PROCESSED_FIELDS,
    PROCESSED_MEASUREMENT,
    RAW_MEASUREMENT,
    WEATHER,
)
from gridlytics.sources.dated_table import DatedTable
from gridlytics.sources.messages import ARRIVAL, PAYLOAD, decode_messages, object_keys, quarantined_messages, value_text
from gridlytics.sources.points import to_points
from gridlytics.sources.recovery import is_recovered, recovered_readings, written_by
from gridlytics.streaming.enrich import PROCESSED_COLUMNS, enrich, payload_id, processed_messages


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True}))


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _log_writer(path: str, partition_by: list[str] | None = None,
                spread_by: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each micro-batch overwrites its own batch folder.

    Rows are range-partitioned by the folder columns and then ``spread_by``, so a task
    writes few folders and one that gets most of the rows is split over several tasks.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if partition_by:
            df = df.repartitionByRange(*partition_by, *([spread_by] if spread_by else []))
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(_batch_folder(path, batch_id))
        else:
            df.write.mode("overwrite").parquet(_batch_folder(path, batch_id))
    return write


# ------------------------------------------------------------------ enrichment

def enriched_stream(messages: DataFrame, min_temperature: float | None = None) -> DataFrame:
    """Decoded, enriched and de-duplicated readings (one row per distinct payload)."""
    rows = enrich(decode_messages(messages, keep=()), min_temperature)
    # The state keeps a digest of each payload, a few dozen bytes, and not the payload.
    return rows.withColumn("_payload", F.unhex(payload_id())).dropDuplicates(["_payload"]).select(*PROCESSED_COLUMNS)


def start_console(df: DataFrame, every: str = "30 seconds", mode: str = "append") -> StreamingQuery:
    """Prints each micro-batch of a stream, for debugging a job by eye."""
    return df.writeStream.outputMode(mode).format("console").trigger(processingTime=every).start()


def start_quarantine(messages: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Writes messages whose value is not a JSON object, unchanged, to a quarantine table."""
    return _writer(quarantined_messages(messages), checkpoint, trigger).format("parquet").start(path)


def start_enrich(messages: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None,
                 topic: str | None = None, **kafka_options: str) -> StreamingQuery:
    """Publishes processed readings onto the processed topic.

    Repeated payloads are dropped across all history (the de-duplication state
    lives in the checkpoint). With ``topic`` the messages go to Kafka, else into
    an exactly-once Parquet file sink at ``topic_path``.
    """
    out = processed_messages(enriched_stream(messages))
    w = _writer(out, checkpoint, trigger).outputMode("append")
    if topic:
        return w.format("kafka").option("topic", topic).options(**kafka_options).start()
    return w.format("parquet").start(topic_path)


def start_processed_documents(messages: DataFrame, collection_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Appends every processed reading as a JSON document (exactly once)."""
    return _writer(enriched_stream(messages), checkpoint, trigger).outputMode("append").format("json").start(
        collection_path)


def start_raw_documents(messages: DataFrame, collection_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Appends every raw message whose value is a JSON object, text unchanged."""
    docs = messages.select("partition", "offset", value_text().alias("document")).where(
        object_keys(F.col("document")).isNotNull())
    return _writer(docs, checkpoint, trigger).outputMode("append").format("json").start(collection_path)


# ------------------------------------------------------------------ point ingest

def arrival_order() -> F.Column:
    """Arrival order of a message: broker time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Messages that write no point, whole, with the reason: 'not_json' when the
    value is not a JSON object, 'no_meter_or_time' when the meter or the time
    does not read. One projection, no join."""
    text = value_text()
    keys = object_keys(text)
    v = F.from_json(text, MESSAGE_VALUE_SCHEMA)
    problem = (F.when(keys.isNull(), F.lit("not_json"))
               .when(meter_text(v["Meter"]).isNull() | reading_time(v["Datetime"]).isNull(),
                     F.lit("no_meter_or_time")))
    return messages.withColumn("problem", problem).where(F.col("problem").isNotNull())


_POINT = "measurement string, site string, meter_id bigint, field string, ts timestamp, value double, date date, timestamp timestamp, partition int, offset bigint"
_BY_POINT = ["measurement", "meter_id", "field", "ts", "date"]


def raw_point_table(spark: SparkSession, path: str) -> DatedTable:
    """The table that ``start_raw_points`` keeps: one row per point, with the arrival of its message."""
    return DatedTable(spark, path, _POINT)


def processed_point_table(spark: SparkSession, path: str) -> DatedTable:
    """The table that ``start_processed_points`` keeps: one row per point and payload that wrote it."""
    return DatedTable(spark, path, f"{_POINT}, payload string")


def _one_write(rows: DataFrame, keys: list[str], choose: Callable) -> DataFrame:
    """Per key the write whose message ``choose`` picks by its arrival."""
    write = F.struct("site", "value", *ARRIVAL)
    return rows.groupBy(*keys).agg(choose(write, arrival_order()).alias("_w")).select(*keys, "_w.*")


def raw_points(readings: DataFrame) -> DataFrame:
    """The raw points that decoded messages write, each with the arrival of its message."""
    return to_points(readings, RAW_MEASUREMENT, MEASURES, order=ARRIVAL).withColumn("date", F.to_date("ts"))


def latest_write(points: DataFrame) -> DataFrame:
    """Per point the write of the latest message."""
    return _one_write(points, _BY_POINT, F.max_by)


def _ingest_points(messages: DataFrame, checkpoint: str, trigger: dict | None, quarantine_path: str | None,
                   table: Callable[[SparkSession], DatedTable], points: Callable[[DataFrame], DataFrame],
                   fold: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if quarantine_path:
                unusable_messages(df).write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
            # The query's id lives in its checkpoint: a new checkpoint counts its batches anew.
            query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            table(df.sparkSession).merge(points(df).withColumn("date", F.to_date("ts")), fold, "ts", query, batch_id)
        finally:
            df.unpersist()
    return _writer(messages, checkpoint, trigger).foreachBatch(write).start()


def start_raw_points(messages: DataFrame, table_path: str, checkpoint: str,
                     trigger: dict | None = None, quarantine_path: str | None = None) -> StreamingQuery:
    """Merges the raw points of every message into the point table.

    The latest message that writes a point gives its value, in whatever order and however
    often messages are read. Each micro-batch rewrites the dates that it touches and is
    seen whole or not at all. Messages that write no point go to ``quarantine_path`` when given.
    """
    return _ingest_points(
        messages, checkpoint, trigger, quarantine_path, lambda spark: raw_point_table(spark, table_path),
        lambda df: to_points(decode_messages(df), RAW_MEASUREMENT, MEASURES, order=ARRIVAL),
        lambda rows: _one_write(rows, _BY_POINT, F.max_by))


def latest_raw_points(messages: DataFrame) -> DataFrame:
    """The same points from a batch of messages, with the arrival of the message that wrote each."""
    return latest_write(raw_points(decode_messages(messages)))


def current_raw_points(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw points with their current values."""
    return raw_point_table(spark, table_path).read().select("measurement", "site", "meter_id", "field", "ts", "value")


def replay_quarantine(spark: SparkSession, table_path: str, quarantine_path: str, left_path: str) -> DataFrame:
    """Merges what can be recovered of the quarantined messages into the raw point table.

    Each point keeps the place of its message among all messages, so the table becomes what
    ingestion would have made of them at once, and a second replay changes nothing. Messages
    that stay unusable are written to ``left_path``. Returns the points whose current
    value comes from a recovered message.
    """
    rows = recovered_readings(spark.read.schema(T.StructType([*MESSAGE_SCHEMA, T.StructField("problem", T.StringType())])).parquet(quarantine_path)).persist()
    try:
        rows.where(~is_recovered()).select(*MESSAGE_SCHEMA.names, "problem").write.parquet(left_path)
        found, table = rows.where(is_recovered()), raw_point_table(spark, table_path)
        table.merge(raw_points(found), latest_write, "ts")
        # Made anew from the stored messages, as these rows are let go.
        messages = recovered_readings(spark.read.schema(MESSAGE_SCHEMA).parquet(quarantine_path)).where(is_recovered())
        return written_by(table.read(), messages)
    finally:
        rows.unpersist()


def start_processed_points(messages: DataFrame, table_path: str, checkpoint: str,
                           trigger: dict | None = None, quarantine_path: str | None = None) -> StreamingQuery:
    """Merges processed points (measures, zone average, humidity class) into the point table.

    Of a point, the table keeps each payload that wrote it, with the payload's first arrival.
    The payload whose first arrival is latest gives the value, which is what
    de-duplicating payloads first and then letting the later row win gives, however the
    messages are cut into micro-batches.
    """
    def points(df: DataFrame) -> DataFrame:
        rows = enrich(decode_messages(df)).withColumn("payload", payload_id())
        rows = rows.withColumn("Humidity_Classification", F.col("Humidity_Classification").cast("double"))
        return to_points(rows, PROCESSED_MEASUREMENT, PROCESSED_FIELDS, order=ARRIVAL + ["payload"])
    return _ingest_points(
        messages, checkpoint, trigger, quarantine_path, lambda spark: processed_point_table(spark, table_path), points,
        lambda rows: _one_write(rows, _BY_POINT + ["payload"], F.min_by))


def current_processed_points(spark: SparkSession, table_path: str) -> DataFrame:
    """The processed points with their current values."""
    # Points of one reading lie side by side in the files; moved together they stay small.
    writes = processed_point_table(spark, table_path).read().drop("payload").repartition("meter_id", "ts")
    return _one_write(writes, _BY_POINT, F.max_by).select(
        "measurement", "site", "meter_id", "field", "ts", "value")


# ------------------------------------------------------------------ predictions

def start_predictions(messages: DataFrame, model_path: str, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Scores every reading that has all weather measures with a stored load model.

    ``model_path`` holds a fitted pipeline (``operators.models.store_linear``), loaded once when
    the job starts. Predictions are appended exactly once, with the position of their
    message, its meter and time as received, and the load that it reports itself.
    """
    complete = decode_messages(messages, keep=("partition", "offset")).dropna(subset=WEATHER)
    scored = PipelineModel.load(model_path).transform(complete).select(
        "partition", "offset", "Meter", "Datetime", F.col("prediction").alias("predicted"), F.col("PowerConsumption_Zone1").alias("actual"))
    return _writer(scored, checkpoint, trigger).outputMode("append").format("parquet").start(out_path)


# ------------------------------------------------------------------ running aggregates

def _update_log(agg: DataFrame, log_path: str, checkpoint: str, trigger: dict | None,
                mode: str = "update") -> StreamingQuery:
    return _writer(agg, checkpoint, trigger).outputMode(mode).foreachBatch(_log_writer(log_path)).start()


def latest_in_log(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of an update log with the latest batch id per key (the current result)."""
    if not keys:
        top = log.agg(F.max("batch_id").alias("_top"))
        return log.join(top, log["batch_id"] == top["_top"]).drop("_top", "batch_id")
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def compact_update_log(spark, log_path: str, keys: list[str], out_path: str, up_to_batch: int | None = None) -> int:
    """Folds the batches of an update log into one table of current rows.

    Writes the latest row per key (batches up to ``up_to_batch``, default all)
    to ``out_path`` with the id of the last batch folded, so readers can take
    the snapshot together with later batches. Returns that batch id.
    """
    log = spark.read.parquet(log_path)
    top = log.agg(F.max("batch_id")).collect()[0][0] if up_to_batch is None else up_to_batch
    current = latest_in_log(log.where(F.col("batch_id") <= top), keys)
    current.withColumn("batch_id", F.lit(top)).write.mode("overwrite").parquet(out_path)
    return top


def temperature_counts(decoded: DataFrame) -> DataFrame:
    """Per temperature value, the number of messages with a zone average."""
    return decoded.groupBy("Temperature").agg(F.count(zones_avg()).alias("summaries"))


def start_temperature_counts(messages: DataFrame, log_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running count of messages with a zone average per temperature (update mode)."""
    return _update_log(temperature_counts(decode_messages(messages, keep=())), log_path, checkpoint, trigger)


def diffuse_counts(decoded: DataFrame) -> DataFrame:
    """One row of low, high and normal diffuse-flow counts."""
    cls = diffuse_class()
    return decoded.agg(
        F.count_if(cls == "low").alias("low"), F.count_if(cls == "high").alias("high"),
        F.count_if(cls == "normal").alias("normal"))


def start_diffuse_counts(messages: DataFrame, log_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running diffuse-flow class counts as one row."""
    return _update_log(diffuse_counts(decode_messages(messages, keep=())), log_path, checkpoint, trigger,
                       mode="complete")


def describe_running(decoded: DataFrame, col: str = "PowerConsumption_Zone1", accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, approximate quartiles and max of a measure."""
    v = F.col(col)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return decoded.agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        q.alias("_q"), F.max(v).alias("max"))


def describe_columns(df: DataFrame) -> DataFrame:
    return df.select("count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                     F.col("_q")[2].alias("q75"), "max")


def start_running_describe(messages: DataFrame, log_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running description of Zone1 load, one row rewritten per micro-batch."""
    return _update_log(describe_running(decode_messages(messages, keep=())), log_path, checkpoint, trigger,
                       mode="complete")


# Keys of the running-sum count-min monitor and the measure each one sums.
CMS_MEASURES = {"temperature": "Temperature", "humidity": "Humidity", "windSpeed": "WindSpeed"}


def cms_entries(decoded: DataFrame) -> DataFrame:
    """(key, weight) entries: ceiled measures under their keys and 1 under 'transaction'."""
    items = [F.struct(F.lit(k).alias("key"), F.ceil(F.col(c)).cast("bigint").alias("weight"))
             for k, c in CMS_MEASURES.items()]
    items.append(F.struct(F.lit("transaction").alias("key"), F.lit(1).cast("bigint").alias("weight")))
    return decoded.select(F.explode(F.array(*items)).alias("_e")).select("_e.key", "_e.weight").where(
        F.col("weight").isNotNull())


def cms_state(entries: DataFrame, width: int = 1000, depth: int = 5) -> DataFrame:
    """Sketch cells (kind 'cell') and exact per-key totals (kind 'total') in one aggregate.

    The state holds at most depth * width cells plus one row per tracked key.
    """
    cells = entries.select(F.lit("cell").alias("kind"), F.lit(None).cast("string").alias("key"),
                           F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"),
                           "weight", F.col("key").alias("_k"))
    cells = cells.select("kind", "key", F.col("row").cast("int").alias("row"),
                         cms_cell(F.col("_k"), F.col("row"), width).alias("bucket"), "weight")
    totals = entries.select(F.lit("total").alias("kind"), "key", F.lit(None).cast("int").alias("row"),
                            F.lit(None).cast("int").alias("bucket"), "weight")
    return cells.unionByName(totals).groupBy("kind", "key", "row", "bucket").agg(
        F.sum("weight").cast("bigint").alias("count"))


def cms_report(state: DataFrame, width: int = 1000, depth: int = 5) -> DataFrame:
    """Per tracked key: exact total and the smallest of its counters."""
    cells = state.where(F.col("kind") == "cell").select("row", "bucket", "count")
    totals = state.where(F.col("kind") == "total").select("key", F.col("count").alias("true_total"))
    probes = totals.select("key", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")).select(
        "key", F.col("row").cast("int").alias("row"), cms_cell(F.col("key"), F.col("row"), width).alias("bucket"))
    est = probes.join(F.broadcast(cells), ["row", "bucket"], "left").groupBy("key").agg(
        F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("estimate"))
    return totals.join(est, "key").select("key", "true_total", "estimate")


def start_count_min(messages: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                    width: int = 1000, depth: int = 5) -> StreamingQuery:
    """Keeps the count-min sketch in checkpointed state and logs estimates per micro-batch."""
    state = cms_state(cms_entries(decode_messages(messages, keep=())), width, depth)

    def write(df: DataFrame, batch_id: int) -> None:
        cms_report(df, width, depth).write.mode("overwrite").parquet(_batch_folder(log_path, batch_id))
    return _writer(state, checkpoint, trigger).outputMode("complete").foreachBatch(write).start()


def window_means(decoded: DataFrame, every_seconds: int = 3600) -> DataFrame:
    """Hourly (epoch-aligned) mean and count of each measure per meter, by event time."""
    pts = decoded.where(F.col("Meter").isNotNull() & F.col("ts").isNotNull()).select(
        "Meter", "ts", F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                                           for c in MEASURES])).alias("_p")).select(
        "Meter", "ts", "_p.field", "_p.value").where(F.col("value").isNotNull())
    w = F.window("ts", f"{every_seconds} seconds")
    return pts.groupBy("Meter", "field", w.alias("w")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")).select(
        "Meter", "field", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value", "n")


def start_window_means(messages: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None,
                       watermark: str | None = None) -> StreamingQuery:
    """Hourly means per meter and measure, updated as messages arrive.

    Without ``watermark`` no message is ever too late and the window state is
    kept for good; with one, state is dropped (and later messages ignored)
    once event time passes the window end plus the delay.
    """
    decoded = decode_messages(messages, keep=())
    if watermark:
        decoded = decoded.where(F.col("ts").isNotNull()).withWatermark("ts", watermark)
    return _update_log(window_means(decoded), log_path, checkpoint, trigger)


def start_late_dedup(messages: DataFrame, out_path: str, checkpoint: str, delay: str = "6 hours",
                     trigger: dict | None = None) -> StreamingQuery:
    """De-duplicates payloads within an event-time watermark.

    Messages whose time is more than ``delay`` behind the latest time seen are
    dropped, and de-duplication state older than the watermark is evicted, so
    the state stays bounded however long the stream runs.
    """
    decoded = decode_messages(messages).where(F.col("ts").isNotNull())
    deduped = decoded.withWatermark("ts", delay).dropDuplicates(PAYLOAD + ["ts"])
    return _writer(deduped, checkpoint, trigger).outputMode("append").format("parquet").start(out_path)


# ------------------------------------------------------------------ per-meter outliers

FLAG_SCHEMA = ("partition int, offset bigint, Meter bigint, value double, mean double, std double, outlier boolean, "
               "batch_id bigint")


def _outlier_table(spark: SparkSession, path: str, name: str) -> DatedTable:
    """A table of the outlier job. Dates are days of arrival, or their months for the small counts."""
    return DatedTable(spark, f"{path}/{name}", {
        "readings": "date date, Meter bigint, timestamp timestamp, partition int, offset bigint, value double",
        "counts": "date date, day date, Meter bigint, n bigint",
    }[name])


def outlier_rows(decoded: DataFrame, col: str = "PowerConsumption_Zone1") -> DataFrame:
    """The messages that take part in the outlier test, with their day of arrival."""
    return decoded.where(F.col("Meter").isNotNull() & F.col(col).isNotNull()).select(
        "Meter", "timestamp", "partition", "offset", F.col(col).alias("value"), F.to_date("timestamp").alias("date"))


def _days_to_flag(counts: DataFrame, fresh: DataFrame, n: int) -> DataFrame:
    """``(Meter, date, start, since)``: the days whose rows decide the flags that a micro-batch changes.

    ``counts`` has the number of readings per meter and day, ``fresh`` the readings that the
    micro-batch adds. Flags change from ``since`` on, a meter's earliest new reading; the last
    full block before it may lie in earlier days. ``start`` is the number of the meter's
    readings before the day.
    """
    earliest = fresh.groupBy("Meter").agg(F.min(arrival_order()).alias("since"))
    by_day, whole = Window.partitionBy("Meter").orderBy("day"), Window.partitionBy("Meter")
    placed = counts.join(earliest, "Meter").withColumn("start", F.sum("n").over(by_day) - F.col("n"))
    first = F.max(F.when(F.col("day") <= F.to_date("since.timestamp"), F.col("start"))).over(whole)
    placed = placed.withColumn("block", (F.floor((first + 1) / (n + 1)) - 1) * (n + 1))
    return placed.where(F.col("start") + F.col("n") > F.col("block")).select("Meter", F.col("day").alias("date"), "start", "since")


def start_outliers(messages: DataFrame, out_path: str, checkpoint: str, n: int = 5,
                   trigger: dict | None = None) -> StreamingQuery:
    """Flags Zone1 outliers per meter against its last full block of n, as messages arrive.

    Every micro-batch merges its readings, and their counts per meter and day of arrival,
    into the job's tables below ``out_path``. It then flags its meters' readings from the
    earliest one that it adds, so a message that comes after later ones corrects their
    flags. The flags (see ``current_outliers``) hence do not depend on how the messages are
    cut into micro-batches. Usually only the current day is read and written, and the
    number of earlier micro-batches does not matter.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        readings, counts = (_outlier_table(spark, out_path, name) for name in ("readings", "counts"))
        fresh = outlier_rows(decode_messages(df)).persist()
        try:
            readings.merge(fresh, lambda rows: rows, "Meter", query, batch_id)
            counts.merge(fresh.groupBy(F.trunc("date", "month").alias("date"), F.col("date").alias("day"), "Meter").agg(F.count("*").alias("n")),
                         lambda rows: rows.groupBy("date", "day", "Meter").agg(F.sum("n").alias("n")), "Meter", query, batch_id)
            wanted = _days_to_flag(counts.read(), fresh, n).persist()
            least = wanted.agg(F.min("date")).first()[0]
            order = Window.partitionBy("Meter", "date").orderBy(*ARRIVAL, "value")
            placed = readings.read(first=least).join(wanted, ["Meter", "date"]).withColumn("_i", F.col("start") + F.row_number().over(order) - 1)
            flags = against_blocks(placed, "Meter", "value", n).where(arrival_order() >= F.col("since"))
            flags.select("partition", "offset", "Meter", "value", "mean", "std", "outlier").write.mode(
                "overwrite").parquet(_batch_folder(f"{out_path}/flags", batch_id))
            wanted.unpersist()
        finally:
            fresh.unpersist()
    return _writer(messages, checkpoint, trigger).foreachBatch(write).start()


def current_outliers(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per reading with its current flag, that of the last micro-batch which flagged it."""
    flags = spark.read.schema(FLAG_SCHEMA).parquet(f"{out_path}/flags")
    last = F.max("batch_id").over(Window.partitionBy("partition", "offset"))
    return flags.withColumn("last", last).where(F.col("batch_id") == F.col("last")).drop("batch_id", "last")
