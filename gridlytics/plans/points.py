"""Jobs over the point store: window roll-ups, gauges and panel views, the
upsert of a batch of writes, and the line-protocol export.

Every job takes a session and the folder that holds ``power_points.parquet``
(and ``point_writes.parquet`` for the upsert). Current points are the latest
write of every point with tombstones dropped; filters on measurement, field and
time are applied before that aggregate, so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlytics.operators import panels, timeseries
from gridlytics.operators.distribution import _bin_of, _column_ranges
from gridlytics.operators.repair import processed_problems, repair_writes
from gridlytics.plans.common import CURRENT_POINTS_SQL_VIEW, point_writes, power_points
from gridlytics.schema import HUMIDITY_CLASS, MEASURES, PROCESSED_MEASUREMENT, RAW_MEASUREMENT, SERIES, ZONES, ZONES_AVG
from gridlytics.session import run_dir, shared_dir
from gridlytics.sources.points import (
    STORE_COLUMNS,
    current_points,
    line_protocol,
    merge_writes,
    upsert_points,
    write_latest,
)

_SERIES_SQL = "measurement, site, meter_id, field"


def _window_sql(every_s: int, agg: str, measurement: str | None, fields: list[str] | None) -> str:
    where = []
    if measurement:
        where.append(f"measurement = '{measurement}'")
    if fields:
        where.append("field IN (" + ", ".join(f"'{f}'" for f in fields) + ")")
    cond = ("WHERE " + " AND ".join(where)) if where else ""
    return "WITH" + CURRENT_POINTS_SQL_VIEW + f""", w AS (
  SELECT *, to_timestamp(epoch(ts)::BIGINT // {every_s} * {every_s}) AS window_start FROM cur {cond})
SELECT {_SERIES_SQL}, window_start, window_start + INTERVAL {every_s} SECOND AS window_end, {agg} AS value
FROM w GROUP BY {_SERIES_SQL}, window_start
"""


def window_mean(spark: SparkSession, folder: str, every: str = "7 days", start: str | None = None,
                stop: str | None = None) -> DataFrame:
    """Mean of every series per tumbling window (weekly by default)."""
    cur = current_points(power_points(spark, folder), start=start, stop=stop)
    return timeseries.window_agg(cur, every, "avg", stop=stop)


WINDOW_MEAN_SQL = _window_sql(604800, "avg(value)", None, None)


def window_sum(spark: SparkSession, folder: str, every: str = "1 day", start: str | None = None,
               stop: str | None = None) -> DataFrame:
    """Daily sum of the processed diffuse flows per meter."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT,
                         ["GeneralDiffuseFlows", "DiffuseFlows"], start, stop)
    return timeseries.window_agg(cur, every, "sum", stop=stop)


WINDOW_SUM_SQL = _window_sql(86400, "sum(value)", PROCESSED_MEASUREMENT, ["GeneralDiffuseFlows", "DiffuseFlows"])


def window_max(spark: SparkSession, folder: str, every: str = "30 days", start: str | None = None,
               stop: str | None = None) -> DataFrame:
    """Maximum processed humidity, wind and temperature per thirty-day window."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT,
                         ["Humidity", "WindSpeed", "Temperature"], start, stop)
    return timeseries.window_agg(cur, every, "max", stop=stop)


WINDOW_MAX_SQL = _window_sql(2592000, "max(value)", PROCESSED_MEASUREMENT, ["Humidity", "WindSpeed", "Temperature"])


def window_min(spark: SparkSession, folder: str, every: str = "1 day", start: str | None = None,
               stop: str | None = None) -> DataFrame:
    """Daily minimum of the processed humidity class per meter."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ["Humidity_Classification"], start, stop)
    return timeseries.window_agg(cur, every, "min", stop=stop)


WINDOW_MIN_SQL = _window_sql(86400, "min(value)", PROCESSED_MEASUREMENT, ["Humidity_Classification"])


def window_last(spark: SparkSession, folder: str, every: str = "7 days", start: str | None = None,
                stop: str | None = None) -> DataFrame:
    """Latest raw temperature, wind and humidity value in each weekly window."""
    cur = current_points(power_points(spark, folder), RAW_MEASUREMENT,
                         ["Temperature", "WindSpeed", "Humidity"], start, stop)
    return timeseries.window_agg(cur, every, "last", stop=stop)


WINDOW_LAST_SQL = _window_sql(604800, "arg_max(value, ts)", RAW_MEASUREMENT, ["Temperature", "WindSpeed", "Humidity"])


def month_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the processed zone average per calendar month per meter."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, [ZONES_AVG])
    return timeseries.month_sum(cur)


MONTH_SUM_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f"""
SELECT {_SERIES_SQL}, date_trunc('month', ts) AS month_start,
       date_trunc('month', ts) + INTERVAL 1 MONTH AS month_end, sum(value) AS value
FROM cur WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field = '{ZONES_AVG}'
GROUP BY {_SERIES_SQL}, 5, 6
"""


def window_assign(spark: SparkSession, folder: str, every: str = "7 days") -> DataFrame:
    """Every processed humidity point tagged with its one-week window."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ["Humidity"])
    return panels.assign_window(cur, every).select(*SERIES, "ts", "value", "window_start", "window_end")


WINDOW_ASSIGN_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f"""
SELECT {_SERIES_SQL}, ts, value, to_timestamp(epoch(ts)::BIGINT // 604800 * 604800) AS window_start,
       to_timestamp(epoch(ts)::BIGINT // 604800 * 604800 + 604800) AS window_end
FROM cur WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field = 'Humidity'
"""


def downsample(spark: SparkSession, folder: str, start: str = "2017-01-01 00:00:00",
               stop: str = "2019-01-01 00:00:00", max_points: int = 1000) -> DataFrame:
    """Mean of every series in windows sized to give at most max_points per range."""
    every = timeseries.downsample_every(start, stop, max_points)
    cur = current_points(power_points(spark, folder), start=start, stop=stop)
    return timeseries.window_agg(cur, every, "avg", stop=stop)


DOWNSAMPLE_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", w AS (
  SELECT *, to_timestamp(epoch(ts)::BIGINT // 63072 * 63072) AS window_start FROM cur
  WHERE ts >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2019-01-01 00:00:00+00')
SELECT {_SERIES_SQL}, window_start,
       least(window_start + INTERVAL 63072 SECOND, TIMESTAMPTZ '2019-01-01 00:00:00+00') AS window_end,
       avg(value) AS value
FROM w GROUP BY {_SERIES_SQL}, window_start
"""


def sum_of_window_means(spark: SparkSession, folder: str, start: str | None = None,
                        stop: str | None = None) -> DataFrame:
    """Daily means of the processed zone average per meter, and their sum."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, [ZONES_AVG], start, stop)
    return timeseries.window_stat_of_means(cur, "1 day", "sum")


SUM_OF_WINDOW_MEANS_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", m AS (
  SELECT {_SERIES_SQL}, epoch(ts)::BIGINT // 86400 AS d, avg(value) AS v FROM cur
  WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field = '{ZONES_AVG}' GROUP BY ALL)
SELECT {_SERIES_SQL}, count(*) AS windows, sum(v) AS total FROM m GROUP BY {_SERIES_SQL}
"""


def mean_of_window_means(spark: SparkSession, folder: str, start: str | None = None,
                         stop: str | None = None) -> DataFrame:
    """Mean of the hourly means of each processed zone load and the zone average."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ZONES + [ZONES_AVG], start, stop)
    return timeseries.window_stat_of_means(cur, "1 hour", "mean")


MEAN_OF_WINDOW_MEANS_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", m AS (
  SELECT {_SERIES_SQL}, epoch(ts)::BIGINT // 3600 AS h, avg(value) AS v FROM cur
  WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field IN ({", ".join(f"'{z}'" for z in ZONES + [ZONES_AVG])})
  GROUP BY ALL)
SELECT {_SERIES_SQL}, count(*) AS windows, avg(v) AS value FROM m GROUP BY {_SERIES_SQL}
"""


def latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Latest current value of every series, for gauges and single stats."""
    return timeseries.latest_value(current_points(power_points(spark, folder)))


LATEST_VALUE_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f"""
SELECT {_SERIES_SQL}, max(ts) AS ts, arg_max(value, ts) AS value FROM cur GROUP BY {_SERIES_SQL}
"""


def series_stats(spark: SparkSession, folder: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """n, mean, sample stddev and sum of every series."""
    return timeseries.series_stats(current_points(power_points(spark, folder), start=start, stop=stop))


SERIES_STATS_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f"""
SELECT {_SERIES_SQL}, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, sum(value) AS sum
FROM cur GROUP BY {_SERIES_SQL}
"""


def tag_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of measurement, site, field and meter_id."""
    return timeseries.tag_values(power_points(spark, folder))


TAG_VALUES_SQL = """
SELECT DISTINCT 'measurement' AS tag, measurement AS value FROM power_points WHERE measurement IS NOT NULL
UNION ALL SELECT DISTINCT 'site', site FROM power_points WHERE site IS NOT NULL
UNION ALL SELECT DISTINCT 'field', field FROM power_points WHERE field IS NOT NULL
UNION ALL SELECT DISTINCT 'meter_id', CAST(meter_id AS VARCHAR) FROM power_points WHERE meter_id IS NOT NULL
"""


def attach_stats(spark: SparkSession, folder: str, start: str = "2017-01-07 00:00:00",
                 stop: str = "2017-01-08 00:00:00") -> DataFrame:
    """Processed Zone1 points in range with their meter's range mean and stddev."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ["PowerConsumption_Zone1"], start, stop)
    return timeseries.attach_stats(cur.select("meter_id", "ts", "value"), ["meter_id"]).select(
        "meter_id", "ts", "value", "Average", "StandardDev")


ATTACH_STATS_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", r AS (
  SELECT meter_id, ts, value FROM cur WHERE measurement = '{PROCESSED_MEASUREMENT}'
  AND field = 'PowerConsumption_Zone1'
  AND ts >= TIMESTAMPTZ '2017-01-07 00:00:00+00' AND ts < TIMESTAMPTZ '2017-01-08 00:00:00+00')
SELECT meter_id, ts, value, avg(value) OVER (PARTITION BY meter_id) AS Average,
       stddev_samp(value) OVER (PARTITION BY meter_id) AS StandardDev FROM r
"""


def _raw_zones(spark: SparkSession, folder: str) -> DataFrame:
    return current_points(power_points(spark, folder), RAW_MEASUREMENT, ZONES)


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw zone's latest load as a share of the meter's latest zone loads."""
    return panels.share_of_total(_raw_zones(spark, folder))


SHARE_OF_TOTAL_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", l AS (
  SELECT meter_id, field, max(ts) AS ts, arg_max(value, ts) AS value FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field LIKE 'PowerConsumption_Zone_' GROUP BY 1, 2)
SELECT meter_id, field, ts, value,
  CASE WHEN sum(value) OVER (PARTITION BY meter_id) <> 0 THEN value / sum(value) OVER (PARTITION BY meter_id) END
    AS share FROM l
"""


def stack_series(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of raw zone loads across zones at each time, plain and in percent."""
    return panels.stack_series(_raw_zones(spark, folder))


STACK_SERIES_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", z AS (
  SELECT meter_id, ts, field, value FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field LIKE 'PowerConsumption_Zone_')
SELECT meter_id, ts, field, value,
  sum(value) OVER (PARTITION BY meter_id, ts ORDER BY field ROWS UNBOUNDED PRECEDING) AS stacked,
  CASE WHEN sum(value) OVER (PARTITION BY meter_id, ts) <> 0 THEN 100.0 *
    sum(value) OVER (PARTITION BY meter_id, ts ORDER BY field ROWS UNBOUNDED PRECEDING)
    / sum(value) OVER (PARTITION BY meter_id, ts) END AS stacked_pct
FROM z
"""


def state_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of equal processed humidity class per meter, for a state timeline."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ["Humidity_Classification"])
    return panels.state_runs(cur)


STATE_RUNS_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", p AS (
  SELECT meter_id, ts, value, lag(value) OVER (PARTITION BY meter_id ORDER BY ts) AS pv,
         lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS nts
  FROM cur WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field = 'Humidity_Classification'),
q AS (SELECT *, sum(CASE WHEN pv IS NULL OR pv <> value THEN 1 ELSE 0 END)
        OVER (PARTITION BY meter_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM p)
SELECT meter_id, min(ts) AS start, max(ts) AS last, arg_max_null(nts, ts) AS "end", any_value(value) AS value,
       count(*) AS points
FROM q GROUP BY meter_id, run
"""


def candles(spark: SparkSession, folder: str, every: str = "1 hour") -> DataFrame:
    """Hourly candlesticks of the processed zone average per meter."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, [ZONES_AVG])
    return panels.candles(cur, every)


CANDLES_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", m AS (
  SELECT meter_id, to_timestamp(epoch(ts)::BIGINT // 3600 * 3600) AS window_start, avg(value) AS v FROM cur
  WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field = '{ZONES_AVG}' GROUP BY 1, 2),
o AS (SELECT *, lag(v) OVER (PARTITION BY meter_id ORDER BY window_start) AS op FROM m)
SELECT meter_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, op AS open, v AS high, v AS close,
  v AS volume,
  CASE WHEN op IS NULL THEN NULL WHEN v > op THEN 'up' WHEN v < op THEN 'down' ELSE 'flat' END AS direction
FROM o
"""


def highest_average(spark: SparkSession, folder: str, group_cols: tuple[str, ...] = ("site", "field"),
                    n: int = 10) -> DataFrame:
    """Top n groups of raw zone-load points by mean (site and zone by default)."""
    return panels.highest_average(_raw_zones(spark, folder), group_cols, n)


HIGHEST_AVERAGE_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", g AS (
  SELECT site, field, avg(value) AS mean FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field LIKE 'PowerConsumption_Zone_' GROUP BY 1, 2)
SELECT * FROM (SELECT site, field, mean, CAST(row_number() OVER (ORDER BY mean DESC, site, field) AS INT) AS rank
FROM g) WHERE rank <= 10
"""


def meter_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each meter's ten-minute raw series and the slots missing in each."""
    cur = current_points(power_points(spark, folder), RAW_MEASUREMENT)
    return panels.gap_report(cur)


METER_GAP_REPORT_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", t AS (
  SELECT DISTINCT meter_id, ts FROM cur WHERE measurement = '{RAW_MEASUREMENT}'),
n AS (SELECT meter_id, ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS nts FROM t)
SELECT meter_id, ts AS gap_start, nts AS gap_end,
       CAST((epoch(nts) - epoch(ts)) // 600 - 1 AS BIGINT) AS missing_slots
FROM n WHERE epoch(nts) - epoch(ts) > 600
"""


def daily_mean_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """Latest daily mean of processed temperature, wind and humidity per meter."""
    cur = current_points(power_points(spark, folder), PROCESSED_MEASUREMENT, ["Temperature", "WindSpeed", "Humidity"])
    return panels.latest_window_mean(cur, "1 day")


DAILY_MEAN_GAUGES_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", m AS (
  SELECT meter_id, field, to_timestamp(epoch(ts)::BIGINT // 86400 * 86400) AS ws, avg(value) AS v FROM cur
  WHERE measurement = '{PROCESSED_MEASUREMENT}' AND field IN ('Temperature', 'WindSpeed', 'Humidity')
  GROUP BY 1, 2, 3)
SELECT meter_id, field, max(ws) + INTERVAL 1 DAY AS window_end, arg_max(v, ws) AS value FROM m GROUP BY 1, 2
"""


def threshold_band(spark: SparkSession, folder: str) -> DataFrame:
    """Colour band of raw humidity (step 80) and zone loads (70% and 85% of range)."""
    cur = current_points(power_points(spark, folder), RAW_MEASUREMENT, ["Humidity"] + ZONES)
    return panels.threshold_band(cur, {"Humidity": 80.0}, {z: [70.0, 85.0] for z in ZONES})


THRESHOLD_BAND_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", p AS (
  SELECT meter_id, field, ts, value FROM cur WHERE measurement = '{RAW_MEASUREMENT}'
  AND (field = 'Humidity' OR field LIKE 'PowerConsumption_Zone_')),
r AS (SELECT *, min(value) OVER (PARTITION BY meter_id, field) AS mn,
             max(value) OVER (PARTITION BY meter_id, field) AS mx FROM p),
s AS (SELECT *, CASE WHEN mx = mn THEN 0.0 ELSE (value - mn) / (mx - mn) * 100 END AS pct FROM r)
SELECT meter_id, field, ts, value,
  CASE WHEN field = 'Humidity' THEN CASE WHEN value >= 80 THEN '80' ELSE 'base' END
       ELSE CASE WHEN pct >= 85 THEN '85' WHEN pct >= 70 THEN '70' ELSE 'base' END END AS band
FROM s
"""


def histogram_stacked(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Weekly means of raw diffuse flows per meter in 30 bins shared by both fields."""
    fields = ["DiffuseFlows", "GeneralDiffuseFlows"]
    return stacked_histogram(current_points(power_points(spark, folder), RAW_MEASUREMENT, fields), fields, bins)


def stacked_histogram(cur: DataFrame, fields: Sequence[str], bins: int = 30) -> DataFrame:
    """Counts per field of weekly means per meter, in equal bins shared by all ``fields``."""
    spark = cur.sparkSession
    shared_dir(spark)
    # Written once: the range of the means is known before they are counted.
    weekly = timeseries.window_agg(cur, "7 days", "avg", keys=["meter_id", "field"]).checkpoint()
    ranges = _column_ranges(weekly, ["value"])
    schema = "field string, bin int, lower double, upper double"
    if "value" not in ranges:
        return spark.createDataFrame([], schema + ", count bigint")
    _, mn, mx = ranges["value"]
    w = (mx - mn) / bins
    spine = spark.createDataFrame(
        [(f, k, mn + (k - 1) * w, mn + k * w) for f in fields for k in range(1, bins + 1)], schema)
    counts = weekly.groupBy("field", _bin_of(F.col("value"), mn, mx, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    return spine.join(counts, ["field", "bin"], "left").select(
        "field", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


# The first guess of a weekly mean's bin (1..30); the statement below corrects it by the bin edges.
_BIN30 = "least(greatest(floor((v - mn) / w), 0) + 1, 30)"

HISTOGRAM_STACKED_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", wk AS (
  SELECT meter_id, field, epoch(ts)::BIGINT // 604800 AS wi, avg(value) AS v FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field IN ('DiffuseFlows', 'GeneralDiffuseFlows') GROUP BY 1, 2, 3),
s AS (SELECT min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / 30 AS w FROM wk),
c AS (SELECT field, CAST(CASE WHEN mx = mn THEN 1 WHEN {_BIN30} > 1 AND v < mn + ({_BIN30} - 1) * w THEN {_BIN30} - 1
                  WHEN {_BIN30} < 30 AND v >= mn + {_BIN30} * w THEN {_BIN30} + 1 ELSE {_BIN30} END AS INT) AS bin,
             count(*) AS n
      FROM wk, s GROUP BY 1, 2),
g AS (SELECT f.field, CAST(k AS INT) AS bin, mn + (k - 1) * w AS lower, mn + k * w AS upper
      FROM s, range(1, 31) r(k), (VALUES ('DiffuseFlows'), ('GeneralDiffuseFlows')) f(field) WHERE mn IS NOT NULL)
SELECT g.field, g.bin, g.lower, g.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM g LEFT JOIN c USING (field, bin)
"""


def points_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the batch of writes into a copy of the store, in place, and returns its points.

    The store copy is written once under a new working folder, partitioned by
    date; the upsert then rewrites only the dates the batch touches.
    """
    base = run_dir(spark, "point-store")
    store = f"{base}/store"
    write_latest(power_points(spark, folder), store)
    upsert_points(spark, store, point_writes(spark, folder), f"{base}/staging")
    merged = spark.read.parquet(store)
    return merged.where(F.col("value").isNotNull()).select(*STORE_COLUMNS)


POINTS_UPSERT_SQL = """
WITH u AS (SELECT * FROM power_points UNION ALL SELECT * FROM point_writes),
w AS (SELECT measurement, meter_id, field, ts, arg_max_null(value, seq) AS value, arg_max_null(site, seq) AS site,
             max(seq) AS seq, arg_max_null(date, seq) AS date FROM u GROUP BY measurement, meter_id, field, ts)
SELECT measurement, field, ts, value, site, meter_id, seq, date FROM w WHERE value IS NOT NULL
"""


def points_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The merged store as a plain query (no files), for checks and ad-hoc use."""
    merged = merge_writes(power_points(spark, folder), point_writes(spark, folder))
    return merged.where(F.col("value").isNotNull())


def points_export(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the current points as line-protocol text and returns the lines."""
    out = run_dir(spark, "line-protocol")
    lines = line_protocol(current_points(power_points(spark, folder)))
    lines.select("line").write.mode("overwrite").text(out)
    return read_line_protocol(spark, out)


def read_line_protocol(spark: SparkSession, path: str) -> DataFrame:
    """Line-protocol text files as (measurement, meter_id, ts, line)."""
    text = spark.read.text(path).select(F.col("value").alias("line"))
    micros = F.expr("CAST(element_at(split(line, ' '), -1) AS BIGINT) div 1000")
    return text.select(
        F.substring_index("line", ",", 1).alias("measurement"),
        F.regexp_extract("line", r",meter_id=([0-9]+) ", 1).cast("bigint").alias("meter_id"),
        F.timestamp_micros(micros).alias("ts"),
        "line")


def site_load_profile(spark: SparkSession, folder: str, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Mean zone load of each site by weekday (1 is Monday) and hour of day, in UTC."""
    cur = current_points(power_points(spark, folder), RAW_MEASUREMENT, ZONES, start, stop).where(~F.isnan("value"))
    return cur.groupBy("site", "field", (F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count("*").alias("points"), F.avg("value").alias("mean_load"))


SITE_LOAD_PROFILE_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f"""
SELECT site, field, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*) AS points, avg(value) AS mean_load
FROM cur WHERE measurement = '{RAW_MEASUREMENT}' AND field LIKE 'PowerConsumption_Zone_' AND NOT isnan(value) GROUP BY ALL
"""


def weather_classes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How many points of each site and day fall in each class of wind speed and diffuse flow."""
    cur = current_points(power_points(spark, folder), RAW_MEASUREMENT, ["WindSpeed", "DiffuseFlows"]).where(~F.isnan("value"))
    wind, flow, v = F.col("field") == "WindSpeed", F.col("field") == "DiffuseFlows", F.col("value")
    classes = {"wind_low": wind & (v < 2), "wind_medium": wind & v.between(2, 3.5), "wind_high": wind & (v > 3.5),
               "diffuse_low": flow & (v < 0.2), "diffuse_normal": flow & v.between(0.2, 100), "diffuse_high": flow & (v > 100)}
    return cur.groupBy("site", F.to_date("ts").alias("date")).agg(*[F.count_if(c).alias(name) for name, c in classes.items()])


WEATHER_CLASSES_DAILY_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""", p AS (
  SELECT site, ts::DATE AS date, value, field = 'WindSpeed' AS wind FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field IN ('WindSpeed', 'DiffuseFlows') AND NOT isnan(value))
SELECT site, date,
  count(*) FILTER (wind AND value < 2) AS wind_low, count(*) FILTER (wind AND value BETWEEN 2 AND 3.5) AS wind_medium,
  count(*) FILTER (wind AND value > 3.5) AS wind_high, count(*) FILTER (NOT wind AND value < 0.2) AS diffuse_low,
  count(*) FILTER (NOT wind AND value BETWEEN 0.2 AND 100) AS diffuse_normal, count(*) FILTER (NOT wind AND value > 100) AS diffuse_high
FROM p GROUP BY ALL
"""


def processed_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Finds processed points at odds with the raw points and writes their repairs as a batch of later writes."""
    base, points = run_dir(spark, "repair"), power_points(spark, folder)
    processed_problems(points).write.parquet(f"{base}/problems")
    problems = spark.read.parquet(f"{base}/problems")
    last = points.agg(F.max("seq")).first()[0] or 0
    repair_writes(problems, last + 1).write.parquet(f"{base}/writes")
    return problems.select("meter_id", "field", "ts", "problem", "stored", "expected")


_DERIVED = "".join(f"max(value) FILTER (WHERE measurement = '{RAW_MEASUREMENT}' AND field = '{f}') AS {f}, " for f in MEASURES)
PROCESSED_REPAIR_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""",
p AS (SELECT * FROM cur WHERE NOT isnan(value)),
wide AS (SELECT meter_id, ts, {_DERIVED} FROM p GROUP BY meter_id, ts),
called AS (""" + " UNION ALL ".join([f"SELECT meter_id, ts, '{f}' AS field, {f} AS expected FROM wide" for f in MEASURES] + [
    f"SELECT meter_id, ts, '{ZONES_AVG}', ({' + '.join(ZONES)}) / 3 FROM wide",
    f"SELECT meter_id, ts, '{HUMIDITY_CLASS}', CASE WHEN Humidity > 80 THEN 3 WHEN Humidity > 50 THEN 2 WHEN Humidity IS NOT NULL THEN 1 END FROM wide"]) + f"""),
held AS (SELECT meter_id, ts, field, value AS stored FROM p WHERE measurement = '{PROCESSED_MEASUREMENT}')
SELECT meter_id, field, ts, CASE WHEN stored IS NULL THEN 'missing' WHEN expected IS NULL THEN 'orphan' ELSE 'differs' END AS problem, stored, expected
FROM (SELECT * FROM called WHERE expected IS NOT NULL) FULL JOIN held USING (meter_id, ts, field)
WHERE stored IS NULL OR expected IS NULL OR abs(stored - expected) > 1e-9 * abs(expected)
"""


def site_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Highest load of each site and month, when it first occurred, and how it compares with the mean load."""
    zones = current_points(power_points(spark, folder), RAW_MEASUREMENT, ZONES).where(~F.isnan("value"))
    loads = zones.groupBy("site", "ts").agg(F.sum("value").alias("load")).withColumn("month", F.trunc("ts", "month"))
    # A month of a site has a bounded number of ten-minute loads.
    peak = F.max("load").over(Window.partitionBy("site", "month"))
    near = F.abs(F.col("load") - F.col("peak")) <= 1e-9 * F.abs("peak")
    months = loads.withColumn("peak", peak).groupBy("site", "month").agg(
        F.max("peak").alias("peak_load"), F.min(F.when(near, F.col("ts"))).alias("peak_ts"), F.avg("load").alias("mean_load"))
    return months.withColumn("load_factor", F.try_divide("mean_load", "peak_load"))


SITE_PEAK_LOAD_SQL = "WITH" + CURRENT_POINTS_SQL_VIEW + f""",
loads AS (SELECT site, ts, sum(value) AS load FROM cur
  WHERE measurement = '{RAW_MEASUREMENT}' AND field LIKE 'PowerConsumption_Zone_' AND NOT isnan(value) GROUP BY site, ts),
peaks AS (SELECT *, date_trunc('month', ts)::DATE AS month, max(load) OVER (PARTITION BY site, date_trunc('month', ts)) AS peak FROM loads)
SELECT site, month, max(peak) AS peak_load, min(ts) FILTER (WHERE abs(load - peak) <= 1e-9 * abs(peak)) AS peak_ts,
       avg(load) AS mean_load, avg(load) / nullif(max(peak), 0) AS load_factor
FROM peaks GROUP BY site, month
"""
