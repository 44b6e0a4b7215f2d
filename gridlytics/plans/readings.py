"""Jobs over the meter export: loading, cleaning, profiles, distributions,
ordered views, roll-ups, outliers, quantiles and sketches.

Every job takes a session and the folder that holds ``meter_readings.parquet``.
The ``*_SQL`` constants state the same results in DuckDB SQL over the tables,
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

import math

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlytics.functions.enrich import humidity_class, zones_avg, zones_avg_skipna
from gridlytics.operators import distribution, profile
from gridlytics.operators.anomaly import block_outliers as block_outlier_test
from gridlytics.operators.ordered import running_total, with_previous
from gridlytics.operators.quantiles import exact_quantiles
from gridlytics.operators.sketches import cms_build, cms_estimate, merge_windows, weekly_kll
from gridlytics.operators.timeseries import resample
from gridlytics.plans.common import READINGS_SQL_VIEW, meter_readings, readings
from gridlytics.schema import MEASURES, TYPED_READINGS_COLUMNS, ZONES
from gridlytics.session import run_dir
from gridlytics.sources.points import as_timestamp
from gridlytics.sources.readings import (
    distinct_readings,
    load_readings,
    readings_as_messages,
)

ORDER_BY_MEASURES = ["ts"] + MEASURES


# ---------------------------------------------------------------- loading

def readings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings table (explicit schema) with unreadable-time rows quarantined.

    Writes the typed table, partitioned by date, and the quarantine table under
    a new working folder, and returns the typed table as written.
    """
    out = run_dir(spark, "readings")
    load_readings(meter_readings(spark, folder), f"{out}/typed", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed").select(*TYPED_READINGS_COLUMNS)


READINGS_LOAD_SQL = "WITH" + READINGS_SQL_VIEW + "SELECT * FROM typed WHERE ts IS NOT NULL"


def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct typed reading once; re-exports with other values all stay."""
    return distinct_readings(readings(spark, folder))


READINGS_DEDUP_SQL = "WITH" + READINGS_SQL_VIEW + "SELECT DISTINCT * FROM typed"


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact repeats, and (meter, time text) pairs reported with differing rows."""
    return profile.duplicate_summary(meter_readings(spark, folder), ["meter_id", "Datetime"])


DUPLICATE_COUNT_SQL = """
WITH g AS (SELECT meter_id, Datetime, count(*) AS n FROM meter_readings GROUP BY ALL),
k AS (SELECT meter_id, Datetime, count(*) AS v, sum(n) AS t FROM g GROUP BY meter_id, Datetime)
SELECT CAST(coalesce(sum(t), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(t), 0) - coalesce(sum(v), 0) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE meter_id IS NOT NULL AND Datetime IS NOT NULL AND v >= 2) AS BIGINT)
         AS conflicting_keys
FROM k
"""
# The inner GROUP BY ALL groups on every column; DuckDB groups NaN with NaN.
DUPLICATE_COUNT_SQL = DUPLICATE_COUNT_SQL.replace(
    "SELECT meter_id, Datetime, count(*) AS n FROM meter_readings GROUP BY ALL",
    "SELECT meter_id, site, Datetime, Temperature, Humidity, WindSpeed, GeneralDiffuseFlows, DiffuseFlows, "
    "PowerConsumption_Zone1, PowerConsumption_Zone2, PowerConsumption_Zone3, count(*) AS n "
    "FROM meter_readings GROUP BY ALL")


# ---------------------------------------------------------------- profiles

def describe_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each measure."""
    return profile.describe_basic(readings(spark, folder), MEASURES)


def _describe_sql(with_quartiles: bool) -> str:
    parts = []
    for c in MEASURES:
        q = (f", quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
             f"quantile_cont({c}, 0.75) AS q75") if with_quartiles else ""
        parts.append(f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, "
                     f"stddev_samp({c}) AS stddev, min({c}) AS min{q}, max({c}) AS max FROM typed")
    return "WITH" + READINGS_SQL_VIEW + "\nUNION ALL\n".join(parts)


DESCRIBE_BASIC_SQL = _describe_sql(False)


def describe_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """describe_basic plus exact interpolated quartiles of each measure."""
    return profile.describe_quartiles(readings(spark, folder), MEASURES)


DESCRIBE_QUARTILES_SQL = _describe_sql(True)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type, rows and non-null values of every export column."""
    return profile.table_profile(meter_readings(spark, folder))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INT) AS position, '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, "
    f"count({c}) AS non_null FROM meter_readings"
    for i, (c, t) in enumerate([("meter_id", "bigint"), ("site", "string"), ("Datetime", "string")]
                               + [(m, "double") for m in MEASURES]))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and null percentage of every export column (NaN counts as null)."""
    return profile.null_profile(meter_readings(spark, folder))


def _null_profile_sql() -> str:
    parts = []
    for c in ["meter_id", "site", "Datetime"] + MEASURES:
        test = f"{c} IS NULL" + (f" OR isnan({c})" if c in MEASURES else "")
        parts.append(f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS nulls, "
                     f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {test}) / count(*) END"
                     f" AS null_pct FROM meter_readings")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values of every export column (NaN counts as null)."""
    return profile.distinct_profile(meter_readings(spark, folder))


def _distinct_profile_sql() -> str:
    parts = []
    for c in ["meter_id", "site", "Datetime"] + MEASURES:
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in MEASURES else c
        parts.append(f"SELECT '{c}' AS feature, CAST(count(DISTINCT {v}) AS BIGINT) AS nunique FROM meter_readings")
    return "\nUNION ALL\n".join(parts)


DISTINCT_PROFILE_SQL = _distinct_profile_sql()


def null_mask(spark: SparkSession, folder: str, negate: bool = False) -> DataFrame:
    """Per-cell null flags of Datetime and every measure, by meter and time text."""
    return profile.null_mask(meter_readings(spark, folder), ["meter_id", "Datetime"],
                             ["Datetime"] + MEASURES, negate=negate)


NULL_MASK_SQL = "SELECT meter_id, Datetime, Datetime IS NULL AS Datetime_null, " + ", ".join(
    f"({c} IS NULL OR isnan({c})) AS {c}_null" for c in MEASURES) + " FROM meter_readings"


# ---------------------------------------------------------------- distributions

def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of each other measure with Zone3 load."""
    return distribution.target_correlation(readings(spark, folder), "PowerConsumption_Zone3", MEASURES)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    r = "1.0" if a == b else f"corr({a}, {b}) FILTER (WHERE {both})"
    return (f"CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) > 0 AND stddev_samp({b}) FILTER (WHERE {both}) > 0 "
            f"THEN {r} END")


TARGET_CORRELATION_SQL = "WITH" + READINGS_SQL_VIEW + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {_corr_sql(c, 'PowerConsumption_Zone3')} AS r FROM typed"
    for c in MEASURES if c != "PowerConsumption_Zone3")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of the eight measures over pairwise-complete rows."""
    return distribution.correlation_matrix(readings(spark, folder), MEASURES)


CORRELATION_MATRIX_SQL = "WITH" + READINGS_SQL_VIEW + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr_sql(a, b)} AS r FROM typed" for a in MEASURES for b in MEASURES)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of each zone load."""
    return distribution.box_stats(readings(spark, folder), ZONES)


BOX_STATS_SQL = "WITH" + READINGS_SQL_VIEW + ", q AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3 FROM typed" for c in ZONES) + "), v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {c} AS v FROM typed WHERE {c} IS NOT NULL" for c in ZONES) + """)
SELECT q."column", q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(v) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q LEFT JOIN v USING ("column") GROUP BY q."column", q1, median, q3
"""


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins per measure and fifteen for the skip-null zone average."""
    r = readings(spark, folder).withColumn("zones_avg", zones_avg_skipna())
    return distribution.histogram(r, {**{c: 10 for c in MEASURES}, "zones_avg": 15})


def _histogram_sql(bins: dict[str, int]) -> str:
    ctes, parts = [], []
    for i, (c, b) in enumerate(bins.items()):
        v = "v"
        k0 = f"least(greatest(floor(({v} - mn) / w), 0) + 1, {b})"
        bin_expr = (f"CASE WHEN mx = mn THEN 1 WHEN {k0} > 1 AND {v} < mn + ({k0} - 1) * w THEN {k0} - 1 "
                    f"WHEN {k0} < {b} AND {v} >= mn + {k0} * w THEN {k0} + 1 ELSE {k0} END")
        ctes.append(f"v{i} AS (SELECT {c} AS v FROM vals WHERE {c} IS NOT NULL), "
                    f"s{i} AS (SELECT min(v) AS mn, max(v) AS mx, (max(v) - min(v)) / {b} AS w FROM v{i}), "
                    f"c{i} AS (SELECT CAST({bin_expr} AS INT) AS bin, count(*) AS n FROM v{i}, s{i} GROUP BY 1), "
                    f"g{i} AS (SELECT '{c}' AS \"column\", CAST(k AS INT) AS bin, mn + (k - 1) * w AS lower, "
                    f"mn + k * w AS upper FROM s{i}, range(1, {b + 1}) t(k) WHERE mn IS NOT NULL)")
        parts.append(f"SELECT g{i}.*, CAST(coalesce(c{i}.n, 0) AS BIGINT) AS count FROM g{i} "
                     f"LEFT JOIN c{i} USING (bin)")
    zavg = ("(coalesce(PowerConsumption_Zone1, 0) + coalesce(PowerConsumption_Zone2, 0) "
            "+ coalesce(PowerConsumption_Zone3, 0)) / nullif((PowerConsumption_Zone1 IS NOT NULL)::INT "
            "+ (PowerConsumption_Zone2 IS NOT NULL)::INT + (PowerConsumption_Zone3 IS NOT NULL)::INT, 0)")
    return ("WITH" + READINGS_SQL_VIEW + f", vals AS (SELECT *, {zavg} AS zones_avg FROM typed), "
            + ", ".join(ctes) + "\n" + "\nUNION ALL\n".join(parts))


HISTOGRAM_SQL = _histogram_sql({**{c: 10 for c in MEASURES}, "zones_avg": 15})


def histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of each zone load with the bin count chosen from the data."""
    return distribution.histogram_auto(readings(spark, folder), ZONES)


def _histogram_auto_sql() -> str:
    ctes, parts = [], []
    for i, c in enumerate(ZONES):
        k0 = "least(greatest(floor((v - mn) / w), 0) + 1, b)"
        bin_expr = (f"CASE WHEN mx = mn THEN 1 WHEN {k0} > 1 AND v < mn + ({k0} - 1) * w THEN {k0} - 1 "
                    f"WHEN {k0} < b AND v >= mn + {k0} * w THEN {k0} + 1 ELSE {k0} END")
        ctes.append(
            f"v{i} AS (SELECT {c} AS v FROM typed WHERE {c} IS NOT NULL), "
            f"q{i} AS (SELECT count(*) AS n, min(v) AS mn, max(v) AS mx, "
            f"quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v{i}), "
            f"h{i} AS (SELECT *, CASE WHEN iqr > 0 THEN least((mx - mn) / (log2(n) + 1), "
            f"2 * iqr * pow(n, -1.0 / 3)) ELSE (mx - mn) / (log2(n) + 1) END AS h FROM q{i} WHERE n > 0), "
            f"s{i} AS (SELECT mn, mx, CAST(CASE WHEN mx = mn THEN 1 ELSE greatest(1, ceil((mx - mn) / h)) END AS INT)"
            f" AS b FROM h{i}), "
            f"p{i} AS (SELECT mn, mx, b, (mx - mn) / b AS w FROM s{i}), "
            f"c{i} AS (SELECT CAST({bin_expr} AS INT) AS bin, count(*) AS n FROM v{i}, p{i} GROUP BY 1), "
            f"g{i} AS (SELECT '{c}' AS \"column\", CAST(k AS INT) AS bin, mn + (k - 1) * w AS lower, "
            f"mn + k * w AS upper FROM p{i}, range(1, 100000) r(k) WHERE k <= b)")
        parts.append(f"SELECT g{i}.*, CAST(coalesce(c{i}.n, 0) AS BIGINT) AS count FROM g{i} LEFT JOIN c{i} USING (bin)")
    return "WITH" + READINGS_SQL_VIEW + ", " + ", ".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


HISTOGRAM_AUTO_SQL = _histogram_auto_sql()


def density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of temperature on 200 points, scaled to a 10-bin histogram."""
    return distribution.density(readings(spark, folder), "Temperature")


DENSITY_SQL = "WITH" + READINGS_SQL_VIEW + """, v AS (SELECT Temperature AS t FROM typed WHERE Temperature IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(t) AS sd, min(t) AS mn, max(t) AS mx FROM v),
p AS (SELECT n, mn, mx, sd * pow(n, -0.2) AS h, (mx - mn) / 10 AS w, (mx - mn) / 199 AS step FROM s
      WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(k AS INT) AS k, mn + k * step AS x, n, h, w FROM p, range(0, 200) r(k))
SELECT g.k, g.x, n * w / (n * h) / sqrt(2 * pi()) * sum(exp(-((g.x - v.t) / h) * ((g.x - v.t) / h) / 2)) AS y
FROM g, v GROUP BY g.k, g.x, n, w, h
"""


def mean_by_x(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per distinct wind speed with a 95% normal interval."""
    return distribution.mean_by_x(readings(spark, folder), "WindSpeed", "Temperature")


MEAN_BY_X_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT WindSpeed AS x, count(*) AS n, avg(Temperature) AS mean,
       CASE WHEN count(*) >= 2 THEN avg(Temperature) - 1.96 * stddev_samp(Temperature) / sqrt(count(*)) END AS lo,
       CASE WHEN count(*) >= 2 THEN avg(Temperature) + 1.96 * stddev_samp(Temperature) / sqrt(count(*)) END AS hi
FROM typed WHERE WindSpeed IS NOT NULL AND Temperature IS NOT NULL GROUP BY WindSpeed
"""


# ---------------------------------------------------------------- row views

def zones_avg_skipna_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null zone loads of every reading."""
    return readings(spark, folder).select("meter_id", "ts", zones_avg_skipna().alias("PowerConsumption_Average"))


ZONES_AVG_SKIPNA_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT meter_id, ts,
  (coalesce(PowerConsumption_Zone1, 0) + coalesce(PowerConsumption_Zone2, 0) + coalesce(PowerConsumption_Zone3, 0))
  / nullif((PowerConsumption_Zone1 IS NOT NULL)::INT + (PowerConsumption_Zone2 IS NOT NULL)::INT
           + (PowerConsumption_Zone3 IS NOT NULL)::INT, 0) AS PowerConsumption_Average
FROM typed
"""


def filter_positive_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a temperature above zero (null and NaN dropped)."""
    return readings(spark, folder).where(F.col("Temperature") > 0)


FILTER_POSITIVE_TEMP_SQL = "WITH" + READINGS_SQL_VIEW + "SELECT * FROM typed WHERE Temperature > 0"


def label_bounds(label: str) -> tuple[datetime, datetime]:
    """Start of a time label's period and start of the next period.

    Labels: yyyy, yyyy-MM, yyyy-MM-dd or yyyy-MM-dd HH:mm.
    """
    text = label.strip()
    if len(text) == 4:
        y = int(text)
        return datetime(y, 1, 1), datetime(y + 1, 1, 1)
    if len(text) == 7:
        y, m = int(text[:4]), int(text[5:7])
        return datetime(y, m, 1), datetime(y + (m == 12), m % 12 + 1, 1)
    if len(text) == 10:
        d = date.fromisoformat(text)
        start = datetime(d.year, d.month, d.day)
        return start, start + timedelta(days=1)
    start = datetime.strptime(text, "%Y-%m-%d %H:%M")
    return start, start + timedelta(minutes=1)


def time_slice(spark: SparkSession, folder: str, first: str | None = "2017-08",
               last: str | None = "2017-09-15") -> DataFrame:
    """Readings from the start of `first` to the end of `last`, both inclusive."""
    r = readings(spark, folder).where(F.col("ts").isNotNull())
    if first:
        r = r.where(F.col("ts") >= as_timestamp(label_bounds(first)[0]))
    if last:
        r = r.where(F.col("ts") < as_timestamp(label_bounds(last)[1]))
    return r


TIME_SLICE_SQL = "WITH" + READINGS_SQL_VIEW + (
    "SELECT * FROM typed WHERE ts >= TIMESTAMP '2017-08-01 00:00:00' AND ts < TIMESTAMP '2017-09-16 00:00:00'")


def split_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's UTC date and zero-padded 24-hour time of day."""
    r = readings(spark, folder).where(F.col("ts").isNotNull())
    return r.select("meter_id", "ts", F.to_date("ts").alias("Dates"), F.date_format("ts", "HH:mm:ss").alias("Time"))


SPLIT_DATETIME_SQL = "WITH" + READINGS_SQL_VIEW + (
    "SELECT meter_id, ts, CAST(ts AS DATE) AS Dates, strftime(ts, '%H:%M:%S') AS Time FROM typed WHERE ts IS NOT NULL")


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Previous Zone3 load of each meter's reading and the change from it."""
    r = distinct_readings(readings(spark, folder)).where(F.col("ts").isNotNull())
    z = "PowerConsumption_Zone3"
    prev = with_previous(r.select("meter_id", "ts", F.col(z).alias("value")), ["meter_id"],
                         ["ts", "value"], ["value"], prefix="prev_")
    return prev.select("meter_id", "ts", "value", F.col("prev_value").alias("previous"),
                       (F.col("value") - F.col("prev_value")).alias("delta"))


PREVIOUS_VALUE_SQL = "WITH" + READINGS_SQL_VIEW + """, d AS (SELECT DISTINCT * FROM typed WHERE ts IS NOT NULL)
SELECT meter_id, ts, PowerConsumption_Zone3 AS value,
  lag(PowerConsumption_Zone3) OVER w AS previous,
  PowerConsumption_Zone3 - lag(PowerConsumption_Zone3) OVER w AS delta
FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY ts, PowerConsumption_Zone3 ASC NULLS FIRST)
"""

_ORDER_SQL = "ts, " + ", ".join(f"{c} ASC NULLS FIRST" for c in MEASURES)


def _first_rows(r: DataFrame, n: int, descending: bool) -> DataFrame:
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in ORDER_BY_MEASURES]
    w = Window.partitionBy("meter_id").orderBy(*sort)
    # A row_number filter lets Spark cut every partition to n rows per meter before the shuffle.
    return r.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n).select(
        F.col("pos").cast("int"), *TYPED_READINGS_COLUMNS)


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First n readings of every meter in time order (then measures, nulls first)."""
    return _first_rows(readings(spark, folder).where(F.col("ts").isNotNull()), n, False)


HEAD_ROWS_SQL = "WITH" + READINGS_SQL_VIEW + f"""
SELECT * FROM (SELECT CAST(row_number() OVER (PARTITION BY meter_id ORDER BY {_ORDER_SQL}) AS INT) AS pos, *
FROM typed WHERE ts IS NOT NULL) WHERE pos <= 5
"""


def tail_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Last n readings of every meter, pos 1 for the last."""
    return _first_rows(readings(spark, folder).where(F.col("ts").isNotNull()), n, True)


TAIL_ROWS_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT * FROM (SELECT CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in MEASURES) + """) AS INT) AS pos, *
FROM typed WHERE ts IS NOT NULL) WHERE pos <= 5
"""


def drop_last(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Every reading of a meter except its last n in time order.

    Identical rows are interchangeable, so they are first collapsed into one
    row with a copy count (a partial aggregate, so a large group of copies is
    combined before any shuffle). Groups are ordered per meter with a bucketed
    running total of copies, and each group keeps the copies that fall before
    the meter's last n rows.
    """
    r = readings(spark, folder).where(F.col("ts").isNotNull())
    groups = r.groupBy(*TYPED_READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    ordered = running_total(groups, ["meter_id"], ORDER_BY_MEASURES, "_copies", "_upto")
    totals = groups.groupBy("meter_id").agg(F.sum("_copies").alias("_total"))
    kept = F.least(F.col("_copies"), F.greatest(F.lit(0), F.col("_total") - F.lit(n) - (F.col("_upto") - F.col("_copies"))))
    counted = ordered.join(totals, "meter_id").withColumn("_keep", kept).where(F.col("_keep") > 0)
    return counted.select(*TYPED_READINGS_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_keep"))).alias("_k")).select(
        *TYPED_READINGS_COLUMNS)


DROP_LAST_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT meter_id, site, ts, """ + ", ".join(MEASURES) + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in MEASURES) + """) AS k FROM typed WHERE ts IS NOT NULL) WHERE k > 5
"""


# ---------------------------------------------------------------- roll-ups

def daily_load_by_humidity_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean zone-average load per UTC day and humidity class, over distinct readings."""
    r = distinct_readings(readings(spark, folder)).where(F.col("ts").isNotNull())
    return r.groupBy(F.to_date("ts").alias("date"), humidity_class().alias("humidity_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(zones_avg()).alias("mean_load"))


DAILY_LOAD_BY_HUMIDITY_CLASS_SQL = "WITH" + READINGS_SQL_VIEW + """, d AS (SELECT DISTINCT * FROM typed WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS date,
       CAST(CASE WHEN Humidity > 80 THEN 3 WHEN Humidity > 50 THEN 2 ELSE 1 END AS INT) AS humidity_class,
       count(*) AS rows,
       avg((PowerConsumption_Zone1 + PowerConsumption_Zone2 + PowerConsumption_Zone3) / 3) AS mean_load
FROM d GROUP BY 1, 2
"""


def _resample_sql(unit: str) -> str:
    name = {"hour": "hour", "day": "day", "month": "month_end"}[unit]
    label = {"hour": "date_trunc('hour', ts)", "day": "date_trunc('day', ts)", "month": "last_day(ts)"}[unit]
    step = {"hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY", "month": "INTERVAL 1 MONTH"}[unit]
    means = ", ".join(f"avg({c}) AS {c}" for c in MEASURES)
    if unit == "month":
        spine = ("SELECT meter_id, last_day(CAST(unnest(generate_series(date_trunc('month', a), "
                 "date_trunc('month', b), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM bounds")
    else:
        spine = f"SELECT meter_id, unnest(generate_series(a, b, {step})) AS {name} FROM bounds"
    return "WITH" + READINGS_SQL_VIEW + f""", m AS (SELECT meter_id, {label} AS {name}, {means}
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT meter_id, min({name}) AS a, max({name}) AS b FROM m GROUP BY 1),
spine AS ({spine})
SELECT spine.meter_id, spine.{name}, {", ".join("m." + c for c in MEASURES)}
FROM spine LEFT JOIN m USING (meter_id, {name})
"""


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of every measure per meter, empty hours kept as nulls."""
    return resample(readings(spark, folder), "hour")


RESAMPLE_HOURLY_SQL = _resample_sql("hour")


def resample_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means of every measure per meter, empty days kept as nulls."""
    return resample(readings(spark, folder), "day")


RESAMPLE_DAILY_SQL = _resample_sql("day")


def resample_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of every measure per meter, labelled by the month's last day."""
    return resample(readings(spark, folder), "month")


RESAMPLE_MONTHLY_SQL = _resample_sql("month")


# ---------------------------------------------------------------- outliers

def _outlier_input(spark: SparkSession, folder: str) -> DataFrame:
    r = distinct_readings(readings(spark, folder))
    z = "PowerConsumption_Zone1"
    return r.where(F.col("meter_id").isNotNull() & F.col("ts").isNotNull() & F.col(z).isNotNull()).select(
        "meter_id", "ts", F.col(z).alias("value"))


def block_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Zone1 outliers per meter against the last full block of five: mean -/+ std."""
    rows = _outlier_input(spark, folder)
    return block_outlier_test(rows, "meter_id", ["ts", "value"], "value", mode="band").select(
        "meter_id", "ts", "value", "mean", "std", "outlier")


def block_outliers_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Zone1 outliers per meter with the band from std - mean to std + mean."""
    rows = _outlier_input(spark, folder)
    return block_outlier_test(rows, "meter_id", ["ts", "value"], "value", mode="legacy").select(
        "meter_id", "ts", "value", "mean", "std", "outlier")


def _block_sql(legacy: bool) -> str:
    if legacy:
        sel = """coalesce(b.mean, 0.0) AS mean, coalesce(b.std, 0.0) AS std,
  (i.value < coalesce(b.std, 0.0) - coalesce(b.mean, 0.0) OR i.value > coalesce(b.std, 0.0) + coalesce(b.mean, 0.0))
    AS outlier"""
    else:
        sel = """b.mean, b.std,
  CASE WHEN i.blk >= 0 THEN (i.value < b.mean - b.std OR i.value > b.mean + b.std) END AS outlier"""
    return "WITH" + READINGS_SQL_VIEW + f""", d AS (SELECT DISTINCT * FROM typed),
r AS (SELECT meter_id, ts, PowerConsumption_Zone1 AS value FROM d
      WHERE meter_id IS NOT NULL AND ts IS NOT NULL AND PowerConsumption_Zone1 IS NOT NULL),
i AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, value) - 1 AS idx FROM r),
blocks AS (SELECT meter_id, idx // 6 AS blk, avg(value) AS mean, stddev_pop(value) AS std, count(*) AS k
           FROM i WHERE idx % 6 < 5 GROUP BY 1, 2 HAVING count(*) = 5),
u AS (SELECT *, (idx + 1) // 6 - 1 AS blk FROM i)
SELECT i.meter_id, i.ts, i.value, {sel}
FROM u AS i LEFT JOIN blocks AS b ON i.meter_id = b.meter_id AND i.blk = b.blk
"""


BLOCK_OUTLIERS_SQL = _block_sql(False)
BLOCK_OUTLIERS_LEGACY_SQL = _block_sql(True)


# ---------------------------------------------------------------- quantiles

def _zone2_values(spark: SparkSession, folder: str) -> DataFrame:
    r = readings(spark, folder)
    return r.where(F.col("ts").isNotNull() & F.col("PowerConsumption_Zone2").isNotNull())


def zone2_percentile(spark: SparkSession, folder: str, first_date: str | None = None,
                     last_date: str | None = None, p: float = 0.95) -> DataFrame:
    """Exact, linearly interpolated percentile of Zone2 load, optionally by date range."""
    v = _zone2_values(spark, folder)
    if first_date:
        v = v.where(F.to_date("ts") >= F.lit(first_date).cast("date"))
    if last_date:
        v = v.where(F.to_date("ts") <= F.lit(last_date).cast("date"))
    q = exact_quantiles(v, ["PowerConsumption_Zone2"], [p])
    return q.select("n", F.col("value").alias("p95"))


ZONE2_PERCENTILE_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT count(PowerConsumption_Zone2) AS n, quantile_cont(PowerConsumption_Zone2, 0.95) AS p95
FROM typed WHERE ts IS NOT NULL AND PowerConsumption_Zone2 IS NOT NULL
"""


def zone2_percentile_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th percentile of Zone2 load (rank error about n / accuracy)."""
    v = _zone2_values(spark, folder)
    z = F.col("PowerConsumption_Zone2")
    return v.agg(F.count(z).alias("n"), F.percentile_approx(z, 0.95, accuracy).alias("p95"))


KLL_K = 1000


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_kll(_zone2_values(spark, folder), "PowerConsumption_Zone2", k=KLL_K)


def weekly_quantile_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores one mergeable KLL summary of Zone2 load per epoch week and returns the table."""
    out = run_dir(spark, "weekly-zone2-sketches")
    _weekly(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


WEEKLY_SUMMARY_COUNTS_SQL = "WITH" + READINGS_SQL_VIEW + """
SELECT to_timestamp(epoch(ts)::BIGINT // 604800 * 604800) AS window_start,
       count(*) AS n, min(PowerConsumption_Zone2) AS min, max(PowerConsumption_Zone2) AS max
FROM typed WHERE ts IS NOT NULL AND PowerConsumption_Zone2 IS NOT NULL GROUP BY 1
"""

DEFAULT_LO = "2017-03-01 00:00:00"
DEFAULT_HI = "2018-09-01 00:00:00"


def _merged(spark: SparkSession, folder: str, lo: str, hi: str, summaries: str | None) -> DataFrame:
    """Summary of the weeks in a range, from the stored weekly ones; stores them first without ``summaries``."""
    stored = spark.read.parquet(summaries) if summaries else weekly_quantile_sketches(spark, folder)
    return merge_windows(stored, F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp"))


def quantile_range_estimate(spark: SparkSession, folder: str, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI,
                            p: float = 0.95, summaries: str | None = None) -> DataFrame:
    """Percentile of Zone2 load over the weeks strictly inside (lo, hi), from merged summaries.

    ``summaries`` is the table that ``weekly_quantile_sketches`` stored; without it, one is made.
    """
    m = _merged(spark, folder, lo, hi, summaries)
    q = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return m.select(F.lit(lo).cast("timestamp").alias("lo"), F.lit(hi).cast("timestamp").alias("hi"),
                    F.col("windows").cast("bigint"), "n", q.alias("q95"))


def quantile_range_pmf(spark: SparkSession, folder: str, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI,
                       bins: int = 4, summaries: str | None = None) -> DataFrame:
    """Mass of Zone2 load in equal-width bins from min to max of the merged weeks.

    Bins hold their lower edge and not their upper one, but for the last.
    """
    m = _merged(spark, folder, lo, hi, summaries).cache()
    try:
        row = m.select("n", "min", "max").collect()[0]
        schema = "bin int, lower double, upper double, mass double"
        if not row["n"]:
            return spark.createDataFrame([], schema)
        mn, mx = row["min"], row["max"]
        w = (mx - mn) / bins
        edges = [mn + k * w for k in range(1, bins)]
        ranks = m.select(*[F.kll_sketch_get_rank_double("sketch", F.lit(math.nextafter(e, -math.inf))).alias(f"r{k}")
                           for k, e in enumerate(edges)]).collect()[0] if edges else []
    finally:
        m.unpersist()
    cum = [0.0] + [float(ranks[f"r{k}"]) for k in range(len(edges))] + [1.0]
    rows = [(k + 1, mn + k * w, mn + (k + 1) * w if k + 1 < bins else mx, cum[k + 1] - cum[k])
            for k in range(bins)]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- count-min

def _cms_entries(spark: SparkSession, folder: str) -> DataFrame:
    return meter_readings(spark, folder).select(F.col("meter_id").alias("key"))


def cms_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the count-min sketch (depth 5, width 1000) of rows per meter."""
    out = run_dir(spark, "meter-count-sketch")
    cms_build(_cms_entries(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def cms_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and sketched row counts of every meter."""
    entries = _cms_entries(spark, folder)
    sketch = cms_build(entries)
    true = entries.groupBy("key").agg(F.count(F.lit(1)).alias("true_count"))
    est = cms_estimate(sketch, true.select("key"))
    return true.join(est, "key").select(F.col("key").alias("meter_id"), "true_count", "estimate")


CMS_TRUE_COUNTS_SQL = "SELECT meter_id, count(*) AS true_count FROM meter_readings GROUP BY meter_id"


# ---------------------------------------------------------------- publishing

def csv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every export row as an unkeyed JSON text message and returns them."""
    out = run_dir(spark, "raw-topic")
    msgs = readings_as_messages(meter_readings(spark, folder))
    msgs.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("key", F.col("value").cast("string").alias("value"))
