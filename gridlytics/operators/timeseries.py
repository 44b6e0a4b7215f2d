"""Time-window roll-ups of point series for dashboards and reports.

Windows tumble per series and align to the Unix epoch, half-open
``[window_start, window_end)``; empty windows give no row. Window starts are
plain arithmetic on epoch microseconds, which keeps them inside generated code
and lets a window of any length (``7 days`` starts on a Thursday) be used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.schema import MEASURES, SERIES
from gridlytics.sources.points import as_timestamp

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_seconds(every: str | int) -> int:
    """Seconds in '7 days', '1 day', '24 hours', '30d', '1h', '10 minutes' or an int."""
    if isinstance(every, int):
        return every
    text = every.strip().lower()
    short = {"s": "second", "m": "minute", "h": "hour", "d": "day", "w": "week"}
    num = "".join(ch for ch in text if ch.isdigit() or ch == ".")
    unit = text[len(num):].strip().rstrip("s")
    unit = short.get(unit, unit)
    if unit not in _UNITS:
        raise ValueError(f"unsupported window length: {every!r}")
    return int(float(num) * _UNITS[unit])


def window_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(t)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size))


def _plus_seconds(ts: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(seconds * 1_000_000))


def with_window(points: DataFrame, every: str | int, ts: str = "ts") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of the window holding each row."""
    s = interval_seconds(every)
    start = window_start(ts, s)
    return points.withColumn("window_start", start).withColumn(
        "window_end", _plus_seconds("window_start", s))


def window_agg(current: DataFrame, every: str | int, agg: Callable[[Column], Column] | str = "avg",
               stop: str | datetime | None = None, keys: list[str] = SERIES) -> DataFrame:
    """One row per series and non-empty window with ``value`` = agg(value).

    ``agg`` is 'avg', 'sum', 'min', 'max', 'last' (value at the latest ts) or a
    function of the value column. ``window_end`` is clipped to ``stop``.

    On a stream with a watermark on ``ts`` the windows carry it: in append mode each window
    is given once, when no more points can come for it, and its state is dropped.
    """
    fns = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max,
           "last": lambda v: F.max_by(v, F.col("ts"))}
    fn = fns[agg] if isinstance(agg, str) else agg
    s = interval_seconds(every)
    if current.isStreaming:
        out = current.groupBy(*keys, F.window("ts", f"{s} seconds").alias("_window")).agg(fn(F.col("value")).alias("value"))
        out = out.select(*keys, F.col("_window.start").alias("window_start"), "value")
    else:
        out = current.groupBy(*keys, window_start("ts", s).alias("window_start")).agg(fn(F.col("value")).alias("value"))
    end = _plus_seconds("window_start", s)
    if stop is not None:
        end = F.least(end, as_timestamp(stop))
    return out.select(*keys, "window_start", end.alias("window_end"), "value")


def month_sum(current: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Sum per series and calendar month (UTC): month_start, month_end, value."""
    ms = F.date_trunc("month", F.col("ts"))
    out = current.groupBy(*keys, ms.alias("month_start")).agg(F.sum("value").alias("value"))
    end = F.to_timestamp(F.add_months(F.col("month_start"), 1))
    return out.select(*keys, "month_start", end.alias("month_end"), "value")


def downsample_every(start: str | datetime, stop: str | datetime, max_points: int) -> int:
    """Window seconds so that [start, stop) yields at most max_points windows."""
    a = datetime.fromisoformat(str(start)) if not isinstance(start, datetime) else start
    b = datetime.fromisoformat(str(stop)) if not isinstance(stop, datetime) else stop
    return max(1, int(math.ceil((b - a).total_seconds() / max_points)))


def window_stat_of_means(current: DataFrame, every: str | int, stat: str,
                         keys: list[str] = SERIES) -> DataFrame:
    """Per series: number of non-empty windows and the sum or mean of window means."""
    means = window_agg(current, every, "avg", keys=keys)
    fn = F.sum if stat == "sum" else F.avg
    name = "total" if stat == "sum" else "value"
    return means.groupBy(*keys).agg(F.count(F.lit(1)).alias("windows"), fn("value").alias(name))


def latest_value(current: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Time and value of the latest current point of every series."""
    return current.groupBy(*keys).agg(
        F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def series_stats(current: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """n, mean, sample stddev and sum of every series."""
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.sum("value").alias("sum"))


def tag_values(points: DataFrame, tags: list[str] = ("measurement", "site", "field", "meter_id")) -> DataFrame:
    """Distinct non-null values of each series key, as text: (tag, value)."""
    pairs = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).cast("string").alias("value")) for t in tags])
    return (points.select(F.explode(pairs).alias("_t")).select("_t.tag", "_t.value")
            .where(F.col("value").isNotNull()).distinct())


def attach_stats(current: DataFrame, keys: list[str]) -> DataFrame:
    """Every point with its series mean (Average) and sample stddev (StandardDev).

    The statistics are one aggregate per series joined back on the series key,
    not a window over each series, so a large series is not one task.
    """
    stats = current.groupBy(*keys).agg(
        F.avg("value").alias("Average"), F.stddev_samp("value").alias("StandardDev"))
    return current.join(stats, keys, "left")


def resample(readings: DataFrame, unit: str, key: str = "meter_id", cols: list[str] = MEASURES) -> DataFrame:
    """Mean of every measure per key and clock bin, from the key's first to last bin.

    ``unit`` is 'hour', 'day' or 'month'. Empty bins are kept with null means;
    a month is labelled by its last day. The spine of bins is generated per key
    from its first and last bin, then joined to the aggregated bins.
    """
    r = readings.where(F.col("ts").isNotNull())
    if unit == "month":
        label = F.last_day(F.col("ts"))
        name = "month_end"
    else:
        label = F.date_trunc(unit, F.col("ts"))
        name = unit
    means = r.groupBy(key, label.alias(name)).agg(*[F.avg(c).alias(c) for c in cols])
    bounds = means.groupBy(key).agg(F.min(name).alias("_a"), F.max(name).alias("_b"))
    if unit == "month":
        seq = F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("interval 1 month"))
        spine = bounds.select(key, F.explode(seq).alias("_m")).select(key, F.last_day("_m").alias(name))
    else:
        step = F.expr(f"interval 1 {unit}")
        spine = bounds.select(key, F.explode(F.sequence("_a", "_b", step)).alias(name))
    return spine.join(means, [key, name], "left").select(key, name, *cols)
