"""Dashboard panel computations over current points.

Shares, stacks, state timelines, candlesticks, top-k, gap reports, gauges and
threshold bands. Per-series statistics are aggregates joined back on the series
key; order-dependent steps use the bucketed helpers of ``ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.operators.ordered import day_bucket, with_previous
from gridlytics.operators.timeseries import latest_value, window_agg, with_window


def share_of_total(current: DataFrame, key: str = "meter_id") -> DataFrame:
    """Latest value of each (key, field) as a share of the key's latest values."""
    latest = latest_value(current, keys=[key, "field"])
    total = latest.groupBy(key).agg(F.sum("value").alias("_total"))
    return latest.join(total, key).select(
        key, "field", "ts", "value",
        F.when(F.col("_total") != 0, F.col("value") / F.col("_total")).alias("share"))


def stack_series(current: DataFrame, key: str | Sequence[str] = "meter_id") -> DataFrame:
    """Running total across fields (in name order) at each time, and its percentage, per ``key``."""
    keys = [key] if isinstance(key, str) else list(key)
    at = Window.partitionBy(*keys, "ts")
    run = at.orderBy("field").rowsBetween(Window.unboundedPreceding, 0)
    stacked = F.sum("value").over(run)
    total = F.sum("value").over(at)
    return current.select(
        *keys, "ts", "field", "value", stacked.alias("stacked"),
        F.when(total != 0, F.lit(100.0) * stacked / total).alias("stacked_pct"))


def state_runs(current: DataFrame, key: str | Sequence[str] = "meter_id") -> DataFrame:
    """Maximal runs of equal consecutive values per key in time order.

    start and last are the times of a run's first and last points, end the
    time of the next run's first point (null for the final run). ``key`` is one
    column or several (for example meter and field).

    One window pass over (key, UTC day) finds run starts and next times inside
    each day; a per-(key, day) table of edge values, carried across days by a
    small window over days, fixes each day's first row and numbers the runs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = "_day"
    pts = current.select(*keys, "ts", "value").withColumn(b, day_bucket())
    w = Window.partitionBy(*keys, b).orderBy("ts")
    inner_start = (F.col("_rn") > 1) & (F.col("_lag") != F.col("value"))
    pts = (pts.withColumn("_rn", F.row_number().over(w))
           .withColumn("_lag", F.lag("value").over(w))
           .withColumn("_lead_ts", F.lead("ts").over(w))
           .withColumn("_inner", inner_start.cast("long")))
    pts = pts.withColumn("_cum", F.sum("_inner").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    days = pts.groupBy(*keys, b).agg(
        F.min_by("value", "ts").alias("_first_v"), F.max_by("value", "ts").alias("_last_v"),
        F.min("ts").alias("_first_ts"), F.sum("_inner").alias("_inner_starts"))
    wd = Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("_last_v").over(wd)
    days = days.withColumn("_first_start", (prev_last.isNull() | (prev_last != F.col("_first_v"))).cast("long"))
    days = days.withColumn("_next_first_ts", F.lead("_first_ts").over(wd)).withColumn(
        "_before", F.coalesce(F.sum(F.col("_first_start") + F.col("_inner_starts")).over(
            wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = pts.join(days.select(*keys, b, "_first_start", "_next_first_ts", "_before"), [*keys, b])
    run = F.col("_before") + F.col("_first_start") + F.col("_cum")
    nxt = F.coalesce(F.col("_lead_ts"), F.col("_next_first_ts"))
    runs = joined.groupBy(*keys, run.alias("_run")).agg(
        F.min("ts").alias("start"), F.max("ts").alias("last"), F.max_by(nxt, F.col("ts")).alias("end"),
        F.first("value").alias("value"), F.count(F.lit(1)).alias("points"))
    return runs.select(*keys, "start", "last", "end", "value", "points")


def candles(current: DataFrame, every: str = "1 hour", key: str = "meter_id") -> DataFrame:
    """Candlestick rows: close = high = volume = window mean, open = previous close."""
    means = window_agg(current, every, "avg", keys=[key])
    prev = with_previous(means, [key], ["window_start"], ["value"], bucket=day_bucket("window_start"))
    close = F.col("value")
    openv = F.col("prev_value")
    direction = (F.when(openv.isNull(), F.lit(None).cast("string"))
                 .when(close > openv, "up").when(close < openv, "down").otherwise("flat"))
    return prev.select(key, "window_start", "window_end", openv.alias("open"), close.alias("high"),
                       close.alias("close"), close.alias("volume"), direction.alias("direction"))


def highest_average(current: DataFrame, group_cols: Sequence[str] = ("site", "field"), n: int = 10) -> DataFrame:
    """Top n groups by mean value; ties broken by the group columns ascending."""
    groups = list(group_cols)
    means = current.groupBy(*groups).agg(F.avg("value").alias("mean"))
    order = [F.col("mean").desc()] + [F.col(g).asc() for g in groups]
    top = means.orderBy(*order).limit(n)
    # Ranking the n kept rows: a window over at most n rows.
    return top.select(*groups, "mean", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def gap_report(times: DataFrame, key: str = "meter_id", step_seconds: int = 600) -> DataFrame:
    """Gaps in each key's series: consecutive times more than one step apart.

    Times are compared inside each UTC day. Only a day's first and last times and those
    before a gap go on to the comparison across days, so no task holds a whole series.
    """
    day = Window.partitionBy(key, "_day").orderBy("ts")
    t = times.select(key, "ts").distinct().withColumn("_day", day_bucket())
    t = t.withColumn("_next", F.lead("ts").over(day)).withColumn("_first", F.lag("ts").over(day).isNull())
    gap = F.unix_seconds("next_ts") - F.unix_seconds("ts")
    edges = t.where(F.col("_first") | F.col("_next").isNull() | (F.unix_seconds("_next") - F.unix_seconds("ts") > step_seconds))
    # The time after a day's last one is the first of the next day that has any.
    following = F.lead("ts").over(Window.partitionBy(key).orderBy("ts"))
    nxt = edges.withColumn("next_ts", F.coalesce("_next", following))
    return nxt.where(gap > step_seconds).select(
        key, F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"),
        (F.floor(gap / F.lit(step_seconds)) - 1).cast("bigint").alias("missing_slots"))


def latest_window_mean(current: DataFrame, every: str = "1 day", keys: Sequence[str] = ("meter_id", "field")) -> DataFrame:
    """The mean of the latest non-empty window per key, with that window's end."""
    means = window_agg(current, every, "avg", keys=list(keys))
    return means.groupBy(*keys).agg(
        F.max("window_end").alias("window_end"), F.max_by("value", "window_start").alias("value"))


def threshold_band(current: DataFrame, absolute: dict[str, float], percent: dict[str, Sequence[float]],
                   keys: Sequence[str] = ("meter_id", "field")) -> DataFrame:
    """Colour band of each point.

    ``absolute`` fields get the highest step reached by the value; ``percent``
    fields get the highest step reached by (value - min) / (max - min) * 100 over
    their series (0 when max = min). Below every step the band is 'base'.
    """
    keys = list(keys)
    fields = list(absolute) + list(percent)
    pts = current.where(F.col("field").isin(fields))
    rng = pts.where(F.col("field").isin(list(percent))).groupBy(*keys).agg(
        F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    joined = pts.join(rng, keys, "left")
    pct = F.when(F.col("_mx") == F.col("_mn"), F.lit(0.0)).otherwise(
        (F.col("value") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")) * 100)
    band = F.lit("base")
    for field, step in absolute.items():
        band = F.when((F.col("field") == field) & (F.col("value") >= step), F.lit(_label(step))).otherwise(band)
    for field, steps in percent.items():
        expr = F.lit("base")
        for step in sorted(steps):
            expr = F.when(pct >= step, F.lit(_label(step))).otherwise(expr)
        band = F.when(F.col("field") == field, expr).otherwise(band)
    return joined.select(*keys, "ts", "value", band.alias("band"))


def _label(step: float) -> str:
    return str(int(step)) if float(step).is_integer() else str(step)


def assign_window(current: DataFrame, every: str = "7 days") -> DataFrame:
    """Every point with the start and end of the epoch-aligned window holding it."""
    return with_window(current, every)
