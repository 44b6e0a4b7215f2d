"""Mergeable sketches: weighted count-min and weekly KLL quantile summaries.

Count-min: depth rows of width counters; a key adds its weight to one counter
per row, chosen by a fixed hash of the key and the row. The sketch is the table
(row, bucket, count); two sketches merge by adding counts cellwise, and the
estimate of a key is the smallest of its counters. With non-negative weights
an estimate never falls below the true total.

Quantile summaries use Spark's KLL sketch functions; a summary per window is
stored as binary with the window's n, min and max, and any set of windows merges
into one summary for rank and quantile queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.operators.timeseries import window_start


def cms_cell(key: Column, row: Column, width: int) -> Column:
    """Bucket of a key in one sketch row: a fixed 64-bit hash of (row, key)."""
    return F.pmod(F.xxhash64(row, key.cast("string")), F.lit(width)).cast("int")


def cms_build(entries: DataFrame, key: str = "key", weight: str | None = None,
              width: int = 1000, depth: int = 5) -> DataFrame:
    """Count-min sketch (row, bucket, count) of (key, weight) entries.

    Each entry is repeated once per row and summed per cell with a partial
    aggregate, so the shuffle carries at most depth * width counters per task.
    """
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    rows = entries.select(F.col(key).alias("_k"), w.alias("_w"),
                          F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return (rows.groupBy(F.col("row").cast("int").alias("row"), cms_cell(F.col("_k"), F.col("row"), width).alias("bucket"))
            .agg(F.sum("_w").cast("bigint").alias("count"))
            .where(F.col("count") != 0))


def cms_merge(*sketches: DataFrame) -> DataFrame:
    """Cellwise sum of sketches of equal width and depth."""
    u = sketches[0]
    for s in sketches[1:]:
        u = u.unionByName(s)
    return u.groupBy("row", "bucket").agg(F.sum("count").cast("bigint").alias("count")).where(F.col("count") != 0)


def cms_estimate(sketch: DataFrame, keys: DataFrame, key: str = "key", width: int = 1000, depth: int = 5) -> DataFrame:
    """Estimate per key: the smallest of its depth counters (a missing cell is 0).

    The keys are hashed to their cells and equi-joined to the sketch on
    (row, bucket); the sketch has at most depth * width rows.
    """
    cells = keys.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    ).withColumn("bucket", cms_cell(F.col(key), F.col("row"), width)).withColumn("row", F.col("row").cast("int"))
    joined = cells.join(F.broadcast(sketch), ["row", "bucket"], "left")
    return joined.groupBy(key).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("estimate"))


def weekly_kll(values: DataFrame, value: str, ts: str = "ts", seconds: int = 7 * 86400,
               k: int = 1000) -> DataFrame:
    """One KLL summary per epoch-aligned window: window_start, window_end, n, min, max, sketch.

    ``k`` sets the summary size; 1000 keeps the rank error near 0.3% of n.
    """
    ws = window_start(ts, seconds)
    v = F.col(value).cast("double")
    out = values.where(v.isNotNull() & F.col(ts).isNotNull()).groupBy(ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.kll_sketch_agg_double(v, k).alias("sketch"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000))
    return out.select("window_start", end.alias("window_end"), "n", "min", "max", "sketch")


def merge_windows(summaries: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """One merged row of the windows with start > lo and end < hi (both strict)."""
    chosen = summaries.where((F.col("window_start") > lo) & (F.col("window_end") < hi))
    return chosen.agg(
        F.count(F.lit(1)).alias("windows"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
