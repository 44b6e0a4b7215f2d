"""One reading history per meter, united from several sources, and day-ahead features of it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.parsing import nan_to_null
from gridlytics.schema import MEASURES, WEATHER

SOURCES = ["topic", "store", "exports"]  # a measure comes from the first that has it
DAY = 86400
DAY_AHEAD_FEATURES = ["day_before", "week_mean", *WEATHER]


def _one_measure_a_row(points: DataFrame) -> DataFrame:
    return points.select("meter_id", "site", "ts", *[F.when(F.col("field") == m, F.col("value")).alias(m) for m in MEASURES])


def unite_readings(topic: DataFrame, store: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per meter and time with a value, each measure from the first source that has one.

    ``topic`` and ``store`` hold current points, ``exports`` typed readings, repeats and
    re-exports included. Exported values that contradict each other are not used. NaN is no
    value. All sources meet in one grouped aggregate, so there is one shuffle and no join.
    """
    sides = [_one_measure_a_row(topic), _one_measure_a_row(store), exports.where(F.col("ts").isNotNull())]
    rows = reduce(DataFrame.unionByName, [
        side.select(F.lit(rank).alias("rank"), "meter_id", "site", "ts", *[nan_to_null(m).alias(m) for m in MEASURES])
        for rank, side in enumerate(sides)])
    exported = F.col("rank") == SOURCES.index("exports")
    held = rows.groupBy("meter_id", "ts").agg(
        *[F.min(F.when(F.col(m).isNotNull(), F.struct("rank", "site", F.col(m).alias("value")))).alias(m) for m in MEASURES],
        *[F.min(F.when(exported, F.col(m))).alias(f"{m}_low") for m in MEASURES],
        *[F.max(F.when(exported, F.col(m))).alias(f"{m}_high") for m in MEASURES])
    # The exports come last: where they were chosen, no other source has the measure.
    contradicted = lambda m: (F.col(m)["rank"] == SOURCES.index("exports")) & (F.col(f"{m}_low") != F.col(f"{m}_high"))
    used = held.select("meter_id", "ts", *[F.when(~contradicted(m), F.col(m)).alias(m) for m in MEASURES])
    first = F.array_min(F.array(*[F.col(m)["rank"] for m in MEASURES]))
    return used.where(first.isNotNull()).select(
        "meter_id", F.array_min(F.array(*[F.col(m)["site"] for m in MEASURES])).alias("site"), "ts",
        *[F.col(m)["value"].alias(m) for m in MEASURES], F.array(*map(F.lit, SOURCES))[first].alias("source"))


def day_ahead_features(history: DataFrame, loads: Sequence[str]) -> DataFrame:
    """For every reading and load ``field``, what it and the week before it tell about the load 24 hours later.

    ``ts`` is the later time and ``actual`` the load then, null if there is none.
    ``day_before`` is the load 24 hours before ``ts``, ``week_mean`` the mean of the loads exactly 1 to 7
    days before it, over those that exist, and the weather is that of 24 hours before.
    Rows that lack any of these are left out.
    """
    # A window holds one time of day of one meter: its size is bounded by the days of the history.
    seconds = F.unix_seconds("ts")
    same_time = Window.partitionBy("meter_id", F.pmod(seconds, F.lit(DAY))).orderBy(seconds)
    week, later = same_time.rangeBetween(-6 * DAY, 0), same_time.rangeBetween(DAY, DAY)
    fields = F.array(*[F.struct(F.lit(load).alias("field"), F.col(load).alias("day_before"), F.avg(load).over(week).alias("week_mean"),
                                F.max(load).over(later).alias("actual")) for load in loads])
    return history.select("meter_id", (F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("ts"), *WEATHER, fields.alias("fields")).select(
        "meter_id", "ts", *WEATHER, F.inline("fields")).dropna(subset=DAY_AHEAD_FEATURES)
