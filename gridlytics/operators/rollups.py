"""Daily roll-ups of points, and those that a batch of writes changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_KEY = ["measurement", "meter_id", "field", "date"]
ROLLUP_VALUES = ["points", "mean", "sum", "min", "max", "last"]


def rollup_values(value: str | Column = "value", ts: str = "ts") -> list[Column]:
    """Count, mean, sum, extremes and latest value of the points that have a value."""
    v = F.col(value) if isinstance(value, str) else value
    return [F.count(v).alias("points"), F.avg(v).alias("mean"), F.sum(v).alias("sum"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.max_by(v, F.when(v.isNotNull(), F.col(ts))).alias("last")]


def daily_rollups(points: DataFrame) -> DataFrame:
    """One roll-up per series and UTC date of current points (one row per point; NaN is no value)."""
    value = F.nanvl("value", F.lit(None).cast("double"))
    return points.withColumn("value", value).where(F.col("value").isNotNull()).groupBy(*ROLLUP_KEY).agg(*rollup_values())


def changed_rollups(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The roll-ups whose points differ once ``batch`` is merged into ``store``, with their new values.

    Both are write logs; ``store`` need only hold the dates in ``batch``. ``change`` is 'added',
    'removed' (no points, null values) or 'changed'. Re-sent writes and corrections to the value
    that a point already has change nothing. Every point's value before and after comes out of
    one grouped aggregate, so the two states are never joined. The writes of a meter and date
    are brought together once, for the points and for their roll-ups.
    """
    writes = store.withColumn("held", F.lit(True)).unionByName(batch.withColumn("held", F.lit(False)))
    writes = writes.select(*ROLLUP_KEY, "ts", "value", "seq", "held").repartition("meter_id", "date")
    value = lambda seq: F.nanvl(F.max_by("value", seq), F.lit(None).cast("double"))
    points = writes.groupBy(*ROLLUP_KEY, "ts").agg(value(F.when(F.col("held"), F.col("seq"))).alias("before"), value(F.col("seq")).alias("after"))
    days = points.groupBy(*ROLLUP_KEY).agg(
        F.count("before").alias("had"), F.max(~F.col("before").eqNullSafe(F.col("after"))).alias("differs"), *rollup_values("after"))
    change = F.when(F.col("had") == 0, "added").when(F.col("points") == 0, "removed").otherwise("changed")
    return days.where("differs").select(*ROLLUP_KEY, change.alias("change"), *ROLLUP_VALUES)
