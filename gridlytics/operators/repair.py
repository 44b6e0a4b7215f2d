"""Checks stored derived points against the points they derive from.

The raw points of a meter and time determine its processed points: each measure, the
zone average and the humidity class. Whatever is missing, differs or has no source becomes
a later write, a null value for a point that must go, so merging the repairs leaves nothing
to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.functions.enrich import humidity_class, zones_avg
from gridlytics.schema import HUMIDITY_CLASS, MEASURES, PROCESSED_FIELDS, PROCESSED_MEASUREMENT, RAW_MEASUREMENT, ZONES_AVG
from gridlytics.sources.points import STORE_COLUMNS, latest_writes

TOLERANCE = 1e-9  # of the expected value


def _sides(points: DataFrame) -> DataFrame:
    """One row per meter and time: the raw measures, and the stored processed fields as ``stored``."""
    value = F.nanvl("value", F.lit(None).cast("double"))
    held = lambda measurement, field: F.max(F.when((F.col("measurement") == measurement) & (F.col("field") == field), value))
    return latest_writes(points.where(F.col("measurement").isin(RAW_MEASUREMENT, PROCESSED_MEASUREMENT))).groupBy("meter_id", "ts", "date").agg(
        F.max("site").alias("site"), *[held(RAW_MEASUREMENT, f).alias(f) for f in MEASURES],
        F.struct(*[held(PROCESSED_MEASUREMENT, f).alias(f) for f in PROCESSED_FIELDS]).alias("stored"))


def processed_problems(points: DataFrame) -> DataFrame:
    """Processed points at odds with the raw points: ``(meter_id, site, field, ts, date, problem, stored, expected)``.

    ``points`` is the write log. ``problem`` is 'missing', 'differs' or 'orphan' (without a
    source). Both measurements of a meter and time meet in one row of a grouped
    aggregate, so nothing is joined.
    """
    expected = {f: F.col(f) for f in MEASURES} | {
        ZONES_AVG: zones_avg(), HUMIDITY_CLASS: F.when(F.col("Humidity").isNotNull(), humidity_class().cast("double"))}
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col("stored")[f].alias("stored"), expected[f].alias("expected"))
                                for f in PROCESSED_FIELDS])).alias("pair")
    stored, wanted = F.col("stored"), F.col("expected")
    problem = (F.when(stored.isNull() & wanted.isNotNull(), "missing").when(wanted.isNull() & stored.isNotNull(), "orphan")
               .when(F.abs(stored - wanted) > TOLERANCE * F.abs(wanted), "differs"))
    return (_sides(points).select("meter_id", "site", "ts", "date", pairs).select("meter_id", "site", "ts", "date", "pair.*")
            .select("meter_id", "site", "field", "ts", "date", problem.alias("problem"), "stored", "expected").where("problem IS NOT NULL"))


def repair_writes(problems: DataFrame, seq: int) -> DataFrame:
    """Point writes with the id ``seq``, later than all in the store, that settle ``problems``."""
    return problems.select(F.lit(PROCESSED_MEASUREMENT).alias("measurement"), "field", "ts", F.col("expected").alias("value"), "site",
                           "meter_id", F.lit(seq).cast("long").alias("seq"), "date").select(*STORE_COLUMNS)
