"""Data-quality and descriptive profiles of a table.

Each profile is one aggregate over the table (a single scan with partial
aggregation), reshaped into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlytics.operators.quantiles import quantiles_and_stats

_SQL_TYPES = {T.LongType: "bigint", T.IntegerType: "int", T.StringType: "string", T.DoubleType: "double",
              T.TimestampType: "timestamp", T.DateType: "date", T.BooleanType: "boolean"}


def _is_null(df: DataFrame, c: str) -> Column:
    """Null test where NaN counts as null for floating columns."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _clean(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(col, F.lit(None).cast("double"))
    return col


def _rows(df: DataFrame, exprs: list[Column], names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Runs one aggregate of per-column structs and explodes it to rows."""
    agg = df.agg(*exprs)
    return agg.select(F.explode(F.array(*[F.col(n) for n in names])).alias("_r")).select(
        *[F.col(f"_r.{f}").alias(f) for f in fields]
    )


def describe_basic(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row per column."""
    exprs, names = [], []
    for i, c in enumerate(cols):
        v = F.col(c)
        exprs.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
        ).alias(f"_c{i}"))
        names.append(f"_c{i}")
    return _rows(df, exprs, names, ["column", "count", "mean", "stddev", "min", "max"])


def describe_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """describe_basic plus exact, linearly interpolated q25, q50 and q75.

    The statistics and the quartiles come from one cached pass and a few
    bucket passes; the result has one row per column.
    """
    summary, q = quantiles_and_stats(df, cols, [0.25, 0.5, 0.75])
    rows = [(c, summary[c]["count"], summary[c]["mean"], summary[c]["stddev"], summary[c]["min"],
             q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], summary[c]["max"]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column string, count bigint, mean double, stddev double, min double, q25 double, q50 double, "
              "q75 double, max double")


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, SQL type, row count and non-null count of every column.

    NaN counts as a value here: the profile describes the table as stored.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    names = []
    structs = []
    for i, f in enumerate(df.schema.fields):
        t = _SQL_TYPES.get(type(f.dataType), f.dataType.simpleString())
        structs.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"), F.lit(t).alias("type"),
            F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("non_null"),
        ))
        names.append(i)
    agg = df.agg(*exprs)
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select(
        "_r.position", "_r.column", "_r.type", "_r.rows", "_r.non_null"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage per column (NaN counts as null)."""
    exprs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_is_null(df, c)).alias(f"_z{i}") for i, c in enumerate(df.columns)
    ]
    agg = df.agg(*exprs)
    structs = [F.struct(
        F.lit(c).alias("column"), F.col(f"_z{i}").alias("nulls"),
        F.try_divide(F.col(f"_z{i}") * F.lit(100.0), F.col("_rows")).alias("null_pct"),
    ) for i, c in enumerate(df.columns)]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.column", "_r.nulls", "_r.null_pct")


def distinct_profile(df: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct non-null values per column (NaN counts as null).

    ``approx=True`` uses HyperLogLog (``approx_count_distinct``) for very wide
    or very large tables.
    """
    counter = F.approx_count_distinct if approx else F.count_distinct
    exprs = [counter(_clean(df, c)).alias(f"_d{i}") for i, c in enumerate(df.columns)]
    agg = df.agg(*exprs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"_d{i}").cast("bigint").alias("nunique"))
               for i, c in enumerate(df.columns)]
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.feature", "_r.nunique")


def null_mask(df: DataFrame, ids: Sequence[str], cols: Sequence[str], negate: bool = False) -> DataFrame:
    """Per-cell null flags (NaN counts as null); ``negate`` inverts every flag."""
    flags = []
    for c in cols:
        flag = _is_null(df, c)
        flags.append((~flag if negate else flag).alias(f"{c}_null"))
    return df.select(*ids, *flags)


def duplicate_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows, rows repeating an earlier row, and keys reported with differing rows.

    Nulls equal nulls and NaN equals NaN. Keys with a null part are not counted
    as conflicting. Two partial aggregates: distinct rows, then per key.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = groups.groupBy(*key).agg(F.count(F.lit(1)).alias("_v"), F.sum("_n").alias("_t"))
    key_known = F.greatest(*[F.col(k).isNull().cast("int") for k in key], F.lit(0)) == 0
    return per_key.agg(
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("_t"), F.lit(0)) - F.coalesce(F.sum("_v"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.count_if(key_known & (F.col("_v") >= 2)).cast("bigint").alias("conflicting_keys"),
    )
