"""Order-dependent work inside each key (meter or series) without one task per key.

A window partitioned by the key alone sends all rows of a hot key to one task.
These helpers partition by the key and a time bucket instead, and repair the
bucket edges with a small per-bucket table: the last row of the previous
non-empty bucket, or the rows counted before a bucket. The per-bucket tables
have one row per key and bucket, so they stay small next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_edges(data: DataFrame, edges: DataFrame, keys: Sequence[str], b: str) -> DataFrame:
    """Left join of rows to their (key, bucket) edge table on null-safe equality.

    Null-safe keys keep the optimizer from adding not-null filters to one side
    only, so both sides still share the rows' shuffle and it runs once.
    """
    on = [*keys, b]
    renamed = edges.select(*[F.col(c).alias(f"_k_{c}") for c in on],
                           *[c for c in edges.columns if c not in on])
    cond = None
    for c in on:
        part = data[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    return data.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in on])


def day_bucket(ts: str = "ts") -> Column:
    """The UTC day of a timestamp, as the bucket of ordered work."""
    return F.date_trunc("day", F.col(ts))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  cols: Sequence[str], bucket: Column | None = None,
                  prefix: str = "prev_", following: bool = False) -> DataFrame:
    """Adds the previous (or, with ``following``, the next) row's ``cols`` per key.

    Order is ``order`` ascending; struct comparison puts nulls first. The first
    row of each key gets nulls.
    """
    bucket = day_bucket() if bucket is None else bucket
    b = "_bucket"
    data = df.withColumn(b, bucket)
    sort = [F.col(c) if isinstance(c, str) else c for c in order]
    if following:
        sort = [s.desc_nulls_last() for s in sort]
    else:
        sort = [s.asc_nulls_first() for s in sort]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    data = data.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        data = data.withColumn(prefix + c, F.lag(c).over(w))

    # The edge row of every bucket is its last row in window order (the largest
    # row number): taken from the windowed rows, it needs no new shuffle and the
    # aggregate buffers stay fixed-width. Then each bucket gets the edge of the
    # neighbouring bucket through a small window over buckets.
    edges = data.groupBy(*keys, b).agg(*[F.max_by(c, "_rn").alias(f"_e_{c}") for c in cols])
    wb = Window.partitionBy(*keys).orderBy(F.col(b).desc() if following else F.col(b).asc())
    edges = edges.select(*keys, b, *[F.lag(f"_e_{c}").over(wb).alias(f"_nb_{c}") for c in cols])

    joined = _join_edges(data, edges, keys, b)
    first = F.col("_rn") == 1
    for c in cols:
        joined = joined.withColumn(prefix + c, F.when(first, F.col(f"_nb_{c}")).otherwise(F.col(prefix + c)))
    return joined.drop(b, "_rn", *[f"_nb_{c}" for c in cols])


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  bucket: Column | None = None, name: str = "_i",
                  descending: bool = False) -> DataFrame:
    """Adds the 0-based position of each row within its key in ``order``.

    Ties get distinct positions in an arbitrary but fixed order. Positions are
    row numbers within (key, bucket) plus the rows of all earlier buckets.
    """
    bucket = day_bucket() if bucket is None else bucket
    b = "_bucket"
    data = df.withColumn(b, bucket)
    sort = [F.col(c) if isinstance(c, str) else c for c in order]
    sort = [s.desc_nulls_last() for s in sort] if descending else [s.asc_nulls_first() for s in sort]
    w = Window.partitionBy(*keys, b).orderBy(*sort)
    data = data.withColumn("_rn", F.row_number().over(w) - 1)
    counts = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    wb = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    return (_join_edges(data, offsets, keys, b)
            .withColumn(name, F.col("_off") + F.col("_rn"))
            .drop(b, "_rn", "_off"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  value: str, name: str, bucket: Column | None = None) -> DataFrame:
    """Adds the running sum of ``value`` per key in ``order`` (inclusive)."""
    bucket = day_bucket() if bucket is None else bucket
    b = "_bucket"
    data = df.withColumn(b, bucket)
    sort = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*keys, b).orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    data = data.withColumn("_part", F.sum(value).over(w))
    totals = data.groupBy(*keys, b).agg(F.sum(value).alias("_t"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, b, F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_off"))
    return (_join_edges(data, offsets, keys, b)
            .withColumn(name, F.col("_off") + F.col("_part"))
            .drop(b, "_part", "_off"))
