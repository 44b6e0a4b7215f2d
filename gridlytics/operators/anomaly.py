"""Block outlier test of a series against the last full block of five.

Rows of a key are numbered i = 0, 1, ... in order. A cycle is n + 1 rows: the
first n rows of a cycle form block b = i div (n+1) and the last row only closes
it. Row i is tested against block (i + 1) div (n + 1) - 1, the latest block
closed at or before it. ``band`` flags values outside [mean - std, mean + std]
(null before the first block); ``legacy`` flags values outside
[std - mean, std + mean] with (0, 0) before the first block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.operators.ordered import with_position


def block_outliers(rows: DataFrame, key: str, order: Sequence[str | Column], value: str,
                   n: int = 5, mode: str = "band", bucket: Column | None = None) -> DataFrame:
    """Adds mean, std (population) and outlier per row; see the module notes."""
    return against_blocks(with_position(rows, [key], order, bucket=bucket, name="_i"), key, value, n, mode)


def against_blocks(indexed: DataFrame, key: str, value: str, n: int = 5, mode: str = "band") -> DataFrame:
    """``block_outliers`` of rows whose place ``_i`` in their key's order is known.

    The rows may be a later part of a key's series: its flags are right from the
    first row whose whole block is present.
    """
    cycle = n + 1
    blocks = (indexed.where(F.pmod(F.col("_i"), F.lit(cycle)) < n)
              .groupBy(key, F.floor(F.col("_i") / cycle).alias("_b"))
              .agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"),
                   F.count(F.lit(1)).alias("_k")))
    # Only complete blocks count: a block is closed by its row n.
    blocks = blocks.where(F.col("_k") == n).drop("_k")
    used = indexed.withColumn("_b", F.floor((F.col("_i") + 1) / cycle) - 1)
    joined = used.join(blocks, [key, "_b"], "left")
    v = F.col(value)
    if mode == "band":
        mean, std = F.col("mean"), F.col("std")
        outlier = F.when(F.col("_b") >= 0, (v < mean - std) | (v > mean + std))
    elif mode == "legacy":
        mean = F.when(F.col("_b") >= 0, F.col("mean")).otherwise(F.lit(0.0))
        std = F.when(F.col("_b") >= 0, F.col("std")).otherwise(F.lit(0.0))
        outlier = (v < std - mean) | (v > std + mean)
    else:
        raise ValueError("mode is 'band' or 'legacy'")
    return joined.withColumn("mean", mean).withColumn("std", std).withColumn(
        "outlier", outlier).drop("_b", "_i")
