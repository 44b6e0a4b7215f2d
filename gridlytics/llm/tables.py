"""Corpus tables, working tables and global order shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlytics.session import configure, run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``pages``, ``benchmark`` or ``labels``) of a folder."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a working table to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only the running stage, and
    gives a plan that reads the rows several times the same rows each time.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of at most ``limit`` bytes of text, one row at least.

    A task's memory then depends on the longest text and not on how many rows
    Spark puts into a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total + size > limit and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if len(sizes) > start:
            yield batch.slice(start)


def prefix_sums(df: DataFrame, order: list[Column], size: Column) -> DataFrame:
    """The rows of ``df`` with their place in a global order: ``(row, size, rank, before)``.

    ``row`` is a struct of the input's columns, ``rank`` counts from 0 without gaps and
    ``before`` is the total size of all earlier rows. Ties are ordered by place of
    storage. Rows are range-partitioned; only one total per partition is
    ordered in one task, so no key, however frequent, gathers in one place.
    """
    rows = saved(df.select(F.struct("*").alias("row"), size.cast("long").alias("size"),
                           *[key.alias(f"key{i}") for i, key in enumerate(order)],
                           F.monotonically_increasing_id().alias("tie")), "sizes")
    keys = [F.expr(f"key{i}") for i in range(len(order))] + [F.col("tie")]
    parts = saved(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
              .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                      F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before")))
    inside = Window.partitionBy("part").orderBy(*keys)
    return (parts.join(F.broadcast(totals), "part")  # one row per partition of the sort
            .select("row", "size", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("rank"),
                    (F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                     - F.col("size")).alias("before")))
