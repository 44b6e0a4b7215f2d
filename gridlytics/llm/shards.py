"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import prefix_sums, saved


def contiguous_shards(df: DataFrame, order: list[Column], size: Column, shards: int) -> DataFrame:
    """Cut the rows of ``df``, in ``order``, into ``shards`` runs of nearly equal total ``size``.

    Adds ``size`` (long), ``shard`` (int, from 0) and ``slot`` (long, the place in
    the shard, from 0 without gaps); input columns of these names are replaced.
    The running byte total of all earlier rows decides: a row goes to the shard that
    holds its middle byte, so a shard differs from the mean by one row's size at most.
    Null keys come first, equal keys stay in order of storage, and repeated rows are
    placed one by one. A row larger than a shard leaves the shards it spans empty.
    Pass only the columns to keep: texts need not travel to be assigned.
    """
    kept = [c for c in df.columns if c not in ("size", "shard", "slot")]
    placed = prefix_sums(df.select(*kept, size.cast("long").alias("size")), order, F.col("size"))
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 1
    middle = (2 * F.col("before") + F.col("size")).cast("decimal(38,0)") * shards
    placed = saved(placed.select("row", "rank", F.least(F.lit(shards - 1), F.floor(middle / (2 * total))).cast("int").alias("shard")),
                   "shards")
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row per shard
            .select(*[F.col("row")[c].alias(c) for c in kept], F.col("row")["size"].alias("size"), "shard",
                    (F.col("rank") - F.col("first")).alias("slot")))
