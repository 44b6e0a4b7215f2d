"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import saved


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link each node's neighbours to the least node among them and itself.

    With ``both_ways`` only larger neighbours move; without it the smaller
    neighbours and the node itself do. Neither step joins or splits components.
    """
    if both_ways:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written, so that both sides of the join are plain shuffles and a node with very many links is split.
    least = saved(links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least")
    joined = links.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(node, component)``, named by its least node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; nulls and
    self-links are ignored and repeats are harmless. The links are re-hung on ever
    smaller nodes until every component is a star around its least node, which
    takes a logarithmic number of passes. No node's links are gathered in one row,
    and each pass is written to the shared folder.
    """
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = saved(links, "links")
    state = _state(links)
    while state[0]:
        links = saved(_hang_on_least(_hang_on_least(links, True), False), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
