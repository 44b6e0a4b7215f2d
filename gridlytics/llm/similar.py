"""Set-similarity join of documents on word shingles, by grouped prefixes.

Documents link when the Jaccard similarity of their shingle sets reaches a threshold,
and the result names the connected component of each. Linked sets of bounded size differ
in a bounded number of shingles. So when the hash space is cut into more parts than
that, they agree on a known number of parts at least: in the orders that start with one of
these parts they have identical prefixes. The join works in three steps:

1. Documents with an identical prefix, in any of these orders, and of similar size fall
   into one group. Exact copies of a set collapse to one member before.
2. Pairs of groups are filtered by how many prefixes two sets must share: a set leaves its
   most frequent groups, as many as it could lose without losing the last one that it shares
   with a linked set. Passages that many documents share thus bring none together.
3. Groups that still share members are joined, and their members are expanded to their
   shingles again and verified exactly, in blocks of bounded size, of which only a
   spanning set of links leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.llm.graph import connected_components
from gridlytics.llm.hashing import Words, mix
from gridlytics.llm.tables import saved, text_slices

BLOCK_BYTES = 4 << 20
MEMBER_BYTES = 2048  # so that a block has at most about two thousand members
BROADCAST_ROWS = 500_000  # of about 100 bytes each; with more members, texts are shuffled to them
_ORDERS = 8
_NAME_BITS = 12
_NAMES = np.uint64((1 << _NAME_BITS) - 1)


@lru_cache(maxsize=None)
def class_bounds(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """Classes of set sizes up to ``largest``: ``(least, most, parts)``.

    A class holds the pairs whose smaller set has a size between ``least`` and ``most``,
    half more. ``parts`` is the number of parts of the hash space: enough for a set of
    ``least`` shingles to have shingles in a sixth more parts, and three, than linked sets
    can differ in.
    """
    found, least = [], 1
    while not found or found[-1][1] < largest:
        most = max(least, least * 3 // 2)
        differ = most * (100 - percent) // percent
        wanted, parts = min(differ + differ // 6 + 3, least), differ + 1
        while differ and parts < 8 * least:
            empty = math.exp(-least / parts)
            if parts * (1 - empty) - math.sqrt(parts * empty * (1 - empty)) >= wanted:
                break
            parts += 1 + parts // 32
        found.append((least, most, parts))
        least = most + 1
    return found


def prefix_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a set's prefixes, and how many of each order a linked set shares: ``(signatures, needed)``.

    Sets of a class differ in at most ``most * (100 - percent) / percent`` shingles, and
    each of them changes one part, so all other parts with shingles are equal in both. A set
    with shingles in too few parts repeats the procedure in another order of the hash space.
    The low bits of a signature number its class and order; ``needed`` has these numbers,
    with the least number of shared signatures in the high bits.
    """
    size, found, needed = len(shingles), [], []
    for number, (least, most, parts) in enumerate(class_bounds(percent, 1 << max(size, 1).bit_length())):
        differ = most * (100 - percent) // percent
        if not differ or size < least or size * percent > most * 100:
            continue
        for order in range(_ORDERS):
            hashes = shingles if order == 0 else np.sort(mix(shingles + np.uint64(order)))
            part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            name = np.uint64(number * _ORDERS + order)
            found.append((mix(mix(np.add.reduceat(hashes, starts)) + part[starts]) & ~_NAMES) | name)
            needed.append((max(1, len(starts) - differ) << _NAME_BITS) + int(name))
            if len(starts) > differ:
                break
        else:
            found.append(np.array([name], np.uint64))  # all such sets of a class form one group
    return np.concatenate(found) if found else np.zeros(0, np.uint64), np.array(needed, np.int64)


def _describe(words: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # sets of this task whose prefixes are out already
        for part in text_slices(batches, "text"):
            sizes, nodes, prefixes, needed = [], [], [], []
            for shingles in Words(part["text"], fold=True).shingle_sets(words):
                node = int(mix(np.sum(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
                fresh = len(shingles) > 0 and node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                own = prefix_signatures(shingles, percent) if fresh else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
                prefixes.append(own[0].view(np.int64))
                needed.append(own[1])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["mark"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(needed, pa.list_(pa.int64()))],
                ["doc_id", "mark", "n_shingles", "node", "prefixes", "needed"])
    return describe


def _expand(words: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [s.tobytes() for s in Words(part["text"], fold=True).shingle_sets(words)]
            yield pa.RecordBatch.from_arrays([part["node"], part["component"], part["blocks"], part["bundles"], pa.array(sets, pa.binary())],
                                             ["node", "component", "blocks", "bundles", "shingles"])
    return expand


def linked_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it is connected to by links among ``sets``."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    flat, own = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, token, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[token] > 1
    _, token = np.unique(token[shared], return_inverse=True)
    own = own[shared]
    order = np.argsort(token, kind="stable")
    token, own = token[order], own[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[own[a:b], token[a:b] - start] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    labels = np.arange(n)
    while True:
        least = np.where(linked, labels, n).min(1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def _verify(percent: int):
    def verify(table: pa.Table) -> pa.Table:
        nodes, components = table["node"].to_numpy(), table["component"].to_numpy()
        _, keep = np.unique(nodes, return_index=True)
        keep = keep[np.argsort(components[keep], kind="stable")]
        nodes, components = nodes[keep], components[keep]
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].take(pa.array(keep)).to_pylist()]
        cuts = [0, *(np.flatnonzero(components[1:] != components[:-1]) + 1), len(nodes)]
        target = np.concatenate([a + linked_labels(sets[a:b], percent) for a, b in zip(cuts, cuts[1:])])
        moved = target != np.arange(len(nodes))
        return pa.table({"a": nodes[moved], "b": nodes[target[moved]]})
    return verify


def _shared_prefixes(described: DataFrame) -> DataFrame:
    """``(a, b)``: sets in one group after the filter, chained so that each group is connected."""
    rows = described.select("node", F.explode("prefixes").alias("prefix"))
    name = F.col("prefix").bitwiseAND(int(_NAMES))
    shared = saved(rows.withColumn("members", F.count("*").over(Window.partitionBy("prefix"))).where("members > 1")
                   .select("node", "prefix", "members", name.alias("name")).distinct(), "shared-prefixes")
    needed = (described.select("node", F.explode("needed").alias("needed")).distinct()
              .select("node", F.shiftright("needed", _NAME_BITS).alias("needed"), F.col("needed").bitwiseAND(int(_NAMES)).alias("name")))
    often = Window.partitionBy("node", "name").orderBy(F.desc("members"), F.desc("prefix"))
    stays = shared.withColumn("rank", F.row_number().over(often)).join(needed, ["node", "name"]).where("rank >= needed")
    return stays.selectExpr("node AS a", "lag(node) OVER (PARTITION BY prefix ORDER BY node) AS b").where("a != b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    A document's set has its distinct runs of ``words`` words, A to Z in lower case; with
    fewer words it is the whole sequence. Documents link when their sets have at least
    ``percent`` % of their union in common; ``component_id`` is the least id that links lead
    to, the own one included. Null texts and texts without words have an empty set and
    link with nothing. Rows with equal texts always link, repeated rows too.
    Shingles are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("mark"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = saved(docs.mapInArrow(_describe(words, percent), f"doc_id {kind}, mark long, n_shingles long, node long, "
                                                                 "prefixes array<long>, needed array<long>"), "prefixes")
    full = described.where("n_shingles > 0")
    groups = connected_components(_shared_prefixes(full))

    one = full.groupBy("node").agg(F.min(F.struct("doc_id", "mark")).alias("one"), F.max("n_shingles").alias("n"))
    members = saved(groups.join(one, "node").select("node", "component", "one.*", (8 * F.col("n") + MEMBER_BYTES).alias("bytes")), "members")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"))
    count, total = members.agg(F.count("*"), F.sum("bytes")).first()
    members = members.join(blocks, "component").withColumn("bundles", F.lit(int((total or 0) // BLOCK_BYTES + 1)))
    if count <= BROADCAST_ROWS:
        members = F.broadcast(members)
    texts = (docs.join(members, (docs["doc_id"].eqNullSafe(members["doc_id"])) & (docs["mark"] == members["mark"]))
             .select("node", "component", "blocks", "bundles", "text"))
    # A group larger than a block is split, and every two of its blocks meet in one task.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meets = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: (F.col("blocks") == 1) | (j != own)))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.col("bundles"))).otherwise(
        F.xxhash64("component", F.least(own, F.col("other")), F.greatest(own, F.col("other"))))
    links = (texts.mapInArrow(_expand(words), "node long, component long, blocks long, bundles int, shingles binary")
             .select("*", meets.alias("other")).select("node", "component", "shingles", task.alias("task"))
             .groupBy("task").applyInArrow(_verify(percent), "a long, b long"))
    linked = connected_components(links)

    placed = saved(described.join(linked, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")), "placed")
    least = saved(placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least")), "least")
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
