"""Packing token sequences by multiway number differencing.

Texts are cut into pieces of at most one sequence. Full pieces are sequences of their
own; the others are dealt into blocks, and each block is divided into sequences of
nearly equal length by the Karmarkar-Karp method: partial divisions whose imbalances
oppose each other are merged, largest imbalance first, until one is left.
"""

from __future__ import annotations

import base64
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import text_slices

BLOCK = 512  # pieces that are divided together


#: Split pattern of the byte-level tokenizers whose rank files this module reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str, special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """Byte-level tokenizer from a rank file: a token in base 64 and its id on each line.

    ``special`` names marks that are one token each, with their ids.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = special or {}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 0,
                 id_column: str = "doc_id", text_column: str = "text", special: dict[str, int] | None = None) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens: ``(id, start, length, ids, doc_tokens)``.

    ``tokenizer`` is the path of a rank file that every executor has. Marks in
    ``special`` become their one id; all other text is ordinary.
    Each document ends with the id ``end``, so null and empty texts have one token.
    ``ids`` are little-endian unsigned 32-bit numbers; ``start`` counts the document's
    tokens before the piece. Repeated rows are documents of their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, last = load_tokenizer(tokenizer, special), np.array([end], np.uint32)
        for part in text_slices(batches, "text"):
            found = [x for text in part["text"].to_pylist() for x in (encoding.encode_to_numpy(text or "", allowed_special="all"), last)]
            tokens = np.concatenate(found).astype("<u4")
            first = np.concatenate([[0], np.cumsum([len(x) for x in found])[1::2]])
            sizes = np.diff(first)
            count = -(-sizes // capacity)
            own = np.repeat(np.arange(len(sizes)), count)
            start = (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(sizes[own] - start, capacity)
            at = np.append(first[own] + start, len(tokens)).astype(np.int64) * 4
            ids = pa.Array.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(at), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(own)), pa.array(start), pa.array(length), ids.cast(pa.binary()),
                                              pa.array(sizes[own])], ["id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, doc_tokens long").withColumnRenamed("id", id_column)


def divide(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Part of each number when ``sizes`` are divided into ``ways`` parts of nearly equal sum."""
    sums = [np.zeros(ways, np.int64) for _ in sizes]
    for row, size in zip(sums, sizes):
        row[0] = size
    merges, heap = [], [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums[a] + sums[b][::-1]  # the largest part of one joins the smallest of the other
        order = np.argsort(-total, kind="stable")
        total = total[order]
        sums[a] = sums[b] = None
        merges.append((a, b, order))
        sums.append(total - total[-1])
        heapq.heappush(heap, (-int(total[0] - total[-1]), len(sums) - 1))
    parts = {len(sums) - 1: np.arange(ways)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merges[node - len(sizes)]
        slots = np.empty(ways, np.int64)
        slots[order] = parts.pop(node)
        parts[a], parts[b] = slots, slots[::-1]
    return np.array([parts[i][0] for i in range(len(sizes))], np.int64)


def pack_block(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence of each piece, with as few sequences as the method fills without exceeding ``capacity``."""
    ways = max(1, math.ceil(sizes.sum() / capacity))
    while True:
        parts = divide(sizes, ways)
        most = np.bincount(parts, weights=sizes).max()
        if most <= capacity:
            return parts
        ways = max(ways + 1, math.ceil(ways * (1 + (most / capacity - 1) / 2)))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    ``pieces`` must be stored rows, as they are read twice. Sequences hold at most
    ``capacity`` tokens and offsets have no gaps. Pieces are dealt into blocks by
    their place of storage, so equal pieces spread evenly and a task never holds more
    than a few thousand of them, however large the corpus.
    """
    schema = pieces.schema.add("piece", "long").add("sequence_id", "long").add("offset", "long")

    def pack(table: pa.Table) -> pa.Table:
        order = np.argsort(table["piece"].to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        sizes = table["length"].to_numpy()
        parts = pack_block(sizes, capacity)
        order = np.argsort(parts, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        fresh = np.append(True, np.diff(parts[order]) > 0)
        offset = before - np.maximum.accumulate(np.where(fresh, before, 0))
        head = table["piece"].to_numpy()[order]  # a sequence is named after its first piece
        name = head[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        return table.take(pa.array(order)).append_column("sequence_id", pa.array(name)).append_column("offset", pa.array(offset))

    numbered = pieces.withColumn("piece", F.monotonically_increasing_id())
    full = numbered.where(F.col("length") == capacity).select("*", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = numbered.where(F.col("length") < capacity)
    blocks = -(-pieces.where(F.col("length") < capacity).count() // BLOCK) or 1
    packed = rest.groupBy(F.pmod(F.xxhash64("piece"), F.lit(blocks)).alias("block")).applyInArrow(pack, schema)
    return full.unionByName(packed).drop("piece")
