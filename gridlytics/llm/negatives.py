"""Hard-negative mining by segment summaries.

For every anchor the rows nearest to it under the same label are positives, and rows of
other labels that score a little below a positive are its hard negatives. Every vector is
stored with the mean and the deviation of its segments. Over a segment the product of two
vectors is the product of their means, times its size, plus or minus at most the product of
their deviations. So the summaries bound a score from both sides, first over the whole
vector, then over ever smaller segments; only pairs that may still count are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.llm.tables import saved
from gridlytics.session import run_dir

LEVELS = (1, 4, 16)  # segments of a vector, coarse to fine
GROUP = 8192  # anchors that are compared at a time; they are broadcast
SEED_SHARE = 50  # one row of so many is scored first, for a floor under the best scores
_BLOCK = 2048  # rows and anchors whose scores are held at once
_FOUND = "query int, place int, vec_id {kind}, score long"


@dataclass
class Queries:
    """Anchors with the score windows that are searched for each: ``low <= score <= high``.

    ``low`` and ``high`` have a row per anchor and a column per window; a window with
    ``low`` above ``high`` is closed. ``same`` asks for rows of the anchor's label, else of others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    count: int


def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean, times the root of the size, and deviation of each segment of each vector."""
    cuts = np.arange(segments) * vectors.shape[1] // segments
    sizes = np.diff(np.append(cuts, vectors.shape[1]))
    means = np.add.reduceat(vectors, cuts, axis=1) / sizes
    apart = vectors - np.repeat(means, sizes, axis=1)
    return means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart * apart, cuts, axis=1))


def _levels(width: int) -> list[int]:
    return [n for n in LEVELS if n < width]


def _products(rows: np.ndarray, anchors: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Inner products of the pairs that are alive, in the order of ``np.nonzero``."""
    if alive.mean() > 0.02:
        return (rows @ anchors.T)[alive]
    r, a = np.nonzero(alive)
    return np.einsum("ij,ij->i", rows[r], anchors[a])


class _Best:
    """The ``count`` best rows of every window so far, by score and then id."""

    def __init__(self, queries: Queries, kind: np.dtype) -> None:
        self.queries, shape = queries, (*queries.low.shape, queries.count)
        self.scores = np.full(shape, -np.inf)
        self.ids = np.zeros(shape, kind)

    def floor(self) -> np.ndarray:
        return np.maximum(self.queries.low, self.scores[..., -1])

    def offer(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray, floor: np.ndarray) -> None:
        for window in range(self.queries.low.shape[1]):
            fits = np.flatnonzero((scores >= floor[anchor, window]) & (scores <= self.queries.high[anchor, window]))
            if not len(fits):
                continue
            own = np.unique(anchor[fits])
            n = self.queries.count
            a = np.concatenate([anchor[fits], np.repeat(own, n)])
            s = np.concatenate([scores[fits], self.scores[own, window].ravel()])
            i = np.concatenate([ids[fits], self.ids[own, window].ravel()])
            order = np.lexsort((i, -s, a))
            a = a[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            best = rank < n
            self.scores[a[best], window, rank[best]] = s[order][best]
            self.ids[a[best], window, rank[best]] = i[order][best]


def _search(rows: DataFrame, queries: Queries, width: int) -> DataFrame:
    """``(query, place, vec_id, score)``: each partition's best rows of every window."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)
    kind = rows.schema["vec_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, best = shared.value, None
        coarse = [summarise(q.vectors, n) for n in _levels(width)]
        norms = np.sqrt((q.vectors**2).sum(1))
        for batch in batches:
            ids = batch["vec_id"].to_numpy(zero_copy_only=False)
            best = best or _Best(q, ids.dtype)
            labels = batch["label"].to_numpy()
            vectors, summaries = (np.frombuffer(b"".join(batch[c].to_pylist()), t).reshape(len(batch), -1).astype(np.float64)
                                  for c, t in (("vector", "<f8"), ("summary", "<f4")))
            for r in range(0, len(batch), _BLOCK):
                for a in range(0, len(q.ids), _BLOCK):
                    rows_at, anchors_at = slice(r, r + _BLOCK), slice(a, a + _BLOCK)
                    floor = best.floor()
                    least, most = floor[anchors_at].min(1), q.high[anchors_at].max(1)
                    alive = ((labels[rows_at, None] == q.labels[anchors_at]) == q.same) & (ids[rows_at, None] != q.ids[anchors_at])
                    alive &= (least <= most)
                    slack, at = 1 + 1e-5 * norms[anchors_at] * np.sqrt((vectors[rows_at] ** 2).sum(1))[:, None], 0
                    for n, (means, apart) in zip(_levels(width), coarse):
                        if not alive.any():
                            break
                        own = summaries[rows_at, at : at + 2 * n]
                        at += 2 * n
                        middle = _products(own[:, :n], means[anchors_at], alive)
                        reach = _products(own[:, n:], apart[anchors_at], alive) + slack[alive]
                        column = np.nonzero(alive)[1]
                        alive[alive] = (middle + reach >= least[column]) & (middle - reach <= most[column])
                    if alive.any():
                        row, column = np.nonzero(alive)
                        best.offer(column + a, ids[rows_at][row], _products(vectors[rows_at], q.vectors[anchors_at], alive), floor)
        if best is not None:
            query, place, rank = np.nonzero(best.scores > -np.inf)
            yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(best.ids[query, place, rank]),
                                              pa.array(best.scores[query, place, rank].astype(np.int64))], ["query", "place", "vec_id", "score"])

    found = rows.select("vec_id", "label", "vector", "summary").mapInArrow(search, _FOUND.format(kind=kind))
    order = Window.partitionBy("query", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= queries.count)


def _raise_floor(seeds: DataFrame, queries: Queries, width: int) -> None:
    """Lift each window's lower end to the score that enough of a small share of the rows reach."""
    reached = _search(seeds, queries, width).where(F.col("rank") == queries.count).select("query", "place", "score").toPandas()
    queries.low[reached["query"], reached["place"]] = reached["score"]


def _stored(vectors: DataFrame, anchors: Column, scale: float) -> tuple[DataFrame, int]:
    """Usable rows with whole-number vectors of one width and their summaries."""
    usable = vectors.where(F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = max(width, 1)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            whole = np.zeros((len(batch), width))
            whole[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
            parts = np.concatenate([np.zeros((len(batch), 0)), *[x for n in _levels(width) for x in summarise(whole, n)]], axis=1)
            blobs = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (whole.astype("<f8"), parts.astype("<f4"))]
            yield pa.RecordBatch.from_arrays([batch[c] for c in ("vec_id", "label", "anchor", "seed")] + blobs,
                                             ["vec_id", "label", "anchor", "seed", "vector", "summary"])

    rows = usable.select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                         (F.pmod(F.xxhash64("vec_id"), F.lit(SEED_SHARE)) == 0).alias("seed"), F.col("embedding").cast("array<double>"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    return saved(rows.mapInArrow(store, f"vec_id {kind}, label long, anchor boolean, seed boolean, vector binary, summary binary"), "vectors"), width


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, scale: float = 256) -> DataFrame:
    """Hard negatives of every anchor: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` (an array of numbers); ``anchors`` is a
    condition on its rows. Components become ``floor(scale * x)``, so scores, the inner
    products, are whole numbers and ties exact (up to 2^53). An anchor's positives are its
    ``positives`` best rows of the same label. Each gets the ``negatives`` best rows of other
    labels that score between ``least`` and ``most`` percent of it. Higher scores come first,
    ties by smaller id.

    Rows with a null id, label or vector, or with a null, infinite or NaN component, take no part.
    Shorter vectors count as filled up with zeros. Rows of one id never pair with each other;
    otherwise repeated rows count one by one, as anchors too. Anchors are compared in
    groups of 8192 with all rows: a group is broadcast, each task keeps the best rows it meets
    for every anchor, and the tasks' finds are merged by a shuffle.
    """
    rows, width = _stored(vectors.where("vec_id IS NOT NULL"), anchors, scale)
    seeds = saved(rows.where("seed").drop("seed", "anchor"), "seeds")
    groups = -(-rows.where("anchor").count() // GROUP)
    asked = saved(rows.where("anchor").select("vec_id", "label", "vector", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(groups, 1))).alias("group")), "anchors")
    found = run_dir(rows.sparkSession, "negatives")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"
    rows.sparkSession.createDataFrame([], schema).write.parquet(f"{found}/group=-1")
    for group in range(groups):
        own = asked.where(F.col("group") == group).toPandas()  # about GROUP rows
        if not len(own):
            continue
        matrix = np.frombuffer(b"".join(own["vector"]), "<f8").reshape(len(own), -1)
        open_to = lambda low, high, same, count: Queries(own["vec_id"].to_numpy(), own["label"].to_numpy(), matrix, low, high, same, count)
        near = open_to(np.full((len(own), 1), -np.inf), np.full((len(own), 1), np.inf), True, positives)
        _raise_floor(seeds, near, width)
        best = _search(rows, near, width).toPandas()  # at most GROUP * positives rows
        place, score = best["rank"] - 1, best["score"].to_numpy()
        low, high = np.full((len(own), positives), np.inf), np.full((len(own), positives), -np.inf)
        low[best["query"], place], high[best["query"], place] = -(-least * score // 100), most * score // 100
        below = open_to(low, high, False, negatives)
        _raise_floor(seeds, below, width)
        pairs = rows.sparkSession.createDataFrame(
            list(zip(best["query"].tolist(), place.tolist(), own["vec_id"].to_numpy()[best["query"]].tolist(), best["vec_id"].tolist(), score.tolist())),
            f"query int, place int, anchor_id {kind}, positive_id {kind}, positive_score long")
        (_search(rows, below, width).join(F.broadcast(pairs), ["query", "place"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{found}/group={group}"))
    return rows.sparkSession.read.schema(schema).parquet(found).drop("group")
