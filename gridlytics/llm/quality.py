"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label. Each passage is
encoded by how its characters follow each other; gated attention, learned from the
document labels, weighs the passages, and the weighted mean is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.hashing import text_buffers
from gridlytics.llm.tables import text_slices

PASSAGE = 512  # bytes at most
_KINDS = 14
_FEATURES = _KINDS * _KINDS + 2
_LAGS = 24


def _kind_table() -> np.ndarray:
    """Kind of each byte: letters, digits, blanks, line ends and groups of marks."""
    kinds = np.full(256, 13)
    for kind, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n",
                                    ".", ",", "!?", "|", "\"'()[]", "-:;/", "#$%&*@^~+=_<>\\`{}")):
        kinds[list(members.encode())] = kind
    kinds[128:] = 12
    return kinds.astype(np.int64)


_KIND = _kind_table()


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of each text, and where each text's passages begin.

    A text is cut into equal passages of at most 512 bytes; an empty or null text is one
    empty passage. Features are the square roots of the shares of neighbouring
    character kinds, and how often the text repeats itself at a distance of a few characters.
    """
    data, offsets = text_buffers(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    sizes = np.diff(offsets)
    parts = np.maximum(1, -(-sizes // PASSAGE))
    first = np.concatenate([[0], np.cumsum(parts)])
    own = np.repeat(np.arange(len(sizes)), parts)
    starts = offsets[own] + (np.arange(first[-1]) - first[own]) * sizes[own] // parts[own]
    count = np.diff(np.append(starts, len(data)))
    features = np.zeros((first[-1], _FEATURES), np.float32)
    full = np.flatnonzero(count)
    if len(full):
        kind = _KIND[data]
        pairs = np.repeat(np.arange(first[-1]) * _KINDS**2, count)
        pairs[:-1] += kind[:-1] * _KINDS + kind[1:]
        pairs = np.bincount(pairs[:-1], minlength=first[-1] * _KINDS**2).reshape(-1, _KINDS**2)
        features[:, : _KINDS**2] = np.sqrt(pairs / np.maximum(count, 1)[:, None])
        echo = np.zeros(len(full))
        same = np.zeros(len(data), bool)
        for lag in range(2, _LAGS):  # a repeated word or phrase lines up with itself at its own length
            same[lag:] = data[lag:] == data[:-lag]
            same[:lag] = False
            echo = np.maximum(echo, np.add.reduceat(same, starts[full], dtype=np.int32))
        features[full, -2] = echo / count[full]
    features[:, -1] = np.minimum(count, PASSAGE) / PASSAGE
    return features, first


class AttentionModel:
    """Gated attention over passages: encoder, attention gates and a logistic output."""

    def __init__(self, hidden: int = 24, seed: int = 7) -> None:
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(_FEATURES), np.ones(_FEATURES)
        self.weights = {
            "encode": draw(0, _FEATURES**-0.5, (_FEATURES, hidden)), "encode_bias": np.zeros(hidden),
            "look": draw(0, hidden**-0.5, (hidden, hidden)), "gate": draw(0, hidden**-0.5, (hidden, hidden)),
            "attend": draw(0, hidden**-0.5, hidden), "output": draw(0, hidden**-0.5, hidden), "output_bias": np.zeros(1)}

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (look * gate) @ w["attend"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        bag = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "look": look, "gate": gate, "a": a, "bag": bag,
                "score": 1 / (1 + np.exp(-(bag @ w["output"] + w["output_bias"])))}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(features, first)["score"]

    def attention(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weight of each passage in its document; the weights of a document sum to 1."""
        return self._forward(features, first)["a"]

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.02) -> AttentionModel:
        """Minimise the log loss over whole bags with Adam."""
        self.mean, self.scale = features.mean(0), features.std(0) + 0.05
        sizes = np.diff(first)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            w, f = self.weights, self._forward(features, first)
            d_out = (f["score"] - labels) / len(labels)
            d_bag = np.repeat(d_out[:, None] * w["output"], sizes, axis=0)
            pull = (d_bag * f["h"]).sum(1)
            d_a = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, first[:-1]), sizes))
            d_look = d_a[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
            d_gate = d_a[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
            d_h = (f["a"][:, None] * d_bag + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": f["x"].T @ d_h, "encode_bias": d_h.sum(0), "look": f["h"].T @ d_look, "gate": f["h"].T @ d_gate,
                      "attend": (f["look"] * f["gate"]).T @ d_a, "output": f["bag"].T @ d_out, "output_bias": d_out.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-4 * w[k]
                m, v = moments[k]
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w[k] = w[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def train_quality_model(docs: DataFrame, labels: DataFrame, documents: int = 2000) -> AttentionModel:
    """Fit the model on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` marks (``doc_id``, ``label`` 0 or 1).

    At most ``documents`` labels are used, picked by a hash of the id before any text is
    read. All passages of their documents count; only features reach the Spark driver, less
    than a byte for each byte of text. Rows without an id or a label are left out, and of rows with
    one id one is used. Without any row the model scores everything alike.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            features, first = encode_passages(part["text"])
            bags = [features[a:b] for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([part["label"], pa.array([x.astype(np.float16).tobytes() for x in bags], pa.binary())],
                                             ["label", "features"])

    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    found = known.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    chosen = found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).collect()  # ids and labels alone
    chosen = docs.sparkSession.createDataFrame(chosen, known.schema)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("text", "label").repartition(16)
            .mapInArrow(encode, "label int, features binary").toPandas())
    if not len(rows):
        return AttentionModel()
    bags = [np.frombuffer(x, np.float16).reshape(-1, _FEATURES) for x in rows["features"]]
    return AttentionModel().fit(np.concatenate(bags).astype(np.float32), np.cumsum([0, *map(len, bags)]), rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``, over all passages of its whole text.

    Null and empty texts are one empty passage and get that passage's score; repeated
    rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(shared.value.score(*encode_passages(part["text"])))], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
