"""Removal of passages that stand in an earlier document, by rolling window hashes.

Every run of 50 words gets a Rabin-Karp hash, and Spark finds the first document of each.
A word goes if any window over it also begins in an earlier document; overlapping
windows merge into maximal spans.

Most windows are unique, so they need not be shuffled. A window is named after the
least hash among its runs of ten words, which equal windows share and neighbouring
windows mostly share too. Only windows whose name occurs in several different texts go
on. Exact copies of an earlier text are found by its checksum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlytics.llm.hashing import Words
from gridlytics.llm.tables import saved, text_slices

WINDOW = 50
CORE = 10
#: Bits of the filter of repeated names: 16 MB, whatever the size of the corpus. A fuller
#: filter lets more unique windows through, which costs time and changes no result.
FILTER_BITS = 27
_SPACE = b" \t\n\r\x0b\x0c"


def window_names(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which windows begin, and the name of each window."""
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    core = min(CORE, window)
    least, width, wanted = words.runs(core)[0], 1, window - core + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    at = np.flatnonzero(words.runs(window)[1])
    return at, least[at]


def _names(window: int):
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            at, found = window_names(words, window)
            own = np.repeat(part["copy"].to_numpy(zero_copy_only=False), np.diff(words.first))[at]
            fresh = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (own[1:] != own[:-1]))[: len(at)])
            found, own = found[fresh], own[fresh]
            order = np.argsort(found, kind="stable")
            found, own = found[order], own[order]
            heads = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
            low, high = (np.minimum.reduceat(own, heads), np.maximum.reduceat(own, heads)) if len(heads) else (own, own)
            yield pa.RecordBatch.from_arrays([pa.array(found[heads].view(np.int64)), pa.array(low), pa.array(high)], ["name", "low", "high"])
    return names


def _repeated_names(rows: DataFrame, window: int) -> np.ndarray:
    """Bit filter of the window names that several different texts have."""
    several = (rows.mapInArrow(_names(window), "name long, low long, high long")
               .groupBy("name").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"))
    slot = F.col("name").bitwiseAND((1 << FILTER_BITS) - 1)
    words = several.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(name & 63 AS INT))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def repeated_windows(rows: DataFrame, window: int) -> DataFrame:
    """``(id, mark, starts)``: for each text the places of windows that an earlier document has.

    A place of -1 stands for all windows, in a copy of an earlier text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_repeated_names(rows, window))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = Words(part["text"])
            at, names = window_names(words, window)
            slot = names & np.uint64((1 << FILTER_BITS) - 1)
            at = at[(shared.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0]
            own = np.searchsorted(words.first, at, side="right") - 1
            place = (part["mark"].to_numpy()[own] << 32) | (at - words.first[own])
            yield pa.RecordBatch.from_arrays([pa.array(words.runs(window)[0][at].view(np.int64)), part["id"].take(pa.array(own)), pa.array(place)],
                                             ["window", "id", "place"])

    found = saved(rows.mapInArrow(hashes, "window long, id long, place long"), "windows")
    first = saved(found.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                  .where("first < last").select("window", "first"), "first-windows")
    repeats = found.join(first, "window").where("id > first").select(
        "id", F.shiftrightunsigned("place", 32).alias("mark"), F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("start"))
    texts = saved(rows.select("id", "mark", "copy"), "texts")
    originals = saved(texts.groupBy("copy", "mark").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"), "originals")
    copies = texts.join(originals, ["copy", "mark"]).where("id > first").select("id", "mark", F.lit(-1).alias("start"))
    return repeats.unionByName(copies).groupBy("id", "mark").agg(F.collect_list("start").alias("starts"))


def _cut(text: bytes, starts: np.ndarray | None, window: int, layout: bool) -> tuple[bytes, int, int, list[dict]]:
    words = text.split()
    if starts is None or not len(starts):
        return (text if layout else b" ".join(words)), len(words), 0, []
    if starts.min() < 0:
        starts = np.arange(max(0, len(words) - window + 1))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    spans = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
    if not layout:
        return b" ".join(w for w, g in zip(words, gone) if not g), len(words), int(gone.sum()), spans
    kept, at, end = [], 0, 0
    for word, g in zip(words, gone):
        end = text.index(word, at) + len(word)
        if not g:
            kept.append(text[at:end])
        at = end
    return b"".join([*kept, text[at:]]).lstrip(_SPACE), len(words), int(gone.sum()), spans


def remove_repeats(docs: DataFrame, window: int = WINDOW, layout: bool = True, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the words of windows that also begin in a document with a smaller id.

    Returns every row with its columns, the text cut, and ``n_words``, ``n_removed`` and
    ``spans`` (word places from ``start`` up to ``end``); input columns of these names are
    replaced. Windows are judged on the input, so a passage goes even where the
    earlier document loses it too. ``layout`` keeps the white space before each kept word;
    otherwise kept words are joined by one blank. Ids are whole numbers. A row without
    an id stays whole and counts for no other; rows of one id are one document. A null
    text stays null and has no words.
    """
    docs = docs.drop("n_words", "n_removed", "spans")
    row = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                      F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary")).alias("mark"))
    starts = repeated_windows(row.select("id", "text", "mark", F.xxhash64("text").alias("copy")).where("id IS NOT NULL AND text IS NOT NULL"), window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            places = part["starts"]
            done = [_cut(t.encode("utf-8", "surrogatepass") if t is not None else b"", None if p is None else np.array(p, np.int64), window, layout)
                    for t, p in zip(part["text"].to_pylist(), places.to_pylist())]
            missing = part["text"].is_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [part["row"], pa.array([x[0] for x in done], pa.binary(), mask=missing).cast(pa.string()), pa.array([x[1] for x in done], pa.int64()),
                 pa.array([x[2] for x in done], pa.int64()), pa.array([x[3] for x in done], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))],
                ["row", "kept", "n_words", "n_removed", "spans"])

    others = [c for c in docs.columns if c != text_column]
    slim = row.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in others]))
    span = T.StructType().add("start", "long").add("end", "long")
    schema = T.StructType([slim.schema["row"]]).add("kept", "string").add("n_words", "long").add("n_removed", "long").add("spans", T.ArrayType(span))
    return slim.join(starts, ["id", "mark"], "left").select("row", "text", "starts").mapInArrow(cut, schema).select(
        *[F.col("kept").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns], "n_words", "n_removed", "spans")
