"""Benchmark decontamination by a prefix-filtered join.

Every run of ten benchmark words is a window, and a window is the set of its
three-word shingles at fixed places. A document can only hold a window if it has the
window's rarest shingle, so only that one (the necessary prefix for full containment)
is joined; its place tells where the window would begin, and the words decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import let, saved

WINDOW = 10
SHINGLE = 3
BROADCAST_ROWS = 1_000_000  # of 8 bytes each; larger benchmarks are joined by shuffling
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words as written: runs of digits, letters and anything beyond ASCII. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _runs(found: Column, length: int, item) -> Column:
    """``item(i)`` for every place ``i`` at which ``length`` words begin."""
    return F.when(F.size(found) >= length, F.transform(F.sequence(F.lit(0), F.size(found) - length), item))


def _shingles(found: Column, length: int) -> Column:
    """Hashed runs of ``length`` words with their places."""
    return _runs(found, length, lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(found, i + j) for j in range(length)]).alias("token")))


def benchmark_windows(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """``(item_id, window, id)``: every run of ``length`` words of each item; a shorter item is one window."""
    cut = let(words(_ascii_lower(F.col("text"))), lambda w: F.coalesce(
        _runs(w, length, lambda i: F.slice(w, i + 1, length)), F.when(F.size(w) > 0, F.array(w))))
    return items.select("item_id", F.explode(cut).alias("window")).distinct().withColumn("id", F.xxhash64("window"))


def _by_document(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the document's id (nulls are equal) and its text's checksum."""
    right = right.withColumnsRenamed({"doc_id": "_id", "mark": "_mark"})
    return left.join(right, left["doc_id"].eqNullSafe(right["_id"]) & (left["mark"] == right["_mark"]), "left").drop("_id", "_mark")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that stand in a benchmark window: one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``mark`` (checksum of the text), ``n_words``, ``hits`` (the places of the words
    inside any occurrence of a window, from 0) and ``items`` (sorted ids, as strings, of
    the items with a window in the document). Null and empty texts have no words, and
    an item without an id marks words but is not listed. Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("mark"))
    windows = saved(benchmark_windows(items, window), "windows")
    distinct = windows.dropDuplicates(["id"]).select("id", "window")
    sizes = [r[0] for r in distinct.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]  # at most 3 numbers
    # Shingles compare in Spark's own lower case, which is quick. Both sides take it word by
    # word, as some letters change with their neighbours: words that are equal in ASCII lower
    # case are then equal in it, so none is missed, and the words decide afterwards.
    own = F.coalesce(*[F.when(F.size("window") >= k if k == SHINGLE else F.size("window") == k, _shingles(F.col("folded"), k)) for k in sizes],
                     F.array().cast("array<struct<at:int,token:bigint>>"))
    parts = saved(distinct.withColumn("folded", F.transform("window", F.lower)).select("id", "window", F.inline(own)), "window-shingles")
    tokens = parts.select("token").distinct()
    if tokens.count() <= BROADCAST_ROWS:
        tokens = F.broadcast(tokens)
    found = let(F.transform(words(F.col("text")), F.lower), lambda w: F.concat(*[F.coalesce(_shingles(w, k), F.array().cast("array<struct<at:int,token:bigint>>"))
                                                          for k in sizes or [SHINGLE]]))
    places = saved(docs.select("doc_id", "mark", F.inline(found)).join(tokens, "token"), "places")

    rarity = places.groupBy("token").agg(F.count("*").alias("n"))
    # The rarest shingle of each window; a window with a shingle that no document has cannot occur.
    prefix = (parts.join(rarity, "token", "left").groupBy("id")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "at")).alias("least"), F.first("window").alias("window"))
              .where("least.n > 0").select("id", "window", "least.token", F.col("least.at").alias("shift")))
    candidates = (places.join(prefix, "token").where("at >= shift").groupBy("doc_id", "mark")
                  .agg(F.collect_set(F.struct((F.col("at") - F.col("shift")).alias("start"), "id", "window")).alias("candidates")))

    def judge(w: Column) -> Column:
        held = F.filter("candidates", lambda c: (c["start"] + F.size(c["window"]) <= F.size(w))
                        & (F.slice(w, c["start"] + 1, F.size(c["window"])) == c["window"]))
        inside = lambda h: F.flatten(F.transform(h, lambda c: F.sequence(c["start"], c["start"] + F.size(c["window"]) - 1)))
        return let(F.coalesce(held, F.expr("filter(candidates, c -> false)")), lambda h: F.struct(
            F.size(w).cast("long").alias("n_words"), F.array_sort(F.array_distinct(inside(h))).alias("hits"),
            F.array_distinct(F.transform(h, lambda c: c["id"])).alias("ids")))

    folded = F.when(F.col("candidates").isNull(), F.col("text")).otherwise(_ascii_lower(F.col("text")))
    judged = saved(_by_document(docs, candidates)
                   .select("doc_id", "mark", let(words(folded), judge).alias("j"))
                   .select("doc_id", "mark", "j.*"), "judged")
    named = (judged.select("doc_id", "mark", F.explode("ids").alias("id")).distinct().join(windows.select("id", "item_id"), "id")
             .groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return _by_document(judged, named).select("doc_id", "mark", "n_words", F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
                                              F.coalesce("items", none).alias("items"))
