"""From raw documents to packed training sequences.

Each stage takes a Spark session, the documents that the stage before kept, and the
folder of the tables. Every stage but the last returns documents with their columns,
whatever other columns they have. Documents without text or letters go with the first
stage. Rows of one id with equal texts count as one document and stay as one; an id may be null.
An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.llm.decontaminate import find_contamination
from gridlytics.llm.jobs import SPECIAL_TOKENS
from gridlytics.llm.language import UNKNOWN, identify_language, train_language_model
from gridlytics.llm.packing import pack_pieces, token_pieces
from gridlytics.llm.passages import remove_repeats
from gridlytics.llm.similar import similar_documents
from gridlytics.llm.tables import read_table, saved

#: A language must be likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def _restored(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], made: list[str]) -> DataFrame:
    """``operator`` applied to ``docs``, whose own columns of the names that it makes keep their values."""
    given = {c: f"given {c}" for c in docs.columns if c in made}
    return operator(docs.withColumnsRenamed(given)).select(*[F.col(f"`{given.get(c, c)}`").alias(c) for c in docs.columns])


def _checksum() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language that the labelled documents teach; ``lang`` stays as given."""
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE) & F.col("plausible")
    model = train_language_model(docs)
    return _restored(docs, lambda d: identify_language(d, model, plausible=True).where(known), ["lang_pred", "score", "plausible"])


def one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of every group connected by 80 % common five-word shingles."""
    kept = (similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept")).distinct())
    return (docs.withColumn("_mark", _checksum()).join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
            .dropDuplicates(["doc_id", "_mark"]).select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without 50-word passages of earlier ones; a document that loses every word goes."""
    cut = _restored(docs, lambda d: remove_repeats(d).where("n_removed = 0 OR n_removed < n_words"), ["n_words", "n_removed", "spans"])
    return cut.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    leaks = saved(find_contamination(docs, read_table(spark, folder, "benchmark")).where(F.size("hits") > 0)
                  .select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct(), "leaks")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_id")) & (_checksum() == F.col("_mark")), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(saved(token_pieces(docs, tokenizer, special=SPECIAL_TOKENS), "pieces"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
