"""Corpus jobs: each operator applied to the tables of a folder.

Every job takes a Spark session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.llm.decontaminate import find_contamination
from gridlytics.llm.language import identify_language, train_language_model
from gridlytics.llm.packing import pack_pieces, token_pieces
from gridlytics.llm.passages import remove_repeats
from gridlytics.llm.quality import score_quality, train_quality_model
from gridlytics.llm.rules import BASE_RULES, judge_quality
from gridlytics.llm.shards import contiguous_shards
from gridlytics.llm.similar import similar_documents
from gridlytics.llm.tables import read_table, saved
from gridlytics.llm.urls import Rule, judge_urls
from gridlytics.llm.warc import base32_sha1, read_archive, write_archive
from gridlytics.session import run_dir

SHARDS = 40
KEPT_QUALITY = 0.3
#: Marks of the byte-level vocabulary that are one token wherever a text spells them out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal size, 16 bytes added per document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return contiguous_shards(docs, [F.col("doc_id")], F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is kept out of training."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(4, 2)))
    return identify_language(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is kept out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs, labels.where(~held_out(5, 0)))
    return score_quality(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules, aliases of blocked pages included."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and describe its record as read back from the archive."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    archive = write_archive(pages, run_dir(spark, "archive"), "2024-01-01T00:00:00Z")
    payload = F.col("payload")
    return read_archive(spark, archive, payload_bytes=F.octet_length(payload).cast("long"), stored_digest=base32_sha1(payload)).select(
        "page_id", "payload_bytes", F.col("stored_digest").alias("payload_digest"), "record_type", "refers_to", "verified")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as token pieces packed into sequences of at most 1024 tokens.

    ``tokenizer`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), special=SPECIAL_TOKENS)
    pieces = saved(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of 85 % common four-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 50-word passages of earlier documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, layout=False).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"), "spans")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    base = F.arrays_overlap("broken", F.array(*[F.lit(rule.name) for rule in BASE_RULES]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (F.size("broken") == 0).alias("kept"), "broken")
