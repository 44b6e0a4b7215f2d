"""The corpus pipeline on the smallest tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from gridlytics.llm.tables import read_table, saved


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = read_table(spark, small, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, small), "stage")
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().count() == after.count()
        counts.append(after.count())
        docs = after
    assert counts == sorted(counts, reverse=True) and 0.5 * counts[0] < counts[-1] < counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_unknown_languages_and_gibberish_go(spark, medium):
    docs = read_table(spark, medium, "documents")
    draw = random.Random(3)
    strange = [  # made up for the test
        "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 5,
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 5,
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. " * 5,
        "".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=800))]
    added = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(strange)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(added, allowMissingColumns=True), medium)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where("text RLIKE '[a-zA-Z]'").count()


def test_stages_keep_clashing_columns_and_take_odd_rows(spark, small):
    """Documents with null ids and texts, repeated rows, and columns named like those that the stages make."""
    docs = read_table(spark, small, "documents").limit(60)
    odd = docs.limit(3).unionByName(docs.limit(3)).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))).unionByName(
        docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    docs = saved(docs.unionByName(odd).withColumns({"score": F.lit(-5), "n_words": F.lit("kept"), "mark": F.lit(7)}), "odd")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, small), "stage")
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert [tuple(r) for r in after.select("score", "n_words", "mark").distinct().collect()] == [(-5, "kept", 7)], name
        assert stage(spark, docs.where("doc_id = -1"), small).count() == 0, name
        docs = after
    assert docs.where("text IS NULL").count() == 0
    assert docs.groupBy("doc_id", "text").count().where("count > 1").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() >= docs.count()
