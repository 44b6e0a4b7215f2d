"""The point store upsert: touched dates only, idempotent replay, any order of pieces."""

import os

from pyspark.sql import functions as F

from gridlytics.operators.repair import processed_problems, repair_writes
from gridlytics.plans import points as jobs
from gridlytics.sources.points import STORE_COLUMNS, latest_writes, read_points, upsert_points, write_store
from tests.oracle import normalise


def _files(folder):
    found = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                found[p] = os.stat(p).st_mtime_ns
    return found


def _store(spark, tmp_path, name, small):
    path = str(tmp_path / name)
    write_store(latest_writes(jobs.power_points(spark, small), keep_tombstones=True), path)
    return path


def _current(spark, path):
    return read_points(spark, path).where(F.col("value").isNotNull()).select(*STORE_COLUMNS).toPandas()


def test_upsert_rewrites_only_touched_dates(spark, small, tmp_path):
    store = _store(spark, tmp_path, "store", small)
    batch = jobs.point_writes(spark, small)
    touched = {str(r["date"]) for r in batch.select("date").distinct().collect()}
    before = _files(store)
    upsert_points(spark, store, batch, str(tmp_path / "staging"))
    after = _files(store)
    untouched_before = {p: m for p, m in before.items() if not any(f"date={d}" in p for d in touched)}
    untouched_after = {p: m for p, m in after.items() if not any(f"date={d}" in p for d in touched)}
    assert untouched_before == untouched_after
    assert normalise(_current(spark, store)) == normalise(jobs.points_merge(spark, small).toPandas())


def test_upsert_replay_and_pieces_in_any_order(spark, small, tmp_path):
    batch = jobs.point_writes(spark, small)
    a = batch.where(F.pmod(F.col("seq"), F.lit(2)) == 0)
    b = batch.where(F.pmod(F.col("seq"), F.lit(2)) == 1)
    once = _store(spark, tmp_path, "once", small)
    upsert_points(spark, once, batch, str(tmp_path / "s1"))
    upsert_points(spark, once, batch, str(tmp_path / "s2"))
    pieces = _store(spark, tmp_path, "pieces", small)
    upsert_points(spark, pieces, b, str(tmp_path / "s3"))
    upsert_points(spark, pieces, a, str(tmp_path / "s4"))
    assert normalise(_current(spark, once)) == normalise(_current(spark, pieces))


def test_repairs_settle_every_problem_of_the_processed_points(spark, small):
    points = jobs.power_points(spark, small)
    problems = processed_problems(points)
    assert {r["problem"] for r in problems.select("problem").distinct().collect()} >= {"missing", "differs"}
    made_up = points.where("measurement = 'processedPowerConsumptionData'").limit(1).withColumn("field", F.lit("Humidity")).withColumn(
        "ts", F.expr("ts + INTERVAL 5 MINUTES"))  # a point without a source
    points = points.unionByName(made_up).persist()
    problems = processed_problems(points).persist()
    assert problems.where("problem = 'orphan'").count() >= 1
    last = points.agg(F.max("seq")).first()[0]
    repaired = points.unionByName(repair_writes(problems, last + 1))
    assert processed_problems(repaired).count() == 0
