"""Merging batches into a table of immutable files: retries, interruptions and untouched dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlytics.sources.dated_table import DatedTable

SCHEMA = "date date, name string, value int, seq int"


def latest(rows):
    return rows.groupBy("date", "name").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


@pytest.fixture
def table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "table"), SCHEMA)


def rows_of(table):
    return sorted((r.date.day, r.name, r.value, r.seq) for r in table.read().collect())


def batch(spark, *rows):
    return spark.createDataFrame([(dt.date(2024, 5, day), *rest) for day, *rest in rows], SCHEMA)


def test_merges_keep_the_latest_write_and_leave_other_dates_alone(spark, table):
    assert table.read().count() == 0
    assert table.merge(batch(spark, (1, "a", 10, 1), (1, "b", 20, 1), (2, "a", 30, 1), (2, "a", 31, 2)), latest, "name") == ["2024-05-01", "2024-05-02"]
    before = table.manifest().folders
    assert table.merge(batch(spark, (2, "a", 5, 0), (2, "c", 6, 3), (3, "a", 7, 3)), latest, "name") == ["2024-05-02", "2024-05-03"]
    assert rows_of(table) == [(1, "a", 10, 1), (1, "b", 20, 1), (2, "a", 31, 2), (2, "c", 6, 3), (3, "a", 7, 3)]
    assert table.manifest().folders["2024-05-01"] == before["2024-05-01"]
    assert table.read(dt.date(2024, 5, 2), dt.date(2024, 5, 2)).count() == 2
    assert table.merge(batch(spark), latest, "name") == []


def test_a_date_without_rows_left_leaves_the_table(spark, table):
    held = lambda rows: latest(rows).where("value > 0")
    table.merge(batch(spark, (1, "a", 10, 1), (2, "a", 20, 1)), held, "name")
    table.merge(batch(spark, (1, "a", 0, 2)), held, "name")
    assert rows_of(table) == [(2, "a", 20, 1)]
    table.drop(["2024-05-02"])
    assert rows_of(table) == [] and table.manifest().folders == {}


def test_a_batch_that_was_merged_is_skipped(spark, table):
    add = lambda rows: rows.groupBy("date", "name").agg(F.sum("value").cast("int").alias("value"), F.max("seq").alias("seq"))
    table.merge(batch(spark, (1, "a", 10, 1)), add, "name", "stream", 0)
    table.merge(batch(spark, (1, "a", 10, 1)), add, "name", "stream", 0)
    assert rows_of(table) == [(1, "a", 10, 1)]
    table.merge(batch(spark, (1, "a", 5, 2)), add, "name", "stream", 1)
    table.merge(batch(spark, (1, "a", 1, 2)), add, "name", "another stream", 0)
    assert rows_of(table) == [(1, "a", 16, 2)]


def test_a_merge_that_stops_before_its_manifest_changes_nothing(spark, table, monkeypatch):
    table.merge(batch(spark, (1, "a", 10, 1)), latest, "name", "stream", 0)
    with monkeypatch.context() as broken:
        def stop(self, manifest):
            raise OSError("made up for the test")
        broken.setattr(DatedTable, "_publish", stop)
        with pytest.raises(OSError):
            table.merge(batch(spark, (1, "a", 99, 2)), latest, "name", "stream", 1)
    assert rows_of(table) == [(1, "a", 10, 1)]
    table.merge(batch(spark, (1, "a", 99, 2)), latest, "name", "stream", 1)
    assert rows_of(table) == [(1, "a", 99, 2)]


def test_a_second_writer_of_the_same_version_is_refused(spark, table):
    table.merge(batch(spark, (1, "a", 10, 1)), latest, "name")
    with pytest.raises(RuntimeError):
        table._publish(table.manifest())


def test_a_merge_folds_rows_where_their_date_is_written(spark, table):
    plans = []

    def fold(rows):
        kept = latest(rows)
        plans.append(kept._jdf.queryExecution().executedPlan().toString())
        return kept
    table.merge(batch(spark, (1, "a", 10, 1), (1, "a", 11, 2)), fold, "name")
    assert plans[0].count("Exchange") == 1 and "Exchange rangepartitioning" in plans[0]
    assert rows_of(table) == [(1, "a", 11, 2)]
