"""Physical plans: filters reach the scan, windows are partitioned, no Python in batch jobs."""

import contextlib
import datetime as dt
import io
import re

import pytest

from gridlytics.operators import panels
from gridlytics.plans import points, readings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY_JOBS = {
    "daily_load_by_humidity_class": readings.daily_load_by_humidity_class,
    "readings_dedup": readings.readings_dedup,
    "previous_value": readings.previous_value,
    "head_rows": readings.head_rows,
    "tail_rows": readings.tail_rows,
    "drop_last": readings.drop_last,
    "block_outliers": readings.block_outliers,
    "resample_hourly": readings.resample_hourly,
    "window_mean": points.window_mean,
    "window_last": points.window_last,
    "latest_value": points.latest_value,
    "state_runs": points.state_runs,
    "candles": points.candles,
    "meter_gap_report": points.meter_gap_report,
    "stack_series": points.stack_series,
    "share_of_total": points.share_of_total,
    "attach_stats": points.attach_stats,
    "threshold_band": points.threshold_band,
    "points_merge": points.points_merge,
}


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_and_no_unpartitioned_window(spark, small, name):
    text = plan_text(LAZY_JOBS[name](spark, small))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", text), "a window without partition keys"


def test_series_filters_reach_the_scan(spark, small):
    df = points.window_sum(spark, small, start="2017-06-01 00:00:00", stop="2017-07-01 00:00:00")
    text = plan_text(df)
    pushed = re.search(r"PushedFilters: (.*)", text).group(1)
    assert "EqualTo(measurement,processedPowerConsumptionData)" in pushed
    assert "In(field" in pushed
    assert "GreaterThanOrEqual(date,2017-06-01)" in pushed


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(readings.zones_avg_skipna_job(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "Temperature" not in schema and "PowerConsumption_Zone1" in schema


def test_head_rows_limits_before_the_shuffle(spark, small):
    text = plan_text(readings.head_rows(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_write_is_a_hash_aggregate(spark, small):
    text = plan_text(points.latest_value(spark, small))
    assert "SortAggregate" not in text


def test_gap_report_compares_days_without_a_join(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 5, day, hour, minute)
    # Made up for the test: a gap inside a day, one across midnight, one over a day without times, and none at all.
    times = [(1, at(1, 0)), (1, at(1, 0, 10)), (1, at(1, 5)), (1, at(1, 5)), (1, at(1, 23, 50)), (1, at(2, 0)), (1, at(2, 0, 10)), (1, at(4, 0)),
             (2, at(1, 23, 50)), (2, at(2, 0)), (3, at(1, 12))]
    gaps = panels.gap_report(spark.createDataFrame(times, "meter_id long, ts timestamp"))
    assert "Join" not in plan_text(gaps)
    assert sorted((r.meter_id, r.gap_start, r.gap_end, r.missing_slots) for r in gaps.collect()) == [
        (1, at(1, 0, 10), at(1, 5), 28), (1, at(1, 5), at(1, 23, 50), 112), (1, at(2, 0, 10), at(4, 0), 286)]
