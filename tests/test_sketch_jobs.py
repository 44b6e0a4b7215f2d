"""Sketch jobs over the export against exact answers computed here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlytics.plans import readings
from tests.oracle import duck_rows


def _zone2(spark, folder, lo=None, hi=None):
    r = readings.readings(spark, folder).where("ts is not null and PowerConsumption_Zone2 is not null")
    return r


def test_weekly_summaries_counts(spark, medium):
    got = {r["window_start"]: (r["n"], r["min"], r["max"])
           for r in readings.weekly_quantile_sketches(spark, medium).collect()}
    _, want = duck_rows(medium, readings.WEEKLY_SUMMARY_COUNTS_SQL)
    want = {w[0]: tuple(w[1:]) for w in want}
    assert {k.isoformat() for k in got} == set(want)
    for k, v in got.items():
        assert v == pytest.approx(want[k.isoformat()])
        assert k.weekday() == 3


def test_range_estimate_rank_error(spark, medium):
    row = readings.quantile_range_estimate(spark, medium).collect()[0]
    lo, hi = dt.datetime(2017, 3, 1), dt.datetime(2018, 9, 1)
    pdf = _zone2(spark, medium).select("ts", "PowerConsumption_Zone2").toPandas()
    week = 7 * 86400
    secs = pdf["ts"].astype("int64") // 10**9
    start = (secs // week) * week
    inside = (start > lo.timestamp()) & (start + week < hi.timestamp())
    vals = np.sort(pdf.loc[inside, "PowerConsumption_Zone2"].to_numpy())
    assert row["n"] == len(vals)
    rank = np.searchsorted(vals, row["q95"], side="right")
    assert abs(rank - 0.95 * len(vals)) <= 0.01 * len(vals)


def test_range_pmf_within_two_points(spark, medium):
    rows = readings.quantile_range_pmf(spark, medium).orderBy("bin").collect()
    assert sum(r["mass"] for r in rows) == pytest.approx(1.0)
    lo, hi = dt.datetime(2017, 3, 1), dt.datetime(2018, 9, 1)
    pdf = _zone2(spark, medium).select("ts", "PowerConsumption_Zone2").toPandas()
    week = 7 * 86400
    secs = pdf["ts"].astype("int64") // 10**9
    start = (secs // week) * week
    vals = pdf.loc[(start > lo.timestamp()) & (start + week < hi.timestamp()), "PowerConsumption_Zone2"].to_numpy()
    for r in rows:
        last = r["bin"] == 4
        inside = (vals >= r["lower"]) & ((vals <= r["upper"]) if last else (vals < r["upper"]))
        assert abs(inside.mean() - r["mass"]) <= 0.02


def test_percentile_approx_rank(spark, medium):
    row = readings.zone2_percentile_approx(spark, medium).collect()[0]
    vals = np.sort(_zone2(spark, medium).select("PowerConsumption_Zone2").toPandas().iloc[:, 0].to_numpy())
    assert row["n"] == len(vals)
    rank = np.searchsorted(vals, row["p95"], side="right")
    assert abs(rank - 0.95 * len(vals)) <= 0.001 * len(vals) + 1


def test_cms_jobs_laws(spark, medium):
    sketch = readings.cms_build_job(spark, medium)
    n = readings.meter_readings(spark, medium).count()
    sums = sketch.groupBy("row").agg(F.sum("count").alias("s")).collect()
    assert len(sums) == 5 and all(r["s"] == n for r in sums)
    est = readings.cms_estimate_job(spark, medium).collect()
    _, want = duck_rows(medium, readings.CMS_TRUE_COUNTS_SQL)
    assert {(r["meter_id"], r["true_count"]) for r in est} == set(want)
    assert all(r["estimate"] >= r["true_count"] for r in est)
    close = sum(r["estimate"] - r["true_count"] <= 0.00272 * n for r in est)
    assert close >= 0.99 * len(est)


def test_percentile_over_an_inclusive_date_range(spark, medium):
    row = readings.zone2_percentile(spark, medium, first_date="2017-06-01", last_date="2017-08-31").collect()[0]
    pdf = _zone2(spark, medium).select("ts", "PowerConsumption_Zone2").toPandas()
    day = pdf["ts"].dt.date
    vals = pdf.loc[(day >= dt.date(2017, 6, 1)) & (day <= dt.date(2017, 8, 31)), "PowerConsumption_Zone2"]
    assert row["n"] == len(vals)
    assert row["p95"] == pytest.approx(float(np.percentile(vals.to_numpy(), 95)), rel=1e-12)
