"""Operators against brute-force versions on small rows built here."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlytics.operators import distribution, quantiles
from gridlytics.operators.anomaly import block_outliers
from gridlytics.operators.ordered import with_position, with_previous
from gridlytics.operators.sketches import cms_build, cms_estimate, cms_merge
from gridlytics.operators.timeseries import resample, window_agg
from gridlytics.sources.points import latest_writes, line_protocol
from gridlytics.sources.messages import decode_messages, failing_messages, validation_report
from gridlytics.operators.profile import duplicate_summary

T0 = dt.datetime(2017, 1, 1)


def test_exact_quantiles_match_numpy_through_several_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    rng = random.Random(7)
    a = [rng.choice([1.0, 2.0, 2.0, 3.5]) * rng.random() * 1000 for _ in range(500)] + [None, float("nan")]
    b = [7.0] * 20
    df = spark.createDataFrame([(x, b[i % 20]) for i, x in enumerate(a)], "a double, b double")
    got = {(r["column"], r["p"]): r["value"] for r in
           quantiles.exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.95, 1.0]).collect()}
    clean = np.array([x for x in a if x is not None and x == x])
    for p in [0.0, 0.25, 0.5, 0.95, 1.0]:
        assert got[("a", p)] == pytest.approx(float(np.percentile(clean, p * 100)), rel=1e-12)
        assert got[("b", p)] == 7.0


def _rows_over_days(rng, meters=3, n=400):
    rows = []
    for m in range(meters):
        for _ in range(n):
            ts = T0 + dt.timedelta(minutes=10 * rng.randrange(0, 2000))
            rows.append((m, ts, rng.choice([None, float(rng.randrange(0, 50))])))
    return rows


def test_previous_and_position_across_day_buckets(spark):
    rng = random.Random(3)
    rows = _rows_over_days(rng)
    df = spark.createDataFrame(rows, "k long, ts timestamp, v double")
    got = with_previous(df, ["k"], ["ts", "v"], ["v"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "ts", "v"])
    pdf["_null"] = pdf["v"].isna()
    pdf = pdf.sort_values(["k", "ts", "_null", "v"], ascending=[True, True, False, True])
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    want = sorted(zip(pdf.k, pdf.ts, pdf.v.fillna(-1), pdf.prev_v.fillna(-1)))
    have = sorted(zip(got.k, got.ts, got.v.fillna(-1), got.prev_v.fillna(-1)))
    assert want == have
    pos = with_position(df, ["k"], ["ts", "v"]).toPandas()
    for k, g in pos.groupby("k"):
        assert sorted(g["_i"]) == list(range(len(g)))
        ordered = g.sort_values("_i")
        assert list(ordered["ts"]) == sorted(ordered["ts"])


def test_block_outliers_worked_case(spark):
    vals = [10, 12, 14, 16, 18, 15, 20, 5, 14, 14, 17, 30]
    rows = [(1, T0 + dt.timedelta(minutes=10 * i), float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp, value double")
    band = block_outliers(df, "meter_id", ["ts", "value"], "value").orderBy("ts").collect()
    legacy = block_outliers(df, "meter_id", ["ts", "value"], "value", mode="legacy").orderBy("ts").collect()
    assert [r["outlier"] for r in band] == [None] * 5 + [False, True, True, False, False, True, True]
    assert [r["outlier"] for r in legacy] == [True] * 5 + [False, True, False, False, False, True, True]
    assert band[5]["mean"] == 14.0 and band[5]["std"] == pytest.approx(2.8284, abs=1e-4)
    assert band[11]["mean"] == 14.0 and band[11]["std"] == pytest.approx(5.0200, abs=1e-4)


def test_count_min_laws(spark):
    rng = random.Random(11)
    keys = [rng.randrange(0, 5000) for _ in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    sketch = cms_build(df)
    halves = cms_merge(cms_build(df.where("key % 2 = 0")), cms_build(df.where("key % 2 = 1")))
    assert sorted(sketch.collect()) == sorted(halves.collect())
    sums = sketch.groupBy("row").agg(F.sum("count").alias("s")).collect()
    assert all(r["s"] == len(keys) for r in sums) and len(sums) == 5
    est = {r["key"]: r["estimate"] for r in cms_estimate(sketch, df.select("key").distinct()).collect()}
    true = pd.Series(keys).value_counts()
    assert all(est[k] >= c for k, c in true.items())
    assert (sum(est[k] - c <= 0.00272 * len(keys) for k, c in true.items()) / len(true)) >= 0.99


def test_duplicate_summary_counts_repeats(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (1, "a", 2.0), (2, None, float("nan")),
                                (2, None, float("nan"))], "m long, t string, v double")
    r = duplicate_summary(df, ["m", "t"]).collect()[0]
    assert (r["rows"], r["duplicate_rows"], r["conflicting_keys"]) == (6, 3, 1)


def test_latest_write_wins_and_tombstones(spark):
    ts = T0
    rows = [("raw", "H", ts, 1.0, "s", 1, 5, ts.date()), ("raw", "H", ts, 2.0, "s", 1, 9, ts.date()),
            ("raw", "H", ts, 2.0, "s", 1, 9, ts.date()), ("raw", "T", ts, 3.0, "s", 1, 4, ts.date()),
            ("raw", "T", ts, None, "s", 1, 8, ts.date())]
    df = spark.createDataFrame(rows, "measurement string, field string, ts timestamp, value double, site string, "
                                     "meter_id long, seq long, date date")
    got = {(r["field"], r["value"], r["seq"]) for r in latest_writes(df).collect()}
    assert got == {("H", 2.0, 9)}
    line = line_protocol(latest_writes(df.where("field = 'H'"))).collect()[0]["line"]
    assert line == "raw,site=s,meter_id=1 H=2.0 1483228800000000000"


def test_windows_align_to_epoch_and_resample_keeps_gaps(spark):
    df = spark.createDataFrame([("m", "s", 1, "f", T0, 1.0)],
                               "measurement string, site string, meter_id long, field string, ts timestamp, "
                               "value double")
    w = window_agg(df, "7 days").collect()[0]
    assert (w["window_start"], w["window_end"]) == (dt.datetime(2016, 12, 29), dt.datetime(2017, 1, 5))
    r = spark.createDataFrame([(1, T0 + dt.timedelta(minutes=10), 1.0), (1, T0 + dt.timedelta(minutes=130), 3.0)],
                              "meter_id long, ts timestamp, Temperature double")
    hours = resample(r, "hour", cols=["Temperature"]).orderBy("hour").collect()
    assert [(h["hour"].hour, h["Temperature"]) for h in hours] == [(0, 1.0), (1, None), (2, 3.0)]


def test_constant_column_histogram_and_correlation(spark):
    df = spark.createDataFrame([(5.0, float(i)) for i in range(10)], "c double, x double")
    h = distribution.histogram(df, {"c": 10}).where("count > 0").collect()
    assert [(r["bin"], r["count"]) for r in h] == [(1, 10)]
    r = distribution.correlation_matrix(df, ["c", "x"]).collect()
    assert {(x["a"], x["b"]): x["r"] for x in r}[("c", "x")] is None
    assert {(x["a"], x["b"]): x["r"] for x in r}[("x", "x")] == 1.0


def test_decoding_never_fails_and_report_counts(spark):
    # Made-up messages for the test: one truncated, one without a field, one with a word as a measure.
    values = ['{"Datetime": "1/1/2017 0:00", "Humidity": "ab', '{"Datetime": "1/1/2017 0:10", "Meter": "7"}',
              '{"Datetime": "2017-01-01T00:20:00", "Humidity": "abc", "Temperature": " 5.5 ", "Meter": "7"}']
    rows = [(None, v.encode(), "t", 0, i, T0, 0) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                       "timestamp timestamp, timestampType int")
    dec = decode_messages(msgs).orderBy("offset").collect()
    assert len(dec) == 2
    assert dec[1]["Humidity"] is None and dec[1]["Temperature"] == 5.5 and dec[1]["ts"] is None
    rep = {(r["problem"], r["field"]): r["messages"] for r in validation_report(failing_messages(msgs)).collect()}
    assert rep[("not_json", "*")] == 1
    assert rep[("missing", "Humidity")] == 1
    assert rep[("not_numeric", "Humidity")] == 1
    assert rep[("bad_datetime", "Datetime")] == 1
    assert rep[("padded", "Temperature")] == 1


def test_drop_last_with_many_copies_matches_pandas(spark, tmp_path):
    from gridlytics.plans import readings as jobs
    from gridlytics.schema import METER_READINGS_SCHEMA
    rng = random.Random(9)
    # Made-up export rows for the test: two meters, one row repeated 40 times, one meter with 3 rows.
    rows = []
    for m in (1, 2):
        for i in range(30):
            t = T0 + dt.timedelta(minutes=10 * (i % 12), days=i % 3)
            rows.append((m, "S", t.strftime("%-m/%-d/%Y %-H:%M"), float(i % 4), *([1.0] * 7)))
    rows += [rows[5]] * 40 + [rows[-1]] * 7 + [(3, "S", "1/1/2017 0:00", 1.0, *([1.0] * 7))] * 3
    rng.shuffle(rows)
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(rows, METER_READINGS_SCHEMA).write.parquet(str(folder / "meter_readings.parquet"))
    got = jobs.drop_last(spark, str(folder)).toPandas()
    pdf = pd.DataFrame(rows, columns=[f.name for f in METER_READINGS_SCHEMA.fields])
    pdf["ts"] = pd.to_datetime(pdf["Datetime"], format="%m/%d/%Y %H:%M")
    order = ["ts", "Temperature"]
    want = pdf.sort_values(["meter_id"] + order).groupby("meter_id", group_keys=False).apply(lambda g: g.iloc[:-5])
    key = lambda d: sorted(zip(d["meter_id"], d["ts"], d["Temperature"]))
    assert key(got) == key(want)


def test_top_groups_with_no_group_columns_pool_everything(spark):
    from gridlytics.operators.panels import highest_average
    df = spark.createDataFrame([("s1", "f", 1.0), ("s2", "g", 3.0)], "site string, field string, value double")
    rows = highest_average(df, [], 10).collect()
    assert [(r["mean"], r["rank"]) for r in rows] == [(2.0, 1)]
    ranked = highest_average(df, ["site", "field"], 1).collect()
    assert [(r["site"], r["rank"]) for r in ranked] == [("s2", 1)]


def test_quantiles_over_many_orders_of_magnitude(spark):
    from gridlytics.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.random(30000), 10.0 ** rng.uniform(-150, 150, 2000), -(10.0 ** rng.uniform(-150, 50, 2000)), np.zeros(500), [5e-324]])
    probs = [0.0, 0.01, 0.05, 0.06, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = exact_quantiles(spark.createDataFrame(pd.DataFrame({"x": v})), ["x"], probs).orderBy("p").toPandas()["value"]
    assert np.allclose(got, np.quantile(v, probs), rtol=1e-9, atol=0)


def test_quantiles_take_infinities_and_both_zeros_as_ordinary_values(spark):
    inf = float("inf")
    rows = [(1.0, inf, 0.0), (2.0, -inf, -0.0), (3.0, 5.0, -1e-320), (inf, 6.0, 1e-320), (float("nan"), None, 0.0)]
    got = quantiles.exact_quantiles(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"], [0.0, 0.5, 1.0])
    values = {(r["column"], r["p"]): r["value"] for r in got.collect()}
    assert [values["a", p] for p in (0.0, 0.5, 1.0)] == [1.0, 2.5, inf]
    assert [values["b", p] for p in (0.0, 0.5, 1.0)] == [-inf, 5.5, inf]
    assert [values["c", p] for p in (0.0, 0.5, 1.0)] == [-1e-320, 0.0, 1e-320]


def test_doubles_keep_their_order_as_whole_numbers(spark):
    draw = np.random.default_rng(5)
    v = np.concatenate([draw.normal(size=300) * 10.0 ** draw.integers(-300, 300, 300), [0.0, np.inf, -np.inf, 5e-324, -5e-324]])
    keys = spark.createDataFrame(pd.DataFrame({"v": v})).select("v", quantiles.ordered_bits(F.col("v")).alias("k")).toPandas()
    assert keys.sort_values("k")["v"].is_monotonic_increasing and keys["k"].nunique() == len(set(v))
