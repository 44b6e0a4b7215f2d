"""Source order and contradictions in the united history, and forecasts against a plain regression."""

import datetime as dt

import numpy as np
import pandas as pd

from gridlytics.operators.history import unite_readings
from gridlytics.plans import history
from gridlytics.schema import MEASURES, WEATHER, ZONES

T = dt.datetime(2017, 5, 1)
POINT = "meter_id bigint, site string, ts timestamp, field string, value double"
READING = "meter_id bigint, site string, ts timestamp, " + ", ".join(f"{m} double" for m in MEASURES)


def export(hour, temperature, humidity, site="S"):
    """A made-up exported reading."""
    return (7, site, T + dt.timedelta(hours=hour), temperature, humidity) + (None,) * 6


def test_measures_come_from_the_first_source_that_has_them(spark):
    topic = [(7, "T", T, "Temperature", 1.0)]
    store = [(7, "S", T, "Temperature", 2.0), (7, "S", T, "Humidity", float("nan")), (7, "S", T + dt.timedelta(hours=1), "Humidity", 50.0)]
    exports = [export(0, 3.0, 60.0), export(0, 3.0, 60.0), export(1, 4.0, 61.0), export(1, 5.0, 61.0), export(2, 6.0, None), export(2, 7.0, None),
               export(3, float("nan"), 0.0, "Z"), export(3, None, -0.0, "A")]
    frames = spark.createDataFrame(topic, POINT), spark.createDataFrame(store, POINT), spark.createDataFrame(exports, READING)
    got = sorted((r.ts.hour, r.site, r.Temperature, r.Humidity, r.source) for r in unite_readings(*frames).collect())
    assert got == [(0, "S", 1.0, 60.0, "topic"), (1, "S", None, 50.0, "store"), (3, "A", None, 0.0, "exports")]
    again = unite_readings(frames[0].union(frames[0]), frames[1].union(frames[1]), frames[2].union(frames[2]))
    assert sorted((r.ts.hour, r.site, r.Temperature, r.Humidity, r.source) for r in again.collect()) == got


def test_forecasts_equal_a_plain_regression(spark, small):
    day = pd.Timedelta(days=1)
    rows = history.reading_history(spark, small).toPandas()
    got = history.load_forecast(spark, small).toPandas()
    latest = rows.groupby("meter_id").ts.max()
    before = rows.assign(ts=rows.ts + day).set_index(["meter_id", "ts"])
    for zone in ZONES:
        shifted = pd.concat([rows.assign(ts=rows.ts + k * day)[["meter_id", "ts", zone]] for k in range(1, 8)])
        x = pd.concat([before[[zone]], shifted.groupby(["meter_id", "ts"])[zone].mean().rename("week"), before[WEATHER]], axis=1).dropna()
        y = rows.set_index(["meter_id", "ts"])[zone].reindex(x.index)
        age = latest.loc[x.index.get_level_values(0)].to_numpy() - x.index.get_level_values(1).to_numpy()
        design = np.column_stack([x.to_numpy(), np.ones(len(x))])
        train, wanted = (age >= day.to_timedelta64()) & y.notna().to_numpy(), age < day.to_timedelta64()
        scale = np.abs(design).max(axis=0)
        weights = np.linalg.lstsq(design[train] / scale, y[train], rcond=None)[0] / scale
        found = got[got.field == zone].set_index(["meter_id", "ts"])
        assert found.index.is_unique and set(found.index) == set(x.index[wanted]) and len(found)
        found = found.loc[x.index[wanted]]
        assert np.allclose(found.predicted, design[wanted] @ weights, rtol=1e-5)
        assert np.allclose(found.actual, y[wanted], equal_nan=True)
