"""Recovered messages against a plain JSON reader, and the replay of a whole quarantine."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from gridlytics.plans import messages as plans
from gridlytics.schema import MEASURES, MESSAGE_SCHEMA
from gridlytics.session import run_dir
from gridlytics.sources.recovery import completed_object
from gridlytics.streaming import jobs

# Texts made up for the test, with the members that arrived whole.
CUT_OFF = {
    '{"Meter": "7", "Site": "S1", "Humidity": "6': {"Meter": "7", "Site": "S1"},
    '{"Meter": "7", "Site": "S1"': {"Meter": "7", "Site": "S1"},
    '{"Meter": "7", "Site": "S1", ': {"Meter": "7", "Site": "S1"},
    '{"Meter": "7", "Si': {"Meter": "7"},
    '{"Meter": "7", "Site"': {"Meter": "7"},
    '{"Meter": "7", "Site" :': {"Meter": "7"},
    '{"Diag": "a \\"quoted\\", text", "Meter": "7\\': {"Diag": 'a "quoted", text'},
    '{"n": 12, "Meter": "7", "m": 3': {"n": 12, "Meter": "7"},
    '{"Diag": "' + "\\u00e9\\n{[" * 20000 + '", "Meter": "7", "x': {"Diag": "é\n{[" * 20000, "Meter": "7"},
    "{": {},
    '{"Meter": "7"} more': None,
    '["Meter"': None,
    '{"Meter": "7" "Site"': None,
    "n/a": None,
    "": None,
}


def test_cut_off_objects_keep_their_whole_members(spark):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(CUT_OFF)], "i int, text string")
    got = [r[1] for r in sorted(rows.select("i", completed_object(F.col("text")).alias("o")).collect())]
    members = [None if o is None else {k: v for k, v in json.loads(o).items() if k} for o in got]
    assert members == list(CUT_OFF.values())


def read_plainly(row):
    """Meter, time and measures of a message as a plain reader of JSON text finds them, and whether it needed recovery."""
    text = row.value.decode(errors="replace")
    try:
        found = json.loads(text)
    except ValueError:
        found = {k: json.loads(f'"{v}"') for k, v in re.findall(r'"([^"\\]*)": ?"((?:[^"\\]|\\.)*)"', text)} if text.startswith("{") else None
        broken = True
    else:
        broken = not isinstance(found, dict)
    if not isinstance(found, dict):
        return None
    meter, time = (found.get("Meter") or "").strip(), found.get("Datetime") or ""
    usual = re.fullmatch(r"(\d+)/(\d+)/(\d{4}) (\d+):(\d\d)", time)
    recovered = broken or not meter.isdigit() or not usual
    if not meter.isdigit():
        meter = (row.key or b"").decode()
    if usual:
        month, day, year, hour, minute = map(int, usual.groups())
        ts = dt.datetime(year, month, day, hour, minute)
    elif re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", time):
        ts = dt.datetime.fromisoformat(time)
    else:
        return None
    number = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
    values = {m: float(found[m]) for m in MEASURES if isinstance(found.get(m), str) and number.fullmatch(found[m].strip())}
    return (int(meter), ts, values, recovered) if meter.isdigit() else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_gives_the_points_of_an_ingestion_that_understood_every_message(spark, medium, scale):
    folder = medium.replace("sf0.01", scale)
    want = {}
    for row in sorted(plans.raw_messages(spark, folder).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        found = read_plainly(row)
        if found:
            meter, ts, values, recovered = found
            want |= {(meter, field, ts): (value, row.partition, row.offset, recovered) for field, value in values.items()}
    got = plans.quarantine_replay(spark, folder).collect()
    assert got and {(r.meter_id, r.field, r.ts): (r.value, r.partition, r.offset) for r in got} == {k: v[:3] for k, v in want.items() if v[3]}
    assert len(got) == len({(r.meter_id, r.field, r.ts) for r in got})


def test_a_second_replay_changes_nothing_and_hopeless_messages_stay(spark, tmp_path):
    """Made-up messages: one cut off, one overtaken by a later message, one without a time."""
    at = lambda minute: dt.datetime(2017, 5, 1, 12, minute)
    rows = [(b"7", b'{"Datetime": "5/1/2017 12:00", "Humidity": "60", "Temperature": "2', "t", 0, 0, at(1), 0),
            (b"7", b'{"Datetime": "2017-05-01T12:10:00", "Humidity": "61"}', "t", 0, 1, at(11), 0),
            (b"7", b'{"Datetime": "5/1/2017 12:10", "Humidity": "62", "Meter": "7"}', "t", 0, 2, at(12), 0),
            (b"7", b'{"Datetime": "soon", "Humidity": "63"}', "t", 0, 3, at(13), 0)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "raw_messages.parquet"))
    base = plans.run_stream(spark, str(tmp_path), "replay", lambda src, out, ck: jobs.start_raw_points(src, out, ck, quarantine_path=out + "-q"))
    results = []
    for n in range(2):
        found = jobs.replay_quarantine(spark, f"{base}/out", f"{base}/out-q", f"{run_dir(spark, 'left')}")
        results.append([sorted(map(tuple, found.select("offset", "value").collect())),
                        sorted(r.value for r in jobs.current_raw_points(spark, f"{base}/out").collect())])
    assert results == [[[(0, 60.0)], [60.0, 62.0]]] * 2
