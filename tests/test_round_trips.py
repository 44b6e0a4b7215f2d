"""Exact round trips of the text outputs: published messages and line protocol."""

import json
import math

from gridlytics.plans import points, readings
from gridlytics.sources.points import current_points
from gridlytics.schema import MEASURES


def test_published_messages_read_back_to_the_export(spark, small):
    msgs = readings.csv_publish(spark, small).collect()
    rows = readings.meter_readings(spark, small).collect()
    assert len(msgs) == len(rows)
    assert all(m["key"] is None for m in msgs)

    def as_row(value):
        d = json.loads(value)
        out = [int(d["meter_id"]), d.get("site"), d.get("Datetime")]
        for c in MEASURES:
            out.append(None if c not in d else float(d[c]))
        assert all(isinstance(v, str) for v in d.values())
        return tuple(out)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    got = sorted((key(as_row(m["value"])) for m in msgs), key=repr)
    want = sorted((key(tuple(r)) for r in rows), key=repr)
    assert got == want


def test_line_protocol_reads_back_to_current_points(spark, small):
    lines = points.points_export(spark, small).collect()
    back = set()
    for r in lines:
        head, fields, nanos = r["line"].split(" ")
        measurement, site, meter = head.split(",")
        names = [kv.split("=")[0] for kv in fields.split(",")]
        assert names == sorted(names)
        for kv in fields.split(","):
            f, v = kv.split("=")
            back.add((measurement, int(meter.split("=")[1]), f, int(nanos) // 1000, float(v)))
        assert int(nanos) % 1000 == 0 and site.startswith("site=")
    cur = current_points(points.power_points(spark, small)).collect()
    want = {(c["measurement"], c["meter_id"], c["field"],
             int(round(c["ts"].timestamp() * 1_000_000)), c["value"]) for c in cur}
    assert back == want


def test_export_columns_match_the_lines_built(spark, small):
    from gridlytics.sources.points import line_protocol
    got = points.points_export(spark, small).toPandas()
    want = line_protocol(current_points(points.power_points(spark, small))).toPandas()
    key = lambda d: sorted(zip(d["measurement"], d["meter_id"], d["ts"], d["line"]))
    assert key(got) == key(want)
