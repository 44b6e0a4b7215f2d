"""CSV exports are matched by header name and loaded into typed readings."""

import datetime as dt
from gridlytics.session import configure
from gridlytics.sources.readings import load_readings_csv


def test_files_with_different_headers_load_by_name(spark, tmp_path):
    # Made-up readings for the test.
    files = {
        "a.csv": "meter_id,site,Datetime,Temperature,Humidity\n7,S 1,1/7/2017 4:50,6.5,NaN\n7,S 1,1/7/2017 4:50,6.5,NaN\n",
        "b.csv": "Humidity,Remark,Datetime,Temperature\n70.25,\"x, y\",12/31/2018 23:50,-1\n,,bad,2\n3,,,4\n",
        "breaks.csv": "site,Datetime,Temperature\n\"S\n2, north\",5/6/2018 1:00,3\n",
        "empty c.csv": "Datetime,Temperature\n",
        "d e.csv": "Datetime,Temperature\n3/4/2018 0:00,9\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    configure(spark)
    got = load_readings_csv(spark, str(tmp_path / "in"), str(tmp_path / "typed"), str(tmp_path / "bad"))
    rows = sorted((str(r.ts), r.meter_id, r.site, r.Temperature, r.Humidity, r.WindSpeed)
                  for r in got.withColumn("ts", got["ts"].cast("string")).collect())
    first = ("2017-01-07 04:50:00", 7, "S 1", 6.5, None, None)
    assert rows == [first, first, ("2018-03-04 00:00:00", None, None, 9.0, None, None),
                    ("2018-05-06 01:00:00", None, "S\n2, north", 3.0, None, None),
                    ("2018-12-31 23:50:00", None, None, -1.0, 70.25, None)]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((r.problem, r.Temperature) for r in bad) == [("bad_datetime", 2.0), ("missing_datetime", 4.0)]
