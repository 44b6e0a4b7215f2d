"""Edge cases of the parsing and enrichment expressions."""

from pyspark.sql import functions as F

from gridlytics.functions import decimal_text, meter_text, reading_time


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_decimal_text_rejects_words_and_nan(spark):
    texts = [" 68.0 ", "", "n/a", "NaN", "ERR", "--", "null", "-3.5", "1e-05", ".5", "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert col_values(df, decimal_text("t")) == [68.0, None, None, None, None, None, None, -3.5, 1e-05, 0.5,
                                                 None, None]


def test_meter_text_and_reading_time(spark):
    df = spark.createDataFrame([("4100000097622", "1/7/2017 4:50"), (" 12 ", "12/31/2018 23:50"),
                                ("x1", "2017-06-18T01:50:00"), (None, None)], "m string, d string")
    assert col_values(df, meter_text("m")) == [4100000097622, 12, None, None]
    got = [None if v is None else v.strftime("%Y-%m-%d %H:%M") for v in col_values(df, reading_time("d"))]
    assert got == ["2017-01-07 04:50", "2018-12-31 23:50", None, None]


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    from gridlytics.session import run_dir, shared_dir
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base + "/job-")


def test_time_label_bounds():
    import datetime as dt
    from gridlytics.plans.readings import label_bounds
    assert label_bounds("2017") == (dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1))
    assert label_bounds("2017-12") == (dt.datetime(2017, 12, 1), dt.datetime(2018, 1, 1))
    assert label_bounds("2017-09-15") == (dt.datetime(2017, 9, 15), dt.datetime(2017, 9, 16))
    assert label_bounds("2017-09-15 13:40") == (dt.datetime(2017, 9, 15, 13, 40), dt.datetime(2017, 9, 15, 13, 41))


def test_time_slice_open_ends(spark, small):
    from pyspark.sql import functions as F
    from gridlytics.plans import readings
    everything = readings.readings(spark, small).where(F.col("ts").isNotNull()).count()
    assert readings.time_slice(spark, small, first=None, last=None).count() == everything
    late = readings.time_slice(spark, small, first="2018", last=None)
    assert late.where(F.col("ts") < F.lit("2018-01-01 00:00:00").cast("timestamp")).count() == 0
