"""Every dashboard preset runs on the smallest tables and keeps its shape."""

import pytest


def test_auto_window_follows_range():
    from gridlytics.operators.timeseries import downsample_every
    assert downsample_every("2017-01-01 00:00:00", "2019-01-01 00:00:00", 1000) == 63072
