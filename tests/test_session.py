"""Settings that jobs rely on."""

import pytest

from gridlytics.session import TASK_BYTES, configure


@pytest.mark.parametrize("name", ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"])
def test_tasks_stay_small_whatever_the_size_of_a_table(spark, name):
    before = spark.conf.get(name)
    try:
        for given, want in (("128m", TASK_BYTES[name]), ("134217728b", TASK_BYTES[name]), ("1MB", "1MB"), ("64k", "64k")):
            spark.conf.set(name, given)
            assert configure(spark).conf.get(name) == str(want)
    finally:
        spark.conf.set(name, before)
