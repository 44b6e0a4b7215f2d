"""Session settings and shared storage locations.

All time logic is in UTC, and the strict (non-legacy) datetime parser decides
which time texts are readable, so every job calls :func:`configure` first.
Working tables and stream checkpoints live under the folder the cluster names in
``spark.checkpoint.dir``; a local session without one gets a fresh folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "gridlytics", partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.legacy.timeParserPolicy", "CORRECTED")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


# Most bytes that one task reads of a table, and after a shuffle. A point takes some 6 bytes in a
# Parquet file and 30 in a shuffle but over 130 in an aggregate, so tasks of Spark's default sizes
# (128 MB and 64 MB) would need gigabytes.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 8 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}
_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}


def _size(text: str) -> int:
    """Bytes of a size as Spark writes it: 134217728b, 64m or 64MB."""
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", text.strip().lower()).groups()
    return int(number) << _UNITS[unit]


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC time, the strict time parser and tasks that fit in memory."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    for name, most in TASK_BYTES.items():
        if _size(spark.conf.get(name)) > most:
            spark.conf.set(name, str(most))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for working tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without one gets its own fresh folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found and spark.conf.get("spark.checkpoint.dir", None):
        # Named in the session settings only: register it so DataFrame.checkpoint() can use it.
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlytics-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
