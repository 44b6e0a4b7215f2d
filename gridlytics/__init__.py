"""Spark-native analytics for ten-minute electricity meter and weather readings.

The package turns meter exports, the raw reading topic and the time-series point
store into DataFrame jobs: ingest and enrichment, quality profiles, time-window
roll-ups for dashboards, mergeable sketches, outlier monitors and MLlib models.
Every function takes and returns Spark DataFrames, so Catalyst plans the work and
the same code runs on a laptop or a cluster.
"""

__all__ = ["schema", "session"]
