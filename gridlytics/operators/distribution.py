"""Distributions of measures: correlations, box plots, histograms, densities.

Per-column statistics (a handful of scalars per column) are computed by one
aggregate and brought to the driver, then used as literals in a second,
distributed aggregate. Nothing proportional to the data leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators.quantiles import _long, quantiles_and_stats


def _correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], float | None]:
    """Pearson r of each pair over the rows that have both values.

    All pairs are aggregates of one pass, so a task sends one row. A side that is
    constant over the pair's rows, or fewer than two rows, gives None.
    """
    def moments(a: str, b: str) -> Column:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        spread = [F.stddev_samp(F.when(other.isNotNull(), own)) for own, other in ((x, y), (y, x))]
        return F.struct(F.covar_samp(x, y).alias("together"), spread[0].alias("a"), spread[1].alias("b"))

    found = df.agg(*[moments(a, b).alias(str(i)) for i, (a, b) in enumerate(pairs)]).first()
    return {(a, b): None if not m["a"] or not m["b"] else 1.0 if a == b else m["together"] / (m["a"] * m["b"]) for (a, b), m in zip(pairs, found)}


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows: (a, b, r).

    r is null when fewer than two rows have both values or a side is constant
    there. Each unordered pair is computed once and mirrored.
    """
    spark = df.sparkSession
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    upper = _correlations(df, pairs)
    rows = [(a, b, upper.get((a, b), upper.get((b, a)))) for a in cols for b in cols]
    return spark.createDataFrame(rows, "a string, b string, r double")


def target_correlation(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Pearson r of each column with a target column: (column, r)."""
    spark = df.sparkSession
    others = [c for c in cols if c != target]
    found = _correlations(df, [(c, target) for c in others])
    return spark.createDataFrame([(c, found[c, target]) for c in others], "column string, r double")


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at `whis` interquartile ranges and outlier counts per column."""
    spark = df.sparkSession
    _, q = quantiles_and_stats(df, cols, [0.25, 0.5, 0.75])
    fences = []
    for c in cols:
        q1, med, q3 = q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]
        if q1 is None:
            fences.append((c, None, None, None, None, None, None))
            continue
        iqr = q3 - q1
        fences.append((c, q1, med, q3, iqr, q1 - whis * iqr, q3 + whis * iqr))
    ftab = spark.createDataFrame(
        fences, "column string, q1 double, median double, q3 double, iqr double, lo double, hi double")
    long = _long(df, cols).join(F.broadcast(ftab.select("column", "lo", "hi")), "column")
    agg = long.groupBy("column").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outliers"),
    )
    return ftab.join(agg, "column", "left").select(
        "column", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


def _column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, float, float]]:
    """n, min and max of the non-null, non-NaN values of each column (one aggregate)."""
    exprs = []
    for i, c in enumerate(cols):
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        exprs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"a{i}"), F.max(v).alias(f"b{i}")]
    r = df.agg(*exprs).collect()[0]
    return {c: (r[f"n{i}"], r[f"a{i}"], r[f"b{i}"]) for i, c in enumerate(cols) if r[f"n{i}"]}


def _bin_of(v: Column, mn: float, mx: float, bins: int) -> Column:
    """Bin 1..bins of equal width from mn to mx, each [lower, upper), the last closed."""
    if mx == mn:
        return F.lit(1)
    w = (mx - mn) / bins
    k0 = F.least(F.greatest(F.floor((v - F.lit(mn)) / F.lit(w)), F.lit(0)) + 1, F.lit(bins)).cast("int")
    lower = F.lit(mn) + (k0 - 1).cast("double") * F.lit(w)
    upper = F.lit(mn) + k0.cast("double") * F.lit(w)
    return (F.when((k0 > 1) & (v < lower), k0 - 1)
            .when((k0 < bins) & (v >= upper), k0 + 1)
            .otherwise(k0))


def histogram_bins(spark: SparkSession, edges: list[tuple[str, int, float, float]]) -> DataFrame:
    """``(column, bin, lower, upper)`` of equal bins, from each column's ``(name, bins, start, width)``; made on the executors."""
    bins = spark.createDataFrame(edges, "column string, bins int, start double, width double").select(
        "column", F.explode(F.sequence(F.lit(1), "bins")).alias("bin"), "start", "width")
    return bins.select("column", "bin", (F.col("start") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                       (F.col("start") + F.col("bin") * F.col("width")).alias("upper"))


def histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms: (column, bin, lower, upper, count), empty bins as 0.

    Bin k covers [min + (k-1)w, min + kw) with w = (max - min) / B, the last bin
    closed; when min = max every value is in bin 1. One aggregate finds the
    ranges; a second counts (column, bin) pairs with map-side combining.
    """
    spark = df.sparkSession
    cols = list(bins)
    ranges = _column_ranges(df, cols)
    edges, items = [], []
    for c in cols:
        if c not in ranges:
            continue
        _, mn, mx = ranges[c]
        b = bins[c]
        w = (mx - mn) / b
        edges.append((c, b, mn, w))
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        items.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("column"), _bin_of(v, mn, mx, b).alias("bin"))))
    schema = "column string, bin int, lower double, upper double"
    if not edges:
        return spark.createDataFrame([], schema + ", count bigint")
    pairs = df.select(F.explode(F.array(*items)).alias("_b")).where(F.col("_b").isNotNull())
    counts = pairs.groupBy(F.col("_b.column").alias("column"), F.col("_b.bin").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    return histogram_bins(spark, edges).join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def auto_bins(n: int, rng: float, iqr: float) -> int:
    """Bin count from the smaller of the Sturges and Freedman-Diaconis widths."""
    if n == 0 or rng == 0:
        return 1
    h = rng / (math.log2(n) + 1)
    if iqr > 0:
        h = min(h, 2 * iqr * n ** (-1 / 3))
    return max(1, int(math.ceil(rng / h)))


def histogram_auto(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Histogram of each column with an automatic bin count (see auto_bins)."""
    summary, q = quantiles_and_stats(df, cols, [0.25, 0.75])
    bins = {}
    for c in cols:
        if not summary[c]["count"]:
            continue
        iqr = q[(c, 0.75)] - q[(c, 0.25)]
        bins[c] = auto_bins(summary[c]["count"], summary[c]["max"] - summary[c]["min"], iqr)
    return histogram(df, bins)


def density(df: DataFrame, col: str, grid: int = 200, hist_bins: int = 10) -> DataFrame:
    """Gaussian kernel density on a grid, scaled to the counts of a histogram.

    Scott bandwidth h = s * n^(-1/5). Values are first grouped into (value,
    count) pairs, so the work grows with distinct values, not rows; each pair
    then adds its weight to every grid point. No rows when n < 2 or s = 0.
    """
    spark = df.sparkSession
    v = F.nanvl(F.col(col), F.lit(None).cast("double"))
    s = df.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("mn"), F.max("v").alias("mx")).collect()[0]
    n, sd, mn, mx = s["n"], s["s"], s["mn"], s["mx"]
    schema = "k int, x double, y double"
    if n < 2 or sd is None or sd == 0:
        return spark.createDataFrame([], schema)
    h = sd * n ** (-0.2)
    w = (mx - mn) / hist_bins
    step = (mx - mn) / (grid - 1)
    scale = n * w / (n * h) / math.sqrt(2 * math.pi)
    weights = df.select(v.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c"))
    per_k = weights.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    g = F.lit(mn) + F.col("k").cast("double") * F.lit(step)
    z = (g - F.col("v")) / F.lit(h)
    return per_k.groupBy("k").agg(F.sum(F.col("c") * F.exp(-z * z / 2)).alias("_s")).select(
        F.col("k").cast("int").alias("k"),
        (F.lit(mn) + F.col("k").cast("double") * F.lit(step)).alias("x"),
        (F.col("_s") * F.lit(scale)).alias("y"),
    )


def mean_by_x(df: DataFrame, x: str, y: str, z: float = 1.96) -> DataFrame:
    """Mean of y per distinct x with a normal interval mean -/+ z * s / sqrt(n)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = rows.groupBy(F.col(x).alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("_s"))
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n"))
    return g.select(
        "x", "n", "mean",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("lo"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("hi"),
    )
