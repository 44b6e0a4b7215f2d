"""Exact quantiles without gathering a column into one task.

``percentile`` buffers every value of a group in one task, which does not hold
for a column of a large table. Here every double is read as a whole number of the same
order, its bits, and the value at a rank is found digit by digit: each pass is one
distributed aggregate that counts the next digit among the values that share the digits
found so far. The number of passes is fixed by the width of a double, infinities are
ordinary values, and at most ``targets * BUCKETS`` small rows reach the driver in a pass. A
digit whose rows all have one value ends the search early.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048


def _long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, v) rows of the non-null, non-NaN values of ``cols``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("_s"))
    out = stacked.select("_s.column", "_s.v")
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def ordered_bits(v: Column) -> Column:
    """A double as a bigint of the same order; both zeros are one value."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), v + F.lit(0.0)).cast("bigint")
    return bits.bitwiseXOR(F.shiftright(bits, 63).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))


def _values_at_ranks(df: DataFrame, ranks: Sequence[tuple[str, int]]) -> dict[tuple[str, int], float]:
    """Exact value at each 0-based (column, rank)."""
    width = BUCKETS.bit_length() - 1
    result: dict[tuple[str, int], float] = {}
    state = {target: (0, target[1]) for target in ranks}  # digits found so far, and the rank among the values that have them
    above = 64
    while state:
        shift = max(0, above - width)
        columns = sorted({c for c, _ in state})
        known = df.sparkSession.createDataFrame(sorted({(c, digits) for (c, _), (digits, _) in state.items()}), "column string, digits bigint")
        keyed = _long(df, columns).withColumn("key", ordered_bits(F.col("v")))
        digits = F.lit(0).cast("bigint") if above == 64 else F.shiftright("key", above)
        rows = (keyed.withColumn("digits", digits).join(F.broadcast(known), ["column", "digits"])  # one row per open target
                .groupBy("column", "digits", F.shiftright("key", shift).alias("next"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most")).collect())
        counted: dict[tuple[str, int], list] = {}
        for r in sorted(rows, key=lambda r: r["next"]):
            counted.setdefault((r["column"], r["digits"]), []).append(r)
        for target, (found, rank) in list(state.items()):
            for r in counted[target[0], found]:
                if rank < r["n"]:
                    state[target] = (r["next"], rank)
                    if r["least"] == r["most"]:
                        result[target] = r["least"]
                        del state[target]
                    break
                rank -= r["n"]
        above = shift
    return result


def _between(lo: float, hi: float, share: float) -> float:
    """Linear interpolation that stays at an infinite end."""
    if lo == hi or share == 0 or math.isinf(lo):
        return lo
    return lo + share * (hi - lo)


def quantiles_and_stats(df: DataFrame, cols: Sequence[str], probs: Sequence[float]
                        ) -> tuple[dict[str, dict], dict[tuple[str, float], float | None]]:
    """Per column n, mean, sample stddev, min and max, and the exact p-quantiles.

    With the n non-null values sorted v0..v(n-1), the p-quantile is the linear
    interpolation at position p * (n - 1); None when n = 0. NaN counts as null.
    One pass over the columns gives the statistics.
    """
    def measures(c: str) -> Column:
        v = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        return F.struct(F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"),
                        F.max(v).alias("max")).alias(c)

    first = df.agg(*[measures(c) for c in cols]).first()
    summary = {c: first[c].asDict() for c in cols}
    stats = {c: (s["count"],) for c, s in summary.items() if s["count"]}
    targets: dict[tuple[str, int], None] = {}
    for c in stats:
        n = stats[c][0]
        for p in probs:
            k = int(math.floor(p * (n - 1)))
            targets[(c, k)] = None
            if k + 1 < n:
                targets[(c, k + 1)] = None
    found = _values_at_ranks(df, list(targets))
    values: dict[tuple[str, float], float | None] = {}
    for c in cols:
        for p in probs:
            if c not in stats:
                values[(c, float(p))] = None
                continue
            n = stats[c][0]
            h = p * (n - 1)
            k = int(math.floor(h))
            lo = found[(c, k)]
            hi = found.get((c, k + 1), lo)
            values[(c, float(p))] = _between(lo, hi, h - k)
    return summary, values


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles of every column: (column, p, n, value)."""
    summary, values = quantiles_and_stats(df, cols, probs)
    rows = [(c, float(p), summary[c]["count"], values[(c, float(p))]) for c in cols for p in probs]
    return df.sparkSession.createDataFrame(rows, "column string, p double, n bigint, value double")
