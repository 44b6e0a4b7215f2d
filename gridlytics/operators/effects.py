"""Linear effects of several measures, with a constant of its own for every group of readings.

The constants need not be fitted: taking each group's means out of its readings leaves the same
coefficients. All that a fit needs is then a small matrix of products, which adds up over groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Least share of a measure's variation that the other measures must leave unexplained.
LEAST_OWN_SHARE = 1e-10


def _coefficients(products: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """Least-squares coefficients, or NaN where the products do not determine them all.

    ``products`` has one row and column per measure, ``with_target`` one row per measure and one
    column per target. Measures are brought to one scale first, so their units do not matter.
    """
    unknown = np.full(with_target.shape, np.nan)
    size = np.sqrt(np.diag(products))
    if not (np.isfinite(products).all() and (size > 0).all()):
        return unknown
    scaled = products / np.outer(size, size)
    if np.linalg.eigvalsh(scaled)[0] < LEAST_OWN_SHARE:
        return unknown
    return np.linalg.solve(scaled, with_target / size[:, None]) / size[:, None]


def effects_within(rows: DataFrame, by: str, within: Sequence[str], measures: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Per value of ``by``: the effect of each measure on each target, the other measures staying equal.

    Readings are only compared within the same ``by`` and ``within`` columns; none of the measured
    values may be null. Returns ``(by, field, measure, readings, effect)``; effects are null
    where the readings do not determine all of them. Each group becomes one row of centred
    products before anything is sent on, so a large ``by`` is no large task.
    """
    pairs = [*combinations_with_replacement(measures, 2), *[(m, t) for m in measures for t in targets]]
    place = {pair: i for i, pair in enumerate(pairs)}
    groups = rows.groupBy(by, *within).agg(
        F.count("*").alias("n"), *[F.covar_pop(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    totals = groups.groupBy(by).agg(
        F.sum("n").alias("readings"), F.array(*[F.sum(F.col("n") * F.col(f"c{i}")) for i in range(len(pairs))]).alias("products"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, readings, products in batch.itertuples(index=False, name=None):
                among = np.array([[products[place[min((a, b), (b, a), key=lambda p: place.get(p, len(pairs)))]] for b in measures] for a in measures])
                effects = _coefficients(among, np.array([[products[place[m, t]] for t in targets] for m in measures]))
                found += [(key, t, m, readings, effects[i, j]) for i, m in enumerate(measures) for j, t in enumerate(targets)]
            yield pd.DataFrame(found, columns=[by, "field", "measure", "readings", "effect"])

    schema = f"{by} {rows.schema[by].dataType.simpleString()}, field string, measure string, readings bigint, effect double"
    return totals.mapInPandas(solve, schema).withColumn("effect", F.nanvl("effect", F.lit(None).cast("double")))
