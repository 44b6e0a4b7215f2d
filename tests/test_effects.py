"""Effects within groups against a regression with one dummy variable per group."""

import numpy as np
import pandas as pd
import pytest

from gridlytics.operators.effects import effects_within


def by_dummies(rows, groups, measures, target):
    dummies = pd.get_dummies(pd.Series(list(zip(*[rows[g] for g in groups])))).to_numpy(float)
    return np.linalg.lstsq(np.hstack([rows[measures].to_numpy(float), dummies]), rows[target].to_numpy(float), rcond=None)[0][:len(measures)]


def test_effects_equal_a_regression_with_dummies(spark):
    rng = np.random.default_rng(1)  # made-up readings
    rows = pd.DataFrame({"site": ["A"] * 300 + ["B"] * 100, "meter": rng.integers(0, 4, 400), "x": rng.normal(20, 3, 400), "y": rng.normal(0, 1e-3, 400)})
    rows["load"] = 1e4 * rows.meter + 5 * rows.x - 700 * rows.y + rng.normal(0, 1, 400)
    got = effects_within(spark.createDataFrame(rows), "site", ["meter"], ["x", "y"], ["load"]).toPandas()
    for site, n in (("A", 300), ("B", 100)):
        found = got[got.site == site].set_index("measure")
        want = by_dummies(rows[rows.site == site].reset_index(), ["meter"], ["x", "y"], "load")
        assert (found.readings == n).all() and np.allclose(found.effect[["x", "y"]], want, rtol=1e-7)


@pytest.mark.parametrize("x, y", [([1.5, 1.5, 2.5, 2.5], [1.0, 2.0, 3.0, 5.0]), ([1.0, 2.0, 3.0, 5.0], [2.0, 4.0, 6.0, 10.0]), ([1.0], [2.0])])
def test_effects_that_the_readings_do_not_determine_are_null(spark, x, y):
    """A measure that never varies within a group, one that follows another, and a single reading."""
    rows = [("A", i // 2, a, b, float(i)) for i, (a, b) in enumerate(zip(x, y))]
    got = effects_within(spark.createDataFrame(rows, "site string, g int, x double, y double, load double"), "site", ["g"], ["x", "y"], ["load"])
    assert [r.effect for r in got.collect()] == [None, None]


def test_an_empty_table_has_no_effects(spark):
    rows = spark.createDataFrame([], "site string, g int, x double, load double")
    assert effects_within(rows, "site", ["g"], ["x"], ["load"]).count() == 0
