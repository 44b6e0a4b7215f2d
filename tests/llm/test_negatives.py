"""Hard negatives against a full sort of every anchor's scores, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlytics.llm import negatives
from gridlytics.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def mined(rows, anchor, positives, wanted):
    """Every anchor against every row."""
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float))) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, label, v in rows:
        if not anchor(i):
            continue
        scored = sorted((-int(v[:len(w)] @ w[:len(v)]), j, other) for j, other, w in rows if j != i)
        for own, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -own <= 100 * -s[0] <= 95 * -own][:wanted]
            found += [(i, positive, rank + 1, j, -own, -s) for rank, (s, j, _) in enumerate(near)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 20))
    rows = []
    for i in range(700):
        flat = np.repeat(draw.normal(size=4), 5)  # even segments, which summaries bound closely
        v = 0.1 * (centres[i % 4] + draw.normal(size=20) + (2 * flat if i % 3 else 0))
        rows.append((i, int(draw.integers(3)), v.astype(np.float32).tolist(), 0))
    rows += [(700 + i, 1, rows[8][2], 0) for i in range(60)]  # ties
    rows += [(900, None, rows[0][2], 0), (901, 1, None, 0), (902, 1, [None] * 20, 0), (903, 1, [float("nan")] * 20, 0),
             (904, 1, [float("-inf")] * 20, 0), (905, 1, [], 0), (910, 2, rows[1][2][:7], 0), (None, 1, rows[1][2], 0), rows[30], rows[31], rows[31]]
    return rows


@pytest.mark.parametrize("group", [8192, 11])
def test_mined_pairs_match_a_full_sort(spark, rows, monkeypatch, group):
    monkeypatch.setattr(negatives, "GROUP", group)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, got.collect())) == mined(rows, lambda i: i % 10 == 0, 4, 2)


def test_summaries_bound_every_product():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(2, 50, 33))
    for segments in (1, 4, 16):
        (mean_a, apart_a), (mean_b, apart_b) = negatives.summarise(a, segments), negatives.summarise(b, segments)
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= apart_a @ apart_b.T + 1e-9).all()


def test_no_vectors_and_no_anchors(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(frame.where("vec_id < 0"), F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0
