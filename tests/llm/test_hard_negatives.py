"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docrecon.llm import hard_negatives
from docrecon.llm.hard_negatives import mine, reach, scores

SCHEMA = "vec_id long, embedding array<float>, label int, block string, team int"


def brute_force(points, anchors):
    """points: id -> (vector of floats, label)."""
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, (v, _) in points.items()}
    out = set()
    for a in anchors:
        order = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in points
                       if i != a and len(whole[i]) == len(whole[a]))
        same = [(-s, i) for s, i in order if points[i][1] == points[a][1]][:5]
        other = [(-s, i) for s, i in order if points[i][1] != points[a][1]]
        for top, positive in same:
            found = [(s, i) for s, i in other if 80 * top <= 100 * s <= 100 * top][:5]
            out |= {(a, positive, rank, i, top, s) for rank, (s, i) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    if small:
        for name, value in {"BLOCK_ROWS": 40, "TEAM_ANCHORS": 7, "ZONES_AT_ONCE": 3, "COMPARED": 4}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 12)) + 4 * draw.normal(size=(8, 12))[np.arange(400) % 8]
    x[50:90] = x[50]
    points = {i: (v.astype(np.float32).tolist(), int(draw.integers(0, 4))) for i, v in enumerate(x)}
    points |= {500: ([0.0] * 12, 1), 510: ([1.0, 2.0], 1), 520: ([2.0, 2.0], 1), 521: ([1.5, 2.0], 2), 530: ([], 1),
               540: ([3e30] * 3, 1), 541: ([3e30] * 3, 1), 542: ([3e30] * 3, 2)}
    bad = [(600, None, 1), (610, [float("nan")] * 12, 1), (620, [None] * 12, 1), (630, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    rows = [(i, v, label, "b", 1) for i, v, label in [(i, *p) for i, p in points.items()] + bad + [(7, *points[7])]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = [tuple(r) for r in mine(table, F.col("vec_id") % 10 == 0).collect()]
    large = [r for r in found if r[0] == 540]
    assert [r[:4] for r in large] == [(540, 541, 1, 542)]
    want = {r for r in brute_force(points, [i for i in points if i % 10 == 0]) if r[0] != 540}
    assert len(found) == len(set(found)) and set(found) - set(large) == want and want
    assert mine(table.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_for_every_point_of_a_box():
    draw = np.random.default_rng(1)
    x, points = draw.normal(size=(20, 5)), draw.normal(size=(60, 5))
    least, most = reach(x, points.min(0)[None], points.max(0)[None])
    product = x @ points.T
    assert (least <= product).all() and (product <= most).all()


def test_products_are_exact_beyond_doubles():
    a = np.array([[2.0**27 + 1, 1.0], [1.0, 2.0]])
    assert scores(a, a).tolist() == [[(2**27 + 1) ** 2 + 1, 2**27 + 3], [2**27 + 3, 5]]
