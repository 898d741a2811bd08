"""Thinned points keep their two promises: kept ids lie apart, and every other id has its kept id within reach."""

import random

import pytest

from proxigrid.operators.grid import Grid
from proxigrid.operators.thinning import thin_points

POINTS = "id long, lon double, lat double"


def check(got, links, ids):
    kept_of = dict(got)
    assert len(got) == len(kept_of) and set(kept_of) == ids
    kept = set(kept_of.values())
    assert all(kept_of[k] == k for k in kept)
    assert not [p for p in links if p[0] in kept and p[1] in kept and p[0] != p[1]]
    assert all(i == k or (i, k) in links for i, k in got)


@pytest.mark.parametrize("n", [0, 1, 150])
def test_ids_at_several_places_and_unusable_rows(spark, n):
    rng = random.Random(n)
    rows = [(rng.randrange(n), rng.randrange(12) / 4, rng.randrange(12) / 4) for _ in range(2 * n)]
    rows += rows[:9]
    odd = [(None, 0.0, 0.0), (900, None, 0.0), (901, float("nan"), 0.0), (902, 0.0, float("inf"))]
    links = {(a, b) for a, x, y in rows for b, u, v in rows if ((x - u) ** 2 + (y - v) ** 2) ** 0.5 <= 0.5}
    got = thin_points(spark.createDataFrame(rows + odd, POINTS), Grid(0.5, 4)).collect()
    check([tuple(r) for r in got], links, {r[0] for r in rows})
