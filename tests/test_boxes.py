"""Points in boxes against plain comparison, with boxes beyond all points, of no width, and edges on points."""

import random

import pytest

from proxigrid.operators.boxes import count_in_boxes


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_random_boxes(spark, n):
    rng = random.Random(n)

    def place():
        return rng.choice([rng.uniform(-5, 5), float(rng.randint(-5, 5)), rng.gauss(1, 0.01)])

    points = [(i % 700, place(), place()) for i in range(n)]
    points += points[:20]
    boxes = [(i, *(min(a, b) for a, b in sides), *(max(a, b) for a, b in sides))
             for i in range(60) for sides in [[(place() * 1.3, rng.choice([place(), 1.0])) for _ in "xy"]]]
    boxes += [(100, -99.0, -99.0, 99.0, 99.0), (101, 50.0, 50.0, 60.0, 60.0), (102, 1.0, 1.0, 1.0, 1.0)]
    odd = [(None, 0.0, 0.0), (1, None, 0.0), (1, 0.0, float("nan"))]
    got = count_in_boxes(spark.createDataFrame(points + odd, "id long, lon double, lat double"),
                         spark.createDataFrame(boxes, "box long, min_lon double, min_lat double, max_lon double, max_lat double")).collect()
    want = [(*b, sum(b[1] <= x <= b[3] and b[2] <= y <= b[4] for _, x, y in set(points))) for b in boxes]
    assert sorted(map(tuple, got)) == sorted(want)
