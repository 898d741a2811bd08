"""Outlines and the points within them against a search over all triangles of a group's points."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pytest
from proxigrid.plans import standard


def side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def in_triangle(p, corners):
    """A convex shape is the union of the triangles (or lines, or points) between its points."""
    a, b, c = corners
    turns = [side(a, b, p), side(b, c, p), side(c, a, p)]
    in_box = all(min(q[i] for q in corners) <= p[i] <= max(q[i] for q in corners) for i in (0, 1))
    return in_box and (min(turns) >= 0 or max(turns) <= 0)


def inside(p, group):
    return any(in_triangle(p, t) for t in combinations_with_replacement(group, 3))


def apart(p, group):
    """Some line through p and a point of the group has all others on one side, and none beyond p."""
    x, y = (group - np.array(p)).T
    turn, same_way = np.outer(x, y) - np.outer(y, x), np.outer(x, x) + np.outer(y, y) >= 0
    return not ((x == 0) & (y == 0)).any() and bool(((turn > 0) | ((turn == 0) & same_way)).all(axis=1).any())


def test_landmarks(spark, sf0001):
    def usable(table, group):
        def micro(v):
            return int(abs(v) * 1000000.0 + 0.5) * (1 if v > 0 else -1)

        return {(r[group], r.id, micro(r.lon), micro(r.lat)) for r in spark.read.parquet(f"{sf0001}/{table}.parquet").collect()
                if None not in (r[group], r.id, r.lon, r.lat) and -118 <= r.lon <= -68 and 18 <= r.lat <= 50}

    groups, want = {}, {}
    for g, _, x, y in usable("landmark_points", "landmark_id"):
        groups.setdefault(g, set()).add((x, y))
    tracks = {(i, x, y) for _, i, x, y in usable("track_points", "id")}
    for g, ps in groups.items():
        (x0, x1), (y0, y1) = [(min(v), max(v)) for v in zip(*ps)]
        near = [(i, (x, y)) for i, x, y in tracks if x0 <= x <= x1 and y0 <= y <= y1]
        want[g] = len({i for i, p in near if not apart(p, np.array(sorted(ps)))})
    assert {r.landmark_id: r.r_ids for r in standard.points_in_landmark_hulls(spark, sf0001).collect()} == want
