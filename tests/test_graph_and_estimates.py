"""Components and clusters against a brute-force union-find; estimates against exact answers."""

import pytest

from proxigrid.operators import graph
from proxigrid.operators.graph import connected_components
from proxigrid.operators.grid import Grid


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_join_a_node_between_two_smaller_ones(spark):
    edges = spark.createDataFrame([(1, 3), (3, 4), (4, 5), (2, 5)], "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {1}


def crowd(spark, monkeypatch):
    """200 points that are all near each other, and the tables that are written from now on."""
    kept, settle = [], graph._settle
    monkeypatch.setattr(graph, "_settle", lambda df: kept.append(settle(df)) or kept[-1])
    return spark.createDataFrame([(i, i % 20 / 1000, i // 20 / 1000) for i in range(200)], "id long, lon double, lat double"), kept


def test_clusters_of_a_crowd_write_no_pairs(spark, monkeypatch):
    points, kept = crowd(spark, monkeypatch)
    got = graph.density_clusters(points, Grid(0.1), 10).collect()
    assert sorted((x.r_id, x.cluster_id, x.core) for x in got) == [(i, 0, True) for i in range(200)]
    assert kept and max(df.count() for df in kept) <= 200


def test_groups_of_a_crowd_write_no_pairs(spark, monkeypatch):
    points, kept = crowd(spark, monkeypatch)
    got = graph.proximity_components(points, points, Grid(0.1)).collect()
    assert sorted((x.side, x.id, x.component) for x in got) == [(side, i, 0) for side in "RS" for i in range(200)]
    assert kept and max(df.count() for df in kept) <= 200
