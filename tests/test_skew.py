"""A cell holding a third of all rows is split across tasks and still gives every pair exactly once."""

import math
import random
import re

from pyspark.sql import functions as F

from proxigrid.operators import join, neighbors
from proxigrid.operators.grid import Grid
from proxigrid.operators.join import cell_loads, distance_join, hot_cell_splits, tag_join_sides

SCHEMA = "id long, lon double, lat double"


def points(seed, n_hot, n_rest):
    rnd = random.Random(seed)
    hot = [(i, 0.5 + rnd.random() * 0.01, 0.5 + rnd.random() * 0.01) for i in range(n_hot)]
    rest = [(n_hot + i, rnd.random() * 20, rnd.random() * 20) for i in range(n_rest)]
    return hot + rest


def brute(r, s, eps):
    out = set()
    for a, ax, ay in r:
        for b, bx, by in s:
            if math.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay)) <= eps:
                out.add((a, b))
    return out


def test_hot_cell_is_split_and_exact(spark):
    r = points(1, 400, 800)
    s = points(2, 300, 600)
    rd, sd = spark.createDataFrame(r, SCHEMA), spark.createDataFrame(s, SCHEMA)
    eps, grid = 0.05, Grid(0.05, 4, 0.0, 0.0)
    rc, sc = tag_join_sides(rd, sd, grid)
    splits = hot_cell_splits(cell_loads(rc, sc), 5_000).collect()
    assert splits and max(x["r_split"] * x["s_split"] for x in splits) >= 16
    got = distance_join(rd, sd, eps, 4, broadcast_max_rows=0, split_budget=5_000)
    assert {(x["r_id"], x["s_id"]) for x in got.select("r_id", "s_id").collect()} == brute(r, s, eps)
    assert got.where(F.col("distance") > eps).count() == 0


def test_cells_of_both_sides_are_counted_in_one_pass(spark):
    """Cells that one side leaves empty cost nothing, and no join of two counts has to hold and sort both."""
    r = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.5, 0.5), (3, 9.5, 9.5)], SCHEMA)
    s = spark.createDataFrame([(1, 0.5, 0.6), (2, 0.6, 0.5), (3, 0.5, 0.5), (4, 5.5, 5.5)], SCHEMA)
    for tasks in (None, 3):
        loads = cell_loads(*tag_join_sides(r, s, Grid(0.1, 10, 0.0, 0.0)), tasks)
        assert [tuple(x) for x in loads.collect()] == [(0, 0, 2, 3, 6)]
        assert "Join" not in loads._jdf.queryExecution().executedPlan().toString()


def test_only_pairs_of_repeated_ids_are_grouped(spark):
    """A pair of ids that stand alone is found once, so the join's plan has no grouping of pairs."""
    schema = "id long, lon double, lat double"
    r_rows = [(i, i * 0.25, 0.0) for i in range(20)]
    s_rows = [(i, i * 0.5, 0.5) for i in range(12)]
    r, s = spark.createDataFrame(r_rows, schema), spark.createDataFrame(s_rows, schema)
    plan = distance_join(r, s, 1.0, 4, broadcast_max_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Aggregate" not in plan

    # ids of both sides that repeat at the same place and at others
    r_rows += [(3, 0.75, 0.0), (3, 2.0, 0.0), (4, 5.5, 0.25)]
    s_rows += [(1, 0.5, 0.5), (2, 2.5, 0.0), (3, 0.5, 0.0)]
    want = {}
    for a, x, y in r_rows:
        for b, u, v in s_rows:
            d = ((x - u) ** 2 + (y - v) ** 2) ** 0.5
            if d <= 1.0:
                want[a, b] = min(d, want.get((a, b), d))
    r, s = spark.createDataFrame(r_rows, schema), spark.createDataFrame(s_rows, schema)
    for limit in (0, 6, 15):  # all joins shuffled, the small ones broadcast, or all with S broadcast
        got = distance_join(r, s, 1.0, 4, broadcast_max_rows=limit).collect()
        assert len(got) == len(want) and {(x.r_id, x.s_id): x.distance for x in got} == want


def test_pairs_of_repeated_ids_are_not_shuffled(spark, monkeypatch):
    """The task that finds a pair of ids with several places knows whether it is their nearest; ids with many rows are grouped."""
    rnd = random.Random(5)
    r_rows, s_rows = ([(i % 40, rnd.randrange(12) / 4, rnd.randrange(12) / 4) for i in range(100)] for _ in range(2))
    want = {}
    for a, x, y in r_rows:
        for b, u, v in s_rows:
            d = math.sqrt((u - x) * (u - x) + (v - y) * (v - y))
            if d <= 1.0:
                want[a, b] = min(d, want.get((a, b), d))
    r, s = spark.createDataFrame(r_rows, SCHEMA), spark.createDataFrame(s_rows, SCHEMA)
    for few, grouped in ((16, False), (2, True)):
        monkeypatch.setattr(join, "FEW_ROWS", few)
        pairs = distance_join(r, s, 1.0, 4, broadcast_max_rows=0)
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert bool(re.search(r"hashpartitioning\([rs]_id#\d+L?, [rs]_id#", plan)) == grouped
        got = pairs.collect()
        assert len(got) == len(want) and {(x.r_id, x.s_id): x.distance for x in got} == want


def test_larger_inputs_get_more_tasks(spark, monkeypatch):
    """A shuffled join deals its rows to so many tasks that each one stays small."""
    monkeypatch.setattr(join, "ROWS_PER_TASK", 10)
    rd = spark.createDataFrame(points(3, 50, 450), SCHEMA)
    plan = join.matched_pairs(rd, rd, Grid(0.05, 4), broadcast_max_rows=0)._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(_[lr]_key#\d+L?, (\d+)\)", plan)]
    assert tasks and min(tasks) >= 100


def test_pairs_of_a_shared_place_are_spread_over_tasks(spark):
    """Points at one place all pair up, so the pairs that one task finds stay few."""
    r, s = (spark.range(n).selectExpr("id", "id * 0e0 AS lon", "id * 0e0 AS lat") for n in (3000, 3001))
    found = join.matched_pairs(r, s, Grid(0.05, 4), broadcast_max_rows=0).groupBy(F.spark_partition_id()).count().collect()
    assert sum(x["count"] for x in found) == 3000 * 3001 and max(x["count"] for x in found) <= 5_000_000


def test_nearest_pairs_are_found_before_sorting(spark):
    pairs = spark.range(0, 3000, 1, 1).selectExpr("id div 1000 AS r_id", "id AS s_id", "CAST(abs(id % 1000 - 500) div 2 AS double) AS distance")
    assert neighbors.nearest_of_batches(pairs).count() == 3
    got = neighbors.nearest_neighbor(pairs.repartition(4)).collect()
    assert sorted(map(tuple, got)) == [(i, 1000 * i + 499, 0.0) for i in range(3)]
