"""A hand-checkable case and the edge cases of the distance join."""

import math

import pytest
from pyspark.sql import functions as F

from proxigrid.functions.points import format_neighbor_line, pack_cell_id
from proxigrid.operators import diagnostics as diag
from proxigrid.operators import neighbors as nb
from proxigrid.operators.grid import Grid, replicate_to_cells
from proxigrid.operators.join import distance_join, matched_pairs

SCHEMA = "id long, lon double, lat double"
R4 = [(1, 10.0, 10.0), (2, 19.0, 19.0), (3, -1.0, 10.0), (60129591274, 110.0, 110.0)]
S4 = [(1, 10.0, 10.0), (2, 13.0, 14.0), (3, 14.0, 14.0), (4, 21.0, 21.0), (5, 2.0, 10.0), (6, 10.0, 10.0),
      (7, 19.0, 22.0)]
PAIRS4 = {(1, 1), (1, 2), (1, 6), (2, 4), (2, 7), (3, 5)}


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pair_set(df):
    return {(r["r_id"], r["s_id"]) for r in df.collect()}


@pytest.fixture()
def f4(spark):
    return frame(spark, R4), frame(spark, S4)


def test_pairs(f4):
    r, s = f4
    assert pair_set(distance_join(r, s, 5.0, 4)) == PAIRS4


def test_exact_distance_kept(f4):
    r, s = f4
    d = {(x["r_id"], x["s_id"]): x["distance"] for x in distance_join(r, s, 5.0, 4).collect()}
    assert d[(1, 2)] == 5.0 and d[(1, 1)] == 0.0


def test_replicas_and_candidates(f4):
    r, s = f4
    g = Grid(5.0, 4, 0.0, 0.0)
    assert replicate_to_cells(r, g).count() == 8
    assert diag.candidate_count(r, s, g).first()[0] == 17


def test_neighbor_counts_and_threshold(f4):
    r, s = f4
    p = distance_join(r, s, 5.0, 4)
    counts = {x["r_id"]: x["neighbor_count"] for x in nb.neighbor_counts(p).collect()}
    assert counts == {1: 3, 2: 2, 3: 1}
    lines = nb.neighbor_lines(nb.dense_points(p, 2)).collect()
    assert [x["line"] for x in lines] == ["{1, 3}"]
    inclusive = {x["line"] for x in nb.neighbor_lines(nb.dense_points(p, 2, inclusive=True)).collect()}
    assert inclusive == {"{1, 3}", "{2, 2}"}


def test_repeated_rows_change_nothing(spark):
    r, s = frame(spark, R4 * 2), frame(spark, S4 * 2)
    assert pair_set(distance_join(r, s, 5.0, 4)) == PAIRS4
    assert matched_pairs(r, s, Grid(5.0, 4)).count() == 4 * len(PAIRS4)


def test_id_at_two_positions(spark):
    r, s = frame(spark, R4), frame(spark, S4 + [(2, 10.0, 11.0)])
    d = {(x["r_id"], x["s_id"]): x["distance"] for x in distance_join(r, s, 5.0, 4).collect()}
    assert set(d) == PAIRS4 and d[(1, 2)] == 1.0


def test_self_join(spark):
    r = frame(spark, R4)
    assert pair_set(distance_join(r, r, 5.0, 4)) == {(1, 1), (2, 2), (3, 3), (60129591274, 60129591274)}


def test_packed_key_collision_is_not_a_join_key(spark):
    g = Grid(1.0, 4, 0.0, 0.0)
    r, s = frame(spark, [(1, 2.0, 40002.0)]), frame(spark, [(1, 6.0, 2.0)])
    rc = replicate_to_cells(r, g).withColumn("cell_id", pack_cell_id(F.col("cell_x"), F.col("cell_y")))
    assert 10000 in {x["cell_id"] for x in rc.collect()}
    assert diag.candidate_count(r, s, g).first()[0] == 0


def test_cell_edge_rounding_keeps_the_pair(spark):
    # two points exactly eps apart that straddle a cell edge, where the unpadded range misses the S cell
    r = frame(spark, [(1, 3.975932, 33.0)])
    s = frame(spark, [(1, 3.972932, 33.0)])
    g = Grid(0.003, 4, -124.763068, 17.673976)
    assert pair_set(distance_join(r, s, 0.003, 4, (g.x0, g.y0))) == {(1, 1)}


def test_unusable_rows_are_ignored(spark):
    rows = [(None, 10.0, 10.0), (7, None, 10.0), (8, math.nan, 10.0), (9, math.inf, 10.0), (10, 10.0, -math.inf)]
    r, s = frame(spark, R4 + rows), frame(spark, S4 + rows)
    assert pair_set(distance_join(r, s, 5.0, 4)) == PAIRS4


@pytest.mark.parametrize("eps,factor", [(0.0, 4), (-1.0, 4), (math.nan, 4), (math.inf, 4), (1.0, 0), (1.0, None)])
def test_bad_parameters_fail_before_any_job(f4, eps, factor):
    r, s = f4
    with pytest.raises(ValueError):
        distance_join(r, s, eps, factor)


def test_empty_side(spark, f4):
    r, _ = f4
    empty = frame(spark, [])
    assert nb.pair_count(distance_join(r, empty, 5.0, 4)).first()[0] == 0
    assert diag.candidate_count(r, empty, Grid(5.0, 4)).first()[0] == 0
    assert nb.dense_points(distance_join(empty, r, 5.0, 4), 0).count() == 0


def test_neighbor_line_format(spark):
    df = spark.createDataFrame([(60129591274, 12), (-5, 3)], "id long, n long")
    got = {x[0] for x in df.select(format_neighbor_line(F.col("id"), F.col("n"))).collect()}
    assert got == {"{60129591274, 12}", "{-5, 3}"}
