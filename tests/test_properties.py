"""Laws of the distance join on random inputs, checked against a brute-force answer."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from proxigrid.operators import neighbors as nb
from proxigrid.operators.join import distance_join, matched_pairs
from proxigrid.operators.grid import Grid

coord = st.floats(min_value=-3.0, max_value=3.0, allow_nan=False).map(lambda v: round(v, 3))
point = st.tuples(st.integers(min_value=-3, max_value=40), coord, coord)
points = st.lists(point, min_size=0, max_size=40)
SCHEMA = "id long, lon double, lat double"


def brute(r, s, eps):
    out = {}
    for a, ax, ay in r:
        for b, bx, by in s:
            d = math.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
            if d <= eps:
                out[(a, b)] = min(d, out.get((a, b), math.inf))
    return out


def as_dict(df):
    return {(x["r_id"], x["s_id"]): x["distance"] for x in df.collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, points, st.sampled_from([0.05, 0.3, 1.0]), st.sampled_from([1, 2, 4, 10]),
       st.tuples(st.floats(-5, 5), st.floats(-5, 5)))
def test_pairs_match_brute_force_for_any_grid(spark, r, s, eps, factor, origin):
    rd, sd = spark.createDataFrame(r, SCHEMA), spark.createDataFrame(s, SCHEMA)
    assert as_dict(distance_join(rd, sd, eps, factor, origin)) == brute(r, s, eps)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, points, st.sampled_from([0.3, 1.0]))
def test_shuffle_and_salted_strategies_agree(spark, r, s, eps):
    rd, sd = spark.createDataFrame(r, SCHEMA), spark.createDataFrame(s, SCHEMA)
    expect = brute(r, s, eps)
    # no broadcast: plain shuffle join, then a split budget of 1 comparison forces every cell to split
    assert as_dict(distance_join(rd, sd, eps, 4, broadcast_max_rows=0)) == expect
    assert as_dict(distance_join(rd, sd, eps, 4, broadcast_max_rows=0, split_budget=1, max_hot_cells=10 ** 6)) \
        == expect


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, points)
def test_counts_are_symmetric_monotone_and_sum_up(spark, r, s):
    rd, sd = spark.createDataFrame(r, SCHEMA), spark.createDataFrame(s, SCHEMA)
    small = distance_join(rd, sd, 0.3, 4)
    big = distance_join(rd, sd, 1.0, 4)
    n_small = nb.pair_count(small).first()[0]
    assert n_small <= nb.pair_count(big).first()[0]
    assert n_small == nb.pair_count(distance_join(sd, rd, 0.3, 4)).first()[0]
    total = sum(x["neighbor_count"] for x in nb.neighbor_counts(small).collect())
    assert total == n_small


def test_plan_has_no_product_or_python(spark):
    rd = spark.createDataFrame([(1, 0.0, 0.0)], SCHEMA)
    for limit in (None, 0):
        plan = matched_pairs(rd, rd, Grid(1.0, 4), broadcast_max_rows=limit)._jdf.queryExecution() \
            .executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan
