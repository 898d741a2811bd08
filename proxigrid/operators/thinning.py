"""Thinning crowded points: ids more than eps apart that stand for all others.

This is a maximal independent set of the graph that links ids within eps, chosen in rounds by a fixed random order. A crowded
place has far more links than points, so links are never listed as a whole. In each round only the first id of every small
cell is compared with its like nearby, of which there are few. Those that come first among them are kept, and every id near a
kept one leaves. The first of all remaining ids always wins, so each round makes progress.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxigrid.functions.points import usable_points
from proxigrid.operators.grid import Grid, assign_home_cell
from proxigrid.operators.join import matched_pairs
from proxigrid.session import work_dir


def _order(id_col: str) -> Column:
    """A random order of ids that is the same whenever a lost task runs again."""
    return F.struct(F.xxhash64(id_col), F.col(id_col))


def _firsts(live: DataFrame, grid: Grid) -> DataFrame:
    """Rows of the ids that come first in each of the small cells they have rows in."""
    cells = assign_home_cell(live, Grid(grid.eps, 0.5, grid.x0, grid.y0))
    first = cells.groupBy("cell_x", "cell_y").agg(F.min(_order("id")).alias("first"))
    beaten = (
        cells.select("id", "cell_x", "cell_y").distinct().join(first, ["cell_x", "cell_y"])
        .where(F.col("first.id") != F.col("id")).select("id").distinct()
    )
    return live.join(beaten, "id", "left_anti")


def thin_points(points: DataFrame, grid: Grid) -> DataFrame:
    """For every usable id the kept id that stands for it: r_id and kept_id, equal for kept ids.

    No two kept ids have rows within ``grid.eps``, and every other id has one within it of its kept id (the smallest of these in
    the round it leaves). An id at several positions is near others through any of them. Repeated rows add nothing.
    """
    work_dir(points.sparkSession)
    live = usable_points(points).distinct().checkpoint()
    rounds = [live.select(F.col("id").alias("r_id"), F.col("id").alias("kept_id")).limit(0)]
    while not live.isEmpty():
        firsts = _firsts(live, grid).checkpoint()
        beaten = matched_pairs(firsts, firsts, grid).where(_order("s_id") < _order("r_id")).select(F.col("r_id").alias("id")).distinct()
        kept = firsts.join(beaten, "id", "left_anti").checkpoint()
        # a kept id is within eps of itself and of no other kept id
        settled = matched_pairs(kept, live, grid).groupBy(F.col("s_id").alias("r_id")).agg(F.min("r_id").alias("kept_id")).checkpoint()
        rounds.append(settled)
        live = live.join(settled.select(F.col("r_id").alias("id")), "id", "left_anti").checkpoint()
    return reduce(DataFrame.unionByName, rounds)
