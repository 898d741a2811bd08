"""Cost and skew figures of the grid join, computed with the exact published cell formula.

R rows count once per cell of their envelope ("copies"), S rows once in their home
cell, repeats included. Every figure is a grouped count with map-side partial
aggregation, so a hot cell collapses to one row per task before it moves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from proxigrid.functions.points import pack_cell_id, usable_points
from proxigrid.operators.grid import Grid, assign_home_cell, copies_per_point, replicate_to_cells

CELL_KEYS = ["cell_x", "cell_y"]


def r_copies(r: DataFrame, grid: Grid) -> DataFrame:
    """Usable R rows copied to every cell of their exact envelope."""
    return replicate_to_cells(usable_points(r), grid)


def s_homes(s: DataFrame, grid: Grid) -> DataFrame:
    """Usable S rows in their home cells."""
    return assign_home_cell(usable_points(s), grid)


def cell_join_cost(r: DataFrame, s: DataFrame, grid: Grid) -> DataFrame:
    """Per cell holding both sides: r_copies, s_rows and candidates = r_copies * s_rows."""
    rl = r_copies(r, grid).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("r_copies"))
    sl = s_homes(s, grid).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("s_rows"))
    return (
        rl.join(sl, CELL_KEYS, "inner")
        .select(*CELL_KEYS, "r_copies", "s_rows", (F.col("r_copies") * F.col("s_rows")).alias("candidates"))
    )


def candidate_count(r: DataFrame, s: DataFrame, grid: Grid) -> DataFrame:
    """One row: the (R copy, S row) combinations sharing a cell, before any distance test; 0 when empty."""
    return cell_join_cost(r, s, grid).agg(
        F.coalesce(F.sum("candidates"), F.lit(0)).cast("long").alias("candidate_count"))


def hot_cells(r: DataFrame, s: DataFrame, grid: Grid, n: int = 20) -> DataFrame:
    """The n cells with the most comparisons, ranked, with their share of all comparisons.

    The top n is a per-partition top-n merged once; the total is one scalar.
    """
    cost = cell_join_cost(r, s, grid).where(F.col("candidates") > 0)
    total = cost.agg(F.sum("candidates")).first()[0] or 0
    top = cost.orderBy(F.col("candidates").desc(), "cell_x", "cell_y").limit(int(n))
    # the ranking window sees only the n rows kept by the limit
    rank = F.row_number().over(Window.orderBy(F.col("candidates").desc(), "cell_x", "cell_y"))
    share = F.col("candidates") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(rank.cast("int").alias("rank"), *CELL_KEYS, "candidates", share.alias("share"))


def replication_stats(r: DataFrame, grid: Grid) -> DataFrame:
    """How many usable R rows are copied into 1, 2, 4, ... cells."""
    return (
        usable_points(r).select(copies_per_point(grid).cast("long").alias("copies"))
        .groupBy("copies").agg(F.count(F.lit(1)).alias("r_rows"))
    )


def cell_occupancy(r: DataFrame, s: DataFrame, grid: Grid) -> DataFrame:
    """Rows per occupied cell for each side ('R' after its copies, 'S' in home cells)."""
    rc = r_copies(r, grid).select(F.lit("R").alias("side"), *CELL_KEYS)
    sc = s_homes(s, grid).select(F.lit("S").alias("side"), *CELL_KEYS)
    return rc.unionByName(sc).groupBy("side", *CELL_KEYS).agg(F.count(F.lit(1)).alias("point_count"))


def cell_occupancy_stats(occupancy: DataFrame) -> DataFrame:
    """Per side: occupied cells and the min, max and mean rows per cell."""
    return occupancy.groupBy("side").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("point_count").alias("min_count"),
        F.max("point_count").alias("max_count"),
        F.avg("point_count").alias("avg_count"),
    )


def packed_cell_collisions(r: DataFrame, s: DataFrame, grid: Grid, stride: int = 10000) -> DataFrame:
    """Packed labels cell_x * stride + cell_y shared by two or more distinct occupied cells."""
    cells = (
        r_copies(r, grid).select(*CELL_KEYS).unionByName(s_homes(s, grid).select(*CELL_KEYS))
        .distinct()
    )
    return (
        cells.select(pack_cell_id(F.col("cell_x"), F.col("cell_y"), stride).alias("cell_id"))
        .groupBy("cell_id").agg(F.count(F.lit(1)).alias("cells"))
        .where(F.col("cells") >= 2)
    )


def grid_dimensions(box: tuple[float, float, float, float], cell_size: float) -> tuple[int, int]:
    """Cells along x and y over a box, as the project reports them: ceil(extent / cell) - 1."""
    min_lon, min_lat, max_lon, max_lat = box
    return (math.ceil((max_lon - min_lon) / cell_size) - 1, math.ceil((max_lat - min_lat) / cell_size) - 1)


def grid_dimension_columns(cell_size: F.Column, min_lon: F.Column, min_lat: F.Column,
                           max_lon: F.Column, max_lat: F.Column) -> tuple[F.Column, F.Column]:
    """The same grid size as columns, for a table of settings."""
    cx = (F.ceil((max_lon - min_lon) / cell_size) - 1).cast("long")
    cy = (F.ceil((max_lat - min_lat) / cell_size) - 1).cast("long")
    return cx, cy


def _level_loads(r: DataFrame, s: DataFrame, grid: Grid) -> DataFrame:
    rl = r_copies(r, grid).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("r_copies"))
    sl = s_homes(s, grid).groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("s_rows"))
    return rl.join(sl, CELL_KEYS, "inner")


def adaptive_cell_split(r: DataFrame, s: DataFrame, eps: float, origin: tuple[float, float],
                        budget: int = 100_000, top_level: int = 2, base_factor: float = 4) -> DataFrame:
    """Quarter cells costing more than ``budget`` comparisons, level by level, down to ``top_level``.

    Level L has cell side base_factor * eps / 2**L, with R envelopes recomputed at
    that side. Returns the leaves holding both sides: level, cell_x, cell_y,
    r_copies, s_rows.
    """
    x0, y0 = origin
    leaves = []
    parents = None
    for level in range(top_level + 1):
        # halving the factor halves the side exactly, as base_factor * eps / 2**level
        loads = _level_loads(r, s, Grid(eps, base_factor / 2 ** level, x0, y0))
        if parents is not None:
            loads = loads.join(
                parents,
                (F.shiftright(loads["cell_x"], 1) == parents["px"]) & (F.shiftright(loads["cell_y"], 1) == parents["py"]),
                "left_semi",
            )
        cand = F.col("r_copies") * F.col("s_rows")
        split = cand > F.lit(int(budget))
        last = level == top_level
        leaf = loads if last else loads.where(~split)
        leaves.append(leaf.select(F.lit(level).alias("level"), *CELL_KEYS, "r_copies", "s_rows"))
        if not last:
            parents = loads.where(split).select(F.col("cell_x").alias("px"), F.col("cell_y").alias("py"))
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out
