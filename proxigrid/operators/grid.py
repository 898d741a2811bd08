"""The uniform grid that turns an eps-distance join into an equi-join on cells.

S points go to the one cell that holds them (closed at the low edge). R points go
to every cell that their square of half-width eps touches, so that each S point
within eps shares a cell with an R copy. Two functions compute R's cells:

* ``envelope_cell_range`` / ``replicate_to_cells`` evaluate the published formula
  ``floor((lon - x0 - eps) / c)`` exactly, for reports and cost figures;
* ``replicate_for_join`` widens the square by a margin above
  the rounding error and subtracts the origin last. Both steps are monotone in the
  coordinate, so an S point within eps can never fall outside the range, even at
  a cell edge. The join uses these.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative widening of eps and a bound on the rounding error of one coordinate,
# used only for the join's cell ranges (see the module docstring).
EPS_PAD = 1e-9
COORD_ULP_BOUND = 1e-15


def validate_parameters(eps: float, cell_factor: float, min_factor: float = 1) -> None:
    """Raise ValueError for a radius that is not finite and positive or a cell factor below min_factor."""
    if eps is None or isinstance(eps, bool) or not isinstance(eps, (int, float)) or not math.isfinite(eps) \
            or eps <= 0:
        raise ValueError(f"eps must be a finite number > 0, got {eps!r}")
    if cell_factor is None or isinstance(cell_factor, bool) or not isinstance(cell_factor, (int, float)) \
            or not math.isfinite(cell_factor) or cell_factor < min_factor or cell_factor <= 0:
        raise ValueError(f"cell_factor must be >= {min_factor}, got {cell_factor!r}")


@dataclass(frozen=True)
class Grid:
    """A square grid of side ``cell_factor * eps`` anchored at the origin (x0, y0).

    User-facing settings need a factor of at least 1; finer levels of an adaptive
    split use fractions of a factor, which this class accepts when positive.
    """

    eps: float
    cell_factor: float = 4
    x0: float = 0.0
    y0: float = 0.0

    def __post_init__(self) -> None:
        validate_parameters(self.eps, self.cell_factor, min_factor=0)
        for v in (self.x0, self.y0):
            if not isinstance(v, (int, float)) or not math.isfinite(v):
                raise ValueError(f"grid origin must be finite, got {(self.x0, self.y0)!r}")

    @property
    def cell(self) -> float:
        """The cell side as a double."""
        return float(self.cell_factor) * float(self.eps)


def home_cell_x(grid: Grid, lon: Column | None = None) -> Column:
    lon = F.col("lon") if lon is None else lon
    return F.floor((lon - F.lit(float(grid.x0))) / F.lit(grid.cell))


def home_cell_y(grid: Grid, lat: Column | None = None) -> Column:
    lat = F.col("lat") if lat is None else lat
    return F.floor((lat - F.lit(float(grid.y0))) / F.lit(grid.cell))


def assign_home_cell(points: DataFrame, grid: Grid) -> DataFrame:
    """Add cell_x, cell_y: the one cell holding each point, floor((v - origin) / c)."""
    return points.withColumn("cell_x", home_cell_x(grid)).withColumn("cell_y", home_cell_y(grid))


def _exact_range(v: Column, origin: float, grid: Grid) -> tuple[Column, Column]:
    o, e, c = F.lit(float(origin)), F.lit(float(grid.eps)), F.lit(grid.cell)
    return F.floor((v - o - e) / c), F.floor((v - o + e) / c)


def envelope_cell_range(points: DataFrame, grid: Grid) -> DataFrame:
    """Add min/max cell indexes of the square of half-width eps around each point (exact formula)."""
    lo_x, hi_x = _exact_range(F.col("lon"), grid.x0, grid)
    lo_y, hi_y = _exact_range(F.col("lat"), grid.y0, grid)
    return points.select(
        "*",
        lo_x.alias("min_cell_x"), hi_x.alias("max_cell_x"),
        lo_y.alias("min_cell_y"), hi_y.alias("max_cell_y"),
    )


def copies_per_point(grid: Grid) -> Column:
    """Number of cells the exact envelope of a point covers."""
    lo_x, hi_x = _exact_range(F.col("lon"), grid.x0, grid)
    lo_y, hi_y = _exact_range(F.col("lat"), grid.y0, grid)
    return (hi_x - lo_x + 1) * (hi_y - lo_y + 1)


def _explode_cells(df: DataFrame, lo_x: Column, hi_x: Column, lo_y: Column, hi_y: Column,
                   keep: list[str]) -> DataFrame:
    return (
        df.select(*keep, F.explode(F.sequence(lo_x, hi_x)).alias("cell_x"), lo_y.alias("_lo_y"), hi_y.alias("_hi_y"))
        .select(*keep, "cell_x", F.explode(F.sequence(F.col("_lo_y"), F.col("_hi_y"))).alias("cell_y"))
    )


def replicate_to_cells(points: DataFrame, grid: Grid) -> DataFrame:
    """One copy of each point per cell of its exact envelope, as columns cell_x, cell_y."""
    lo_x, hi_x = _exact_range(F.col("lon"), grid.x0, grid)
    lo_y, hi_y = _exact_range(F.col("lat"), grid.y0, grid)
    return _explode_cells(points, lo_x, hi_x, lo_y, hi_y, list(points.columns))


def _safe_range(v: Column, origin: float, grid: Grid) -> tuple[Column, Column]:
    # The rounding margin grows with |v| but is capped at eps: beyond that magnitude
    # neighbours of a point are a few units in the last place away, which 2 * eps covers,
    # and a stray huge coordinate still gets only a few cells.
    margin = F.least(F.abs(v) * F.lit(COORD_ULP_BOUND), F.lit(float(grid.eps)))
    reach = F.lit(float(grid.eps) * (1.0 + EPS_PAD)) + margin
    o, c = F.lit(float(origin)), F.lit(grid.cell)
    return F.floor((v - reach - o) / c), F.floor((v + reach - o) / c)


def max_join_copies(grid: Grid) -> int:
    """An upper bound on the cells of one point's widened envelope (its half-width is at most 2 * eps)."""
    per_axis = math.ceil(4.0 / float(grid.cell_factor)) + 2
    return per_axis * per_axis


def replicate_for_join(points: DataFrame, grid: Grid) -> DataFrame:
    """One copy of each point per cell of its widened envelope, for the exact join."""
    lo_x, hi_x = _safe_range(F.col("lon"), grid.x0, grid)
    lo_y, hi_y = _safe_range(F.col("lat"), grid.y0, grid)
    return _explode_cells(points, lo_x, hi_x, lo_y, hi_y, list(points.columns))


def partition_by_cell(cells: DataFrame, num_partitions: int | None = None, cache: bool = False) -> DataFrame:
    """Hash-partition rows by cell so later joins and aggregates on the cell reuse the layout."""
    out = cells.repartition(num_partitions, "cell_x", "cell_y") if num_partitions else \
        cells.repartition("cell_x", "cell_y")
    return out.cache() if cache else out
