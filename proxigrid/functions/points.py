"""Column expressions over points: validity, planar distance, packed cell labels and output lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_COLUMNS = ("id", "lon", "lat")


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf))


def is_usable(id_col: str = "id", x: str = "lon", y: str = "lat") -> Column:
    """A row can take part in a join when its id is set and both coordinates are finite."""
    return F.col(id_col).isNotNull() & is_finite(F.col(x)) & is_finite(F.col(y))


def usable_points(df: DataFrame, id_col: str = "id", x: str = "lon", y: str = "lat") -> DataFrame:
    """Keep the usable rows and only the id, lon, lat columns, repeats included."""
    return df.where(is_usable(id_col, x, y)).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(x).cast("double").alias("lon"),
        F.col(y).cast("double").alias("lat"),
    )


def name_point_columns(df: DataFrame, id_col: str, x: str, y: str) -> DataFrame:
    """Bind three input columns to the point schema id, lon, lat."""
    return df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(x).cast("double").alias("lon"),
        F.col(y).cast("double").alias("lat"),
    )


def prefix_side_columns(df: DataFrame, side: str, keep: tuple[str, ...] = ("cell_x", "cell_y")) -> DataFrame:
    """Prefix the point columns with the side name, keeping the listed extra columns as they are."""
    cols = [F.col(c).alias(f"{side}_{c}") for c in POINT_COLUMNS]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def pair_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar Euclidean distance, written as sqrt(dx*dx + dy*dy) so it rounds like the SQL form."""
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def pack_cell_id(cell_x: Column, cell_y: Column, stride: int = 10000) -> Column:
    """One-number cell label cell_x * stride + cell_y. Labels collide once cell_y leaves [0, stride)."""
    return (cell_x * F.lit(stride) + cell_y).cast("long")


def format_neighbor_line(id_col: Column, count_col: Column) -> Column:
    """Render a dense point as the text line {id, count}."""
    return F.format_string("{%d, %d}", id_col.cast("long"), count_col.cast("long"))
