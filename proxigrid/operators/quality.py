"""Input checks before a join: unusable rows, exact repeats, ids at several positions, stray points.

Sides are tagged 'R' and 'S' and processed in one plan. Grouping keys include
the position where they can, so a hot id spreads over tasks, and every count is
pre-aggregated on the map side.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from proxigrid.functions.points import is_finite, is_usable

POSITION = ["side", "id", "lon", "lat"]
CHUNK_POSITIONS = 50_000


def tag_sides(r: DataFrame, s: DataFrame) -> DataFrame:
    """Both point tables as one DataFrame of side, id, lon, lat, with all rows kept."""
    pick = ["id", "lon", "lat"]
    return (
        r.select(F.lit("R").alias("side"), *pick)
        .unionByName(s.select(F.lit("S").alias("side"), *pick))
    )


def usable_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(is_usable())


def distinct_positions(tagged: DataFrame) -> DataFrame:
    """One row per distinct usable (side, id, lon, lat) with its number of copies."""
    return usable_rows(tagged).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))


def clean_points(r: DataFrame, s: DataFrame) -> DataFrame:
    """Usable rows with exact repeats collapsed: one row per distinct (side, id, lon, lat)."""
    return distinct_positions(tag_sides(r, s)).select(*POSITION)


def duplicate_point_rows(r: DataFrame, s: DataFrame) -> DataFrame:
    """Usable (side, id, lon, lat) delivered two or more times, with the number of copies."""
    return distinct_positions(tag_sides(r, s)).where(F.col("copies") >= 2)


def in_box(box: tuple[float, float, float, float]) -> F.Column:
    min_lon, min_lat, max_lon, max_lat = box
    return F.col("lon").between(float(min_lon), float(max_lon)) & F.col("lat").between(float(min_lat), float(max_lat))


def out_of_box_points(r: DataFrame, s: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Distinct usable points outside the closed box; the join keeps them, this only reports them."""
    return usable_rows(tag_sides(r, s)).where(~in_box(box)).select(*POSITION).distinct()


def point_quality_report(r: DataFrame, s: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Per side: all rows, null ids, null or non-finite coordinates, usable rows, repeats, moved ids, strays."""
    tagged = tag_sides(r, s)
    id_null = F.col("id").isNull()
    coord_null = F.col("lon").isNull() | F.col("lat").isNull()
    finite = is_finite(F.col("lon")) & is_finite(F.col("lat"))
    usable = ~id_null & finite
    counts = tagged.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(id_null, 1)).alias("null_id"),
        F.count(F.when(~id_null & coord_null, 1)).alias("null_coordinate"),
        F.count(F.when(~id_null & ~coord_null & ~finite, 1)).alias("non_finite"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(usable & ~in_box(box), 1)).alias("outside_box"),
    )
    per_id = distinct_positions(tagged).groupBy("side", "id").agg(F.count(F.lit(1)).alias("positions"))
    spread = per_id.groupBy("side").agg(
        F.sum("positions").alias("distinct_usable"),
        F.count(F.when(F.col("positions") >= 2, 1)).alias("moved_ids"),
    )
    sides = tagged.sparkSession.createDataFrame([("R",), ("S",)], "side string")
    out = sides.join(counts, "side", "left").join(spread, "side", "left")

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "side", z("rows").alias("rows"), z("null_id").alias("null_id"),
        z("null_coordinate").alias("null_coordinate"), z("non_finite").alias("non_finite"),
        z("usable").alias("usable"), (z("usable") - z("distinct_usable")).alias("repeated"),
        z("moved_ids").alias("moved_ids"), z("outside_box").alias("outside_box"),
    )


def point_extent(r: DataFrame, s: DataFrame) -> DataFrame:
    """Per side: usable rows, distinct usable ids and the bounding box of usable points."""
    def one(df: DataFrame, side: str) -> DataFrame:
        u = df.where(is_usable())
        return u.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
            F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
            F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        ).select(F.lit(side).alias("side"), "*")
    return one(r, "R").unionByName(one(s, "S"))


_HULL_SCHEMA = StructType([
    StructField("side", StringType()), StructField("id", LongType()),
    StructField("lon", DoubleType()), StructField("lat", DoubleType()),
])
_SPREAD_SCHEMA = StructType([
    StructField("side", StringType()), StructField("id", LongType()), StructField("spread", DoubleType()),
])


def _hull_indexes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Indexes of a superset of the convex hull's vertices (collinear and near-collinear points kept)."""
    n = len(x)
    if n <= 3:
        return np.arange(n)
    order = np.lexsort((y, x))
    xs, ys = x[order], y[order]
    scale = max(np.abs(xs).max(), np.abs(ys).max(), 1.0)
    tol = -1e-9 * scale * scale

    def chain(idx):
        out: list[int] = []
        for i in idx:
            while len(out) >= 2:
                a, b = out[-2], out[-1]
                cross = (xs[b] - xs[a]) * (ys[i] - ys[a]) - (ys[b] - ys[a]) * (xs[i] - xs[a])
                if cross < tol:
                    out.pop()
                else:
                    break
            out.append(i)
        return out

    lower = chain(range(n))
    upper = chain(range(n - 1, -1, -1))
    keep = np.unique(np.array(lower + upper))
    return order[keep]


def _hull_points(pdf: pd.DataFrame) -> pd.DataFrame:
    idx = _hull_indexes(pdf["lon"].to_numpy(), pdf["lat"].to_numpy())
    return pdf.iloc[idx][["side", "id", "lon", "lat"]]


def _diameter(pdf: pd.DataFrame) -> pd.DataFrame:
    x = pdf["lon"].to_numpy()
    y = pdf["lat"].to_numpy()
    idx = _hull_indexes(x, y)
    x, y = x[idx], y[idx]
    best = 0.0
    block = 2048
    for start in range(0, len(x), block):
        xa, ya = x[start:start + block, None], y[start:start + block, None]
        dx = x[None, :] - xa
        dy = y[None, :] - ya
        best = max(best, float(np.sqrt(dx * dx + dy * dy).max()))
    return pd.DataFrame({"side": [pdf["side"].iloc[0]], "id": [pdf["id"].iloc[0]], "spread": [best]})


def conflicting_ids(r: DataFrame, s: DataFrame) -> DataFrame:
    """Ids at two or more distinct positions on a side: the number of positions and their largest distance.

    The largest distance is attained between convex-hull vertices. Positions of an
    id are cut into chunks of bounded size, each chunk is reduced to its hull, and
    the hulls of one id are merged for the final distance, so no task holds an
    unbounded group and no pairs are emitted beyond the hull.
    """
    # ship this module's helpers with the tasks, so workers need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    pos = distinct_positions(tag_sides(r, s)).select(*POSITION)
    counts = pos.groupBy("side", "id").agg(F.count(F.lit(1)).alias("positions")).where(F.col("positions") >= 2)
    moved = pos.join(counts, ["side", "id"], "inner")
    chunk = F.pmod(F.xxhash64("lon", "lat"), F.ceil(F.col("positions") / F.lit(CHUNK_POSITIONS)))
    hulls = (
        moved.withColumn("chunk", chunk).groupBy("side", "id", "chunk")
        .applyInPandas(_hull_points, _HULL_SCHEMA)
    )
    spread = hulls.groupBy("side", "id").applyInPandas(_diameter, _SPREAD_SCHEMA)
    return counts.join(spread, ["side", "id"], "inner").select("side", "id", "positions", "spread")
