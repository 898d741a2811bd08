"""Points in many large, overlapping boxes, counted from whole cells of a grid that is halved only along the boxes' edges.

A cell that lies within a box adds its stored count; one that an edge crosses is cut into smaller cells. Single points are compared
only in the smallest cells on an edge, so a box costs about as much as its outline is long, not as many points as it holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.functions.points import usable_points
from proxigrid.operators.knn import DEPTH, FIRST_STEP, STEP, at_level, cell_index, fine_enough, in_cells, written
from proxigrid.operators.lookup import join_checked

EDGES = ["min_lon", "min_lat", "max_lon", "max_lat"]


def count_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Add to every box (a unique, non-null ``box`` and its four edges) ``n_points``, the distinct usable (id, lon, lat) within it.

    Points on an edge count. Boxes without points get 0.
    """
    points = usable_points(points)
    extent = points.agg(F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")).first()
    if extent[0] is None:
        return boxes.select("box", *EDGES, F.lit(0).cast("long").alias("n_points"))
    corner, side = (extent[0], extent[1]), max(extent[2] - extent[0], extent[3] - extent[1]) or 1.0
    points = written(in_cells(points, corner, side), "box-points")
    cells = written(points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")), "box-cells")
    boxes = written(boxes.select("box", *EDGES), "boxes")

    ends = [cell_index(c, corner[i % 2], side).alias(name) for i, (c, name) in enumerate(zip(EDGES, ("x0", "y0", "x1", "y1")))]
    crossed = boxes.select("*", *ends, F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    finest, shift, step, counts = fine_enough(points), DEPTH, FIRST_STEP, []
    while shift > finest:
        shift -= step
        inner = at_level(cells, shift, "in_", "n").select("*", F.shiftright("in_x", step).alias("x"), F.shiftright("in_y", step).alias("y"))
        met = join_checked(crossed, inner, ["x", "y"]).drop("x", "y").withColumnsRenamed({"in_x": "x", "in_y": "y"})
        low = {c: F.shiftleft(c, shift) for c in "xy"}
        high = {c: F.shiftleft(F.col(c) + 1, shift) - 1 for c in "xy"}
        # points in cells strictly between those of two edges lie strictly between the edges
        within = reduce(lambda a, b: a & b, [(low[c] > F.col(f"{c}0")) & (high[c] < F.col(f"{c}1")) for c in "xy"])
        touched = reduce(lambda a, b: a & b, [(low[c] <= F.col(f"{c}1")) & (high[c] >= F.col(f"{c}0")) for c in "xy"])
        met = written(met.where(touched).withColumn("within", within), "box-cells-met")
        counts.append(met.where("within").select("box", "n"))
        crossed, step = met.where("NOT within").drop("within", "n"), STEP
    single = points.select("lon", "lat", F.shiftright("x", finest).alias("x"), F.shiftright("y", finest).alias("y"))
    on_edges = crossed.join(single, ["x", "y"]).where("lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat")
    counts.append(on_edges.select("box", F.lit(1).cast("long").alias("n")))
    found = reduce(DataFrame.unionByName, counts).groupBy("box").agg(F.sum("n").alias("n_points"))
    return boxes.join(found, "box", "left").select("box", *EDGES, F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))
