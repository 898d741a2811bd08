"""The project's queries over a folder of its Parquet tables, with the standard run's parameters.

Every function takes (spark, root), reads ``{root}/<table>.parquet`` and returns a
lazy DataFrame (some first run a small job to size a broadcast or split hot
cells). R is ``track_points``, the points whose neighbors are counted, and S is
``landmark_points``. The standard run uses eps 0.003, cell factor 4, k 10 and
the grid origin at the low corner of the settings box, (-118.0, 18.0).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.operators import approx as ap
from proxigrid.operators import diagnostics as diag
from proxigrid.operators import graph as gr
from proxigrid.operators import neighbors as nb
from proxigrid.operators import quality as qa
from proxigrid.plans import jobs
from proxigrid.plans import settings as st
from proxigrid.sources import deliveries as dl
from proxigrid.sources.points import scan_points_lines
from proxigrid.operators.grid import Grid, assign_home_cell, envelope_cell_range, replicate_to_cells
from proxigrid.operators.knn import nearest_neighbors
from proxigrid.operators.join import distance_join as _distance_join
from proxigrid.operators.join import keyed_join, matched_pairs
from proxigrid.operators.boxes import count_in_boxes
from proxigrid.operators.outlines import convex_outlines, micro_degrees, points_in_outlines
from proxigrid.operators.thinning import thin_points
from proxigrid.functions.points import is_usable, usable_points
from proxigrid.session import fresh_path, work_dir
from proxigrid.sources.points import read_table

EPS = 0.003
CELL_FACTOR = 4
K = 10
ORIGIN = (-118.0, 18.0)
BOX = (-118.0, 18.0, -68.0, 50.0)
STUDY_RADII = (0.003, 0.006, 0.012)


def grid() -> Grid:
    return Grid(EPS, CELL_FACTOR, *ORIGIN)


def tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_points")


def landmarks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landmark_points")


def pairs(spark: SparkSession, root: str, eps: float = EPS) -> DataFrame:
    """Distinct (r_id, s_id, distance) within eps of the two point tables."""
    return _distance_join(tracks(spark, root), landmarks(spark, root), eps, CELL_FACTOR, ORIGIN)


def home_cells(spark: SparkSession, root: str) -> DataFrame:
    return assign_home_cell(usable_points(landmarks(spark, root)), grid())


def envelope_cells(spark: SparkSession, root: str) -> DataFrame:
    return envelope_cell_range(usable_points(tracks(spark, root)), grid())


def replicated_cells(spark: SparkSession, root: str) -> DataFrame:
    return replicate_to_cells(usable_points(tracks(spark, root)), grid())


def distance_join(spark: SparkSession, root: str) -> DataFrame:
    return pairs(spark, root)


def pair_count(spark: SparkSession, root: str) -> DataFrame:
    return nb.pair_count(pairs(spark, root))


def pair_count_skewed(spark: SparkSession, root: str) -> DataFrame:
    """Query A where a third of the R rows lie in one cell."""
    crowded = read_table(spark, root, "skewed_track_points")
    return nb.pair_count(_distance_join(crowded, landmarks(spark, root), EPS, CELL_FACTOR, ORIGIN))


def candidate_count(spark: SparkSession, root: str) -> DataFrame:
    return diag.candidate_count(tracks(spark, root), landmarks(spark, root), grid())


def neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    return nb.neighbor_counts(pairs(spark, root))


def dense_points(spark: SparkSession, root: str) -> DataFrame:
    return nb.dense_points(pairs(spark, root), K)


def dense_points_inclusive(spark: SparkSession, root: str) -> DataFrame:
    return nb.dense_points(pairs(spark, root), K, inclusive=True)


def dense_point_count(spark: SparkSession, root: str) -> DataFrame:
    return nb.dense_point_count(pairs(spark, root), K)


def neighbor_lines(spark: SparkSession, root: str) -> DataFrame:
    return nb.neighbor_lines(nb.dense_points(pairs(spark, root), K))


def nearest_landmark(spark: SparkSession, root: str) -> DataFrame:
    return nb.nearest_neighbor(pairs(spark, root))


def reverse_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    return nb.reverse_neighbor_counts(pairs(spark, root))


def neighbor_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return nb.neighbor_count_histogram(tracks(spark, root), pairs(spark, root))


def isolated_point_count(spark: SparkSession, root: str) -> DataFrame:
    return nb.isolated_point_count(tracks(spark, root), pairs(spark, root))


def pair_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return nb.pair_distance_histogram(pairs(spark, root), EPS)


def neighbor_counts_multi_eps(spark: SparkSession, root: str) -> DataFrame:
    wide = pairs(spark, root, max(STUDY_RADII))
    return nb.multi_radius_counts(wide, STUDY_RADII, ("n_003", "n_006", "n_012"))


def self_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = tracks(spark, root)
    return _distance_join(t, t, EPS, CELL_FACTOR, ORIGIN)


def self_pair_count(spark: SparkSession, root: str) -> DataFrame:
    return nb.pair_count(self_pairs(spark, root))


def self_dense_points(spark: SparkSession, root: str) -> DataFrame:
    return nb.dense_points(self_pairs(spark, root), K)


def line_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rail line: its distinct vertex ids and the distinct landmark ids within eps of any vertex."""
    t = tracks(spark, root).where(F.col("line_id").isNotNull())
    vertices = (
        usable_points_with_line(t).distinct().groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )
    matched = matched_pairs(t, landmarks(spark, root), grid(), r_extra=["line_id"])
    near = (
        matched.select("line_id", "s_id").distinct().groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("landmark_points"))
    )
    return vertices.join(near, "line_id", "left").select(
        "line_id", "vertices", F.coalesce(F.col("landmark_points"), F.lit(0)).cast("long").alias("landmark_points"))


def landmark_line_access(spark: SparkSession, root: str) -> DataFrame:
    """Per area landmark: how many rail lines pass within eps and the nearest of them (ties to the smaller line_id)."""
    t = tracks(spark, root).where(F.col("line_id").isNotNull())
    s = landmarks(spark, root).where(F.col("landmark_id").isNotNull())
    near = (
        matched_pairs(t, s, grid(), r_extra=["line_id"], s_extra=["landmark_id"])
        .groupBy("landmark_id", "line_id").agg(F.min("distance").alias("distance"))
        .groupBy("landmark_id").agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct("distance", "line_id")).alias("nearest"))
    )
    return s.where(is_usable()).select("landmark_id").distinct().join(near, "landmark_id", "left").select(
        "landmark_id", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "nearest.line_id", "nearest.distance")


def usable_points_with_line(t: DataFrame) -> DataFrame:
    return t.where(is_usable()).select("id", "line_id")


def cell_join_cost(spark: SparkSession, root: str) -> DataFrame:
    return diag.cell_join_cost(tracks(spark, root), landmarks(spark, root), grid())


def hot_cells(spark: SparkSession, root: str) -> DataFrame:
    return diag.hot_cells(tracks(spark, root), landmarks(spark, root), grid(), 20)


def replication_stats(spark: SparkSession, root: str) -> DataFrame:
    return diag.replication_stats(tracks(spark, root), grid())


def cell_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return diag.cell_occupancy(tracks(spark, root), landmarks(spark, root), grid())


def packed_cell_collisions(spark: SparkSession, root: str) -> DataFrame:
    return diag.packed_cell_collisions(tracks(spark, root), landmarks(spark, root), Grid(EPS, 1, *ORIGIN))


def adaptive_cell_split(spark: SparkSession, root: str) -> DataFrame:
    return diag.adaptive_cell_split(tracks(spark, root), landmarks(spark, root), EPS, ORIGIN, 100_000, 2)


def point_extent(spark: SparkSession, root: str) -> DataFrame:
    return qa.point_extent(tracks(spark, root), landmarks(spark, root))


def point_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.point_quality_report(tracks(spark, root), landmarks(spark, root), BOX)


def conflicting_ids(spark: SparkSession, root: str) -> DataFrame:
    return qa.conflicting_ids(tracks(spark, root), landmarks(spark, root))


def duplicate_point_rows(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_point_rows(tracks(spark, root), landmarks(spark, root))


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows of both sides without exact repeats, written as one table partitioned by side."""
    path = fresh_path(spark, "clean_points")
    qa.clean_points(tracks(spark, root), landmarks(spark, root)).write.partitionBy("side").parquet(path)
    return spark.read.schema("id long, lon double, lat double, side string").parquet(path).select("side", "id", "lon", "lat")


def run_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_settings")


def settings_box(settings: DataFrame) -> tuple[float, float, float, float]:
    """The smallest box holding every settings row's box."""
    row = settings.agg(F.min("min_lon"), F.min("min_lat"), F.max("max_lon"), F.max("max_lat")).first()
    return tuple(float(v) for v in row)


def out_of_box_points(spark: SparkSession, root: str) -> DataFrame:
    box = settings_box(run_settings(spark, root))
    return qa.out_of_box_points(tracks(spark, root), landmarks(spark, root), box)


def settings_validation(spark: SparkSession, root: str) -> DataFrame:
    return st.settings_validation(run_settings(spark, root))


def grid_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return st.grid_dimensions(run_settings(spark, root))


def pair_count_by_eps(spark: SparkSession, root: str) -> DataFrame:
    return st.pair_count_by_eps(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))


def cell_factor_choice(spark: SparkSession, root: str) -> DataFrame:
    return st.cell_factor_choice(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))


def occupancy_profile(spark: SparkSession, root: str) -> DataFrame:
    return st.occupancy_profile(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))


def grid_profile(spark: SparkSession, root: str) -> DataFrame:
    return st.grid_profile(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))


def settings_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return st.settings_dispatch(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))


def scenario_log(spark: SparkSession, root: str) -> DataFrame:
    """The sweep's log, one for each folder of tables: a rerun replaces the rows of its runs."""
    path = f"{work_dir(spark)}/scenario_log-{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    rows = st.scenario_rows(tracks(spark, root), landmarks(spark, root), run_settings(spark, root))
    st.write_scenario_log(rows, path)
    return st.read_scenario_log(spark, path)


def timed_scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    sc = spark.sparkContext
    layout = (f"master={sc.master} executors={sc.getConf().get('spark.executor.instances', 'n/a')} "
              f"cores={sc.getConf().get('spark.executor.cores', 'n/a')} "
              f"memory={sc.getConf().get('spark.executor.memory', 'n/a')}")
    return st.timed_sweep(tracks(spark, root), landmarks(spark, root), run_settings(spark, root), layout)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: pair count, grid size over the standard box and candidate count.

    The two counts are aggregated separately and folded into one row by a union
    and a global aggregate, without joining the two results.
    """
    cx, cy = diag.grid_dimensions(BOX, grid().cell)
    pc = pair_count(spark, root).select("pair_count", F.lit(None).cast("long").alias("candidate_count"))
    cc = candidate_count(spark, root).select(F.lit(None).cast("long").alias("pair_count"), "candidate_count")
    return pc.unionByName(cc).agg(
        F.max("pair_count").alias("pair_count"), F.lit(cx).cast("long").alias("cells_x"),
        F.lit(cy).cast("long").alias("cells_y"), F.max("candidate_count").alias("candidate_count"))


def point_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "point_lines")


def scan_points_tsv(spark: SparkSession, root: str) -> DataFrame:
    return scan_points_lines(point_lines(spark, root))


def load_point_files(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_point_files_job(point_lines(spark, root), fresh_path(spark, "points"))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quarantine_job(point_lines(spark, root), fresh_path(spark, "quarantine"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return dl.file_inventory(point_lines(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    return dl.redelivered_files(point_lines(spark, root))


def delivered_pair_count(spark: SparkSession, root: str) -> DataFrame:
    return jobs.delivered_pair_count(point_lines(spark, root), EPS, CELL_FACTOR, ORIGIN)


def pair_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Query A end to end into a new folder of this run, replacing it on a rerun."""
    out = fresh_path(spark, "pair_count")
    return jobs.pair_count_job(point_lines(spark, root), out, EPS, CELL_FACTOR, ORIGIN, mode="overwrite")


def dense_points_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.dense_points_job(point_lines(spark, root), fresh_path(spark, "dense_points"), EPS, K,
                                 CELL_FACTOR, ORIGIN)


def query_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Both queries' answers at the end of each load day, kept in one table for each folder of tables."""
    path = f"{work_dir(spark)}/query_history-{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    return jobs.query_history_job(point_lines(spark, root), path, EPS, K, CELL_FACTOR, ORIGIN)


def knn_join(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest S ids of every R id, however far away."""
    return nearest_neighbors(tracks(spark, root), landmarks(spark, root), 5)


def cell_diagnostics_job(spark: SparkSession, root: str) -> DataFrame:
    return jobs.cell_diagnostics_job(tracks(spark, root), landmarks(spark, root), grid(),
                                     fresh_path(spark, "cell_diagnostics"))


def thinned_points(spark: SparkSession, root: str) -> DataFrame:
    """Track points more than eps apart, and for every other one the kept point that stands for it."""
    return thin_points(tracks(spark, root), grid())


def in_box(df: DataFrame) -> DataFrame:
    """Rows with an id and a place within the standard box, so that no stray point stretches an outline or a window."""
    west, south, east, north = BOX
    return df.where(F.col("id").isNotNull() & F.col("lon").between(west, east) & F.col("lat").between(south, north))


def points_in_landmark_hulls(spark: SparkSession, root: str) -> DataFrame:
    """Per area landmark, the distinct track ids within the convex outline of its points, border included."""
    place = [micro_degrees("lon").alias("x"), micro_degrees("lat").alias("y")]
    outlines = convex_outlines(in_box(landmarks(spark, root)).where("landmark_id IS NOT NULL").select(F.col("landmark_id").alias("grp"), *place))
    work_dir(spark)
    outlines = outlines.checkpoint()
    inside = points_in_outlines(in_box(tracks(spark, root)).select("id", *place), outlines).groupBy("grp").agg(F.count("id").alias("r_ids"))
    return outlines.select("grp").join(inside, "grp", "left").select(
        F.col("grp").alias("landmark_id"), F.coalesce("r_ids", F.lit(0)).cast("long").alias("r_ids"))


def box_point_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rail line, the smallest box around its points and the distinct landmark points within it."""
    windows = in_box(tracks(spark, root)).where("line_id IS NOT NULL").groupBy(F.col("line_id").alias("box")).agg(
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"), F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"))
    return count_in_boxes(in_box(landmarks(spark, root)), windows).withColumnsRenamed({"box": "line_id", "n_points": "landmark_points"})


def proximity_components(spark: SparkSession, root: str) -> DataFrame:
    return gr.proximity_components(tracks(spark, root), landmarks(spark, root), grid())


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    return gr.density_clusters(tracks(spark, root), grid(), K)


def matched(spark: SparkSession, root: str) -> DataFrame:
    """Every (R row, S row) within eps, repeats not yet removed."""
    return matched_pairs(tracks(spark, root), landmarks(spark, root), grid())


def approx_pair_count(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_pair_count(matched(spark, root))


def approx_distinct_neighbor_ids(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_neighbor_ids(matched(spark, root))


def approx_neighbor_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_neighbor_quantiles(pairs(spark, root))


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (R copy, S row) sharing a cell under the exact envelope, before the distance test."""
    g = grid()
    rc = diag.r_copies(tracks(spark, root), g).select(
        F.col("id").alias("r_id"), F.col("lon").alias("r_lon"), F.col("lat").alias("r_lat"), "cell_x", "cell_y")
    sc = diag.s_homes(landmarks(spark, root), g).select(
        F.col("id").alias("s_id"), F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"), "cell_x", "cell_y")
    return keyed_join(rc, sc, broadcast_right=False).select("cell_x", "cell_y", "r_id", "r_lon", "r_lat", "s_id", "s_lon", "s_lat")


def cell_occupancy_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per side: occupied cells and the min, max and mean rows per cell, without writing files."""
    return diag.cell_occupancy_stats(cell_occupancy(spark, root)).select(
        "side", "cells", "min_count", "max_count", "avg_count")
