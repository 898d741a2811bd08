"""Streaming queries over a folder's ``point_lines`` table, with the standard run's parameters.

Each reads the table's files as a stream until all are processed and returns the state it ends in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.operators import neighbors as nb
from proxigrid.plans.standard import CELL_FACTOR, EPS, K, ORIGIN, point_lines
from proxigrid.session import fresh_path
from proxigrid.sources.batches import BatchTable
from proxigrid.streaming import live
from proxigrid.streaming.pair_table import PairTable
from proxigrid.streaming.point_files import PointFiles

COUNTS = "r_id long, neighbor_count long"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    # a stream takes a single file only through a pattern; a folder of files matches it as well
    return live.delivered_lines(spark, f"{root}/point_lines.parquet*")


def _answer(spark: SparkSession, root: str, answer: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    path = fresh_path(spark, "live-answer")
    result = BatchTable(spark, f"{path}/answers", schema)
    table = PairTable(spark, f"{path}/pairs", EPS, CELL_FACTOR, ORIGIN)
    live.keep_answer(_lines(spark, root), table, answer, result, f"{path}/checkpoint").awaitTermination()
    return result.latest()


def stream_load_point_files(spark: SparkSession, root: str) -> DataFrame:
    """Points of each file's latest delivery, kept current as files land."""
    path = fresh_path(spark, "live-points")
    files = PointFiles(spark, path)
    live.load_files(_lines(spark, root), files, f"{path}/checkpoint").awaitTermination()
    return files.points()


def stream_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Query A over the current files, kept current as files land."""
    return _answer(spark, root, nb.pair_count, "pair_count long")


def stream_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Neighbor counts of all R ids that have any, kept current as files land."""
    return _answer(spark, root, nb.neighbor_counts, COUNTS)


def stream_dense_points(spark: SparkSession, root: str) -> DataFrame:
    """Query B over the current files: ids enter and leave as their counts cross k."""
    return _answer(spark, root, lambda pairs: nb.dense_points(pairs, K), COUNTS)


def stream_delivery_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, lines and points by load day and side."""
    path = fresh_path(spark, "live-volume")
    result = BatchTable(spark, path, "day timestamp, side string, deliveries long, lines long, points long")
    live.keep_delivery_volume(_lines(spark, root), result, f"{path}/checkpoint").awaitTermination()
    return result.latest()


def pair_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """All pairs after merging every delivery into a stored pair table, each file's deliveries in order of loading.

    Deliveries of different files replace nothing of each other, so one step merges the nth delivery of every file.
    """
    lines = point_lines(spark, root)
    order = Window.partitionBy("file_name").orderBy("loaded_at")
    nth = lines.select("file_name", "loaded_at").distinct().withColumn("_nth", F.row_number().over(order))
    table = PairTable(spark, fresh_path(spark, "pair-table"), EPS, CELL_FACTOR, ORIGIN)
    for n in range(1, (nth.agg(F.max("_nth")).first()[0] or 0) + 1):
        step = nth.where(F.col("_nth") == n).drop("_nth")
        table.apply(lines.join(step, ["file_name", "loaded_at"], "left_semi"), f"delivery-{n}")
    return table.pairs()
