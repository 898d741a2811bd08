"""Streaming queries over delivered point lines (file_name, line_no, line, loaded_at).

The stream's checkpoint records what was read; every micro-batch is written under its own number, so one that was
stopped is finished on restart and none counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from proxigrid.sources.batches import BatchTable
from proxigrid.sources.deliveries import classify_lines, side_of
from proxigrid.streaming.pair_table import PairTable
from proxigrid.streaming.point_files import PointFiles


def delivered_lines(spark: SparkSession, path: str, files_per_batch: int = 64) -> DataFrame:
    """A stream of the Parquet files at ``path``, those there now and those that land later."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _start(stream: DataFrame, batch: Callable[[DataFrame, str], None], checkpoint: str, once: bool,
           mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, number: batch(rows, f"batch-{number}"))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def load_files(stream: DataFrame, files: PointFiles, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep point tables and their quarantine current; with ``once``, stop when all present files are read."""
    return _start(stream, files.apply, checkpoint, once)


def keep_answer(stream: DataFrame, table: PairTable, answer: Callable[[DataFrame], DataFrame], result: BatchTable,
                checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep ``answer`` of the current pairs, such as their count, as the latest version in ``result``."""
    def batch(lines: DataFrame, tag: str) -> None:
        table.apply(lines, tag)
        result.add(tag, answer(table.pairs()))

    return _start(stream, batch, checkpoint, once)


def delivery_volume(stream: DataFrame) -> DataFrame:
    """Daily volume by UTC load day and side: deliveries, lines and usable point lines.

    There is no watermark, so a delivery landing days late still counts in its own day; the state is one row per day
    and side. Each delivery has exactly one line numbered 1, which counts deliveries without a distinct aggregate.
    """
    return (
        classify_lines(stream)
        .groupBy(F.window("loaded_at", "1 day").alias("w"), side_of(F.col("file_name")).alias("side"))
        .agg(F.count(F.when(F.col("line_no") == 1, 1)).alias("deliveries"),
             F.count(F.lit(1)).alias("lines"),
             F.count(F.when(F.col("point"), 1)).alias("points"))
        .select(F.col("w.start").alias("day"), "side", "deliveries", "lines", "points")
    )


def keep_delivery_volume(stream: DataFrame, result: BatchTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the daily volume as the latest version in ``result``."""
    return _start(delivery_volume(stream), lambda rows, tag: result.add(tag, rows), checkpoint, once, "complete")
