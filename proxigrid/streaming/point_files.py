"""Point tables kept current per file: each file's latest delivery replaces its earlier rows.

Lines are parsed once and added to a table that only grows; which delivery of a file counts is decided when the
table is read, so replacing a file rewrites nothing. The deliveries of a batch are committed after its lines, which
makes all of them visible at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.operators.lookup import join_checked
from proxigrid.sources.batches import BatchTable
from proxigrid.sources.deliveries import classify_lines, side_of

DELIVERY = ["file_name", "loaded_at"]


class PointFiles:
    """R and S points and a quarantine of bad lines from delivered files."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = BatchTable(spark, f"{path}/lines", "side string, file_name string, line_no long, id long, lon double, "
                                                        "lat double, loaded_at timestamp, line string, reason string")
        self.deliveries = BatchTable(spark, f"{path}/deliveries", "file_name string, loaded_at timestamp")

    def current(self) -> DataFrame:
        """The delivery that counts for each file: file_name, loaded_at."""
        return self.deliveries.rows().groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))

    def apply(self, lines: DataFrame, tag: str) -> None:
        """Add the delivered ``lines`` (file_name, line_no, line, loaded_at) as batch ``tag``.

        Deliveries older than the current one of their file are left out. A delivery may come in parts, in several
        batches; lines that are stored already are not added again, so repeating a delivery changes nothing.
        """
        if tag in self.deliveries.batches():
            return
        latest = lines.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
        known = self.current().withColumnRenamed("loaded_at", "_known")
        news = latest.join(known, "file_name", "left").where("_known IS NULL OR loaded_at >= _known")
        fresh = join_checked(lines, news.select(*DELIVERY), DELIVERY, "left_semi")
        again = news.where("loaded_at = _known").select(*DELIVERY)
        if not again.isEmpty():
            stored = join_checked(self.lines.rows().select(*DELIVERY, "line_no"), again, DELIVERY, "left_semi")
            fresh = fresh.join(stored, [*DELIVERY, "line_no"], "left_anti")
        self.lines.add(tag, classify_lines(fresh).where("point OR reason IS NOT NULL").select(
            side_of(F.col("file_name")).alias("side"), "file_name", "line_no", "id", "lon", "lat", "loaded_at",
            F.when(~F.col("point"), F.col("line")).alias("line"), "reason"))
        self.deliveries.add(tag, news.select(*DELIVERY))

    def points(self, tags: list[str] | None = None) -> DataFrame:
        """Current points, of all batches or of those named: side, file_name, line_no, id, lon, lat, loaded_at."""
        return join_checked(self.lines.rows(tags).where("reason IS NULL"), self.current(), DELIVERY, "left_semi").select(
            "side", "file_name", "line_no", "id", "lon", "lat", "loaded_at")

    def bad_lines(self) -> DataFrame:
        """Current lines that are neither blank nor points: file_name, line_no, line, reason."""
        return join_checked(self.lines.rows().where("reason IS NOT NULL"), self.current(), DELIVERY, "left_semi").select(
            "file_name", "line_no", "line", "reason")
