"""A stored table of all pairs within eps that follows the delivered files.

Every stored pair names the two deliveries it comes from. New deliveries are joined with the current points of the
other side, and only the pairs they bring are written. Pairs of a replaced delivery stop counting when the table is
read, so neither a new nor a replaced file rewrites what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.operators.grid import Grid
from proxigrid.operators.join import distinct_pairs, matched_pairs
from proxigrid.operators.lookup import join_checked
from proxigrid.sources.batches import BatchTable
from proxigrid.streaming.point_files import PointFiles

R_DELIVERY, S_DELIVERY = ["r_file", "r_loaded_at"], ["s_file", "s_loaded_at"]


def _side(points: DataFrame, side: str) -> DataFrame:
    name = side.lower()
    return points.where(F.col("side") == side).select(
        "id", "lon", "lat", F.col("file_name").alias(f"{name}_file"), F.col("loaded_at").alias(f"{name}_loaded_at"))


class PairTable:
    """Pairs within one radius; a table of another radius needs a path of its own."""

    def __init__(self, spark: SparkSession, path: str, eps: float, cell_factor: float = 4,
                 origin: tuple[float, float] = (0.0, 0.0)):
        self.grid = Grid(eps, cell_factor, *origin)
        self.files = PointFiles(spark, f"{path}/files")
        self.found = BatchTable(spark, f"{path}/pairs", "r_file string, r_loaded_at timestamp, s_file string, "
                                                        "s_loaded_at timestamp, r_id long, s_id long, distance double")

    def apply(self, lines: DataFrame, tag: str) -> None:
        """Add delivered lines as batch ``tag``, with the pairs they bring; repeating a stopped batch finishes it."""
        self.files.apply(lines, tag)
        if tag in self.found.batches():
            return
        new = self.files.points([tag])
        old = self.files.points([t for t in self.files.lines.batches() if t != tag])
        pairs = self._join(new, self.files.points()).unionByName(self._join(old, new))
        self.found.add(tag, pairs)

    def _join(self, r: DataFrame, s: DataFrame) -> DataFrame:
        keys = [*R_DELIVERY, *S_DELIVERY, "r_id", "s_id"]
        matched = matched_pairs(_side(r, "R"), _side(s, "S"), self.grid, r_extra=R_DELIVERY, s_extra=S_DELIVERY)
        return matched.groupBy(*keys).agg(F.min("distance").alias("distance"))

    def pairs(self) -> DataFrame:
        """Pairs of current points: r_id, s_id and their smallest distance."""
        rows, current = self.found.rows(), self.files.current()
        rows = join_checked(rows, current.toDF(*R_DELIVERY), R_DELIVERY, "left_semi")
        return distinct_pairs(join_checked(rows, current.toDF(*S_DELIVERY), S_DELIVERY, "left_semi"))
