"""Point inputs: typed point tables, headerless TSV files and raw delivered lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.functions.points import name_point_columns
from proxigrid.functions.text import fields, parse_id, parse_number, point_fields, strip_one_cr


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_points_tsv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated point files from any Hadoop path as id, lon, lat.

    A missing or unparsable field reads as null, by the same rules as delivered lines, and no row is dropped.
    """
    _, id_, lon, lat = point_fields(F.col("value"))
    return spark.read.text(path).where(F.length("value") > 0).select(id_.alias("id"), lon.alias("lon"), lat.alias("lat"))


@dataclass(frozen=True)
class PointFile:
    """A headerless tab-separated text file (or folder, or pattern) of points, with its columns as the user names them."""

    path: str
    columns: tuple[str, ...]
    id: str
    lon: str
    lat: str


def read_point_file(spark: SparkSession, file: PointFile) -> DataFrame:
    """The points of a file as id, lon, lat; what does not parse as a 64-bit id or a number is null."""
    parts = fields(strip_one_cr(F.col("value")))
    part = {name: F.get(parts, i) for i, name in enumerate(file.columns)}
    return name_point_columns(
        spark.read.text(file.path).select(parse_id(part[file.id]).alias("id"), parse_number(part[file.lon]).alias("x"),
                                          parse_number(part[file.lat]).alias("y")), "id", "x", "y")


def scan_points_lines(lines: DataFrame) -> DataFrame:
    """Parse delivered lines (file_name, line_no, line, loaded_at) with the fixed id, lon, lat schema.

    One row per line that is not empty after removing one trailing CR; any field
    that is missing or does not parse is null, the text NaN reads as NaN, and
    fields after the third are ignored. Nothing is dropped or repaired.
    """
    n, id_, lon, lat = point_fields(F.col("line"))
    text_len = F.length(F.col("line")) - F.when(F.col("line").endswith("\r"), 1).otherwise(0)
    return lines.where(text_len > 0).select(
        "file_name", "line_no", "loaded_at",
        id_.alias("id"), lon.alias("lon"), lat.alias("lat"),
    )

