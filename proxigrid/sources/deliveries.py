"""Delivered point files: latest deliveries, usable point lines, quarantine and accounting.

A delivery is all lines of one (file_name, loaded_at). A file delivered again
replaces its earlier delivery whole. Files under ``tracks/`` hold R points and
files under ``landmarks/`` hold S points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from proxigrid.functions.text import POINT_LINE_PATTERN, fields, parse_id, strip_one_cr
from proxigrid.operators.lookup import join_checked


def side_of(file_name: F.Column) -> F.Column:
    """'R' for tracks/..., 'S' for landmarks/..., else null."""
    return F.when(file_name.startswith("tracks/"), "R").when(file_name.startswith("landmarks/"), "S")


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with its line count and whether it is the file's latest."""
    per = lines.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("lines"))
    latest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    return per.withColumn("current", F.col("loaded_at") == latest)


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's latest delivery.

    The per-file latest time is a small grouped table; it is joined back by a
    broadcast when its exact row count allows, else by a shuffle join.
    """
    latest = lines.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    return join_checked(lines, latest, ["file_name", "loaded_at"], "left_semi")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add blank, point, reason, id, lon and lat to raw lines (one trailing CR removed first).

    A point has exactly three tab-separated fields: an integer within 64 bits and
    two finite numbers. One anchored pattern decides the shape of the common,
    good line; the field-by-field checks that name a reason run only for the
    others. reason is null for blank lines and points, else the first problem:
    'fields' (not exactly three fields), 'id' or 'coordinate'. id, lon and lat
    are set for points only.
    """
    text = strip_one_cr(F.col("line"))
    parts = fields(text)
    id_ = F.get(parts, 0).try_cast("long")
    lon = F.get(parts, 1).try_cast("double")
    lat = F.get(parts, 2).try_cast("double")
    finite = (F.abs(lon) < F.lit(float("inf"))) & (F.abs(lat) < F.lit(float("inf")))
    blank = F.length(text) == 0
    shaped = text.rlike(POINT_LINE_PATTERN)
    point = shaped & id_.isNotNull() & finite
    staged = lines.select("*", blank.alias("blank"), point.alias("point"), parts.alias("_parts"))
    p = F.col("_parts")
    return staged.select(
        *lines.columns, "blank", "point",
        F.when(F.col("blank") | F.col("point"), F.lit(None).cast("string"))
        .when(F.size(p) != 3, "fields")
        .when(parse_id(F.get(p, 0)).isNull(), "id")
        .otherwise("coordinate").alias("reason"),
        F.when(F.col("point"), F.get(p, 0).try_cast("long")).alias("id"),
        F.when(F.col("point"), F.get(p, 1).try_cast("double")).alias("lon"),
        F.when(F.col("point"), F.get(p, 2).try_cast("double")).alias("lat"),
    )


def point_rows(lines: DataFrame) -> DataFrame:
    """Usable point lines as side, file_name, line_no, id, lon, lat, loaded_at."""
    return (
        classify_lines(lines).where(F.col("point"))
        .select(side_of(F.col("file_name")).alias("side"), "file_name", "line_no", "id", "lon", "lat", "loaded_at")
    )


def load_point_files(lines: DataFrame) -> DataFrame:
    """Usable points of each file's latest delivery, one row per line."""
    return point_rows(latest_deliveries(lines))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest deliveries that are neither blank nor points, with the reason."""
    return (
        classify_lines(latest_deliveries(lines)).where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """One accounting row per delivery: lines, blank, points, bad, whether all lines end in CR, and currency."""
    c = classify_lines(lines)
    per = c.groupBy("file_name", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank"),
        F.count(F.when(F.col("point"), 1)).alias("points"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
    )
    latest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    return per.select(
        "file_name", "loaded_at", side_of(F.col("file_name")).alias("side"), "lines", "blank", "points",
        (F.col("lines") - F.col("blank") - F.col("points")).alias("bad"), "crlf",
        (F.col("loaded_at") == latest).alias("current"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered twice or more: count, first and last time, and lines changed by the last delivery."""
    per = lines.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    ranked = per.select("file_name", "loaded_at", F.row_number().over(order).alias("pos"),
                        F.count(F.lit(1)).over(Window.partitionBy("file_name")).alias("deliveries"))
    files = ranked.groupBy("file_name").agg(
        F.max("deliveries").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).where(F.col("deliveries") >= 2)
    last_two = ranked.where((F.col("pos") <= 2) & (F.col("deliveries") >= 2)).select("file_name", "loaded_at", "pos")
    both = join_checked(lines, last_two, ["file_name", "loaded_at"], "inner")
    per_line = both.groupBy("file_name", "line_no").agg(
        F.max(F.when(F.col("pos") == 1, F.col("line"))).alias("new"),
        F.max(F.when(F.col("pos") == 2, F.col("line"))).alias("old"),
        F.count(F.when(F.col("pos") == 1, 1)).alias("in_new"),
        F.count(F.when(F.col("pos") == 2, 1)).alias("in_old"),
    )
    changed = per_line.where(
        (F.col("in_new") == 0) | (F.col("in_old") == 0) | (F.col("new") != F.col("old"))
    ).groupBy("file_name").agg(F.count(F.lit(1)).alias("changed_lines"))
    return (
        files.join(changed, "file_name", "left")
        .select("file_name", "deliveries", "first_loaded_at", "last_loaded_at",
                F.coalesce(F.col("changed_lines"), F.lit(0)).cast("long").alias("changed_lines"))
    )
