"""Both queries' answers at the end of every load day, from a single join over all deliveries.

A delivery counts from its day until a later day brings the file again. A pair of points then stands while both of their
deliveries do, and a pair of ids while any of its pairs of points does. Every answer is a running sum over the days on which
pairs start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxigrid.operators.grid import Grid
from proxigrid.operators.join import matched_pairs
from proxigrid.operators.lookup import join_checked
from proxigrid.sources.deliveries import point_rows

#: Day number of what still stands after the last delivery.
OPEN_END = 2**31 - 1


def day_number(time: Column) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")


def delivery_spans(lines: DataFrame) -> DataFrame:
    """The days from ``since`` up to but without ``until`` on which a delivery is its file's latest at the day's end."""
    per_day = lines.groupBy("file_name", day_number(F.col("loaded_at")).alias("since")).agg(F.max("loaded_at").alias("loaded_at"))
    following = F.lead("since").over(Window.partitionBy("file_name").orderBy("since"))
    return per_day.select("file_name", "loaded_at", "since", F.coalesce(following, F.lit(OPEN_END)).alias("until"))


def pair_changes(matched: DataFrame) -> DataFrame:
    """When each pair of ids starts (+1) and ends (-1) to stand: r_id, s_id, day and change.

    ``matched`` has a row with since and until for every pair of points; overlapping and touching spans of one pair are one.
    """
    spans = matched.groupBy("r_id", "s_id", "since").agg(F.max("until").alias("until"))
    earlier = Window.partitionBy("r_id", "s_id").orderBy("since")
    reached = F.max("until").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    gap = spans.withColumn("reached", reached).where(F.col("reached").isNull() | (F.col("reached") < F.col("since")))
    last = spans.groupBy("r_id", "s_id").agg(F.max("until").alias("day")).where(F.col("day") < OPEN_END)
    starts = gap.select("r_id", "s_id", F.col("since").alias("day"), F.lit(1).alias("change"))
    pauses = gap.where("reached is not null").select("r_id", "s_id", F.col("reached").alias("day"), F.lit(-1).alias("change"))
    return starts.unionByName(pauses).unionByName(last.withColumn("change", F.lit(-1)))


def answers_by_day(lines: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Per day with a delivery: day, pair_count and dense_point_count as they stood at its end."""
    spans = delivery_spans(lines)
    points = join_checked(point_rows(lines), spans, ["file_name", "loaded_at"])
    r, s = (points.where(F.col("side") == side).select("id", "lon", "lat", F.col("since").alias(f"{side}_since"), F.col("until").alias(f"{side}_until"))
            for side in ("R", "S"))
    matched = (
        matched_pairs(r, s, grid, r_extra=["R_since", "R_until"], s_extra=["S_since", "S_until"])
        .select("r_id", "s_id", F.greatest("R_since", "S_since").alias("since"), F.least("R_until", "S_until").alias("until"))
        .where(F.col("since") < F.col("until"))
    )
    per_id = pair_changes(matched).groupBy("r_id", "day").agg(F.sum("change").alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("r_id").orderBy("day"))
    dense = (F.col("pairs") > k).cast("int") - (F.col("pairs") - F.col("change") > k).cast("int")
    changes = per_id.withColumn("pairs", so_far).groupBy("day").agg(F.sum("change").alias("pairs"), F.sum(dense).alias("dense"))
    days = lines.select(day_number(F.col("loaded_at")).alias("day")).distinct()
    until_now = Window.orderBy("day")  # one row for each day
    return days.join(changes, "day", "left").select(
        F.date_from_unix_date("day").alias("day"), *[F.coalesce(F.sum(c).over(until_now), F.lit(0)).cast("long").alias(name)
                                                     for c, name in (("pairs", "pair_count"), ("dense", "dense_point_count"))])
