"""Counts over the distinct pairs of the distance join: Query A, neighbor counts and Query B.

Each function takes the output of ``distance_join`` (one row per distinct
(r_id, s_id), with its smallest distance) unless it says otherwise. Aggregates
run in two steps, partial then final, so a hot id never sends its rows to one
task unreduced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.functions.points import format_neighbor_line, usable_points


def pair_count(pairs: DataFrame) -> DataFrame:
    """Query A: one row, pair_count, 0 when there are no pairs."""
    return pairs.agg(F.count(F.lit(1)).alias("pair_count"))


def neighbor_counts(pairs: DataFrame, by: str = "r_id") -> DataFrame:
    """Per id of one side in at least one pair, its number of distinct partners."""
    return pairs.groupBy(by).agg(F.count(F.lit(1)).alias("neighbor_count"))


def reverse_neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Per S id, its number of distinct R ids within eps."""
    return neighbor_counts(pairs, "s_id")


def filter_count_threshold(counts: DataFrame, k: int, inclusive: bool = False,
                           column: str = "neighbor_count") -> DataFrame:
    """Keep groups with count > k, or count >= k when inclusive (SQL HAVING)."""
    if k is None or int(k) < 0:
        raise ValueError(f"k must be an integer >= 0, got {k!r}")
    if inclusive and int(k) < 1:
        raise ValueError("the inclusive threshold needs k >= 1: ids without neighbors are not listed")
    c = F.col(column)
    return counts.where(c >= F.lit(int(k)) if inclusive else c > F.lit(int(k)))


def dense_points(pairs: DataFrame, k: int, inclusive: bool = False) -> DataFrame:
    """Query B: R ids with more than k (or at least k) distinct S neighbors."""
    return filter_count_threshold(neighbor_counts(pairs), k, inclusive)


def dense_point_count(pairs: DataFrame, k: int, inclusive: bool = False) -> DataFrame:
    """The number of rows Query B returns, as one row."""
    return dense_points(pairs, k, inclusive).agg(F.count(F.lit(1)).alias("dense_point_count"))


def neighbor_lines(dense: DataFrame) -> DataFrame:
    """Render Query B rows as text lines {id, count}."""
    return dense.select(format_neighbor_line(F.col("r_id"), F.col("neighbor_count")).alias("line"))


def nearest_of_batches(pairs: DataFrame) -> DataFrame:
    """Leaves out pairs that are not an R id's nearest within their batch.

    A join finds the pairs of a point one after another, so few remain to be sorted.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            r_id, s_id, distance = (b[c].to_numpy() for c in ("r_id", "s_id", "distance"))
            order = np.lexsort((s_id, distance, r_id))
            r_id = r_id[order]
            first = np.ones(len(order), bool)
            first[1:] = r_id[1:] != r_id[:-1]
            yield b.take(pa.array(order[first]))

    pairs = pairs.select("r_id", "s_id", "distance")
    return pairs.mapInArrow(nearest, pairs.schema)


def nearest_neighbor(pairs: DataFrame) -> DataFrame:
    """Per R id, the S id at the smallest distance, ties going to the smaller S id."""
    best = F.min(F.struct(F.col("distance"), F.col("s_id"))).alias("best")
    return nearest_of_batches(pairs).groupBy("r_id").agg(best).select("r_id", "best.s_id", "best.distance")


def counts_with_zeros(r: DataFrame, pairs: DataFrame) -> DataFrame:
    """Neighbor count of every distinct usable R id, 0 for ids without a pair.

    A union and one grouping replace an outer join, so repeated ids collapse in
    the partial aggregate before anything moves.
    """
    ids = usable_points(r).select(F.col("id").alias("r_id"), F.lit(0).cast("long").alias("neighbor_count"))
    return (
        ids.unionByName(neighbor_counts(pairs))
        .groupBy("r_id").agg(F.max("neighbor_count").alias("neighbor_count"))
    )


def neighbor_count_histogram(r: DataFrame, pairs: DataFrame) -> DataFrame:
    """How many distinct usable R ids have each neighbor count, 0 included."""
    return counts_with_zeros(r, pairs).groupBy("neighbor_count").agg(F.count(F.lit(1)).alias("r_ids"))


def isolated_point_count(r: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: distinct usable R ids without any S point within eps, and all distinct usable R ids."""
    counts = counts_with_zeros(r, pairs)
    return counts.agg(
        F.count(F.when(F.col("neighbor_count") == 0, 1)).alias("isolated_ids"),
        F.count(F.lit(1)).alias("r_ids"),
    )


def multi_radius_counts(pairs: DataFrame, radii: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per R id paired at the largest radius, its neighbor count at each radius.

    ``pairs`` must come from a join at max(radii); every smaller radius is a filter
    on the smallest distance of each pair, so one join serves all radii.
    """
    aggs = [F.count(F.when(F.col("distance") <= F.lit(float(e)), 1)).cast("long").alias(n)
            for e, n in zip(radii, names)]
    return pairs.groupBy("r_id").agg(*aggs)


def pair_distance_histogram(pairs: DataFrame, eps: float, bands: int = 10) -> DataFrame:
    """Distinct pairs per band of width eps / bands; the top band is closed at eps."""
    width = float(eps) / bands
    band = F.least(F.floor(F.col("distance") / F.lit(width)), F.lit(bands - 1)).cast("int")
    return pairs.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("pairs"))
