"""Estimates for sizing a run: sketches over the matched rows, skipping the exact dedup shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxigrid.operators import neighbors as nb


def approx_pair_count(matched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct (r_id, s_id) among matched rows, by a HyperLogLog++ sketch of the pair hash.

    Repeats collapse inside the sketch, so no shuffle of pairs is needed; the
    sketches merge map-side. With rsd 0.005 a 5% error is ten standard errors.
    """
    key = F.xxhash64("r_id", "s_id")
    return matched.agg(F.approx_count_distinct(key, rsd).cast("double").alias("pair_count"))


def approx_distinct_neighbor_ids(matched: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct R ids and S ids taking part in at least one pair."""
    return matched.agg(
        F.approx_count_distinct("r_id", rsd).cast("double").alias("r_ids"),
        F.approx_count_distinct("s_id", rsd).cast("double").alias("s_ids"),
    )


def approx_neighbor_quantiles(pairs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the neighbor counts of R ids with at least one pair (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    est = nb.neighbor_counts(pairs).agg(
        F.percentile_approx("neighbor_count", qs, accuracy).alias("v"))
    rows = F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value")))
    return (
        est.where(F.col("v").isNotNull())
        .select(rows.alias("z"))
        .select(F.col("z.quantile").alias("quantile"), F.col("z.value").cast("long").alias("neighbor_count"))
    )
