"""Joining a large table with a small derived one, broadcasting only behind an exact size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LOOKUP_MAX_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = DEFAULT_LOOKUP_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``: broadcast when ``small`` has at most ``max_rows`` rows, else shuffle.

    The count is exact, so the broadcast is always of a proven size. Beyond the
    bound the shuffle join relies on adaptive execution to split a skewed key.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def spread(df: DataFrame, cols: list[str]) -> DataFrame:
    """Hash-repartition to one partition per core when there are fewer, else leave as is.

    Small inputs are often one file and so one task; large inputs already have
    many partitions and are left as they are, with no extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *cols)
