"""Intermediate tables and numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxigrid.session import fresh_path

NUMBERING_BUCKETS = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Costly Python passes then run once, and a lost executor costs a re-read, not a recomputation.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``name``.

    A group may hold any share of the rows: it is dealt into hash buckets that are numbered apart,
    and each bucket starts where the ones before it end. ``order`` must tell apart all rows that differ.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(NUMBERING_BUCKETS)).alias("_bucket")
    keys = [*group, "_bucket"]
    sizes = df.select(*group, bucket).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.select("*", bucket).withColumn("_row", inside).join(starts, keys)
        .withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long"))
        .drop("_bucket", "_row", "_start")
    )


def text_or_empty(text: str | Column = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
