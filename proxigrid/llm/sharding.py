"""Shards of a corpus by jump consistent hashing: stable keys, no ring table, few moves when shards are added."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.tables import numbered, text_or_empty


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014): going from n to n + 1 shards moves 1 key in n + 1."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    jump = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        scale = float(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * scale).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """Shard number from 0 for a key column of any plain type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Place every document in a shard by its key alone, with a gapless slot number inside the shard.

    Returns the key, size (UTF-8 bytes of the text plus 8; 8 for a null text), text_crc32, law ("key"), shard,
    slot, and grown_shard, the shard after one more is added: either the same or the new one. Repeated rows get
    a slot each, and rows with a null key go to one shard. Texts are read in place and never shuffled.
    """
    text = text_or_empty()
    rows = docs.select(
        key,
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
    )
    return numbered(rows, ["shard"], [key, "size", "text_crc32"], "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write documents with all their columns as Parquet, one folder ``shard=N`` each; fails if ``path`` exists.

    Rows of one shard are dealt over ``files_per_shard`` files by key, so no task has to write a whole large shard.
    """
    placed = docs.withColumn("shard", shard_of(key, shards))
    part = F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(files_per_shard))
    placed.repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in 24 shards by doc_id."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 24)
