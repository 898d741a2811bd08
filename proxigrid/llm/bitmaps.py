"""Large sets of 64-bit hashes sent to all tasks as bitmaps of fixed size.

A hash that shares its place with a member counts as one, so tasks use the bitmap to leave out what is surely not needed, and
exact joins or counts follow.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places of a bitmap, as a power of two: 27 takes 16 MB. It should exceed the number of members.
PLACES = 27


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap with the places of all given hashes (in a column hash); no more than it holds ever reaches the driver."""
    words = (
        hashes.select(F.shiftrightunsigned("hash", 64 - PLACES).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("index")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (PLACES - 6), np.uint64)
    bitmap[words["index"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their place set."""
    at = hashes >> np.uint64(64 - PLACES)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def share(spark: SparkSession, bitmap: np.ndarray) -> Broadcast:
    return spark.sparkContext.broadcast(zlib.compress(bitmap.tobytes(), 1))


def shared(bitmap: Broadcast) -> np.ndarray:
    """The bitmap as a task sees it."""
    return np.frombuffer(zlib.decompress(bitmap.value), np.uint64)
