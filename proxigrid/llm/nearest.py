"""Nearest neighbours of a query set among all vectors: int8 product tiles with error bounds, then exact distances.

Vectors are rounded to int8 codes with a scale each. A tile of code products gives every distance in it up
to the two rounding errors, which are known exactly. Only pairs whose lower bound can still reach a query's
k best are computed again from the original vectors in double precision, so no neighbour is lost.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.tables import stored

#: Bytes of query vectors sent to the executors at once; more queries take more passes over the vectors.
QUERY_BLOCK_BYTES = 32 << 20
TILE = 1024
EXACT_PAIRS = 50_000


class Vectors:
    """Vectors of one length with ids, their int8 codes and what the rounding cost each of them."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray):
        self.ids, self.exact = ids, exact
        scale = np.abs(exact).max(axis=1, keepdims=True) / 127
        self.codes = np.rint(exact / scale).astype(np.int8)
        rounded = self.codes * scale
        self.scale = scale[:, 0]
        self.norm2 = np.einsum("ij,ij->i", rounded, rounded)
        self.error = np.linalg.norm(exact - rounded, axis=1)


def usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and double vectors by vector length, without null, empty or zero vectors and null or non-finite components."""
    vectors = pa.concat_arrays([vectors])
    length = np.diff(vectors.offsets.to_numpy())
    flat = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts, there = vectors.offsets.to_numpy()[:-1], ids.is_valid().to_numpy(False) & vectors.is_valid().to_numpy(False)
    numbers = ids.fill_null(0).to_numpy(zero_copy_only=False)
    found = {}
    for n in np.unique(length[there & (length > 0)]):
        rows = np.flatnonzero(there & (length == n))
        values = flat[starts[rows][:, None] + np.arange(n)]
        good = np.isfinite(values).all(axis=1) & values.any(axis=1)
        found[int(n)] = numbers[rows][good], values[good]
    return found


class BestOfEach:
    """The k nearest ids of every query so far, in one heap per query with the farthest on top."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.reach = np.full(len(queries.ids), np.inf)

    def add(self, rows: Vectors) -> None:
        repeats = len(rows.ids) - len(np.unique(rows.ids))
        for at in range(0, len(self.queries.ids), TILE):
            q = slice(at, at + TILE)
            # products of int8 codes are whole numbers that float32 holds exactly up to 1,040 components
            kind = np.float32 if rows.exact.shape[1] <= 1040 else np.float64
            products = self.queries.codes[q].astype(kind) @ rows.codes.astype(kind).T
            near2 = (self.queries.norm2[q, None] + rows.norm2
                     - 2.0 * products * self.queries.scale[q, None] * rows.scale)
            near = np.sqrt(np.maximum(near2, 0))
            near[self.queries.ids[q, None] == rows.ids] = np.inf
            slack = self.queries.error[q, None] + rows.error + 1e-7 * (1 + np.sqrt(self.queries.norm2[q, None] + rows.norm2))
            reach = self.reach[q]
            if len(rows.ids) > self.k + repeats:  # so many upper bounds cover k different ids at least
                reach = np.minimum(reach, np.partition(near + slack, self.k + repeats - 1, axis=1)[:, self.k + repeats - 1])
            left, right = np.nonzero((near - slack <= reach[:, None]) & np.isfinite(near))
            for i in range(0, len(left), EXACT_PAIRS):
                self._exact(rows, left[i : i + EXACT_PAIRS] + at, right[i : i + EXACT_PAIRS])

    def _exact(self, rows: Vectors, left: np.ndarray, right: np.ndarray) -> None:
        gap = self.queries.exact[left] - rows.exact[right]
        distance = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        close = distance <= self.reach[left]
        for q, d, i in zip(left[close].tolist(), distance[close].tolist(), rows.ids[right[close]].tolist(), strict=True):
            heap, item = self.heaps[q], (-d, -i)
            if len(heap) == self.k and item <= heap[0]:
                continue
            if (known := next((h for h in heap if h[1] == -i), None)) is not None:
                if item > known:
                    heap[heap.index(known)] = item
                    heapq.heapify(heap)
            elif len(heap) < self.k:
                heapq.heappush(heap, item)
            else:
                heapq.heappushpop(heap, item)
            if len(heap) == self.k:
                self.reach[q] = -heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(q, -i, -d) for q, heap in zip(self.queries.ids.tolist(), self.heaps, strict=True) for d, i in heap]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, in double precision, ties to the smaller id.

    Both tables have vec_id (long) and embedding (array of numbers); other columns play no part. A query meets every
    vector of its own length but those with its own id. Vectors that are null, empty, zero, or hold null or
    non-finite components take no part, nor do rows without an id. An id that repeats among the vectors counts once,
    at its nearest; among the queries, its smallest usable vector stands for it. Empty tables give an empty result.

    Queries go to the executors in blocks of bounded size, each against all vectors, which are read in place and
    never shuffled; each task returns its k best for every query. A block's results are written and its queries freed
    before the next one is sent.

    Returns query_id, rank (from 1), vec_id and score (the distance).
    """
    spark = vectors.sparkSession
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    queries = queries.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n, widest = queries.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-n * max(widest or 1, 1) * 8 // QUERY_BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(rows):
            held = {d: Vectors(*v) for d, v in usable(rows["vec_id"].combine_chunks(), rows["embedding"].combine_chunks()).items()}
            shared = spark.sparkContext.broadcast(held)
            parts.append(stored(_search(vectors, shared, k), "neighbours"))
            shared.destroy()
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(vectors: DataFrame, block, k: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {d: BestOfEach(q, k) for d, q in block.value.items()}
        for b in batches:
            for d, (ids, values) in usable(b["vec_id"], b["embedding"]).items():
                for at in range(0, len(ids) if d in best else 0, 4 * TILE):
                    best[d].add(Vectors(ids[at : at + 4 * TILE], values[at : at + 4 * TILE]))
        for b in best.values():
            yield b.rows()

    return vectors.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth embedding of ``folder``, among all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
