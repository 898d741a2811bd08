"""Token-id files: documents as compressed, checksummed blocks of ids in ascending doc_id order.

A row of the files holds the ids of some whole documents, cut into blocks of ``BLOCK_IDS`` that are coded apart and
carry a CRC-32 each. Spark writes the rows as Parquet, so a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxigrid.llm.range_coder import BLOCK_IDS, decode, encode
from proxigrid.llm.tokens import encoder, share_tokenizer
from proxigrid.session import fresh_path

#: A row is closed when it has this many ids; about a thousand blocks are then coded side by side.
ROW_IDS = 1024 * BLOCK_IDS
FILE_SCHEMA = ("part int, row int, bits int, doc_ids array<long>, n_tokens array<long>, "
               "blocks array<binary>, checks array<long>")
ID_SCHEMA = "part int, row int, offset long, doc_id long, n_tokens long, ids binary"


def _blocks(ids: np.ndarray) -> list[np.ndarray]:
    return [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode whole texts, add ``end_id`` to each, and write the ids to ``path``, which must not exist.

    Documents are sorted by doc_id over all files (nulls first); those with equal doc_ids are sorted by their texts. A
    null text has the end id alone.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, row = encoder(shared, "ids"), TaskContext.get().partitionId(), 0
        docs, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks = _blocks(ids)
            bits = max(int(ids.max()).bit_length(), 16)
            return pa.RecordBatch.from_pylist([{
                "part": part, "row": row, "bits": bits, "doc_ids": docs, "n_tokens": [len(h) // 4 for h in held],
                "blocks": encode(blocks, bits), "checks": [zlib.crc32(b) for b in blocks]}], schema=_FILE_ARROW)

        for b in batches:
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                docs.append(doc)
                held.append(ids_of(text.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= ROW_IDS:
                    yield close()
                    docs, held, size, row = [], [], 0, row + 1
        if docs:
            yield close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, FILE_SCHEMA).write.parquet(path))


_FILE_ARROW = pa.schema([
    ("part", pa.int32()), ("row", pa.int32()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary())), ("checks", pa.list_(pa.int64()))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The ids of every document in the files, as little-endian 32-bit integers; a damaged block is an error.

    Returns part and row (where the document is stored), offset (ids before it in that row), doc_id, n_tokens and ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                total = sum(r["n_tokens"])
                sizes = np.array([min(BLOCK_IDS, total - i) for i in range(0, total, BLOCK_IDS)])
                blocks = [x.astype("<u4") for x in decode(r["blocks"], sizes, r["bits"])]
                if [zlib.crc32(x) for x in blocks] != r["checks"]:
                    raise ValueError(f"a block in part {r['part']}, row {r['row']} of {path} is damaged")
                ids, ends = np.concatenate(blocks), np.cumsum(r["n_tokens"])
                for at in range(0, len(ends), 1000):
                    n = np.array(r["n_tokens"][at : at + 1000])
                    starts = ends[at : at + 1000] - n
                    yield pa.record_batch([
                        pa.array([r["part"]] * len(n), pa.int32()), pa.array([r["row"]] * len(n), pa.int32()), pa.array(starts),
                        pa.array(r["doc_ids"][at : at + 1000], pa.int64()), pa.array(n),
                        pa.array([ids[s : s + k].tobytes() for s, k in zip(starts, n, strict=True)], pa.binary())],
                        ["part", "row", "offset", "doc_id", "n_tokens", "ids"])

    return spark.read.schema(FILE_SCHEMA).parquet(path).mapInArrow(read, ID_SCHEMA)


def row_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids the files hold before each of their rows: part, row, start."""
    sizes = spark.read.schema(FILE_SCHEMA).parquet(path).select(
        "part", "row", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("_parts"))
    rows = sizes.select("part", "row", F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("row")), F.lit(0)).alias("_rows"))
    return rows.join(parts, "part").select("part", "row", (F.col("_parts") + F.col("_rows")).alias("start"))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand in the files and their checksum, read back from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (unsigned).
    """
    found = read_token_files(spark, path).select("part", "row", "offset", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(row_starts(spark, path), ["part", "row"]).select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` as byte-level BPE ids to new files, each ended by id 2, and index the files."""
    path = fresh_path(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, path, end_id=2)
    return token_file_index(spark, path)
