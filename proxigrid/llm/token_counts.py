"""Token counts of documents, kept in a cache by content digest so that no text is ever encoded twice."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.tables import text_or_empty
from proxigrid.llm.tokens import encoder, share_tokenizer, tokenizer_digest
from proxigrid.session import fresh_path

CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Stored token counts, one folder per tokenizer version, one row per content digest.

    Counts only ever get added. Repeated rows of one document or two runs at once may store a digest twice, always with
    the same count; reading keeps one.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: str):
        self.spark, self.tokenizer = spark, tokenizer
        self.path = f"{folder.rstrip('/')}/tokenizer={tokenizer_digest(tokenizer)}"

    def read(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], CACHE_SCHEMA)
        return self.spark.read.schema(CACHE_SCHEMA).parquet(self.path).dropDuplicates(["digest"])

    def add_missing(self, docs: DataFrame) -> None:
        """Encode each distinct text of ``docs`` (doc_id, digest, text) that has no stored count, and store it.

        The missing digests are found from small rows. One document then stands for each; only the join that
        picks those documents moves texts, keyed so that copies of one text spread over all tasks.
        """
        first = docs.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        missing = first.join(self.read(), "digest", "left_anti").withColumnRenamed("digest", "missing")
        chosen = docs.join(missing.hint("shuffle_hash"), (docs["digest"] == missing["missing"])
                           & docs["doc_id"].eqNullSafe(missing["first_id"]), "left_semi")
        shared = share_tokenizer(self.spark, self.tokenizer)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n_tokens = encoder(shared, "count")
            for b in batches:
                yield pa.record_batch([b["digest"], pa.array([n_tokens(t.as_py()) for t in b["text"]], pa.int64())],
                                      ["digest", "n_tokens"])

        chosen.select("digest", "text").mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(self.path)


def token_counts(docs: DataFrame, tokenizer: str, cache_folder: str, limit: int = 512) -> DataFrame:
    """Tokens of every document's whole text, from the cache where it has the text, else encoded and added to it.

    Content is normalised by reading null as the empty text; anything more could change the count. Documents
    with equal texts share one stored count, repeated rows stay repeated, and a null doc_id is kept. An empty
    table gives an empty result. Other columns of ``docs`` play no part.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).
    """
    text = text_or_empty()
    keyed = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    cache = TokenCountCache(docs.sparkSession, cache_folder, tokenizer)
    cache.add_missing(keyed)
    return (
        keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
        .join(cache.read(), "digest", "left")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of ``folder`` under the byte-level BPE vocabulary, from a new cache."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, tokenizer, fresh_path(spark, "token-counts"))
