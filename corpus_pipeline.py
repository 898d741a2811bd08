"""A training corpus from raw documents: quality, toxicity, near copies, benchmark passages, then packing.

Each stage takes all documents that the one before it kept, and its result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.decontaminate import is_contaminated
from proxigrid.llm.packing import pack_documents
from proxigrid.llm.quality import quality_score, train_quality_model
from proxigrid.llm.similar import similar_groups
from proxigrid.llm.tables import stored
from proxigrid.llm.toxicity import toxicity_score, train_toxicity_model

#: Documents scoring below ACCEPT for quality or from REJECT on for toxicity are dropped.
ACCEPT, REJECT = 0.5, 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return docs.where(quality_score(model) >= ACCEPT)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    model = train_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True))
    return docs.where(toxicity_score(model) < REJECT)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Where a doc_id is missing or repeats, rows are told apart by numbers in order of doc_id (nulls last), so a row never
    goes because another one shares its doc_id. Texts without words are nobody's copies and stay.
    """
    key, columns = "doc_id", docs.columns
    if not docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        key = "_row_number"
        docs = stored(docs.orderBy(F.col("doc_id").asc_nulls_last()).withColumn(key, F.monotonically_increasing_id()), "numbered")
    groups = similar_groups(docs.select(F.col(key).alias("doc_id"), "text"), words=5, percent=80)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return docs.join(dropped.hint("shuffle_hash"), key, "left_anti").select(columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return docs.where(~is_contaminated(spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all remaining documents in training sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packing of those that remain."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
