"""Toxicity learnt from phrases, and held-out recall."""

import random

from pyspark.sql import functions as F

from proxigrid.llm.toxicity import score_toxicity


def test_a_phrase_of_harmless_words(spark):
    """Made-up texts: toxic ones have two words side by side that ordinary ones have apart."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]

    def text(toxic):
        some = rng.choices(words, k=40)
        at, apart = rng.randrange(10), rng.randrange(2, 20)
        return " ".join([*some[:at], "red", *([] if toxic else some[at : at + apart]), "door", *some[at + apart :]])

    rows = [(i, text(i % 4 == 0), i % 4 == 0) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    scores = score_toxicity(docs.drop("toxic"), docs.select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    right = scores.where("held_out").join(docs, "doc_id").groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic").cast("int")).cast("int")))
    assert min(dict(right.collect()).values()) > 0.95


def test_held_out_recall_of_each_class(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scores = score_toxicity(docs, labels).where("held_out").join(labels.where("toxic is not null"), "doc_id")
    recall = dict(scores.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect())
    assert recall[0] > 0.97 and recall[1] > 0.85
