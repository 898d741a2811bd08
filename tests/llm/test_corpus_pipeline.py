"""Every stage of the corpus pipeline on small tables; all texts here are made up for the tests."""

import numpy as np

import corpus_pipeline as cp

DOCS = "doc_id long, text string, lang string"


def words(seed, n=60):
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 10_000, n)]


def test_near_copies_go_by_row(spark, sf0001):
    near = words(1)
    near[30] = "changed"
    rows = [(3, " ".join(words(1))), (5, " ".join(near)), (5, " ".join(words(2))), (6, " ".join(words(3))), (6, " ".join(words(3))),
            (None, " ".join(words(1))), (None, " ".join(words(4))), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], DOCS)
    kept = cp.keep_one_copy(spark, docs, sf0001)
    assert kept.columns == docs.columns
    want = [rows[i] for i in (0, 2, 3, 6, 7, 8)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, want))


def test_near_copies_with_unique_ids(spark, sf0001):
    docs = spark.createDataFrame([(i, " ".join(words(i % 3)), "en") for i in range(9)], DOCS)
    assert sorted(r.doc_id for r in cp.keep_one_copy(spark, docs, sf0001).collect()) == [0, 1, 2]


def test_benchmark_passages_go(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("text IS NOT NULL").first().text
    docs = spark.createDataFrame([(1, f"before {item} after", "en"), (2, " ".join(words(5)), "en"), (3, None, "en")], DOCS)
    assert sorted(r.doc_id for r in cp.drop_benchmark_passages(spark, docs, sf0001).collect()) == [2, 3]


def test_filters_keep_the_right_labels(spark, data_dir):
    """With some hundred labels of each class, nine tenths of the bad documents go and nearly all good ones stay."""
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for stage, bad in ((cp.keep_good, "quality = 0"), (cp.drop_toxic, "toxic = 1")):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        left = labels.join(kept.select("doc_id"), "doc_id")
        known = labels.join(docs.select("doc_id"), "doc_id")
        assert left.where(bad).count() <= 0.1 * known.where(bad).count()
        assert left.where(f"NOT {bad}").count() >= 0.95 * known.where(f"NOT {bad}").count()


def test_all_stages_in_turn(spark, sf0001):
    packed = cp.run(spark, sf0001)
    used = packed.groupBy("sequence_id").sum("length").collect()
    assert used and all(0 < r[1] <= 2048 for r in used)
