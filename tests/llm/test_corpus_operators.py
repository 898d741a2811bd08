"""Corpus operators against brute force, round trips and small made-up tables with odd rows."""

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from proxigrid.llm import toxicity
from proxigrid.llm.decontaminate import Benchmark, benchmark_overlaps
from proxigrid.llm.id_files import token_file_index, write_token_files
from proxigrid.llm.language import identify_languages
from proxigrid.llm.nearest import nearest_neighbours
from proxigrid.llm.packing import pack_documents, plan_sequences
from proxigrid.llm.quality import score_quality
from proxigrid.llm.range_coder import decode, encode
from proxigrid.llm.sharding import assign_shards, jump_hash
from proxigrid.llm.token_counts import token_counts
from proxigrid.llm.tokens import TextEncoder, read_tokenizer
from proxigrid.llm.toxicity import score_toxicity, train_toxicity_model
from proxigrid.llm.words import word_hashes
from proxigrid.session import fresh_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, score string"

# made-up texts: null, empty, blank, repeated, with special strings and odd white space
ODD = [(1, None), (2, ""), (3, "  \t\n"), (4, "one two  three"), (4, "one two  three"), (None, "lost id"), (7, "a<|endoftext|>b"),
       (8, "x" * 9000), (9, " word" * 3000), (10, "café 中文 \x1c!")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ODD], DOCS)


@pytest.fixture(scope="module")
def library_ids():
    encode_text = TextEncoder(*read_tokenizer(TOKENIZER), "ids").whole
    return {t: encode_text(t or "") for _, t in ODD}


def test_token_counts_use_the_cache(spark, odd_docs, library_ids):
    cache, sizes = fresh_path(spark, "cache"), []
    for _ in range(2):
        rows = token_counts(odd_docs, TOKENIZER, cache).collect()
        want = [(i, len((t or "").encode()), len(library_ids[t]) // 4) for i, t in ODD]
        assert sorted(map(str, [tuple(r)[:3] for r in rows])) == sorted(map(str, want))
        stored = spark.read.parquet(cache)
        assert stored.select("digest").distinct().count() == len({t or "" for _, t in ODD})
        sizes.append(stored.count())
    assert sizes[0] == sizes[1]  # the second run found every text in the cache


def test_token_files_round_trip(spark, odd_docs, library_ids):
    path = fresh_path(spark, "ids")
    write_token_files(odd_docs, TOKENIZER, path, end_id=2)
    rows = sorted(token_file_index(spark, path).collect(), key=lambda r: r.start)
    want = sorted(zlib.crc32(library_ids[t] + b"\2\0\0\0") for _, t in ODD)
    assert sorted(r.ids_crc32 for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)


def test_range_coder_round_trip():
    rng = np.random.default_rng(3)
    blocks = sorted((rng.integers(0, 2 ** rng.integers(1, 17), n).astype(np.int32) for n in (0, 1, 2, 50, 700)), key=len, reverse=True)
    back = decode(encode(blocks, 16), np.array([len(b) for b in blocks]), 16)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, back, strict=True))


def test_packing_places_every_piece(spark, odd_docs, library_ids):
    rows = pack_documents(odd_docs, TOKENIZER, capacity=2048).collect()
    assert sum(r.length for r in rows) == sum(len(library_ids[t]) // 4 + 1 for _, t in ODD)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_packing_plan_is_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 2049, 50_000), minlength=2049)
    kinds = plan_sequences(counts, 2048)
    got = np.zeros(2049, int)
    for same, held in kinds:
        assert sum(n * c for n, c in held) <= 2048
        for n, c in held:
            got[n] += c * same
    assert np.array_equal(got, counts)
    assert sum(s for s, _ in kinds) <= 1.01 * (counts @ np.arange(2049)) / 2048 + 1


def test_shards_are_stable_and_gapless(spark, odd_docs):
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000).astype(np.uint64)
    old, new = jump_hash(keys, 24), jump_hash(keys, 25)
    assert set(new[old != new]) == {24} and 0.03 < (old != new).mean() < 0.05
    rows = assign_shards(odd_docs, 3).collect()
    for s in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert len(rows) == len(ODD)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    odd = [(301, None), (302, [0.0] * 6), (303, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (304, [float("nan")] * 6), (None, [1.0] * 6), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0"), 10).collect()
    good = {i: np.array(v) for i, v in rows if any(v)}
    for q in (i for i in good if i % 100 == 0):
        want = sorted((float(np.sqrt(((good[q] - v) ** 2).sum())), i) for i, v in good.items() if i != q)[:10]
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r.vec_id for r in found] == [i for _, i in want]
        assert np.allclose([r.score for r in found], [d for d, _ in want])


def test_benchmark_passages_with_replaced_words(spark):
    item = [f"w{i}" for i in range(30)]
    changed = item.copy()
    changed[9] = changed[20] = "other"
    docs = [(1, "before " + " ".join(item)), (2, " ".join(changed) + " after"), (3, " ".join(item[:8])), (4, None), (5, "w1 w2 other")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.words, r.equal) for r in found) == [(1, 7, 30, 30), (2, 7, 30, 28)]


@pytest.mark.parametrize("size", [5, 8, 10, 12, 13, 15, 18, 20, 25])
def test_benchmark_passages_wherever_words_are_replaced(size):
    """Every item is found in a text that holds it with a fifth of its words replaced, whichever these are."""
    places = list(combinations(range(size), size // 5))
    places = [places[i] for i in np.random.default_rng(size).permutation(len(places))[:2000]]
    item = [f"w{i}" for i in range(size)]
    texts = [" ".join(["before", *("other" if i in out else w for i, w in enumerate(item)), "after"]) for out in places]
    found = list(Benchmark(np.array([7]), [" ".join(item)]).overlaps(texts))
    assert sorted(row[0] for row in found) == list(range(len(texts)))
    assert all(same == size - size // 5 and same >= 0.8 * n for *_, n, same in found)


@pytest.mark.parametrize(("score", "label", "least"), [(score_quality, "quality", 0.9), (score_toxicity, "toxic", 0.9)])
def test_classifiers_on_unseen_documents(spark, sf001, score, label, least):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in rows]) >= least
    empty = score(docs.limit(0), labels.limit(0))
    assert empty.count() == 0


def test_toxicity_without_toxic_documents(spark):
    """Labels of documents that are no longer there do not count as a class."""
    docs = spark.createDataFrame([(i, f"a calm text number{i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 20)) for i in range(40)], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(docs, labels).collect()} == {0}


def test_toxicity_learns_words_from_all_labelled_documents(spark, monkeypatch):
    """Words that only labelled documents outside the sample show are known too."""
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 20)
    monkeypatch.setattr(toxicity, "LABELS_AT_ONCE", 300)
    # made-up texts: each toxic one has one of 40 telling words
    rows = [(i, f"plain{i % 7} text{i} " + (f"bad{i % 40}" if i < 400 else "fine"), int(i < 400)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.lit(True))
    assert np.isin(word_hashes([f"bad{i}" for i in range(40)])[0], model.items).all()


def test_page_languages(spark, sf001):
    pages, docs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("pages", "documents"))
    rows = identify_languages(pages, docs).collect()
    assert np.mean([r.lang == r.declared for r in rows]) > 0.95
    blank = spark.createDataFrame([(1, None, None), (1, None, None)], pages.schema)
    assert len(identify_languages(blank, docs).collect()) == 2
