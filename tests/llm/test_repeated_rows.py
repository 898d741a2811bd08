"""Texts of repeated words, and ids that repeat with unusable values. All rows are made up for the tests."""

import time

import numpy as np

from proxigrid.llm import nearest
from proxigrid.llm.decontaminate import Benchmark, longest_passage


def slow_overlaps(items, texts):
    """The longest passage of each text and item over every way to line them up."""
    found = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            a, b = np.array(text.split()), np.array(item.split())
            for shift in range(1 - len(b), len(a)):
                left, right = max(shift, 0), max(-shift, 0)
                size = min(len(a) - left, len(b) - right)
                begin, end = longest_passage(a[left : left + size] == b[right : right + size], min(13, len(b)))
                if end > begin:
                    found[d, i] = max(found.get((d, i), 0), end - begin)
    return found


def test_passages_match_a_slow_search_over_mixed_texts():
    rng = np.random.default_rng(8)
    words = np.array(["-", "|", "a", "b", "c", *(f"w{i}" for i in range(40))])
    items = [" ".join(words[rng.integers(0, top, n)]) for top, n in ((1, 20), (2, 30), (5, 25), (45, 30), (45, 16), (45, 8))]
    items += ["- - - | " * 8, "a b " * 10]
    texts = ["- " * 70, "- - - | " * 20, "a b " * 30 + "c", "x " + "- | " * 25]
    for item in items:
        copy = item.split()
        for at in rng.choice(len(copy), len(copy) // 8, replace=False):
            copy[at] = "other"
        texts.append(" ".join([*words[rng.integers(0, 45, 9)], *copy, *words[rng.integers(0, 45, 30)]]))
    got = {(d, i): n for d, i, _, _, n, _ in Benchmark(np.arange(len(items)), items).overlaps(texts)}
    assert got == slow_overlaps(items, texts)


def test_long_runs_of_a_word_are_quick():
    bench = Benchmark(np.array([7]), ["- " * 200])
    start = time.perf_counter()
    assert [row[4:] for row in bench.overlaps(["- " * 8000])] == [(200, 200)]
    assert time.perf_counter() - start < 3


def test_query_id_with_an_unusable_vector_is_answered(spark, monkeypatch):
    """In several blocks of queries, an id that also has a zero and a broken vector is searched by its good one."""
    monkeypatch.setattr(nearest, "QUERY_BLOCK_BYTES", 40)
    rows = [(0, [0.0, 0.0]), (0, [1.0, 1.0]), (0, [float("-inf"), 0.0]), (0, None), (1, [1.0, 2.0]), (2, [5.0, 1.0]), (3, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest_neighbours(table, table, 1).collect()}
    assert got == {(0, 1): (1, 1.0), (1, 1): (0, 1.0), (2, 1): (0, 4.0)}
