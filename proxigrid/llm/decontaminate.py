"""Benchmark passages inside training documents, found by spaced-seed hashing even where words were replaced.

A fixed mask picks some of the words in a window and ignores the others. Windows of documents and benchmark items with
equal hashes under a mask are lined up, and the overlap around the hit is measured word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from proxigrid.llm.words import mix, word_hashes

#: Words that count (1) and words that are ignored (0). However the replaced words lie in an overlap as described below, one
#: of these masks fits between them.
MASKS = ("11101111", "111010001011", "1100110111", "1101001010011", "111110011", "11011000111")
#: An overlap has this many words at least, or the whole item if that is shorter, and this share of them equal.
MIN_WORDS, MIN_EQUAL = 13, 0.8
#: Benchmark words searched for at once; a larger benchmark takes more passes over the documents.
BLOCK_WORDS = 4_000_000

HIT_SCHEMA = "doc_id long, item_id long, doc_word int, item_word int, words int, equal int"


class Windows:
    """Hashed windows of benchmark items under one mask, by hash and by how far back the item has the same hash."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray, item: np.ndarray):
        self.known, which = np.unique(hashes, return_inverse=True)
        keys = (which.astype(np.int64) << 32) + _steps_back(hashes, places, item[places])
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], places[order]

    def matches(self, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` and places in items with the same hash, one pair at least for each way to line them up.

        Where a text and an item both had the hash the same number of words before, that earlier pair lines them up alike,
        so this one is left out. Long runs of repeated words then give one pair per position instead of one per item word.
        """
        if not len(self.known):
            return np.empty((2, 0), np.int64)
        which = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = np.flatnonzero(self.known[which] == hashes)
        first = which[hit].astype(np.int64) << 32
        back = _steps_back(hashes[hit], hit, doc[hit])
        same = first + np.where(back > 0, back, (1 << 32) - 1)
        low, high = np.searchsorted(self.keys, first), np.searchsorted(self.keys, first + (1 << 32))
        skip, resume = np.searchsorted(self.keys, same), np.searchsorted(self.keys, same, "right")
        begins, counts = np.concatenate([low, resume]), np.concatenate([skip - low, high - resume])
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.stack([np.repeat(np.concatenate([hit, hit]), counts), self.places[np.repeat(begins, counts) + step]])


def _steps_back(hashes: np.ndarray, places: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words before each place the same text had the same hash last; 0 where it did not."""
    order = np.lexsort((places, hashes, text))
    again = (np.diff(text[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])
    back = np.zeros(len(places), np.int64)
    back[order[1:]] = np.where(again, np.diff(places[order]), 0)
    return back


class Benchmark:
    """Word hashes of some benchmark items, and where each masked window stands in them."""

    def __init__(self, item_ids: np.ndarray, texts: list[str]):
        self.ids = item_ids
        self.words, self.begins = word_hashes(texts)
        self.item = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        self.seeds = []
        for mask in MASKS:
            hashes = masked(self.words, mask)
            at = np.arange(len(hashes))
            inside = at + len(mask) <= self.begins[1:][self.item[: len(at)]]
            self.seeds.append((mask, Windows(hashes[inside], at[inside], self.item)))
        # items under MIN_WORDS are looked up whole
        sizes = np.diff(self.begins)
        for n in np.unique(sizes[(sizes > 3) & (sizes < MIN_WORDS)]).tolist():
            starts = self.begins[:-1][sizes == n]
            for mask in whole_masks(n):
                self.seeds.append((mask, Windows(masked(self.words, mask)[starts], starts, self.item)))

    def overlaps(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int, int]]:
        """The longest overlap of each text with each item: text, item, first word in both, words, equal words."""
        words, begins = word_hashes(texts)
        doc = np.repeat(np.arange(len(texts)), np.diff(begins))
        at, to = np.concatenate([windows.matches(masked(words, mask), doc) for mask, windows in self.seeds], axis=1)
        # hits of one document on one diagonal of one item belong together
        _, once = np.unique(np.stack([doc[at], self.item[to], at - to]), axis=1, return_index=True)
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for i, j in zip(at[once].tolist(), to[once].tolist(), strict=True):
            d, item = int(doc[i]), int(self.item[j])
            back = min(i - begins[d], j - self.begins[item])
            size = back + min(begins[d + 1] - i, self.begins[item + 1] - j)
            if (d, item) in best and size < best[d, item][0]:
                continue
            i, j = i - back, j - back
            equal = words[i : i + size] == self.words[j : j + size]
            a, z = longest_passage(equal, min(MIN_WORDS, int(self.begins[item + 1] - self.begins[item])))
            found = (int(z - a), int(equal[a:z].sum()), int(i + a - begins[d]), int(j + a - self.begins[item]))
            if z > a and found > best.get((d, item), ()):
                best[d, item] = found
        for (d, item), (n, same, i, j) in best.items():
            yield d, item, i, j, n, same


def masked(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words that ``mask`` picks from the window starting at each word."""
    n = max(len(words) - len(mask) + 1, 0)
    total = np.zeros(n, np.uint64)
    for i, pick in enumerate(mask):
        if pick == "1":
            total += words[i : i + n] * mix(np.array([i + 1], np.uint64) | np.uint64(1))
    return total


def whole_masks(n: int) -> list[str]:
    """Masks as long as an item of ``n`` words, one of which fits wherever the words lie that may be replaced in it."""
    spared = n - int(np.ceil(MIN_EQUAL * n))
    part = np.arange(n) * (spared + 2) // n
    return ["".join("01"[p not in out] for p in part) for out in combinations(range(spared + 2), spared)]


def longest_passage(equal: np.ndarray, need: int) -> tuple[int, int]:
    """Begin and end of the longest stretch of ``need`` words or more with a share of ``MIN_EQUAL`` equal, or (0, 0).

    Unequal words at its ends are left out as far as ``need`` words remain.
    """
    sums = np.concatenate([[0], np.cumsum(100 * equal - round(100 * MIN_EQUAL))])
    highest_after = np.maximum.accumulate(sums[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -sums, "right") - 1
    a = int(np.argmax(ends - np.arange(len(sums))))
    z = int(ends[a])
    if z - a < need:
        return 0, 0
    same = a + np.flatnonzero(equal[a:z])
    a = min(int(same[0]), z - need)
    return a, max(int(same[-1]) + 1, a + need)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the longest passage for each item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Whole texts are searched. Null and empty texts and
    items under four words match nothing, repeated documents are reported each, and empty tables give an empty result.
    Benchmark items go to the executors in blocks of bounded size; documents stay where they are read.

    Returns doc_id, item_id, doc_word and item_word (where the passage begins, in words), words and equal (of them).
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], HIT_SCHEMA)
    for block in _blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_search(spark, block), HIT_SCHEMA))
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    letters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-letters // (5 * BLOCK_WORDS))
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toPandas().sort_values(["item_id", "text"])
        yield Benchmark(part["item_id"].to_numpy(np.int64), part["text"].tolist())


def _search(spark: SparkSession, block: Benchmark):
    shared = spark.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in HIT_SCHEMA.split(", ")]
        for b in batches:
            ids = b["doc_id"]
            rows = list(shared.value.overlaps(b["text"].to_pylist()))
            doc, item, *rest = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.record_batch([ids.take(pa.array(doc)), pa.array(shared.value.ids[item]), *(pa.array(c, pa.int32()) for c in rest)],
                                  names)

    return search


def is_contaminated(benchmark: DataFrame, text: str | Column = "text") -> Column:
    """True for texts that hold a passage of any benchmark item; false for null texts."""
    column = F.lit(False)
    for block in _blocks(benchmark):
        shared = benchmark.sparkSession.sparkContext.broadcast(block)

        @F.pandas_udf("boolean")
        def hit(texts, shared=shared):
            found = np.zeros(len(texts), bool)
            found[[row[0] for row in shared.value.overlaps(texts.tolist())]] = True
            return type(texts)(found)

        column = column | hit(text)
    return column


def leaked_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of ``folder``."""
    return benchmark_overlaps(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
