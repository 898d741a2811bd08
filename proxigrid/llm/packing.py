"""Packing documents into few fixed-size training sequences by linear grouping and best fit.

How many pieces there are of each length decides the packing, and there are at most as many lengths as
a sequence has tokens. So the plan is made from that small histogram, whatever the size of the corpus:
long lengths are rounded up within groups of equally many pieces, a linear program finds how often to use
each combination of group sizes, actual lengths take the rounded places, and short pieces fill the gaps by
best fit. The plan is a table of places by length and number; each piece then looks up its own place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from proxigrid.llm.tables import numbered, stored
from proxigrid.llm.tokens import encoder, share_tokenizer

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SIZE_GROUPS = 200
#: Pieces longer than this share of a sequence are planned as combinations; shorter ones fill gaps.
LONG_SHARE = 0.48


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token counts and checksums of the pieces that documents are cut into, one row each.

    A document's ids are those of its whole text (null: empty) and ``end_id``. Only documents of more than
    ``capacity`` ids are cut; their first piece takes the remainder, all others are full.
    Returns doc_id, piece (from 0), start (ids before it), length and ids_crc32 (of little-endian 32-bit ids).
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(shared, "ids")
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                ids = ids_of(text.as_py()) + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, i, a, z - a, zlib.crc32(ids[4 * a : 4 * z]))
                         for i, (a, z) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def size_groups(counts: np.ndarray, least: int, groups: int) -> list[list[tuple[int, int]]]:
    """Lengths over ``least`` in groups of equally many pieces, longest first, as runs of (length, count)."""
    left = [(n, int(counts[n])) for n in range(len(counts) - 1, least, -1) if counts[n]]
    share = max(1, -(-sum(c for _, c in left) // groups))
    found, run, room = [], [], share
    for n, c in left:
        while c:
            took = min(c, room)
            run.append((n, took))
            c, room = c - took, room - took
            if not room:
                found.append(run)
                run, room = [], share
    return found + [run] * bool(run)


def best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the highest total worth (a knapsack)."""
    value = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = value[room - sizes[fits]] + worth[fits]
        best = int(np.argmax(gains))
        if gains[best] > value[room - 1] + 1e-12:
            value[room], last[room] = gains[best], fits[best]
        else:
            value[room] = value[room - 1]
    taken, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            taken[last[room]] += 1
            room -= int(sizes[last[room]])
    return taken


def plan_combinations(sizes: np.ndarray, amounts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Combinations of sizes and how often to use each, by column generation; what whole numbers leave over stays out."""
    basis = np.diag(capacity // sizes).astype(float)
    used = np.linalg.solve(basis, amounts.astype(float))
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_combination(sizes, worth, capacity)
        if worth @ column <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column.astype(float))
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(steps))
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        basis[:, out] = column
    found, left = [], amounts.copy()
    for times, column in zip(used, np.rint(basis.T).astype(np.int64), strict=True):
        most = min((int(left[j] // column[j]) for j in np.flatnonzero(column)), default=0)
        if (n := min(int(times + 1e-6), most)) > 0:
            found.append((n, column))
            left -= n * column
    return found


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Kinds of sequences for ``counts[n]`` pieces of each length n: (how many, [(length, pieces of it), ...]).

    All sequences of one kind hold the same lengths. The number of kinds depends on ``capacity`` alone.
    """
    left = counts.copy()
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    if left[capacity]:
        gaps[0].append((int(left[capacity]), [(capacity, 1)]))
        left[capacity] = 0
    if groups := size_groups(left, int(capacity * LONG_SHARE), SIZE_GROUPS):
        rounded = np.array([run[0][0] for run in groups])
        amounts = np.array([sum(c for _, c in run) for run in groups])
        for times, column in plan_combinations(rounded, amounts, capacity):
            places = [j for j in np.flatnonzero(column) for _ in range(column[j])]
            while times:
                # the longest pieces left of each group take its places, as long as none of the runs ends
                need = defaultdict(int)
                for j in places:
                    need[j] += 1
                same = min(times, *(groups[j][0][1] // n for j, n in need.items()))
                if same:
                    taken = [(groups[j][0][0], n) for j, n in need.items()]
                    for j, n in need.items():
                        _take(groups[j], n * same)
                else:
                    same, taken = 1, []
                    for j, n in need.items():
                        taken += _take(groups[j], n)
                for n, c in taken:
                    left[n] -= c * same
                gaps[capacity - sum(n * c for n, c in taken)].append((same, taken))
                times -= same
    for n in range(capacity, 0, -1):
        _best_fit(gaps, n, int(left[n]), capacity)
    return [kind for kinds in gaps.values() for kind in kinds]


def _take(runs: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    """Remove the first ``n`` pieces of a group's runs and return them as runs."""
    taken = []
    while n:
        length, count = runs.pop(0)
        took = min(n, count)
        taken.append((length, took))
        n -= took
        if count > took:
            runs.insert(0, (length, count - took))
    return taken


def _best_fit(gaps: dict, length: int, count: int, capacity: int) -> None:
    """Put ``count`` pieces into the smallest gaps that hold them, then into new sequences."""
    for gap in sorted(g for g in gaps if g >= length) + [capacity]:
        each = gap // length
        while count and (gaps[gap] or gap == capacity):
            same, held = gaps[gap].pop() if gaps[gap] else (-(-count // each), [])
            full = min(same, count // each)
            if full:
                gaps[gap - each * length].append((full, [*held, (length, each)]))
                count -= full * each
            if full < same and count:
                gaps[gap - count * length].append((1, [*held, (length, count)]))
                count, full = 0, full + 1
            if full < same and held:
                gaps[gap].append((same - full, held))


def places(kinds: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Rows (length, first number, first sequence, pieces per sequence, first offset) by length and number.

    The pieces of one length are numbered from 0; a row serves those from its first number up to the next row's.
    """
    rows, numbers, sequence = [], defaultdict(int), 0
    for same, held in kinds:
        offset = 0
        for length, each in held:
            rows.append((length, numbers[length], sequence, each, offset))
            numbers[length] += same * each
            offset += length * each
        sequence += same
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence of at most ``capacity`` tokens and its offset there.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``), and any other columns, which are kept. Offsets in
    a sequence are gapless from 0, sequence numbers too. Pieces of equal length are interchangeable; repeated
    rows get a place each. An empty table gives an empty result.
    Adds sequence_id and offset.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length, capacity at most
        counts[length] = n
    plan = spark.sparkContext.broadcast(places(plan_sequences(counts, capacity)))
    order = [c for c in pieces.columns if c != "length"]
    rows = numbered(pieces, ["length"], order, "_number")
    keep = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = plan.value
        starts = (table[:, 0] << 44) + table[:, 1]
        for b in batches:
            length, number = (b[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
            _, first, sequence, each, offset = table[np.searchsorted(starts, (length << 44) + number, "right") - 1].T
            after, inside = np.divmod(number - first, each)
            yield pa.record_batch([*(b[c] for c in keep), pa.array(sequence + after), pa.array(offset + inside * length)],
                                  [*keep, "sequence_id", "offset"])

    return rows.select(*keep, "_number").mapInArrow(
        place, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long, offset long"]))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents, cut those that are too long, and pack all pieces into few sequences.

    Each text is encoded once and stays where it is read; only lengths and checksums move. Null and empty texts
    give a piece that holds the end id alone; null and repeated doc_ids are kept as rows of their own.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed into sequences of 2,048 tokens of the byte-level BPE vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
