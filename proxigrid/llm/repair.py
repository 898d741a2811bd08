"""Repair of conversations whose turns are missing, repeated, empty, cut short or given to the wrong role.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn. Every conversation gets
the cheapest edits that make it sound, found by iterative-deepening A*: a depth-first search that tries edits in
alphabetical order (Delete, Insert, Keep, Rerole) under a cost bound. The bound starts at the costs that no repair
avoids and rises until a path ends in a sound conversation. A table holds how much was left at each failed place, so that
no place is searched again with less. The first path found is the answer, which also settles ties.

A long conversation is searched in blocks of turns from its end to its start. The costs of everything after a block are
then known exactly, and a search never goes deeper than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What an edit costs; a truncated turn that is not deleted adds ``TRUNCATED``.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Turns searched at once.
BLOCK = 8

# Where a repaired conversation stands: before its first turn, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = (USER, USER, ASSISTANT, USER)
_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}


@lru_cache(maxsize=200_000)
def search_block(turns: str, after: tuple[int, ...] | None) -> tuple[tuple[int, str, int], ...]:
    """Cheapest cost, edits and last state for each state before ``turns``.

    A turn is its role's initial, in upper case if it is truncated, or ``-`` if it has to go. ``after`` has the cost of all
    later turns by state; without it the conversation ends here.
    """
    least = np.cumsum([0, *(DELETE if t == "-" else TRUNCATED if t.isupper() else 0 for t in reversed(turns))])[::-1].tolist()
    ahead = min(after) if after else 0

    def search(i: int, state: int, left: int) -> tuple[str, int] | None:
        """The first edits of turns from i on that cost ``left`` at most, and the state after them."""
        if i == len(turns) and (after or state in (START, ASSISTANT)):
            return ("", state) if (after[state] if after else 0) <= left else None
        if left < least[i] + ahead or failed.get((i, state), -1) >= left:
            return None
        steps = []
        if i < len(turns):
            steps.append(("D", i + 1, state, DELETE))
        steps.append(("I", i, _NEXT[state], INSERT))
        if i < len(turns) and turns[i] != "-":
            extra = TRUNCATED if turns[i].isupper() else 0
            if (state, turns[i].lower()) in _KEPT:
                steps.append(("K", i + 1, _KEPT[state, turns[i].lower()], extra))
            steps.append(("R", i + 1, _NEXT[state], REROLE + extra))
        for name, j, then, cost in steps:
            if cost <= left and (found := search(j, then, left - cost)):
                return name + found[0], found[1]
        failed[i, state] = left
        return None

    best = []
    for state in range(4):
        bound, failed = least[0] + ahead, {}
        while not (found := search(0, state, bound)):
            bound += 1
        best.append((bound, *found))
    return tuple(best)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation, the alphabetically first of equal ones."""
    starts = range(0, len(turns), BLOCK) if turns else [0]
    blocks, after, base = [], None, 0
    for start in reversed(starts):
        best = search_block(turns[start : start + BLOCK], after)
        blocks.append(best)
        lowest = min(cost for cost, _, _ in best)
        after = tuple(cost - lowest for cost, _, _ in best)
        base += lowest
    cost, state, edits = base + after[START], START, []
    for best in reversed(blocks):
        _, found, state = best[state]
        edits.append(found)
    return cost, "".join(edits)


_LEGAL = {"su", "ua", "au"}
_BLANKS = " \t\n\x0b\x0c\r"
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in REPORT), ("audit", pa.string())])


class _Faults:
    """What is wrong in one conversation, gathered turn by turn, and its turns as ``search_block`` reads them."""

    def __init__(self):
        self.first = self.last = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.seen, self.turns, self.role = set(), [], None

    def add(self, turn: int | None, key: int, initial: str, end: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if self.role is not None and self.role + initial not in _LEGAL:
            self.illegal += 1
        self.role = initial
        mark = initial if initial and initial in "sua" else "x"
        if not end:
            self.blank, mark = self.blank + 1, "-"
        elif key in self.seen:
            self.duplicate, mark = self.duplicate + 1, "-"
        elif end not in ".!?":
            self.truncated, mark = self.truncated + 1, mark.upper()
        self.seen.add(key)
        self.turns.append(mark)

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits("".join(self.turns))


class _Repaired:
    """SHA-256 of a repaired conversation, fed with one turn at a time."""

    def __init__(self, audit: str):
        self.edits, self.state, self.text, self.begun = iter(audit), START, hashlib.sha256(), False

    def _write(self, state: int, role: str, text: str) -> None:
        self.text.update((("\n" if self.begun else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.state, self.begun = state, True

    def add(self, role: str | None, text: str) -> None:
        """Apply the edits up to and with that of the next turn; without a role, those that are left."""
        for edit in self.edits:
            if edit == "I":
                self._write(_NEXT[self.state], _NAMES[_NEXT[self.state]], "")
                continue
            if edit == "K":
                self._write(_KEPT[self.state, role[0]], role, text)
            elif edit == "R":
                self._write(_NEXT[self.state], _NAMES[_NEXT[self.state]], text)
            return


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of sorted rows with an iterator of its rows, which are never held all at once."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema.names)


def _find_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and edits of conversations whose turns come without texts."""
    def found() -> Iterator[tuple]:
        for conv, rows in _conversations(batches):
            faults = _Faults()
            for _, is_turn, *turn in rows:
                if is_turn:
                    faults.add(*turn)
            yield conv, *faults.report()

    return _in_batches(found(), _RESULT)


def _apply_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash of the repaired conversation; the row with its edits comes before its turns."""
    def applied() -> Iterator[tuple]:
        for conv, rows in _conversations(batches):
            _, _, _, audit, *report = next(rows)
            repaired = _Repaired(audit)
            for _, _, role, text, *_ in rows:
                repaired.add(role, text)
            repaired.add(None, "")
            yield conv, *report, audit, repaired.text.hexdigest()

    return _in_batches(applied(), _RESULT.append(pa.field("repaired_sha256", pa.string())))


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``conversations`` (conv_id) from its ``turns``.

    The turns (conv_id, turn, role, text) of a conversation are taken by number, null first; different turns with one number
    follow in a fixed order. Null roles and texts count as one space. Each turn has one fault at most: blank, else duplicate
    (same role and text as an earlier turn), else truncated (no ``. ! ?`` at its end). ``gaps`` counts the missing turn
    numbers and ``illegal`` the neighbours whose roles do not follow each other. ``audit`` has the initials of the edits, and
    ``repaired_sha256`` is taken of the repaired ``role:text`` lines. Conversations without turns get zeros, no edits
    and the hash of nothing; extra columns are ignored.

    A conversation is repaired in one task, as its hash has to read it in order, but its texts only pass through.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                         F.xxhash64(role, text).alias("key"), role.alias("role"), text.alias("text"))
    order = ["conv_id", "is_turn", "turn", "key"]
    bare = turns.select(*order, F.substring("role", 1, 1).alias("initial"), F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1)).alias("end"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("is_turn")).distinct()
    report = ", ".join(f"{name} long" for name in REPORT)
    repairs = (
        bare.unionByName(ids, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
        .mapInArrow(_find_repairs, f"conv_id long, {report}, audit string")
    )
    edits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"), *REPORT)
    return (
        turns.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
        .select("conv_id", "is_turn", "role", "text", *REPORT)
        .mapInArrow(_apply_repairs, f"conv_id long, {report}, audit string, repaired_sha256 string")
    )
