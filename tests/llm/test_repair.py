"""Repairs of made-up conversations."""

import hashlib

import pytest

from proxigrid.llm.repair import BLOCK, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


@pytest.mark.parametrize("turns, edits", [
    ("", (0, "")), ("sua", (0, "KKK")), ("u", (2, "KI")), ("a", (2, "IK")), ("s", (3, "D")), ("uu", (2, "KR")), ("ua-", (3, "KKD")),
    ("uA", (1, "KK")), ("uxua", (2, "KRKK")), ("auau", (4, "IKKKKI")), ("ua" * 3 * BLOCK, (0, "K" * 6 * BLOCK)),
    ("ua" * BLOCK + "u", (2, "K" * 2 * BLOCK + "KI"))])
def test_cheapest_edits(turns, edits):
    assert cheapest_edits(turns) == edits


def test_faults_and_hash(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Well"), (1, 1, "assistant", "Well"), (1, 4, "user", " \t"),
            (2, None, "system", "Be kind."), (2, 3, None, None), (None, 7, "user", "Lost!")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 1, 1, 1, 1, 7, "KKDD", sha("user:Hi.\nassistant:Well")),
        2: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        3: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Lost!\nassistant:")),
    }


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id long")).collect() == []
