"""Repairs of conversations against a search of all edits.  All turns are made up."""

import hashlib
import heapq
import itertools
import re

import pytest

from clickweave.llm import conversation_repair as cr
from clickweave.llm.queries import conversation_repairs

SOUND = re.compile("(s?(ua)+)?")


def search(turns):
    """Cheapest edits, first in the alphabet, by trying all in order of cost and spelling."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        for role in "ua":
            heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if turns[at] != "x":
                extra = 5 * turns[at].isupper()
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("size", range(5))
def test_edits_are_the_cheapest_and_first_of_all(size):
    for turns in itertools.product("suaoxUA", repeat=size):
        assert cr.cheapest_edits("".join(turns)) == search(turns), turns


def test_long_conversations_are_repaired_in_parts(monkeypatch):
    turns = "suauuaxaUasuxaauuo" * 12
    monkeypatch.setattr(cr, "PART_TURNS", 1000)
    monkeypatch.setattr(cr, "FIRST_DIGIT", 3 * 3001)
    monkeypatch.setattr(cr, "COST_UNIT", 1 << 3 * 3002)
    whole = cr.cheapest_edits(turns)
    monkeypatch.undo()
    assert cr.cheapest_edits(turns) == whole


ROWS = "conv_id long, turn long, role string, text string, cost string, digest int"


def table(spark, rows):
    """Rows with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], ROWS).repartition(3)


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_faults_edits_and_repaired_turns(spark):
    rows = [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 5, "assistant", "So."), (1, 5, "assistant", "So."),
        (2, 1, "user", "Hello."), (2, 2, "user", "How are you? "),
        (3, None, "user", None), (3, 1, None, " \t\n"), (3, 2, "assistant", "no end"),
        (4, 1, "user", "One."),
    ]
    found = {r["conv_id"]: tuple(r)[1:] for r in conversation_repairs(table(spark, rows)).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 0 + 2, "KKKD", digest("system:Be brief.", "user:Why?", "assistant:So.")),
        2: (0, 0, 0, 0, 1, 1, "KR", digest("user:Hello.", "assistant:How are you? ")),
        3: (0, 2, 0, 1, 2, 6, "DDD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }


def test_inserted_turns_are_empty(spark):
    rows = table(spark, [(1, 1, "user", "One."), (1, 2, "assistant", "Two.")])
    edits = spark.createDataFrame([(1, "IIKKII")], "conv_id long, audit string")
    turns = cr.repaired_turns(rows, edits).orderBy("position").collect()
    assert [(r["role"], r["text"]) for r in turns] == [
        ("user", ""), ("assistant", ""), ("user", "One."), ("assistant", "Two."), ("user", ""), ("assistant", "")
    ]


def test_a_very_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    (found,) = conversation_repairs(table(spark, rows)).collect()
    assert found["audit"] == "K" * 5000 and found["cost"] == found["illegal"] == 0
    assert found["repaired_sha256"] == digest(*(f"{r[2]}:{r[3]}" for r in rows))
    assert conversation_repairs(table(spark, [])).collect() == []
