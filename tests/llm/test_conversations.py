"""Conversation repair against an exhaustive search. All chat turns here are made up."""

from __future__ import annotations

import heapq
import random
import re

from dxflow.llm.conversations import cheapest_edits, repaired

COLUMNS = "conv_id long, turn int, role string, text string, messages string, cost string"


def exhaustive(codes: str) -> tuple[int, str]:
    """All edit sequences in order of cost, until one gives a sound conversation."""
    waiting, found = [(0, "", 0, "")], []
    while waiting:
        cost, audit, place, roles = heapq.heappop(waiting)
        if found and cost > found[0][0]:
            return min(found)
        if place == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        options = [(3, "I", 0, "u"), (3, "I", 0, "a")]
        if place < len(codes):
            options.append((4, "D", 1, ""))
            if codes[place] != "x":
                cut_off = 3 * codes[place].isupper()
                options += [(cut_off, "K", 1, codes[place].lower()), (3 + cut_off, "R", 1, "u"), (3 + cut_off, "R", 1, "a")]
        for extra, edit, passed, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + extra, audit + edit, place + passed, roles + role))
    return min(found)


def test_edits_are_the_cheapest():
    draw = random.Random(3)
    for _ in range(400):
        codes = "".join(draw.choice("xsuauaoSUA") for _ in range(draw.randint(0, 6)))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_long_conversations_are_repaired_in_one_pass():
    assert cheapest_edits("ua" * 20_000 + "u") == (3, "K" * 40_001 + "I")


def test_faults_and_repaired_messages(spark):
    turns = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (3, "assistant", "Hello")],
        2: [(0, "user", "Hi?"), (1, "user", "Hi?"), (2, "user", "Fine."), (None, "assistant", " ")],
        3: [(5, "user", "Bye."), (5, "user", "Bye."), (6, "assistant", "Bye!\n")],
        None: [(None, None, None)],
    }
    rows = [(conv, *turn, "x", "y") for conv, listed in turns.items() for turn in listed]
    found = {r.conv_id: r for r in repaired(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [tuple(m) for m in found[1].messages] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello")]
    assert found[1][2:] == (1, 0, 0, 1, 0, 3, "KKK")
    assert [tuple(m) for m in found[2].messages] == [("user", "Hi?"), ("assistant", "Fine.")]
    assert found[2][2:] == (0, 1, 1, 0, 2, 11, "DKDR")
    assert found[3][2:] == (0, 0, 1, 0, 1, 4, "KDK")
    assert found[None][1:] == ([], 0, 1, 0, 0, 0, 4, "D")


def test_no_conversations(spark):
    assert repaired(spark.createDataFrame([], COLUMNS)).collect() == []
