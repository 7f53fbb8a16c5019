"""Cheapest edits against all possible ones, and repaired conversations against plain Python."""

import hashlib
import random
import re
from itertools import product

import pytest

from answerscope.llm import conversation_repair


def every_way(turns):
    """``(cost, edits, roles)`` for all edits of at most two insertions in a row that give a sound conversation."""
    gaps = [(2 * len(roles), "I" * len(roles), roles) for roles in ("", "u", "a", "ua", "au")]
    steps = [gaps]
    for initial, fault in turns:
        ways = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            ways += [(extra, "K", initial), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        steps += [ways, gaps]
    for way in product(*steps):
        cost, edits, roles = (sum(part) if i == 0 else "".join(part) for i, part in enumerate(zip(*way)))
        if re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits, roles


@pytest.mark.parametrize("size", range(4))
def test_cheapest_edits(size):
    rng = random.Random(size)
    for _ in range(40 if size else 1):
        turns = [(rng.choice("suax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(size)]
        assert conversation_repair.cheapest_edits(turns) == min(every_way(turns))[:2], turns


def test_long_conversation():
    turns = [("u", ""), ("a", "")] * 500
    assert conversation_repair.cheapest_edits(turns) == (0, "K" * 1000)
    assert conversation_repair.cheapest_edits([("s", ""), *turns, ("u", "truncated")]) == (3, "K" * 1001 + "D")


def test_reports_and_repaired_turns(spark):
    # Made-up turns with every fault.
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello!"), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
        (1, 6, "user", "What now"), (1, 7, "user", " \n"), (2, None, "tool", None), (2, 5, None, "Text?"),
        (None, 1, "user", "Alone."), (3, 1, "assistant", "B!"), (3, 1, "assistant", "A! ")]
    conversations = spark.createDataFrame([(*row, "x") for row in rows[::-1]], "conv_id long, turn int, role string, text string, audit string")
    reports = conversation_repair.repair_reports(conversations.repartition(4))
    found = {row["conv_id"]: tuple(row)[1:] for row in reports.collect()}
    assert found == {
        1: (2, 1, 1, 1, 2, 9, "KKKDDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 2, "KI"), 3: (0, 0, 0, 0, 1, 2, "RK")}
    turns = {}
    for row in conversation_repair.repaired_turns(conversations, reports).orderBy("place").collect():
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert turns == {
        1: [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Hi.")],
        None: [("user", "Alone."), ("assistant", "")], 3: [("user", "A! "), ("assistant", "B!")]}
    for row in conversation_repair.repair_digests(conversations).collect():
        lines = "\n".join(f"{role}:{text}" for role, text in turns.get(row["conv_id"], []))
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert tuple(row)[1:-1] == found[row["conv_id"]]
    assert conversation_repair.repair_digests(conversations.limit(0)).count() == 0
