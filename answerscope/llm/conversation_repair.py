"""Repair conversations whose turns were lost, repeated, cut off or given a wrong role.

A sound conversation is one optional system turn followed by pairs of a user and an assistant turn. For
each conversation the cheapest edits that make it sound are found: keep, rerole or delete a turn, or insert
an empty one. Costs and edits form one whole number: its high digits are the cost, its low digits
the edits from left to right as a fixed number of places, with zeros after the last. So the smaller
of two numbers is the cheaper way and, of equally cheap ones, the first by alphabet, and a walk back through
the turns that takes minima decides everything.

Turns are sorted by Spark and read as a stream, so that no conversation's texts have to fit into memory.
The time for one conversation grows with the square of its turns: 10,000 of them take a few seconds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.llm.storage import stored

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, REROLE = 3, 2, 2
# What leaving a cut-off turn in place adds.
TRUNCATED = 1

# Initials of the roles that may follow each role, and the one among them that an edit can write.
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_WRITTEN = {"": "user", "s": "user", "u": "assistant", "a": "user"}
# Digits of the edits, in the order of their initials; zero stands for none.
_DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for turns given as (initial of the role, fault)."""
    # At most one insertion before and after each turn, and one more at the start.
    places = 2 * len(turns) + 2
    low = 3 * places
    edits = (1 << low) - 1

    def then(edit: str, cost: int, rest: int) -> int:
        return (rest >> low) + cost << low | _DIGITS[edit] << low - 3 | (rest & edits) >> 3

    def with_insertions(best: dict[str, int]) -> dict[str, int]:
        best = best | {role: min(best[role], then("I", INSERT, best[_FOLLOWERS[role]])) for role in "ua"}
        return best | {role: min(best[role], then("I", INSERT, best["u"])) for role in ("", "s")}

    never = 4 * (len(turns) + 2) << low
    best = with_insertions({"": 0, "s": never, "u": never, "a": 0})
    for initial, fault in reversed(turns):
        before = {}
        for role, followers in _FOLLOWERS.items():
            ways = [then("D", DELETE, best[role])]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                ways.append(then("R", REROLE + extra, best[_WRITTEN[role][0]]))
                if initial and initial in followers:
                    ways.append(then("K", extra, best[initial]))
            before[role] = min(ways)
        best = with_insertions(before)
    digits = format(best[""] & edits, f"0{places}o").rstrip("0")
    return best[""] >> low, digits.translate({ord(str(digit)): edit for edit, digit in _DIGITS.items()})


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The roles and texts that ``edits`` leave of the turns."""
    before = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = role if edit == "K" else _WRITTEN[before]
        before = role[0]
        yield role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation of the sorted rows, with a stream of its rows."""
    return groupby((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), itemgetter(0))


def _report(rows: Iterator[tuple]) -> dict:
    turns, seen, numbers = [], set(), []
    distinct = 0
    for _, number, role, text in rows:
        last = text.rstrip(WHITE_SPACE)[-1:]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = ("blank" if not last else "duplicate" if digest in seen else "truncated" if last not in ".!?" else "")
        seen.add(digest)
        turns.append((role[:1], fault))
        if number is not None and number not in numbers[1:]:
            distinct += 1
            numbers = [numbers[0] if numbers else number, number]
    initials = [initial for initial, _ in turns]
    cost, audit = cheapest_edits(turns)
    return {"gaps": numbers[1] - numbers[0] + 1 - distinct if numbers else 0,
            **{kind: sum(fault == kind for _, fault in turns) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit}


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _sorted_turns(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def _streamed(rows: DataFrame, function, columns: str) -> DataFrame:
    """``conv_id`` and ``columns`` of the dictionaries that ``function`` makes of each conversation's rows."""
    def results(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        id_type = first.schema.field("conv_id").type
        found = ({"conv_id": conv_id, **result} for conv_id, turns in _conversations(chain([first], batches))
                 for result in function(turns))
        while some := list(islice(found, 1000)):
            ids = pa.array([row.pop("conv_id") for row in some], id_type)
            rest = pa.RecordBatch.from_pylist(some)
            yield pa.RecordBatch.from_arrays([ids, *rest.columns], names=["conv_id", *rest.schema.names])

    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(results, f"conv_id {id_type}, {columns}")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``conversations`` (conv_id, turn, role, text).

    Turns are taken by number, nulls first, those with equal numbers by role and text. A turn is ``blank`` without a character
    other than white space, else a ``duplicate`` if role and text came before, else ``truncated`` if its last such
    character is none of ``.!?``. Blank and duplicate turns must go. ``gaps`` counts missing numbers, ``illegal`` the
    neighbours whose roles may not follow each other, and ``audit`` lists the initials of the edits. A null role or text counts as one space.
    A null ``conv_id`` is a conversation of its own. Other columns are ignored; without rows the result is empty.
    """
    return _streamed(_sorted_turns(_turns(conversations)), lambda rows: [_report(rows)], _REPORT)


def _audited(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns of each conversation behind a row with its report."""
    reports = reports.select("conv_id", F.struct(*[c for c in reports.columns if c != "conv_id"]).alias("report"))
    turns = _turns(conversations)
    rows = turns.unionByName(reports, allowMissingColumns=True).withColumn("is_turn", F.col("report").isNull())
    return _sorted_turns(rows, "is_turn").select("conv_id", "role", "text", "report")


def repaired_turns(conversations: DataFrame, reports: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the conversations after the edits that ``reports`` name."""
    def turns(rows):
        report = next(rows)[3]
        for place, (role, text) in enumerate(repaired(report["audit"], (row[1:3] for row in rows))):
            yield {"place": place, "role": role, "text": text}

    return _streamed(_audited(conversations, reports), turns, "place long, role string, text string")


def repair_digests(conversations: DataFrame) -> DataFrame:
    """The reports with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""
    def digest(rows):
        report, whole, line_feed = next(rows)[3], hashlib.sha256(), b""
        for role, text in repaired(report["audit"], (row[1:3] for row in rows)):
            whole.update(line_feed + f"{role}:{text}".encode())
            line_feed = b"\n"
        yield {**report, "repaired_sha256": whole.hexdigest()}

    reports = stored(repair_reports(conversations), "repair_reports")
    return _streamed(_audited(conversations, reports), digest, f"{_REPORT}, repaired_sha256 string")
