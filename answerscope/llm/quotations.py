"""Rebuild conversations from mail-style replies that quote what they answer.

Quoted lines start with one ``>`` per level. Every passage is normalised and hashed. The passages
that a message quotes are joined to the message that first wrote them, which tells what it answers.
Following the answers up to the start of a thread gives each message its place, and the quotes go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.llm.storage import small_side, stored

_QUOTE_MARKS = re.compile(r"^(?:[ \t]?>)+")
# The line that mail programs put before a quote.
_ATTRIBUTION = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió) ?:$")

# Passages that more messages of a conversation wrote say little about which one a quote answers.
FEW_WRITERS = 16


def passages(text: str) -> Iterator[tuple[int, str]]:
    """The passages of a message with their quote level: lines of one level up to an empty one."""
    level, lines = 0, []
    for line in text.split("\n"):
        marks = _QUOTE_MARKS.match(line)
        line_level = marks[0].count(">") if marks else 0
        line = (line[marks.end():] if marks else line).strip()
        if lines and (line_level != level or not line):
            yield level, "\n".join(lines)
            lines = []
        level = line_level
        if line:
            lines.append(line)
    if lines:
        yield level, "\n".join(lines)


def _own_text(found: list[tuple[int, str]]) -> str:
    """The passages without a quote mark; the line that introduces a quote goes with it."""
    kept = []
    for i, (level, passage) in enumerate(found):
        if level == 0:
            lines = passage.split("\n")
            if i + 1 < len(found) and found[i + 1][0] and _ATTRIBUTION.match(lines[-1]):
                lines.pop()
            if lines:
                kept.append("\n".join(lines))
    return "\n\n".join(kept)


def _passage_hash(passage: str) -> int:
    """Equal for passages that differ only in case, punctuation, white space and line breaks."""
    words = " ".join(re.findall(r"\w+", passage.lower())) or " ".join(passage.split())
    return xxhash.xxh3_64_intdigest(words) - 2**63


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add ``own_text`` and ``passages``, an array of ``(level, hash)``, to the messages."""
    @F.pandas_udf("own_text string, passages array<struct<level: int, hash: long>>")
    def parsed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = list(passages(text or ""))
            own = _own_text(found)
            quoted = [(level, _passage_hash(p)) for level, p in found if level]
            rows.append((own, [{"level": level, "hash": h} for level, h in dict.fromkeys(
                quoted + [(0, _passage_hash(p)) for p in own.split("\n\n") if p])]))
        return pd.DataFrame(rows, columns=["own_text", "passages"])

    return messages.withColumn("parsed", parsed(F.col("text").cast("string"))).select("*", "parsed.*").drop("parsed")


def answered_messages(parsed: DataFrame) -> DataFrame:
    """``(message_id, parent_id)``: the message that each one answers.

    That is, of those who wrote the least deeply quoted passages, the one with most of them, and the
    smallest ``message_id`` of several. Passages of more than ``FEW_WRITERS`` only decide between the
    writers that rarer ones name. Where all are that frequent, each writer's are counted, once for
    all messages that quote the same passages.
    """
    found = parsed.select("conv_id", "message_id", F.explode("passages").alias("passage")).select(
        "conv_id", "message_id", "passage.*")
    written = found.where("level = 0").select("conv_id", "hash", F.col("message_id").alias("writer"))
    known = written.groupBy("conv_id", "hash").agg(
        F.count(F.lit(1)).alias("writers"), F.min("writer").alias("lowest"), F.max("writer").alias("highest"))
    # A message that repeats a passage in its own words quotes someone else.
    quotes = found.where("level > 0").join(known, ["conv_id", "hash"]).where(
        "lowest <> message_id or highest <> message_id")
    quotes = stored(quotes.groupBy("conv_id", "message_id", "level").agg(
        F.collect_list(F.when(F.col("writers") <= FEW_WRITERS, F.col("hash"))).alias("rare"),
        F.array_sort(F.collect_list(F.when(F.col("writers") > FEW_WRITERS, F.col("hash")))).alias("frequent"))
        .groupBy("conv_id", "message_id").agg(F.min_by(F.struct("rare", "frequent"), "level").alias("quoted"))
        .select("conv_id", "message_id", "quoted.*"), "quoted_passages")

    named = stored(quotes.select("conv_id", "message_id", F.explode("rare").alias("hash"))
                   .join(written, ["conv_id", "hash"]).where("writer <> message_id")
                   .groupBy("conv_id", "message_id", "writer").agg(F.count(F.lit(1)).alias("n")), "named_writers")
    also = (quotes.where("size(rare) > 0").select("message_id", F.explode("frequent").alias("hash"))
            .join(named.drop("n"), "message_id").join(written, ["conv_id", "hash", "writer"])
            .select("conv_id", "message_id", "writer", F.lit(1).cast("long").alias("n")))
    answers = (named.unionByName(also).groupBy("message_id", "writer").agg(F.sum("n").alias("n"))
               .groupBy("message_id").agg(F.min_by("writer", F.struct(-F.col("n"), "writer")).alias("parent_id")))

    vague = quotes.where("size(rare) = 0").select("conv_id", "message_id", "frequent")
    # A number stands for each set of passages, so that none of the tables below holds whole sets.
    numbered = stored(vague.select("conv_id", "frequent").distinct().withColumn("set", F.monotonically_increasing_id()),
                      "passage_sets")
    sets = stored(numbered.select("conv_id", "set", F.explode("frequent").alias("hash")), "frequent_passages")
    # The second best is for the best writer itself, which may quote the same passages.
    best = Window.partitionBy("set").orderBy(F.desc("n"), "writer")
    ranked = stored(written.join(small_side(sets), ["conv_id", "hash"]).groupBy("set", "writer")
                    .agg(F.count(F.lit(1)).alias("n")).withColumn("place", F.row_number().over(best))
                    .where("place <= 2").select("set", "writer", "place"), "frequent_writers")
    return answers.unionByName(
        vague.join(numbered, ["conv_id", "frequent"]).select("message_id", "set")
        .join(small_side(ranked), "set").where("writer <> message_id")
        .groupBy("message_id").agg(F.min_by("writer", "place").alias("parent_id")))


def thread_places(parents: DataFrame) -> DataFrame:
    """``(message_id, parent_id, thread_id, position)`` for rows of ``(message_id, parent_id)``.

    ``thread_id`` is the message without a parent that answers lead up to, ``position`` the number of
    messages above. Each round doubles the steps that are known, so long threads take few rounds.
    Messages that answer each other in a circle lose their parents and start threads of their own.
    """
    steps = stored(parents.select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("up"),
                                  F.col("parent_id").isNotNull().cast("long").alias("position"),
                                  F.col("parent_id").isNull().alias("done")), "thread_steps")
    reach, total = 1, steps.count()
    while reach <= 2 * total and not steps.where("not done").isEmpty():
        above = steps.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                             F.col("position").alias("more"), F.col("done").alias("ends"))
        settled, open_ = steps.where("done"), steps.where("not done")
        steps = stored(settled.unionByName(open_.join(above, "up").select(
            "message_id", "parent_id", F.col("next").alias("up"), (F.col("position") + F.col("more")).alias("position"),
            F.col("ends").alias("done"))), "thread_steps")
        reach *= 2
    return steps.select("message_id", F.when(F.col("done"), F.col("parent_id")).alias("parent_id"),
                        F.when(F.col("done"), F.col("up")).otherwise(F.col("message_id")).alias("thread_id"),
                        F.when(F.col("done"), F.col("position")).otherwise(0).alias("position"))


def reply_conversations(messages: DataFrame) -> DataFrame:
    """``(conv_id, thread_id, position, message_id, parent_id, role, text)``, without quotes.

    ``messages`` has ``(conv_id, message_id, role, text)``; only messages of one ``conv_id`` answer each
    other, and a null one is like none. Rows with the same ``message_id`` are one message; rows without
    an id are left out, as nothing can refer to them. A null text is empty. A message that quotes
    nothing known starts a thread. Other columns are ignored.
    """
    parsed = stored(parse_quotes(messages.where("message_id is not null")
                                 .select("conv_id", "message_id", "role", "text").dropDuplicates(["message_id"])),
                    "parsed_messages")
    answers = answered_messages(parsed)
    parents = parsed.select("message_id").join(answers, "message_id", "left")
    return parsed.select("conv_id", "message_id", "role", F.col("own_text").alias("text")).join(
        thread_places(parents), "message_id").select(
        "conv_id", "thread_id", "position", "message_id", "parent_id", "role", "text")
