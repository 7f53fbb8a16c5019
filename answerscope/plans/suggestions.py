"""Who could answer the questions that nobody has answered yet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.tags import split_tags
from answerscope.operators import posts as P
from answerscope.operators.broadcast import lookup_join
from answerscope.plans.experts import USER_TAG_COUNTS_SQL
from answerscope.sources.files import stored
from answerscope.sources.tables import read_table

# Users of one tag that are compared in one go, more or less.
HOLDERS = 50_000

SUGGEST_ANSWERERS_SQL = f"""
WITH s AS (SELECT post_ans_user_id AS user_id, tags_distinct AS tag,
                  total_count / sum(total_count) OVER (PARTITION BY tags_distinct) AS share
           FROM ({USER_TAG_COUNTS_SQL}) c),
q AS (SELECT DISTINCT post_id, owner_user_id, tags FROM posts
      WHERE post_type_id = 1 AND tags IS NOT NULL
        AND post_id NOT IN (SELECT parent_id FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL)),
t AS (SELECT DISTINCT post_id, owner_user_id,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ',')) AS tag
      FROM q),
r AS (SELECT post_id, user_id, round(sum(share), 12) AS score FROM t JOIN s USING (tag)
      WHERE user_id IN (SELECT user_id FROM members) AND user_id IS DISTINCT FROM owner_user_id
      GROUP BY post_id, user_id),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY post_id ORDER BY score DESC, user_id) AS INTEGER) AS rank FROM r)
SELECT post_id, rank, user_id, score FROM n WHERE rank <= 10
"""


def tag_shares(counts: DataFrame) -> DataFrame:
    """``user_id, tag, share``: each user's part of all answers under a tag."""
    totals = counts.groupBy("tags_distinct").agg(F.sum("total_count").alias("total"))
    return lookup_join(counts, totals, "tags_distinct").select(
        F.col("post_ans_user_id").alias("user_id"), F.col("tags_distinct").alias("tag"), (F.col("total_count") / F.col("total")).alias("share"))


def _best_holders(users: pa.Table, sets: pa.Table, k: int) -> pa.Table:
    """For each ``prefix`` of ``sets`` the ``k`` best of ``users``, who all hold its last tag."""
    users = users.sort_by("user_id") if len(sets) else users.slice(0, 0)
    best = []
    if len(users):
        held, ids = users["tags"].combine_chunks(), users["user_id"].to_numpy()
        lengths, shares = held.value_lengths().to_numpy(), users["shares"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lengths)
        own = shares[ends - 1]
        k = min(k, len(own))
        # Whoever stays below the k-th best of this tag with all tags together is never among the best.
        able = np.add.reduceat(shares, ends - lengths) >= np.partition(own, -k)[-k] - 1e-12
        ids, own, row = ids[able], own[able], np.repeat(np.cumsum(able) - 1, lengths)
        names = held.flatten().dictionary_encode()
        code = names.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        order = order[np.repeat(able, lengths)[order]]
        edges = np.searchsorted(code[order], np.arange(len(names.dictionary) + 1))
        entries = {name: order[start:end] for name, start, end in zip(names.dictionary.to_pylist(), edges, edges[1:])}
        for prefix in sets["prefix"].to_pylist():
            score = own.copy()
            for tag in prefix[:-1]:
                if tag in entries:
                    score[row[entries[tag]]] += shares[entries[tag]]
            near = np.flatnonzero(score >= np.partition(score, -k)[-k] - 2e-12)
            rounded = np.round(score[near], 12)
            first = np.argsort(-rounded, kind="stable")[:k]
            best.append((-rounded[first], ids[near[first]]))
    low, user = (np.concatenate([np.empty(0, kind), *(found[i] for found in best)]) for i, kind in enumerate((np.float64, np.int64)))
    offsets = np.cumsum([0, *(len(found[0]) for found in best)])
    return pa.table({"prefix": sets["prefix"].slice(0, len(best)), "best": pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(low), pa.array(user)], ["low", "user_id"]))})


def best_for_tags(tag_sets: DataFrame, shares: DataFrame, k: int) -> DataFrame:
    """``tags, best``: for each distinct array of ``tags`` the ``k`` users with the highest sum of shares, as (place, user_id, score).

    With the tags of a set in order, those with most users first, each user is looked for under the last tag that they hold:
    there the set's tags up to that one give the whole sum. So each tag only compares its own users, once for all sets that begin
    alike, and the best of a set are among the best of its beginnings.
    """
    asked = tag_sets.select("tags", F.explode("tags").alias("tag"))
    holders = stored(shares.groupBy("tag").agg(F.count(F.lit(1)).alias("holders")).join(asked.select("tag").distinct(), "tag", "left_semi"),
                     "tag_holders")
    # The users of a very popular tag are compared in several parts.
    parts = F.ceil(F.col("last.holders") / HOLDERS).cast("int")
    beginnings = stored(
        lookup_join(asked, holders, "tag").groupBy("tags").agg(F.sort_array(F.collect_list(F.struct("holders", "tag")), asc=False).alias("held"))
        .select("tags", "held", F.posexplode("held").alias("at", "last"))
        .select("tags", "last", F.slice("held.tag", F.lit(1), F.col("at") + 1).alias("prefix")), "tag_set_beginnings")
    sets = beginnings.select("last", "prefix").distinct().select(
        F.col("last.tag").alias("tag"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "prefix")
    users = (lookup_join(shares, holders, "tag").groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("holders", "tag", "share")), asc=False).alias("held"))
             .select("user_id", "held", F.posexplode("held").alias("at", "last"))
             .select(F.col("last.tag").alias("tag"), F.pmod(F.xxhash64("user_id"), parts).cast("int").alias("part"), "user_id",
                     F.slice("held.tag", F.lit(1), F.col("at") + 1).alias("tags"), F.slice("held.share", F.lit(1), F.col("at") + 1).alias("shares")))
    found = users.groupBy("tag", "part").cogroup(sets.groupBy("tag", "part")).applyInArrow(
        lambda some, of: _best_holders(some, of, k), "prefix array<string>, best array<struct<low: double, user_id: long>>")
    merged = F.sort_array(F.flatten(F.collect_list("best")))
    found = found.groupBy(F.to_json("prefix").alias("beginning")).agg(F.slice(merged, 1, k).alias("best"))
    # A user's highest sum comes first; the others leave out tags.
    once = F.filter("best", lambda user, at: F.array_position(F.col("best.user_id"), user["user_id"]) == at + 1)
    return (lookup_join(beginnings.select("tags", F.to_json("prefix").alias("beginning")), found, "beginning")
            .groupBy("tags").agg(merged.alias("best")).select("tags", F.slice(once, 1, k).alias("best"))
            .select("tags", F.transform("best", lambda user, at: F.struct(
                (at + 1).alias("place"), user["user_id"].alias("user_id"), (-user["low"]).alias("score"))).alias("best")))


def suggest_answerers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each tagged question without an answer the ``k`` users who gave the largest shares of all answers under its tags.

    Questions with the same tags share one search. Only known users count, and nobody is suggested for a question of their own.
    """
    posts = read_table(spark, root, "posts", ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags"])
    answered = posts.where((F.col("post_type_id") == P.ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("post_id")).distinct()
    questions = stored(P.select_questions(posts, "tags", "owner_user_id").join(answered, "post_id", "left_anti").select(
        "post_id", "owner_user_id", F.array_sort(F.array_distinct(split_tags("tags"))).alias("tags")), "open_questions")
    members = read_table(spark, root, "members", ["user_id"]).distinct()
    shares = stored(tag_shares(P.user_tag_counts(posts)).join(members, "user_id", "left_semi"), "tag_shares")
    best = best_for_tags(questions.select("tags").distinct(), shares, k + 1).select(F.to_json("tags").alias("tag_set"), "best")
    others = F.filter("best", lambda user: ~user["user_id"].eqNullSafe(F.col("owner_user_id")))
    return (lookup_join(questions.withColumn("tag_set", F.to_json("tags")), best, "tag_set")
            .select("post_id", F.posexplode(F.slice(others, 1, k)).alias("at", "user"))
            .select("post_id", (F.col("at") + 1).alias("rank"), "user.user_id", "user.score"))
