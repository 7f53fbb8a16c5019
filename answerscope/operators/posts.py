"""Questions, answers and the tag credit that links them.

Copies in the dump repeat a whole row, so one row per ``post_id`` is exact de-duplication. Each
step filters and projects before it de-duplicates, so the shuffle carries only the columns a job
needs, and the filters reach the Parquet scan.

Questions and answers share one table: an answer points at its question through ``parent_id``
and takes that question's tags. The answer-to-question join is a shuffle join on the question id;
a very popular question is a hot key, which adaptive execution splits across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerscope.functions.tags import split_tags

QUESTION, ANSWER = 1, 2


def distinct_posts(posts: DataFrame, joined_on_id: bool = False) -> DataFrame:
    """One row per post id. Copies repeat the whole row, so this is exact de-duplication.

    ``joined_on_id`` says the next step joins on ``post_id``; see ``drop_copies``.
    """
    return drop_copies(posts, "post_id", joined_on_id)


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def drop_copies(df: DataFrame, key: str, joined_on_key: bool = False) -> DataFrame:
    """Drop repeated copies of rows that share ``key`` and repeat the whole row.

    De-duplicating on the key leaves the rows hash-partitioned by it, so a following join on
    the key needs no further shuffle; with only fixed-width columns besides the key it is also
    a hash aggregate. A string or nested column turns it into a sort-based aggregate, whose
    sort a following sort-merge join on the key reuses (``joined_on_key``) -- but only use that
    when the join key cannot be hot, since adaptive execution splits skewed join partitions only
    between two plain shuffles. Otherwise such rows are made distinct as whole rows, which stays
    hash-based. All forms combine copies map-side before the shuffle, so even a key copied into
    a third of all rows is collapsed in every task.
    """
    others = [f for f in df.schema.fields if f.name != key]
    if joined_on_key or all(isinstance(f.dataType, _FIXED_WIDTH) for f in others):
        return df.dropDuplicates([key])
    return df.distinct()


def only_tagged(posts: DataFrame, tags: Sequence[str | None]) -> DataFrame:
    """Drop questions that list none of ``tags``; posts of other types stay.

    Applied first, it keeps other questions out of every later shuffle. Questions keep their whole
    tag list, so a job still filters the tags it splits them into. A null tag matches nothing.
    """
    wanted = F.array(*[F.lit(t) for t in tags]).cast("array<string>")
    return posts.where((F.col("post_type_id") != QUESTION) | F.arrays_overlap(split_tags("tags"), wanted))


def select_questions(posts: DataFrame, *columns: str, tagged: bool = True,
                     joined_on_id: bool = False) -> DataFrame:
    """Distinct questions (type 1), only those with tags when ``tagged``, with ``columns``."""
    cond = F.col("post_type_id") == QUESTION
    if tagged:
        cond = cond & F.col("tags").isNotNull()
    cols = list(dict.fromkeys(["post_id", *columns]))
    return distinct_posts(posts.where(cond).select(*cols), joined_on_id)


def select_answers(posts: DataFrame, *columns: str, owned: bool = True) -> DataFrame:
    """Distinct answers (type 2), only those with an owner when ``owned``, with ``columns``."""
    cond = F.col("post_type_id") == ANSWER
    if owned:
        cond = cond & F.col("owner_user_id").isNotNull()
    cols = list(dict.fromkeys(["post_id", *columns]))
    return distinct_posts(posts.where(cond).select(*cols))


def answers_with_question(posts: DataFrame, answer_cols=("owner_user_id",),
                          question_cols=("tags",), tagged: bool = True) -> DataFrame:
    """Owned answers joined to their question (only tagged questions when ``tagged``).

    Gives ``post_id`` (the answer's), the answer columns, and each question column prefixed
    ``q_``. Answers to a missing or non-question post, or to an untagged one when ``tagged``,
    drop out.
    """
    answers = select_answers(posts, "parent_id", *answer_cols)
    # Questions are made distinct as whole rows (exact, since copies repeat the whole row), so
    # both join inputs are plain shuffles on the key and adaptive execution can split the
    # partition of a question that draws a large share of all answers.
    cond = F.col("post_type_id") == QUESTION
    if tagged:
        cond = cond & F.col("tags").isNotNull()
    question_rows = posts.where(cond).select(*dict.fromkeys(["post_id", *question_cols]))
    questions = question_rows.distinct().select(
        F.col("post_id").alias("q_post_id"), *[F.col(c).alias(f"q_{c}") for c in question_cols])
    return answers.join(questions, answers["parent_id"] == questions["q_post_id"], "inner")


def answer_question_tags(posts: DataFrame) -> DataFrame:
    """Each owned answer with the raw tag string of the question it answers."""
    return answers_with_question(posts).select(
        F.col("post_id").alias("post_ans_id"),
        F.col("owner_user_id").alias("post_ans_user_id"),
        F.col("q_tags").alias("post_tags"))


def user_tag_counts(posts: DataFrame) -> DataFrame:
    """Answers per user and tag: ``post_ans_user_id, tags_distinct, total_count``.

    A tag listed twice on a question counts twice. The count is a grouped aggregate with a
    map-side partial step, so a user owning a large share of all answers costs no single task
    more than its share of each input partition.
    """
    return (answers_with_question(posts)
            .select(F.col("owner_user_id").alias("post_ans_user_id"),
                    F.explode(split_tags("q_tags")).alias("tags_distinct"))
            .groupBy("post_ans_user_id", "tags_distinct")
            .agg(F.count(F.lit(1)).alias("total_count")))


def question_tag_rows(posts: DataFrame) -> DataFrame:
    """One row per tagged question and tag position: ``post_id, position, tag, year, month``."""
    q = select_questions(posts, "tags", "creation_date")
    return q.select(
        "post_id",
        F.posexplode(split_tags("tags")).alias("pos", "tag"),
        F.year("creation_date").alias("year"),
        F.month("creation_date").alias("month"),
    ).select("post_id", (F.col("pos") + 1).cast("int").alias("position"), "tag", "year", "month")


def question_tags_year(posts: DataFrame) -> DataFrame:
    """Questions per calendar month, year and tag: ``month, year, tags_distinct, total_count``.

    Null dates give null year and month, a group of their own; a tag listed twice counts twice.
    """
    q = select_questions(posts, "tags", "creation_date")
    return (q.select(F.month("creation_date").alias("month"), F.year("creation_date").alias("year"),
                     F.explode(split_tags("tags")).alias("tags_distinct"))
            .groupBy("month", "year", "tags_distinct")
            .agg(F.count(F.lit(1)).alias("total_count")))


def distinct_question_tags(posts: DataFrame, *columns: str, drop_empty: bool = False) -> DataFrame:
    """One row per tagged question and distinct tag (``tag``), with ``columns`` of the question."""
    q = select_questions(posts, "tags", *columns)
    tags = F.array_distinct(split_tags("tags"))
    if drop_empty:
        tags = F.filter(tags, lambda t: t != F.lit(""))
    return q.select("post_id", *columns, F.explode(tags).alias("tag"))
