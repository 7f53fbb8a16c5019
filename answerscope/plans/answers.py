"""Reports on answers and answerers: acceptance, scores, activity spans, newcomers, waiting
times, orphaned answers and re-delivered posts.

Answers are credited to the tags of the question they answer through one shuffle join on the
question id; a question with very many answers is a hot key that adaptive execution splits.
Per-user and per-tag figures are grouped aggregates with map-side partial steps.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions.tags import split_tags
from answerscope.operators import posts as P
from answerscope.operators.broadcast import broadcast_if_bounded
from answerscope.operators.order_stats import value_at_rank
from answerscope.plans.experts import USER_TAG_COUNTS_SQL, user_tag_counts_of
from answerscope.plans.trends import TAG_YEAR_TOTALS_SQL, tag_year_totals_of
from answerscope.session import new_output_dir, work_dir
from answerscope.sources.files import read_parquet, write_parquet
from answerscope.sources.tables import SCHEMAS, read_table

_COLS = ["post_id", "post_type_id", "parent_id", "accepted_answer_id", "owner_user_id",
         "creation_date", "score", "tags"]


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts", _COLS)


def _accepted_flag(posts: DataFrame, answers: DataFrame) -> DataFrame:
    """``answers`` with ``accepted``: whether its question names it as the accepted answer.

    Joined on (answer id, question id) against the questions' accepted answers: the key is
    unique per answer, so a question with very many answers creates no hot key here.
    """
    acc = (P.select_questions(posts, "accepted_answer_id", tagged=False)
           .where(F.col("accepted_answer_id").isNotNull())
           .select(F.col("accepted_answer_id").alias("post_id"),
                   F.col("post_id").alias("parent_id"), F.lit(True).alias("accepted")))
    return (answers.join(acc, ["post_id", "parent_id"], "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(False))))


ACCEPTED_ANSWER_SHARE_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id, score FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL),
q AS (SELECT DISTINCT post_id, accepted_answer_id FROM posts WHERE post_type_id = 1)
SELECT a.owner_user_id AS user_id, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(q.post_id) AS BIGINT) AS accepted,
       count(q.post_id) / count(*) AS accepted_share, avg(a.score) AS mean_score
FROM a LEFT JOIN q ON q.post_id = a.parent_id AND q.accepted_answer_id = a.post_id
GROUP BY a.owner_user_id
"""


def accepted_answer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per answerer: answers, accepted answers, their share and the mean answer score."""
    posts = _posts(spark, root)
    answers = _accepted_flag(posts, P.select_answers(posts, "parent_id", "owner_user_id", "score"))
    return (answers.groupBy(F.col("owner_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                 F.avg("score").alias("mean_score"))
            .select("user_id", "answers", "accepted",
                    (F.col("accepted") / F.col("answers")).alias("accepted_share"), "mean_score"))


USER_TAG_SCORES_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id, score FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL),
q AS (SELECT DISTINCT post_id, tags, accepted_answer_id FROM posts
      WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT DISTINCT a.post_id, a.owner_user_id, a.score,
             coalesce(q.accepted_answer_id = a.post_id, false) AS accepted,
             unnest(string_split(replace(replace(replace(q.tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM a JOIN q ON q.post_id = a.parent_id)
SELECT owner_user_id AS user_id, tag, CAST(count(*) AS BIGINT) AS answers,
       CAST(sum(score) AS BIGINT) AS total_score,
       CAST(count(*) FILTER (WHERE accepted) AS BIGINT) AS accepted
FROM t GROUP BY 1, 2
"""


def user_tag_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per answerer and tag: distinct answers, their summed score, and how many were accepted."""
    joined = P.answers_with_question(
        _posts(spark, root), answer_cols=("owner_user_id", "score"),
        question_cols=("tags", "accepted_answer_id"))
    accepted = F.coalesce(F.col("q_accepted_answer_id") == F.col("post_id"), F.lit(False))
    return (joined.select(F.col("owner_user_id").alias("user_id"), "score",
                          accepted.alias("accepted"),
                          F.explode(F.array_distinct(split_tags("q_tags"))).alias("tag"))
            .groupBy("user_id", "tag")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.sum("score").cast("bigint").alias("total_score"),
                 F.count(F.when(F.col("accepted"), 1)).alias("accepted")))


ANSWERS_BY_TAG_MONTH_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id, creation_date FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL),
q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT a.owner_user_id, CAST(month(a.creation_date) AS INTEGER) AS month,
             CAST(year(a.creation_date) AS INTEGER) AS year,
             unnest(string_split(replace(replace(replace(q.tags, '><', ','), '<', ''), '>', ''), ','))
               AS tags_distinct
      FROM a JOIN q ON q.post_id = a.parent_id)
SELECT month, year, tags_distinct, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT owner_user_id) AS BIGINT) AS answerers
FROM t GROUP BY 1, 2, 3
"""


def answers_by_tag_month(spark: SparkSession, root: str) -> DataFrame:
    """Answers and distinct answerers per tag and calendar month of the answer."""
    joined = P.answers_with_question(_posts(spark, root),
                                     answer_cols=("owner_user_id", "creation_date"))
    return (joined.select("owner_user_id", F.month("creation_date").alias("month"),
                          F.year("creation_date").alias("year"),
                          F.explode(split_tags("q_tags")).alias("tags_distinct"))
            .groupBy("month", "year", "tags_distinct")
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.countDistinct("owner_user_id").alias("answerers")))


ANSWERS_PER_QUESTION_HISTOGRAM_SQL = """
WITH q AS (SELECT DISTINCT post_id FROM posts WHERE post_type_id = 1),
a AS (SELECT parent_id, count(DISTINCT post_id) AS n FROM posts
      WHERE post_type_id = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
c AS (SELECT coalesce(a.n, 0) AS answers FROM q LEFT JOIN a ON a.parent_id = q.post_id)
SELECT CAST(answers AS BIGINT) AS answers, CAST(count(*) AS BIGINT) AS questions FROM c GROUP BY 1
"""


def answers_per_question_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many questions received zero, one, two or more distinct answers."""
    posts = _posts(spark, root)
    per_q = (P.select_answers(posts, "parent_id", owned=False)
             .where(F.col("parent_id").isNotNull())
             .groupBy("parent_id").agg(F.count(F.lit(1)).alias("n")))
    questions = P.select_questions(posts, tagged=False)
    counted = questions.join(per_q, questions["post_id"] == per_q["parent_id"], "left")
    return (counted.groupBy(F.coalesce("n", F.lit(0)).cast("bigint").alias("answers"))
            .agg(F.count(F.lit(1)).alias("questions")))


USER_ANSWER_SPAN_SQL = """
WITH a AS (SELECT DISTINCT post_id, owner_user_id, creation_date FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL)
SELECT owner_user_id AS user_id, CAST(count(*) AS BIGINT) AS answers,
       min(creation_date) AS first_answer, max(creation_date) AS last_answer,
       CAST(count(DISTINCT CAST(creation_date AS DATE)) AS BIGINT) AS active_days
FROM a GROUP BY 1
"""


def user_answer_span(spark: SparkSession, root: str) -> DataFrame:
    """Each answerer's answer count, first and last answer, and distinct active days."""
    answers = P.select_answers(_posts(spark, root), "owner_user_id", "creation_date")
    return (answers.groupBy(F.col("owner_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.min("creation_date").alias("first_answer"),
                 F.max("creation_date").alias("last_answer"),
                 F.countDistinct(F.to_date("creation_date")).alias("active_days")))


NEW_ANSWERERS_BY_TAG_MONTH_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id, creation_date FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT a.owner_user_id, a.creation_date,
             unnest(string_split(replace(replace(replace(q.tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM a JOIN q ON q.post_id = a.parent_id),
f AS (SELECT tag, owner_user_id, min(creation_date) AS first FROM t GROUP BY 1, 2)
SELECT tag, CAST(year(first) AS INTEGER) AS year, CAST(month(first) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS new_answerers
FROM f GROUP BY 1, 2, 3
"""


def new_answerers_by_tag_month(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and month, the answerers whose first dated answer under the tag falls in it."""
    posts = _posts(spark, root).where(
        (F.col("post_type_id") != P.ANSWER) | F.col("creation_date").isNotNull())
    joined = P.answers_with_question(posts, answer_cols=("owner_user_id", "creation_date"))
    first = (joined.select("owner_user_id", "creation_date",
                           F.explode(split_tags("q_tags")).alias("tag"))
             .groupBy("tag", "owner_user_id").agg(F.min("creation_date").alias("first")))
    return (first.groupBy("tag", F.year("first").alias("year"), F.month("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_answerers")))


def first_answer_delay_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: answered questions, and the median and mean hours to their first answer.

    The median is exact (the delay at position ceil(n / 2) in ascending order), computed by
    range partitioning so that a very large tag is ranked across many tasks.
    """
    posts = _posts(spark, root)
    # The other side holds one row per question, so no key is hot and the join may reuse the
    # de-duplication's shuffle and sort.
    questions = (P.select_questions(posts, "tags", "creation_date", joined_on_id=True)
                 .where(F.col("creation_date").isNotNull()))
    first = (P.select_answers(posts, "parent_id", "creation_date", owned=False)
             .where(F.col("creation_date").isNotNull() & F.col("parent_id").isNotNull())
             .groupBy("parent_id").agg(F.min("creation_date").alias("first_answer")))
    hours = F.expr("timestampdiff(MICROSECOND, creation_date, first_answer)") / F.lit(3.6e9)
    delays = (questions.join(first, questions["post_id"] == first["parent_id"])
              .select(F.explode(F.array_distinct(split_tags("tags"))).alias("tag"),
                      hours.alias("delay_hours")))
    # Counted, then ranked: written once, so that the joins above run once.
    work_dir(spark)
    delays = delays.checkpoint()
    stats = delays.groupBy("tag").agg(F.count(F.lit(1)).alias("answered"),
                                      F.avg("delay_hours").alias("mean_hours"))
    targets = stats.select("tag", F.ceil(F.col("answered") / 2).alias("k"))
    median = value_at_rank(delays, ["tag"], "delay_hours", targets).withColumnRenamed(
        "delay_hours", "median_hours")
    return stats.join(median, "tag").select("tag", "answered", "median_hours", "mean_hours")


FIRST_ANSWER_DELAY_BY_TAG_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL AND creation_date IS NOT NULL),
a AS (SELECT parent_id, min(creation_date) AS first_answer FROM posts
      WHERE post_type_id = 2 AND creation_date IS NOT NULL GROUP BY parent_id),
d AS (SELECT DISTINCT q.post_id,
             unnest(string_split(replace(replace(replace(q.tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag,
             epoch_us(a.first_answer - q.creation_date) / 3.6e9 AS delay_hours
      FROM q JOIN a ON a.parent_id = q.post_id),
r AS (SELECT tag, delay_hours, row_number() OVER (PARTITION BY tag ORDER BY delay_hours) AS rn,
             count(*) OVER (PARTITION BY tag) AS n FROM d)
SELECT tag, CAST(any_value(n) AS BIGINT) AS answered,
       any_value(delay_hours) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours,
       avg(delay_hours) AS mean_hours
FROM r GROUP BY tag
"""


ORPHAN_ANSWERS_SQL = """
WITH a AS (SELECT DISTINCT post_id, owner_user_id, parent_id FROM posts WHERE post_type_id = 2),
p AS (SELECT DISTINCT post_id, post_type_id, tags FROM posts),
r AS (SELECT a.post_id, a.owner_user_id, a.parent_id,
             CASE WHEN a.owner_user_id IS NULL THEN 'no_owner'
                  WHEN a.parent_id IS NULL THEN 'no_parent'
                  WHEN p.post_id IS NULL THEN 'missing_parent'
                  WHEN p.post_type_id <> 1 THEN 'not_a_question'
                  WHEN p.tags IS NULL THEN 'untagged_parent' END AS reason
      FROM a LEFT JOIN p ON p.post_id = a.parent_id)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def orphan_answers_of(posts: DataFrame) -> DataFrame:
    answers = P.select_answers(posts, "owner_user_id", "parent_id", owned=False)
    parents = P.distinct_posts(posts.select("post_id", "post_type_id", "tags")).select(
        F.col("post_id").alias("p_id"), F.col("post_type_id").alias("p_type"),
        F.col("tags").alias("p_tags"))
    reason = (F.when(F.col("owner_user_id").isNull(), F.lit("no_owner"))
              .when(F.col("parent_id").isNull(), F.lit("no_parent"))
              .when(F.col("p_id").isNull(), F.lit("missing_parent"))
              .when(F.col("p_type") != P.QUESTION, F.lit("not_a_question"))
              .when(F.col("p_tags").isNull(), F.lit("untagged_parent")))
    return (answers.join(parents, answers["parent_id"] == parents["p_id"], "left")
            .select("post_id", "owner_user_id", "parent_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def orphan_answers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Answers the tag credit leaves out, with the reason; written as a quarantine table."""
    out_dir = out_dir or new_output_dir(spark, "orphan_answers")
    write_parquet(orphan_answers_of(_posts(spark, root)), out_dir)
    return read_parquet(spark, out_dir)


def duplicate_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Post ids delivered more than once, whether every copy is identical, and their type.

    Repeated ids are found from the id column alone, so whole rows (bodies included) are
    shuffled only for ids that occur more than once. Their copies are compared through the
    smallest and largest row per id, kept map-side, so the report never gathers all copies of
    a hot id in one place.
    """
    posts = read_table(spark, root, "posts")
    repeated = (posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    row = F.struct(*[F.col(f.name) for f in SCHEMAS["posts"].fields])
    per_id = (posts.join(repeated.select("post_id"), "post_id", "left_semi")
              .groupBy("post_id").agg(
                  F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi")))
    identical = F.col("lo") == F.col("hi")
    return (per_id.where(F.col("copies") > 1)
            .select("post_id", "copies", identical.alias("identical"),
                    F.when(identical, F.col("lo.post_type_id")).alias("post_type_id")))


DUPLICATE_POST_REPORT_SQL = """
SELECT post_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (post_id, post_type_id, parent_id, accepted_answer_id, owner_user_id,
                       creation_date, score, view_count, answer_count, title, tags, body)) = 1
         AS identical,
       CASE WHEN count(DISTINCT (post_id, post_type_id, parent_id, accepted_answer_id, owner_user_id,
                                 creation_date, score, view_count, answer_count, title, tags, body)) = 1
            THEN any_value(post_type_id) END AS post_type_id
FROM posts GROUP BY post_id HAVING count(*) > 1
"""


USER_TOP_TAGS_SQL = f"""
SELECT * FROM (
  SELECT post_ans_user_id AS user_id,
         CAST(row_number() OVER (PARTITION BY post_ans_user_id
              ORDER BY total_count DESC, tags_distinct) AS INTEGER) AS rank,
         tags_distinct AS tag, total_count
  FROM ({USER_TAG_COUNTS_SQL}) c) x
WHERE rank <= 3
"""


def user_top_tags(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each answerer's ``k`` strongest tags by answer count, ties broken by tag text."""
    w = Window.partitionBy("post_ans_user_id").orderBy(F.desc("total_count"), F.asc("tags_distinct"))
    return (user_tag_counts_of(spark, root)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(F.col("post_ans_user_id").alias("user_id"), "rank",
                    F.col("tags_distinct").alias("tag"), "total_count"))


def approx_top_tags_per_year(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Tags whose share of a year's tag occurrences is at least ``min_share``.

    One grouped pass gives exact counts per (tag, year): partial aggregation keeps every task's
    state to the distinct tags it saw, so exact counting already costs what a heavy-hitter
    sketch would, without its error.
    """
    totals = tag_year_totals_of(_posts(spark, root)).where(F.col("year").isNotNull())
    per_year = broadcast_if_bounded(totals.groupBy("year").agg(F.sum("questions").alias("year_total")))
    return (totals.join(per_year, "year")
            .where(F.col("questions") >= F.lit(min_share) * F.col("year_total"))
            .select("year", "tags_distinct", "questions"))


APPROX_TOP_TAGS_PER_YEAR_SQL = f"""
WITH t AS (SELECT * FROM ({TAG_YEAR_TOTALS_SQL}) x WHERE year IS NOT NULL),
y AS (SELECT year, sum(questions) AS total FROM t GROUP BY year)
SELECT t.year, t.tags_distinct, t.questions FROM t JOIN y ON t.year = y.year
WHERE t.questions >= 0.01 * y.total
"""
