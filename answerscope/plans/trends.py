"""Question counts per tag over time: the serving table behind the tag trend and its reports.

Everything here starts from distinct tagged questions exploded into tags. Counts are grouped
aggregates with map-side partial steps, so a tag carried by a third of all questions is
pre-aggregated in every input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions.tags import canonical_tag, split_tags
from answerscope.operators import posts as P
from answerscope.operators.broadcast import broadcast_if_bounded
from answerscope.sources.serving import publish_table
from answerscope.sources.tables import read_table

# The tags offered as dashboard choices. The spelling "ngnix" is deliberate: it is the list the
# dashboard has always used, so "nginx" is never offered.
DEFAULT_TAG_ALLOWLIST = [
    "sqlite", "mongodb", "sql-server", "python", "java", "javascript", "asp.net", "ios",
    "amazon-web-services", "oracle", "pandas", "amazon-s3", "heroku", "ngnix", "scala",
    "apache-spark", "mysql", ".net", "c", "c#", "ruby-on-rails", "reactjs",
]

_QUESTION_COLS = ("post_id", "post_type_id", "tags", "creation_date", "accepted_answer_id")


def _posts(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, "posts", list(dict.fromkeys([*_QUESTION_COLS, *extra])))


# DuckDB statement over the raw tables that states the monthly question counts per tag.
QUESTION_TAGS_YEAR_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT CAST(month(creation_date) AS INTEGER) AS month,
             CAST(year(creation_date) AS INTEGER) AS year,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ','))
               AS tags_distinct
      FROM q)
SELECT month, year, tags_distinct, CAST(count(*) AS BIGINT) AS total_count
FROM t GROUP BY month, year, tags_distinct
"""


def question_tags_year(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Questions per tag in each calendar month and year; replaces serving table
    ``question_tags_year`` whole when ``publish``."""
    df = P.question_tags_year(_posts(spark, root))
    return publish_table(spark, df, "question_tags_year") if publish else df


QUESTION_TAG_ROWS_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL),
l AS (SELECT post_id, creation_date,
             string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ',') AS ts
      FROM q)
SELECT post_id, CAST(i AS INTEGER) AS position, ts[i] AS tag,
       CAST(year(creation_date) AS INTEGER) AS year, CAST(month(creation_date) AS INTEGER) AS month
FROM l, range(1, len(ts) + 1) r(i)
"""


def question_tag_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per question and tag position with the question's year and month."""
    return P.question_tag_rows(_posts(spark, root))


TAG_YEAR_TOTALS_SQL = f"""
SELECT tags_distinct, year, CAST(sum(total_count) AS BIGINT) AS questions
FROM ({QUESTION_TAGS_YEAR_SQL}) m GROUP BY tags_distinct, year
"""


def tag_year_totals_of(posts: DataFrame) -> DataFrame:
    """``tags_distinct, year, questions``: the yearly roll-up of the monthly counts."""
    q = P.select_questions(posts, "tags", "creation_date")
    return (q.select(F.explode(split_tags("tags")).alias("tags_distinct"),
                     F.year("creation_date").alias("year"))
            .groupBy("tags_distinct", "year").agg(F.count(F.lit(1)).alias("questions")))


def tag_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Questions per tag per calendar year, null year for undated questions."""
    return tag_year_totals_of(_posts(spark, root))


TAG_TREND_SQL = f"""
SELECT CAST(sum(total_count) AS BIGINT) AS questions, year
FROM ({QUESTION_TAGS_YEAR_SQL}) m WHERE tags_distinct = 'python'
GROUP BY year ORDER BY year NULLS LAST
"""


def tag_trend(spark: SparkSession, root: str, tag: str | None = "python") -> DataFrame:
    """Yearly question counts for one tag, ordered by year with the undated row last.

    The tag is compared exactly, as data; an absent or null tag gives no rows.
    """
    monthly = P.question_tags_year(P.only_tagged(_posts(spark, root), [tag]))
    return (monthly.where(F.col("tags_distinct") == F.lit(tag))
            .groupBy("year").agg(F.sum("total_count").cast("bigint").alias("questions"))
            .select("questions", "year")
            .orderBy(F.col("year").asc_nulls_last()))


TAG_OPTIONS_SQL = f"""
SELECT DISTINCT tags_distinct AS label, tags_distinct AS value
FROM ({QUESTION_TAGS_YEAR_SQL}) m
WHERE tags_distinct IN ({", ".join("'" + t + "'" for t in DEFAULT_TAG_ALLOWLIST)})
"""


def tag_options(spark: SparkSession, root: str,
                allowlist: Sequence[str] = tuple(DEFAULT_TAG_ALLOWLIST)) -> DataFrame:
    """Allow-listed tags that occur on questions, as dropdown ``label, value`` pairs."""
    q = P.select_questions(P.only_tagged(_posts(spark, root), allowlist), "tags")
    return (q.select(F.explode(split_tags("tags")).alias("tag"))
            .where(F.col("tag").isin(list(allowlist)))
            .distinct()
            .select(F.col("tag").alias("label"), F.col("tag").alias("value")))


TAG_CATALOG_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT DISTINCT post_id, creation_date,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM q)
SELECT tag, CAST(count(*) AS BIGINT) AS questions,
       CAST(min(year(creation_date)) AS INTEGER) AS first_year,
       CAST(max(year(creation_date)) AS INTEGER) AS last_year
FROM t GROUP BY tag
"""


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every question tag with its distinct-question count and first and last year."""
    t = P.distinct_question_tags(_posts(spark, root), "creation_date")
    return t.groupBy("tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.min(F.year("creation_date")).alias("first_year"),
        F.max(F.year("creation_date")).alias("last_year"))


TAG_SHARE_BY_YEAR_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL AND creation_date IS NOT NULL),
t AS (SELECT DISTINCT post_id, CAST(year(creation_date) AS INTEGER) AS year,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM q),
y AS (SELECT CAST(year(creation_date) AS INTEGER) AS year, count(*) AS year_questions
      FROM q GROUP BY 1)
SELECT t.year, tag, CAST(count(*) AS BIGINT) AS questions,
       CAST(any_value(y.year_questions) AS BIGINT) AS year_questions,
       count(*) / any_value(y.year_questions) AS share
FROM t JOIN y ON t.year = y.year GROUP BY t.year, tag
"""


def tag_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's share of the distinct dated questions asked in a year."""
    posts = _posts(spark, root).where(F.col("creation_date").isNotNull())
    t = P.distinct_question_tags(posts, "creation_date")
    per_tag = (t.groupBy(F.year("creation_date").alias("year"), "tag")
               .agg(F.count(F.lit(1)).alias("questions")))
    per_year = broadcast_if_bounded(
        P.select_questions(posts, "creation_date")
        .groupBy(F.year("creation_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("year_questions")))
    return (per_tag.join(per_year, "year")
            .select("year", "tag", "questions", "year_questions",
                    (F.col("questions") / F.col("year_questions")).alias("share")))


TAG_RANK_BY_YEAR_SQL = f"""
SELECT year, tags_distinct, questions,
       CAST(rank() OVER (PARTITION BY year ORDER BY questions DESC) AS INTEGER) AS rank
FROM ({TAG_YEAR_TOTALS_SQL}) t WHERE year IS NOT NULL
"""


def tag_rank_by_year(spark: SparkSession, root: str, top: int | None = None) -> DataFrame:
    """Rank of each tag by questions within its year; ties share a rank, gaps follow.

    With ``top`` set, rows ranked beyond it are dropped, ties included; Spark then keeps only
    the leading rows of each year in every task before the shuffle.
    """
    totals = tag_year_totals_of(_posts(spark, root)).where(F.col("year").isNotNull())
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("questions"))).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("year", "tags_distinct", "questions", "rank")


TAG_YEAR_GROWTH_SQL = f"""
WITH t AS (SELECT * FROM ({TAG_YEAR_TOTALS_SQL}) x WHERE year IS NOT NULL)
SELECT a.tags_distinct, a.year, a.questions,
       CAST(coalesce(b.questions, 0) AS BIGINT) AS prev_questions,
       CAST(a.questions - coalesce(b.questions, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(b.questions, 0) = 0 THEN NULL
            ELSE (a.questions - b.questions) / b.questions END AS growth
FROM t a LEFT JOIN t b ON a.tags_distinct = b.tags_distinct AND b.year = a.year - 1
"""


def tag_year_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in questions per tag, against the same tag's previous year."""
    t = tag_year_totals_of(_posts(spark, root)).where(F.col("year").isNotNull())
    prev = t.select("tags_distinct", (F.col("year") + 1).alias("year"),
                    F.col("questions").alias("prev_questions"))
    joined = t.join(prev, ["tags_distinct", "year"], "left").withColumn(
        "prev_questions", F.coalesce("prev_questions", F.lit(0)).cast("bigint"))
    change = F.col("questions") - F.col("prev_questions")
    return joined.select(
        "tags_distinct", "year", "questions", "prev_questions", change.alias("change"),
        F.when(F.col("prev_questions") != 0, change / F.col("prev_questions"))
        .cast("double").alias("growth"))


TAG_PAIR_COUNTS_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT DISTINCT post_id,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM q)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS questions
FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag
WHERE a.tag <> '' AND b.tag <> ''
GROUP BY a.tag, b.tag
"""


def tag_pair_counts(spark: SparkSession, root: str, min_questions: int = 1) -> DataFrame:
    """How many distinct questions carry each unordered pair of different non-empty tags.

    Pairs are formed inside each question's own tag list with array functions, so no join or
    shuffle is needed before the grouped count.
    """
    q = P.select_questions(_posts(spark, root), "tags")
    tags = F.array_sort(F.array_distinct(F.filter(split_tags("tags"), lambda t: t != F.lit(""))))
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (q.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("questions"))
            .where(F.col("questions") >= min_questions))


# Unicode White_Space characters, as a DuckDB regular-expression class.
_WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                r"\x{202F}\x{205F}\x{3000}]")

TAG_SPELLING_VARIANTS_SQL = f"""
WITH q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT DISTINCT post_id,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM q),
c AS (SELECT lower(regexp_replace(tag, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')) AS canonical,
             tag, CAST(count(*) AS BIGINT) AS questions
      FROM t GROUP BY tag)
SELECT canonical, tag, questions FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""


def tag_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Tag spellings that share a canonical form (case and surrounding white space removed)."""
    t = P.distinct_question_tags(_posts(spark, root))
    per_tag = (t.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))
               .withColumn("canonical", canonical_tag("tag")))
    spellings = Window.partitionBy("canonical")
    return (per_tag.withColumn("spellings", F.count(F.lit(1)).over(spellings))
            .where(F.col("spellings") >= 2)
            .select("canonical", "tag", "questions"))


def unanswered_questions_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and year: distinct questions, those without any answer, and their share.

    Questions and answer references are unioned and grouped once by question id, so the
    answered flag needs no join, and a question with very many answers is collapsed map-side.
    """
    posts = _posts(spark, root, "parent_id")
    questions = (posts.where((F.col("post_type_id") == P.QUESTION) & F.col("tags").isNotNull())
                 .select("post_id", "tags", "creation_date", F.lit(False).alias("is_answer")))
    refs = (posts.where((F.col("post_type_id") == P.ANSWER) & F.col("parent_id").isNotNull())
            .select(F.col("parent_id").alias("post_id"), F.lit(None).cast("string").alias("tags"),
                    F.lit(None).cast("timestamp_ntz").alias("creation_date"),
                    F.lit(True).alias("is_answer")))
    per_q = (questions.unionByName(refs).groupBy("post_id")
             .agg(F.max(F.col("tags")).alias("tags"), F.max("creation_date").alias("creation_date"),
                  F.max("is_answer").alias("answered"))
             .where(F.col("tags").isNotNull()))
    t = per_q.select(F.explode(F.array_distinct(split_tags("tags"))).alias("tag"),
                     F.year("creation_date").alias("year"), "answered")
    return (t.groupBy("tag", "year")
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count(F.when(~F.col("answered"), 1)).alias("unanswered"))
            .withColumn("unanswered_share", F.col("unanswered") / F.col("questions")))


UNANSWERED_QUESTIONS_BY_TAG_SQL = """
WITH q AS (SELECT DISTINCT post_id, tags, creation_date FROM posts
           WHERE post_type_id = 1 AND tags IS NOT NULL),
a AS (SELECT DISTINCT parent_id FROM posts WHERE post_type_id = 2 AND parent_id IS NOT NULL),
t AS (SELECT DISTINCT q.post_id, CAST(year(q.creation_date) AS INTEGER) AS year,
             a.parent_id IS NOT NULL AS answered,
             unnest(string_split(replace(replace(replace(q.tags, '><', ','), '<', ''), '>', ''), ','))
               AS tag
      FROM q LEFT JOIN a ON a.parent_id = q.post_id)
SELECT tag, year, CAST(count(*) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE NOT answered) AS BIGINT) AS unanswered,
       count(*) FILTER (WHERE NOT answered) / count(*) AS unanswered_share
FROM t GROUP BY tag, year
"""
