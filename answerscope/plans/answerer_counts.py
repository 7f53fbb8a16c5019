"""Distinct answerers of any span of months, from one small summary per tag and month.

Distinct counts of months cannot be added up, since many users answer in several. Sketches can be merged, so
the posts are read once, and every span afterwards only merges the sketches of its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.tags import split_tags
from answerscope.operators import posts as P
from answerscope.session import new_output_dir
from answerscope.sources.files import read_parquet, write_parquet
from answerscope.sources.tables import read_table

# A standard error of 0.8%; sketches of few users take a few bytes each.
SKETCH_LOG_SIZE = 14


def store_answerer_summaries(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write ``tags_distinct, month, answerers`` (a sketch) for every tag and month with answers, in folders by year."""
    posts = read_table(spark, root, "posts", ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags", "creation_date"])
    answers = P.answers_with_question(posts, answer_cols=("owner_user_id", "creation_date")).where("creation_date is not null")
    summaries = (answers.select("owner_user_id", F.explode(split_tags("q_tags")).alias("tags_distinct"),
                                F.year("creation_date").alias("year"), F.month("creation_date").alias("month"))
                 .groupBy("tags_distinct", "year", "month")
                 .agg(F.hll_sketch_agg("owner_user_id", F.lit(SKETCH_LOG_SIZE)).alias("answerers")))
    write_parquet(summaries.repartition("year"), out_dir, partition_by=["year"])


def answerers_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``tags_distinct, answerers``: estimated distinct answerers from month ``first`` to ``last`` (``2019-01``), both included."""
    (first_year, first_month), (last_year, last_month) = (map(int, month.split("-")) for month in (first, last))
    after_first = (F.col("year") > first_year) | (F.col("month") >= first_month)
    before_last = (F.col("year") < last_year) | (F.col("month") <= last_month)
    return (summaries.where(F.col("year").between(first_year, last_year) & after_first & before_last)
            .groupBy("tags_distinct").agg(F.hll_sketch_estimate(F.hll_union_agg("answerers")).cast("double").alias("answerers")))


def distinct_answerers_in_period(spark: SparkSession, root: str, first: str = "2019-01", last: str = "2019-12",
                                 summaries_dir: str | None = None) -> DataFrame:
    """Estimated number of different users who answered under each tag from month ``first`` to ``last``.

    ``summaries_dir`` names what ``store_answerer_summaries`` wrote; without it the summaries are made first.
    """
    if summaries_dir is None:
        summaries_dir = new_output_dir(spark, "answerer_summaries")
        store_answerer_summaries(spark, root, summaries_dir)
    schema = "tags_distinct string, month int, answerers binary, year int"
    return answerers_between(read_parquet(spark, summaries_dir, schema), first, last)
