"""Graphs of users and tags: who answers whose questions, and which tags are used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.operators import posts as P
from answerscope.operators.communities import communities
from answerscope.operators.graph import pagerank
from answerscope.plans.trends import tag_pair_counts
from answerscope.sources.tables import read_table


def answer_edges(posts: DataFrame) -> DataFrame:
    """Edges from each question's owner to the owner of each answer to it, weighted by the
    number of such answers; self-edges are dropped."""
    joined = P.answers_with_question(posts, answer_cols=("owner_user_id",),
                                     question_cols=("owner_user_id",), tagged=False)
    return (joined.where(F.col("q_owner_user_id").isNotNull()
                         & (F.col("q_owner_user_id") != F.col("owner_user_id")))
            .groupBy(F.col("q_owner_user_id").alias("src"), F.col("owner_user_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def answerer_authority_rank(spark: SparkSession, root: str, damping: float = 0.85,
                            tolerance: float = 1e-10) -> DataFrame:
    """PageRank authority of users over question-owner -> answerer edges: ``user_id, score``."""
    posts = read_table(spark, root, "posts",
                       ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags"])
    ranks = pagerank(answer_edges(posts), damping, tolerance)
    return ranks.select(F.col("node").alias("user_id"), "score")


def tag_communities(spark: SparkSession, root: str) -> DataFrame:
    """Fields of technologies: each tag with the smallest tag of the group that is mostly used together."""
    pairs = tag_pair_counts(spark, root).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"), F.col("questions").alias("weight"))
    return communities(pairs).select(F.col("node").alias("tags_distinct"), "community")
