"""Bring the stored users, posts and serving tables up to date with a newer dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.locations import is_located
from answerscope.operators import geocode as G
from answerscope.operators import posts as P
from answerscope.operators import users as U
from answerscope.operators.broadcast import lookup_join
from answerscope.plans.dump_analytics import first_delivered
from answerscope.plans.dumps import ingest_posts_dump, ingest_users_dump
from answerscope.plans.experts import GEO_COLUMNS
from answerscope.plans.locations import pending_lookups
from answerscope.session import new_output_dir
from answerscope.sources.files import read_parquet, write_parquet
from answerscope.sources.serving import publish_table
from answerscope.sources.tables import read_table

POST_COLUMNS = ["post_id", "post_type_id", "parent_id", "owner_user_id", "creation_date", "tags"]
MAP_KEY = ["user_id", "tags_distinct"]


def _replaced(stored: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``newer`` in place of those with the same ``key``, or added."""
    return stored.join(newer.select(key), key, "left_anti").select(*newer.columns).unionByName(newer)


def _expert_map(users: DataFrame, points: DataFrame, posts: DataFrame) -> DataFrame:
    counts = P.user_tag_counts(posts).withColumnRenamed("post_ans_user_id", "user_id")
    return lookup_join(users.where(is_located("user_location")), points, "user_location").join(counts, "user_id").select(*GEO_COLUMNS)


def _touched_users(users: DataFrame, posts: DataFrame, *versions: DataFrame) -> DataFrame:
    """Ids of the users whose map rows may change: those in ``users``, and owners, in any of the ``versions`` of all posts,
    of an answer that is in ``posts`` or whose question is."""
    changed = posts.select(F.col("post_id").alias("changed"))
    found = users.select("user_id")
    for version in versions:
        answers = version.where(F.col("post_type_id") == P.ANSWER).select("post_id", "parent_id", F.col("owner_user_id").alias("user_id"))
        for key in ("post_id", "parent_id"):
            found = found.unionByName(answers.join(changed, F.col(key) == F.col("changed"), "left_semi").select("user_id"))
    return found.distinct()


def map_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``change`` (added, changed or removed) and the columns of the map, for each row that differs; a removed one as it was."""
    old, new = (df.select(*MAP_KEY, F.struct(*GEO_COLUMNS).alias(name)) for df, name in ((before, "old"), (after, "new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    return (old.join(new, MAP_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*"))


def update_expert_map_from_dump(spark: SparkSession, root: str, tables_dir: str | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """Take in the users and posts of a newer dump and return the rows of the expert map that this adds, changes or removes.

    The users and posts of the dump's lines replace those with the same id in ``members`` and ``posts``, or in the tables that an
    earlier update wrote under ``tables_dir``. Under ``out_dir`` are then the updated ``users`` and ``posts``, the ``changes``, and the
    ``pending_locations`` that still need geocoding; malformed lines go to the quarantines of the ingest. Both serving tables are
    brought up to date. Only the map rows of users that the dump touches are worked out anew.
    """
    out_dir = out_dir or new_output_dir(spark, "map_update")
    if tables_dir:
        users, posts = (read_parquet(spark, f"{tables_dir}/{name}") for name in ("users", "posts"))
    else:
        users = P.drop_copies(U.project_users(read_table(spark, root, "members")), "user_id")
        posts = P.drop_copies(read_table(spark, root, "posts", POST_COLUMNS), "post_id")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{out_dir}/{name}")
        return read_parquet(spark, f"{out_dir}/{name}", df.schema)

    newer_users = stored(first_delivered(ingest_users_dump(spark, root), "user_id").select(*U.USER_OUTPUT), "newer_users")
    newer_posts = stored(first_delivered(ingest_posts_dump(spark, root), "post_id").select(*POST_COLUMNS), "newer_posts")
    updated_users = stored(_replaced(users, newer_users, "user_id"), "users")
    updated_posts = stored(_replaced(posts, newer_posts, "post_id"), "posts")

    replies = read_table(spark, root, "geo_replies")
    points = stored(G.settle_replies(replies), "coordinates").select("user_location", "latitude", "longitude")
    before = stored(_expert_map(users, points, posts), "map_before")
    touched = stored(_touched_users(newer_users, newer_posts, posts, updated_posts), "touched_users")
    answers = F.col("post_type_id") == P.ANSWER
    their_posts = updated_posts.where(~answers).unionByName(updated_posts.where(answers).join(
        touched.withColumnRenamed("user_id", "owner_user_id"), "owner_user_id", "left_semi").select(*updated_posts.columns))
    after = _expert_map(updated_users.join(touched, "user_id", "left_semi"), points, their_posts)
    changes = stored(map_changes(before.join(touched, "user_id", "left_semi"), after), "changes")

    located = updated_users.where(is_located("user_location"))
    write_parquet(pending_lookups(U.distinct_locations(located), replies), f"{out_dir}/pending_locations")
    kept = before.join(changes.select(*MAP_KEY), MAP_KEY, "left_anti").select(*GEO_COLUMNS)
    publish_table(spark, kept.unionByName(changes.where("change <> 'removed'").drop("change")), "user_location_geo")
    publish_table(spark, P.question_tags_year(updated_posts), "question_tags_year")
    return changes
