"""Streaming versions of the ingest, tag-trend, answer-credit and geocoding jobs.

Each job takes the folder its table's files arrive in, runs until it has processed every file
present (``availableNow``), and returns the current serving table. Run it again after more
files arrive and it resumes from its checkpoint under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerscope.functions.locations import is_located
from answerscope.functions.tags import split_tags
from answerscope.operators import geocode as G
from answerscope.operators import posts as P
from answerscope.operators import users as U
from answerscope.plans.locations import LOCATED_USERS_SQL
from answerscope.session import new_output_dir
from answerscope.sources import dump_xml as X
from answerscope.sources.tables import SCHEMAS
from answerscope.streaming.changes import (DEFAULT_COMPACT_EVERY, all_rows, all_rows_with_batch,
                                           current_table, latest_rows, next_batch_id, run_to_end,
                                           stream_table, summed_rows, write_batch, written_since)

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


QUESTION_TAGS_YEAR_SCHEMA = _schema(("month", _I), ("year", _I), ("tags_distinct", _S),
                                    ("total_count", _L))
USER_TAG_COUNTS_SCHEMA = _schema(("post_ans_user_id", _L), ("tags_distinct", _S),
                                 ("total_count", _L))
LOOKUP_STATE_SCHEMA = _schema(("user_location", _S), ("first_user_id", _L), ("users", _L))
COORDINATES_SCHEMA = _schema(("user_location", _S), ("status", _S), ("latitude", _D),
                             ("longitude", _D), ("replies", _L), ("batches", _L))
POSTS_INGEST_SCHEMA = _schema(
    ("file_name", _S), ("line_no", _L), ("post_id", _L), ("post_type_id", _L), ("parent_id", _L),
    ("owner_user_id", _L), ("creation_date", T.TimestampNTZType()), ("score", _L), ("tags", _S))
QUARANTINE_SCHEMA = _schema(("file_name", _S), ("line_no", _L), ("line", _S), ("reason", _S))
USERS_SCHEMA = _schema(
    ("user_id", _L), ("creation_date", T.TimestampNTZType()), ("user_location", _S),
    ("user_reputation", _L), ("views", _L), ("upvotes", _L), ("downvotes", _L), ("website_url", _S))
TAG_WINDOWS_SCHEMA = _schema(("window_start", T.TimestampNTZType()),
                             ("window_end", T.TimestampNTZType()), ("tag", _S), ("answers", _L))


def stream_posts_dump_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                             glob: str | None = None, max_files_per_trigger: int | None = None
                             ) -> DataFrame:
    """Parse ``Posts.xml`` row lines as they arrive: typed rows and a quarantine of malformed
    row lines, each micro-batch appended exactly once."""
    out_dir = out_dir or new_output_dir(spark, "stream_posts_ingest")
    lines = X.dump_lines_of(stream_table(spark, root, "dump_lines", glob, max_files_per_trigger),
                            "Posts.xml")
    parsed = X.parse_row_lines(lines, [a for a, _, _ in X.POSTS_ATTRIBUTES])
    staged = parsed.select("file_name", "line_no", "good", "line", "reason",
                           *X.typed_rows(parsed, X.POSTS_ATTRIBUTES))
    names = [n for _, n, _ in X.POSTS_ATTRIBUTES]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where("good").select("file_name", "line_no", *names), batch_id,
                        f"{out_dir}/posts")
            write_batch(batch.where("NOT good").select("file_name", "line_no", "line", "reason"),
                        batch_id, f"{out_dir}/quarantine")
        finally:
            batch.unpersist()

    run_to_end(staged.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return all_rows(spark, f"{out_dir}/posts", POSTS_INGEST_SCHEMA)


def stream_question_tags_year(spark: SparkSession, root: str, out_dir: str | None = None,
                              glob: str | None = None, max_files_per_trigger: int | None = None,
                              compact_every: int | None = DEFAULT_COMPACT_EVERY
                              ) -> DataFrame:
    """Keep the monthly questions-per-tag table current as posts arrive.

    Copies are dropped against every post id seen so far (state, no watermark: a copy may
    arrive any time later), and no row is dropped for lateness. Each micro-batch upserts the
    groups whose counts changed.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_question_tags_year")
    posts = stream_table(spark, root, "posts", glob, max_files_per_trigger)
    questions = (posts.where((F.col("post_type_id") == P.QUESTION) & F.col("tags").isNotNull())
                 .select("post_id", "tags", "creation_date").dropDuplicates(["post_id"]))
    counts = (questions.select(F.month("creation_date").alias("month"),
                               F.year("creation_date").alias("year"),
                               F.explode(split_tags("tags")).alias("tags_distinct"))
              .groupBy("month", "year", "tags_distinct")
              .agg(F.count(F.lit(1)).alias("total_count")))
    table = f"{out_dir}/table"
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: write_batch(df, bid, table)), f"{out_dir}/checkpoint")
    return current_table(
        spark, table, QUESTION_TAGS_YEAR_SCHEMA,
        lambda: latest_rows(spark, table, QUESTION_TAGS_YEAR_SCHEMA, ["month", "year", "tags_distinct"]),
        compact_every)


def stream_user_tag_counts(spark: SparkSession, root: str, out_dir: str | None = None,
                           glob: str | None = None, max_files_per_trigger: int | None = None,
                           compact_every: int | None = DEFAULT_COMPACT_EVERY
                           ) -> DataFrame:
    """Keep answers per user and tag current as posts arrive, in any order.

    Answers and questions are de-duplicated by id and joined in the state store: an answer
    that arrives before its question waits there and is credited when the question comes.
    Each micro-batch appends the per-(user, tag) increments of its new matches.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_user_tag_counts")
    posts = stream_table(spark, root, "posts", glob, max_files_per_trigger)
    answers = (posts.where((F.col("post_type_id") == P.ANSWER) & F.col("owner_user_id").isNotNull())
               .select("post_id", "parent_id", "owner_user_id").dropDuplicates(["post_id"]))
    questions = (posts.where((F.col("post_type_id") == P.QUESTION) & F.col("tags").isNotNull())
                 .select(F.col("post_id").alias("q_id"), "tags").dropDuplicates(["q_id"]))
    matched = answers.join(questions, answers["parent_id"] == questions["q_id"])
    table = f"{out_dir}/increments"

    def sink(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.select(F.col("owner_user_id").alias("post_ans_user_id"),
                              F.explode(split_tags("tags")).alias("tags_distinct"))
                 .groupBy("post_ans_user_id", "tags_distinct")
                 .agg(F.count(F.lit(1)).alias("total_count")))
        write_batch(delta, batch_id, table)

    run_to_end(matched.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return current_table(
        spark, table, USER_TAG_COUNTS_SCHEMA,
        lambda: summed_rows(spark, table, USER_TAG_COUNTS_SCHEMA,
                            ["post_ans_user_id", "tags_distinct"], "total_count"),
        compact_every)


NEW_LOOKUP_LOCATIONS_SQL = f"""
SELECT user_location, min(user_id) AS first_user_id, CAST(count(*) AS BIGINT) AS users
FROM ({LOCATED_USERS_SQL}) u GROUP BY user_location
"""


def stream_new_lookup_locations(spark: SparkSession, root: str, out_dir: str | None = None,
                                glob: str | None = None, max_files_per_trigger: int | None = None
                                ) -> DataFrame:
    """Queue each usable location text for geocoding the first time it is seen.

    Keeps, for each location, the smallest user id and the number of users, summed up in every
    task before they reach the state, so a location that very many users typed is no burden. The
    batch that first brought a location puts it in the ``lookup_queue``. Returns the state table.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_lookup_locations")
    members = stream_table(spark, root, "members", glob, max_files_per_trigger)
    located = (members.where(is_located("location"))
               .select("user_id", F.col("location").alias("user_location"))
               .dropDuplicates(["user_id"]))
    state = located.groupBy("user_location").agg(F.min("user_id").alias("first_user_id"),
                                                  F.count(F.lit(1)).alias("users"))
    run_to_end(state.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, bid, f"{out_dir}/state")), f"{out_dir}/checkpoint_state")
    return latest_rows(spark, f"{out_dir}/state", LOOKUP_STATE_SCHEMA, ["user_location"])


def lookup_queue(spark: SparkSession, out_dir: str, first_batch: int = 0) -> DataFrame:
    """The locations that ``stream_new_lookup_locations`` queued, each once, under the batch that brought it.

    A consumer that has taken all batches before ``first_batch`` gets only those that came since.
    """
    return (all_rows_with_batch(spark, f"{out_dir}/state", LOOKUP_STATE_SCHEMA).groupBy("user_location")
            .agg(F.min_by("first_user_id", "batch_id").alias("first_seen_user_id"),
                 F.min("batch_id").alias("batch_id"))
            .where(F.col("batch_id") >= first_batch))


def stream_geocode_merge(spark: SparkSession, root: str, out_dir: str | None = None,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         compact_every: int | None = DEFAULT_COMPACT_EVERY
                         ) -> DataFrame:
    """Merge geocoding replies into the coordinates table as they arrive.

    The settling rules are order-free aggregates (smallest usable hit, status flags, counts,
    the set of batches), so late or reordered replies give the same table; each micro-batch
    upserts the locations it touched.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_geocode_merge")
    replies = stream_table(spark, root, "geo_replies", glob, max_files_per_trigger)
    is_ok = F.col("status") == G.OK
    zero = (F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)
    usable = is_ok & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~zero
    agg = replies.groupBy(F.col("location").alias("user_location")).agg(
        F.min(F.when(usable, F.struct("latitude", "longitude"))).alias("hit"),
        F.max((F.col("status") == G.NOT_FOUND) | (is_ok & zero)).alias("nf"),
        F.max(F.col("status") == G.QUOTA).alias("quota"),
        F.max(F.col("status") == G.ERROR).alias("error"),
        F.count(F.lit(1)).alias("replies"),
        F.collect_set("batch_id").alias("batch_ids"))
    status = (F.when(F.col("hit").isNotNull(), F.lit(G.OK)).when(F.col("nf"), F.lit(G.NOT_FOUND))
              .when(F.col("quota"), F.lit(G.QUOTA)).when(F.col("error"), F.lit(G.ERROR))
              .otherwise(F.lit(G.TIMEOUT)))
    rows = agg.select("user_location", status.alias("status"),
                      F.col("hit.latitude").alias("latitude"), F.col("hit.longitude").alias("longitude"),
                      "replies", F.size("batch_ids").cast("long").alias("batches"))
    table = f"{out_dir}/coordinates"
    run_to_end(rows.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: write_batch(df, bid, table)), f"{out_dir}/checkpoint")
    return current_table(spark, table, COORDINATES_SCHEMA,
                         lambda: latest_rows(spark, table, COORDINATES_SCHEMA, ["user_location"]),
                         compact_every)


def stream_tag_activity_windows(spark: SparkSession, root: str, out_dir: str | None = None,
                                glob: str | None = None, max_files_per_trigger: int | None = None,
                                watermark: str = "30 days", window: str = "1 day") -> DataFrame:
    """Answers per tag in daily event-time windows over the posts stream.

    Answers take their tags from the question table as it stands (a stream-static join on
    the question id); rows whose creation time lies beyond the watermark behind the latest
    time seen are dropped. Each micro-batch upserts the windows it changed, so the newest ones are
    in the table as they stand, before the watermark closes them.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_tag_windows")
    posts_now = (spark.read.schema(SCHEMAS["posts"])
                 .option("pathGlobFilter", glob or "posts.parquet").parquet(root))
    questions = P.select_questions(posts_now, "tags").select(F.col("post_id").alias("q_id"), "tags")
    answers = (stream_table(spark, root, "posts", glob, max_files_per_trigger)
               .where((F.col("post_type_id") == P.ANSWER) & F.col("creation_date").isNotNull())
               .select("post_id", "parent_id", F.col("creation_date").cast("timestamp").alias("ts"))
               .withWatermark("ts", watermark)
               .dropDuplicatesWithinWatermark(["post_id"]))
    counts = (answers.join(questions, answers["parent_id"] == questions["q_id"])
              .select("ts", F.explode(split_tags("tags")).alias("tag"))
              .groupBy(F.window("ts", window), "tag").agg(F.count(F.lit(1)).alias("answers"))
              .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"), "tag", "answers"))
    table = f"{out_dir}/windows"
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: write_batch(df, bid, table)), f"{out_dir}/checkpoint")
    return latest_rows(spark, table, TAG_WINDOWS_SCHEMA, ["window_start", "window_end", "tag"])


EXPERT_MAP_SCHEMA = _schema(
    ("user_id", _L), ("creation_date", T.TimestampNTZType()), ("user_location", _S),
    ("user_reputation", _L), ("views", _L), ("upvotes", _L), ("downvotes", _L), ("website_url", _S),
    ("latitude", _D), ("longitude", _D), ("tags_distinct", _S), ("total_count", _L))
_SERVING_SCHEMA = T.StructType(list(EXPERT_MAP_SCHEMA.fields) + [T.StructField("deleted", T.BooleanType())])
_MAP_KEYS = ["user_id", "tags_distinct"]
# The first batch of each source that the serving table has not taken in yet.
APPLIED_SCHEMA = _schema(("users", _L), ("geo", _L), ("counts", _L))


def upsert_snapshot(spark: SparkSession, current: DataFrame, path: str,
                    scope: DataFrame | None = None,
                    compact_every: int | None = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Upsert ``current`` into the keyed change table at ``path`` as one new batch.

    ``current`` holds the up-to-date rows of the users in ``scope`` (``user_id``), or of all
    users when ``scope`` is None. Only rows that changed are written, and keys of those users
    that disappeared get a tombstone, so the table read back never keeps a stale row. Returns
    the table as it now stands; once ``compact_every`` batches follow the newest snapshot, the
    live rows (without tombstones) become a new snapshot.
    """
    before = latest_rows(spark, path, _SERVING_SCHEMA, _MAP_KEYS)
    live = before.where(~F.col("deleted")).drop("deleted")
    if scope is not None:
        live = live.join(scope, "user_id", "left_semi")
    changed = current.subtract(live).withColumn("deleted", F.lit(False))
    gone = (live.join(current.select(*_MAP_KEYS), _MAP_KEYS, "left_anti")
            .withColumn("deleted", F.lit(True)))
    next_id = next_batch_id(spark, path, _SERVING_SCHEMA)
    write_batch(changed.unionByName(gone), next_id, path)
    return current_table(
        spark, path, _SERVING_SCHEMA,
        lambda: latest_rows(spark, path, _SERVING_SCHEMA, _MAP_KEYS).where(~F.col("deleted")),
        compact_every).drop("deleted")


def _changed_since(spark: SparkSession, path: str, schema: T.StructType, first_batch: int) -> DataFrame:
    """Rows that batches from ``first_batch`` on wrote to the change table at ``path``."""
    return written_since(spark, path, schema, first_batch)


def stream_expert_map_refresh(spark: SparkSession, root: str, out_dir: str | None = None,
                              globs: dict | None = None,
                              max_files_per_trigger: int | None = None,
                              compact_every: int | None = DEFAULT_COMPACT_EVERY) -> DataFrame:
    """Keep the expert-map serving table current as users, posts and replies arrive.

    Three streams keep their own state -- located users (each once), settled coordinates per
    location, answers per user and tag -- and each resumes from its own checkpoint. A refresh
    then recomputes only the users this run touched: new located users, users whose location's
    settlement changed, and users with new answer credits. Their rows are upserted into the
    serving table by (user_id, tags_distinct); vanished rows get a tombstone.

    What the serving table has taken in is noted after each of its writes. A run that stops
    before that is made good by the next one, which starts from the last note.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_expert_map")
    globs = globs or {}
    paths = {"users": f"{out_dir}/users", "geo": f"{out_dir}/geo/coordinates",
             "counts": f"{out_dir}/counts/increments"}
    schemas = {"users": USERS_SCHEMA, "geo": COORDINATES_SCHEMA, "counts": USER_TAG_COUNTS_SCHEMA}
    applied = f"{out_dir}/applied"
    notes = all_rows(spark, applied, APPLIED_SCHEMA).agg(*[F.max(k).alias(k) for k in paths]).first()
    first = {k: notes[k] or 0 for k in paths}
    members = stream_table(spark, root, "members", globs.get("members"), max_files_per_trigger)
    users = U.located_users(members)
    run_to_end(users.writeStream.foreachBatch(
        lambda df, bid: write_batch(df, bid, paths["users"])), f"{out_dir}/checkpoint_users")
    coords = stream_geocode_merge(spark, root, f"{out_dir}/geo", globs.get("geo_replies"),
                                  max_files_per_trigger, compact_every)
    counts = stream_user_tag_counts(spark, root, f"{out_dir}/counts", globs.get("posts"),
                                    max_files_per_trigger, compact_every)
    reached = spark.createDataFrame([tuple(next_batch_id(spark, paths[k], schemas[k]) for k in paths)],
                                    APPLIED_SCHEMA)
    located = all_rows(spark, paths["users"], USERS_SCHEMA).dropDuplicates(["user_id"])
    moved = _changed_since(spark, paths["geo"], COORDINATES_SCHEMA, first["geo"]).select("user_location")
    scope = (_changed_since(spark, paths["users"], USERS_SCHEMA, first["users"]).select("user_id")
             .union(located.join(moved, "user_location", "left_semi").select("user_id"))
             .union(_changed_since(spark, paths["counts"], USER_TAG_COUNTS_SCHEMA, first["counts"])
                    .select(F.col("post_ans_user_id").alias("user_id")))
             .distinct())
    touched = located.join(scope, "user_id", "left_semi")
    joined = touched.join(coords.select("user_location", "latitude", "longitude"), "user_location")
    scoped_counts = counts.join(scope.select(F.col("user_id").alias("post_ans_user_id")),
                                "post_ans_user_id", "left_semi")
    current = (joined.join(scoped_counts, joined["user_id"] == scoped_counts["post_ans_user_id"])
               .select(*[f.name for f in EXPERT_MAP_SCHEMA.fields]))
    serving = upsert_snapshot(spark, current, f"{out_dir}/serving", scope, compact_every)
    write_batch(reached, next_batch_id(spark, applied, APPLIED_SCHEMA), applied)
    return serving
