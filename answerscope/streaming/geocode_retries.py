"""Geocode the locations of arriving users, and ask again later where the service timed out.

The reply log is both result and source: each reply that is appended comes back as a stream and tells the
location's state what to do next. A timeout sets a timer, and when it runs out the location is requested once more.
Other lookups go on meanwhile. State, timers and the replies taken in are part of the checkpoint, so a stopped run resumes where it was.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from answerscope.functions.locations import is_located
from answerscope.operators import geocode as G
from answerscope.operators import geocode_client as GC
from answerscope.plans.locations import final_lookups
from answerscope.session import new_output_dir
from answerscope.sources.tables import SCHEMAS, read_table
from answerscope.streaming.changes import stream_table, write_batch

REPLY_COLUMNS = SCHEMAS["geo_replies"].names
# The log is partitioned by batch, and a stream of files gives the columns of partitions last.
LOG_SCHEMA = T.StructType(sorted(SCHEMAS["geo_replies"], key=lambda field: field.name == "batch_id"))
# An arriving user brings only a location, a reply all three.
EVENTS = "user_location string, attempt int, status string"


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates()


def next_requests(max_attempts: int, pause: tuple[float, float]):
    """What each location's state does with its events: it yields the request to make now, if any.

    The state holds the last attempt and when the next one is due, in milliseconds.
    """
    def step(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        attempt, due = state.get if state.exists else (0, 0)
        ask = state.hasTimedOut
        if ask:
            attempt, due = attempt + 1, 0
        else:
            now = state.getCurrentProcessingTimeMs()
            replies = pd.concat(list(events)).dropna(subset=["attempt"]).sort_values("attempt")
            if len(replies) and replies.attempt.iloc[-1] >= attempt and not due:
                attempt = int(replies.attempt.iloc[-1])
                if replies.status.iloc[-1] == G.TIMEOUT and attempt < max_attempts:
                    due = now + int(1000 * random.uniform(*pause))
            if not attempt:
                attempt, ask = 1, True
        state.update((attempt, due))
        if due:
            state.setTimeoutDuration(max(1, due - now))
        if ask:
            yield pd.DataFrame({"user_location": [key[0]], "attempt": [attempt]})
    return step


def _waiting(replies: DataFrame, max_attempts: int) -> bool:
    last = replies.groupBy("location").agg(F.max_by("status", "attempt").alias("status"), F.max("attempt").alias("attempt"))
    return not last.where((F.col("status") == G.TIMEOUT) & (F.col("attempt") < max_attempts)).isEmpty()


def stream_geocode_retries(spark: SparkSession, root: str, service: GC.Service | None = None, out_dir: str | None = None,
                           glob: str | None = None, max_files_per_trigger: int | None = None, max_attempts: int = 5,
                           pause: tuple[float, float] = (1.0, 2.0)) -> DataFrame:
    """Look up each usable location when its first user arrives, unless the reply log has settled it.

    ``service`` is one of ``operators.geocode_client``; without one, the answers recorded in ``geo_service`` are taken. A
    request that times out is repeated after ``pause`` seconds, up to ``max_attempts`` in all. Every reply is appended to the log
    under ``out_dir``. Runs until all users present are read and no lookup waits; a further run with the same ``out_dir`` goes on
    from there. Returns ``user_location, status, latitude, longitude, attempts`` for each location looked up.
    """
    out_dir = out_dir or new_output_dir(spark, "stream_geocode_retries")
    log = f"{out_dir}/replies"
    service = service or GC.recorded_service(read_table(spark, root, "geo_service"))
    earlier = read_table(spark, root, "geo_replies")
    first_batch, first_reply = earlier.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0)), F.coalesce(F.max("reply_id") + 1, F.lit(1))).first()
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(log)

    def replies() -> DataFrame:
        return spark.read.schema(LOG_SCHEMA).parquet(log).select(*REPLY_COLUMNS)

    settled = earlier.where(F.col("status").isin(G.OK, G.NOT_FOUND)).select(F.col("location").alias("user_location")).distinct()
    arrived = (stream_table(spark, root, "members", glob, max_files_per_trigger).where(is_located("location"))
               .select(F.col("location").alias("user_location")).join(settled, "user_location", "left_anti")
               .select("user_location", F.lit(None).cast("int").alias("attempt"), F.lit(None).cast("string").alias("status")))
    answered = spark.readStream.schema(LOG_SCHEMA).parquet(log).select(
        F.col("location").alias("user_location"), "attempt", "status")
    # A location that very many users typed reaches its state once for each batch of rows.
    requests = (arrived.unionByName(answered).mapInPandas(_distinct, EVENTS).groupBy("user_location").applyInPandasWithState(
        next_requests(max_attempts, pause), "user_location string, attempt int", "attempt int, due long", "append",
        GroupStateTimeout.ProcessingTimeTimeout))

    def ask(batch: DataFrame, batch_id: int) -> None:
        logged = replies()
        batch = batch.join(logged.select(F.col("location").alias("user_location"), "attempt"), ["user_location", "attempt"], "left_anti")
        batch = batch.withColumn("batch_id", F.lit(first_batch + batch_id).cast("int")).persist()
        try:
            if not batch.isEmpty():
                next_reply = logged.agg(F.max("reply_id") + 1).first()[0] or first_reply
                write_batch(GC.with_reply_ids(service(batch), next_reply).drop("batch_id"), first_batch + batch_id, log)
        finally:
            batch.unpersist()

    query = (requests.writeStream.foreachBatch(ask).option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(processingTime="1 second").start())
    try:
        while not query.awaitTermination(1):
            progress = query.lastProgress
            if progress and not progress["numInputRows"] and not _waiting(replies(), max_attempts):
                break
    finally:
        query.stop()
    return final_lookups(replies())
