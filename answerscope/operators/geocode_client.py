"""Asking a geocoding service for locations.

A service is a function from requests ``(user_location, batch_id, attempt)`` to replies of the
shape of the service's reply log, one for each request. ``resolver_service`` makes one from a
client of a live service, ``recorded_service`` from a table of answers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("matched_name", T.StringType()),
    T.StructField("replied_at", T.TimestampNTZType()),
])


Service = Callable[[DataFrame], DataFrame]


class GeocodeTimeout(Exception):
    """The service did not answer in time; the lookup may be retried."""


class GeocodeQuotaExceeded(Exception):
    """The service refuses further lookups for now."""


def _replies(resolver_factory: Callable, min_interval: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = resolver_factory()
        exhausted = False
        last_call = float("-inf")

        def reply(text: str) -> tuple:
            nonlocal exhausted, last_call
            if exhausted:
                return "quota", None, None, None
            time.sleep(max(0.0, min_interval - (time.monotonic() - last_call)))
            last_call = time.monotonic()
            try:
                hit = resolver.lookup(text)
            except GeocodeTimeout:
                return "timeout", None, None, None
            except GeocodeQuotaExceeded:
                exhausted = True
                return "quota", None, None, None
            if hit is None:
                return "not_found", None, None, None
            return "ok", float(hit[0]), float(hit[1]), hit[2]

        for batch in batches:
            yield pd.DataFrame(
                [(batch_id, text, attempt, *reply(text), datetime.now())
                 for text, batch_id, attempt in batch.itertuples(index=False, name=None)],
                columns=REPLY_SCHEMA.names)
    return run


def resolver_service(resolver_factory: Callable, min_interval: float = 0.0,
                     clients: int | None = None) -> Service:
    """A live service, reached through the caller's client.

    ``resolver_factory()`` returns an object whose ``lookup(text)`` gives ``(latitude, longitude,
    matched_name)``, ``None`` for a miss, or raises ``GeocodeTimeout`` or ``GeocodeQuotaExceeded``.
    Each partition has one client. Once its quota is exhausted, its other requests get ``quota``
    without a call; any other error fails the job. ``clients`` sets how many partitions ask at
    once, so that at most ``clients / min_interval`` requests are made each second. A task that
    Spark runs again asks again.
    """
    def ask(requests: DataFrame) -> DataFrame:
        requests = requests.select("user_location", "batch_id", "attempt")
        if clients:
            requests = requests.repartition(clients, "user_location")
        return requests.mapInPandas(_replies(resolver_factory, min_interval), REPLY_SCHEMA)
    return ask


def recorded_service(answers: DataFrame) -> Service:
    """A service that gives the answers of a table ``(request_id, location, attempt, status, ...)``.

    Of several answers to one attempt the one with the smallest ``request_id`` counts. A request
    without any gets ``timeout``.
    """
    fields = ["status", "latitude", "longitude", "matched_name"]
    answers = answers.groupBy(F.col("location").alias("user_location"), "attempt").agg(
        F.min_by(F.struct(*fields), "request_id").alias("answer"))

    def ask(requests: DataFrame) -> DataFrame:
        return requests.join(answers, ["user_location", "attempt"], "left").select(
            "batch_id", F.col("user_location").alias("location"), "attempt",
            F.coalesce("answer.status", F.lit("timeout")).alias("status"),
            *[f"answer.{field}" for field in fields[1:]],
            F.localtimestamp().alias("replied_at"))
    return ask


def with_reply_ids(replies: DataFrame, first_id: int) -> DataFrame:
    """Give each reply a unique id from ``first_id`` on (unique, not contiguous)."""
    return replies.withColumn("reply_id", F.lit(first_id) + F.monotonically_increasing_id())
