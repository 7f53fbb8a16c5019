"""Lookups of arriving users against the batch job, across a restart."""

import os

from pyspark.sql import functions as F

from answerscope.operators import geocode_client as GC
from answerscope.plans import locations as L
from answerscope.sources.tables import read_table
from answerscope.streaming.geocode_retries import stream_geocode_retries
from conftest import assert_same_rows, duck
from test_streaming import split_table


def counting(service, path):
    """``service``, with each request it gets written under ``path``."""
    def ask(requests):
        requests.write.mode("append").parquet(path)
        return service(requests)
    return ask


def test_ends_like_the_batch_job_and_never_asks_twice(spark, small, tmp_path):
    source, stash, out, asked = (str(tmp_path / name) for name in ("source", "stash", "out", "asked"))
    files = split_table(small, "members", stash, 4)
    os.makedirs(source)
    for name in ("geo_replies", "geo_service"):
        os.symlink(f"{small}/{name}.parquet", f"{source}/{name}.parquet")
    service = counting(GC.recorded_service(read_table(spark, small, "geo_service")), asked)
    for part in (files[:2], files[2:]):
        for path in part:
            os.rename(path, os.path.join(source, os.path.basename(path)))
        found = stream_geocode_retries(spark, source, service, out, glob="members-*.parquet", pause=(0.1, 0.3))
    assert_same_rows(found, duck(small, L.GEOCODE_PENDING_LOCATIONS_SQL))
    requests = spark.read.parquet(asked)
    assert requests.groupBy("user_location", "attempt").count().where("count > 1").isEmpty()
    assert requests.agg(F.max("attempt")).first()[0] > 1
    log = spark.read.parquet(f"{out}/replies")
    assert log.count() == log.select("reply_id").distinct().count() == requests.count()
