import pytest
from pyspark.sql import functions as F

from answerscope.operators.geocode_client import (GeocodeQuotaExceeded, GeocodeTimeout, recorded_service,
                                                  resolver_service, with_reply_ids)
from answerscope.plans import locations as L
from conftest import assert_same_rows, duck


REQUEST = "user_location string, batch_id int, attempt int"


class ScriptedResolver:
    """A made-up in-process stand-in for a geocoding service, scripted per location text."""

    def lookup(self, text):
        if text == "slow":
            raise GeocodeTimeout(text)
        if text.startswith("quota"):
            raise GeocodeQuotaExceeded(text)
        if text == "broken":
            raise RuntimeError("service broke")
        return None if text == "miss" else (10.0, 20.0, text.title())


def test_replies_of_a_live_client(spark):
    texts = ["hit", "miss", "slow", "quota", "unasked"]
    requests = spark.createDataFrame([(t, 7, 2) for t in texts], REQUEST).coalesce(1)
    got = {r.location: r for r in resolver_service(ScriptedResolver)(requests).collect()}
    assert {t: got[t].status for t in texts} == {
        "hit": "ok", "miss": "not_found", "slow": "timeout", "quota": "quota", "unasked": "quota"}
    assert (got["hit"].batch_id, got["hit"].attempt, got["hit"].latitude, got["hit"].matched_name) == (
        7, 2, 10.0, "Hit")


def test_other_errors_fail_the_job(spark):
    requests = spark.createDataFrame([("broken", 0, 1)], REQUEST)
    with pytest.raises(Exception, match="service broke"):
        resolver_service(ScriptedResolver)(requests).collect()


def test_replies_of_recorded_answers(spark):
    # Made-up answers; two rows answer the first attempt for "a".
    answers = spark.createDataFrame(
        [(5, "a", 1, "ok", 1.0, 2.0, None), (3, "a", 1, "timeout", None, None, None), (9, "a", 2, "ok", 3.0, 4.0, "A")],
        "request_id long, location string, attempt int, status string, latitude double, longitude double, "
        "matched_name string")
    requests = spark.createDataFrame([("a", 0, 1), ("a", 0, 2), ("b", 0, 1)], REQUEST)
    got = recorded_service(answers)(requests).select("location", "attempt", "status", "latitude").collect()
    assert sorted(map(tuple, got)) == [("a", 1, "timeout", None), ("a", 2, "ok", 3.0), ("b", 1, "timeout", None)]


def test_reply_ids_of_many_tasks_never_repeat(spark):
    first = with_reply_ids(spark.range(0, 600, numPartitions=300), 1)
    second = with_reply_ids(spark.range(0, 600, numPartitions=300), first.agg(F.max("reply_id")).first()[0] + 1)
    assert first.union(second).select("reply_id").distinct().count() == 1200


def test_pending_locations_match_sql(spark, small):
    got = L.geocode_pending_locations(spark, small, pause=(0.0, 0.0))
    assert_same_rows(got, duck(small, L.GEOCODE_PENDING_LOCATIONS_SQL))


def test_a_run_after_a_stopped_one_asks_only_for_the_rest(spark, small, tmp_path):
    appended = str(tmp_path / "replies")
    recorded = recorded_service(L.read_table(spark, small, "geo_service"))
    asked = []

    def stops(requests):
        if len(asked) == 3:
            raise RuntimeError("stopped")
        asked.append(requests)
        return recorded(requests)

    with pytest.raises(RuntimeError, match="stopped"):
        L.geocode_pending_locations(spark, small, stops, appended, batch_size=40, pause=(0.0, 0.0))
    settled = "status IN ('ok', 'not_found')"
    before = spark.read.parquet(appended).where(settled).select("location").distinct()
    assert before.count() > 0
    rest = L.geocode_pending_locations(spark, small, recorded, appended, pause=(0.0, 0.0))
    assert rest.join(before, rest["user_location"] == before["location"]).count() == 0
    pending = L.resume_geocoding(spark, small).count()
    assert rest.count() == pending - before.count()
    log_ = L.reply_log(spark, small, appended)
    assert log_.select("reply_id").distinct().count() == log_.count()
    open_ = L.resume_locations(spark, small, log_).count()
    assert open_ == rest.where(f"NOT {settled}").count()
    asked.clear()
    L.geocode_pending_locations(spark, small, lambda r: asked.append(r.count()) or recorded(r), appended,
                                pause=(0.0, 0.0))
    assert asked[:1] == ([open_] if open_ else [])
