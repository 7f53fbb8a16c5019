import pytest
from pyspark.sql import functions as F

from answerscope.plans import locations as L
from conftest import assert_same_rows, duck

CASES = [
    (L.located_users, L.LOCATED_USERS_SQL),
    (L.location_rejects, L.LOCATION_REJECTS_SQL),
    (L.numeric_location_filter, L.NUMERIC_LOCATION_FILTER_SQL),
    (L.location_lookup_keys, L.LOCATION_LOOKUP_KEYS_SQL),
    (L.location_lookup_batches, L.LOCATION_LOOKUP_BATCHES_SQL),
    (L.geocode_locations, L.GEOCODE_LOCATIONS_SQL),
    (L.settle_geocode_replies, L.SETTLE_GEOCODE_REPLIES_SQL),
    (L.union_geocoded_batches, L.UNION_GEOCODED_BATCHES_SQL),
    (L.resume_geocoding, L.RESUME_GEOCODING_SQL),
    (L.geocode_batch_report, L.GEOCODE_BATCH_REPORT_SQL),
    (L.location_quality_report, L.LOCATION_QUALITY_REPORT_SQL),
    (L.users_with_coordinates, L.USERS_WITH_COORDINATES_SQL),
    (L.cluster_located_users, L.LOCATED_USERS_SQL),
    (L.reverse_geocode_places, L.REVERSE_GEOCODE_PLACES_SQL),
    (L.location_batch_histogram, L.LOCATION_BATCH_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, fn, sql):
    assert_same_rows(fn(spark, small), duck(small, sql))


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd, sql))


def test_rejects_and_located_split_all_users(spark, small):
    located = {r.user_id for r in L.located_users(spark, small).select("user_id").collect()}
    rejected = {r.user_id for r in L.location_rejects(spark, small).select("user_id").collect()}
    every = {r.user_id for r in spark.read.parquet(f"{small}/members.parquet").select("user_id").collect()}
    assert not located & rejected
    assert located | rejected == every


def test_small_batches_are_disjoint_and_complete(spark, small):
    batches = L.location_lookup_batches(spark, small, batch_size=25)
    n = batches.agg(F.max("batch_id")).first()[0] + 1
    distinct = L.geocode_locations(spark, small).count()
    assert n == max(1, distinct // 25)
    assert batches.count() == distinct == batches.select("user_location").distinct().count()


def test_cluster_writes_at_most_n_files_keyed_by_location(spark, small, tmp_path):
    out = str(tmp_path / "clustered")
    L.cluster_located_users(spark, small, n=3, out_dir=out)
    df = spark.read.parquet(out).withColumn("f", F.input_file_name())
    assert df.select("f").distinct().count() <= 3
    assert df.groupBy("user_location").agg(F.countDistinct("f").alias("k")).where("k > 1").count() == 0
