"""Location cleaning and geocoding jobs: which users have a usable location, how their distinct
location texts are batched and resolved, and how the geocoding service's replies settle.

Only distinct location texts are looked up, which turns millions of users into a few hundred
thousand calls. The gazetteer is joined by broadcast only after its size is checked; the reply
log and the users are always joined with shuffles on the location text.
"""

from __future__ import annotations

import logging
import random
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.locations import is_numeric_location, lookup_key, rejection_reason
from answerscope.operators import geocode as G
from answerscope.operators import geocode_client as GC
from answerscope.operators import users as U
from answerscope.operators.broadcast import broadcast_if_bounded, lookup_join
from answerscope.operators.posts import drop_copies
from answerscope.session import new_output_dir
from answerscope.sources.files import read_parquet, write_parquet
from answerscope.sources.tables import read_table

log = logging.getLogger(__name__)

_MEMBER_COLS = U.MEMBER_INPUT


def _members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "members", _MEMBER_COLS)


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geo_replies")


# DuckDB predicate of a usable location, and the located users it defines.
LOCATED_PREDICATE = (
    "location IS NOT NULL AND length(trim(location, ' ')) > 1 "
    "AND regexp_matches(trim(location, ' '), '^[\\p{L}\\p{N}_]')")

LOCATED_USERS_SQL = f"""
SELECT DISTINCT user_id, creation_date, location AS user_location, reputation AS user_reputation,
       views, up_votes AS upvotes, down_votes AS downvotes, website_url
FROM members WHERE {LOCATED_PREDICATE}
"""


def located_users_of(spark: SparkSession, root: str) -> DataFrame:
    return U.located_users(_members(spark, root))


def located_users(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users with a usable location. Writes the located users table and the table of their
    distinct raw locations under ``out_dir`` and returns the located users read back."""
    out_dir = out_dir or new_output_dir(spark, "located_users")
    users = located_users_of(spark, root)
    write_parquet(users, f"{out_dir}/users")
    written = read_parquet(spark, f"{out_dir}/users")
    write_parquet(U.distinct_locations(written), f"{out_dir}/locations")
    return written


LOCATION_REJECTS_SQL = """
SELECT DISTINCT user_id, location AS user_location,
       CASE WHEN location IS NULL THEN 'missing'
            WHEN length(trim(location, ' ')) <= 1 THEN 'short'
            ELSE 'special' END AS reason
FROM members
WHERE location IS NULL OR length(trim(location, ' ')) <= 1
   OR NOT regexp_matches(trim(location, ' '), '^[\\p{L}\\p{N}_]')
"""


def location_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users whose location cannot be used, with the reason; written as a quarantine table."""
    out_dir = out_dir or new_output_dir(spark, "location_rejects")
    write_parquet(U.location_rejects(_members(spark, root)), out_dir)
    return read_parquet(spark, out_dir)


NUMERIC_LOCATION_FILTER_SQL = f"""
SELECT * FROM ({LOCATED_USERS_SQL}) u
WHERE NOT regexp_full_match(trim(user_location, ' '), '-?[0-9]*(\\.[0-9]+)?')
"""


def numeric_location_filter(spark: SparkSession, root: str) -> DataFrame:
    """Located users minus those whose location is just a number."""
    return located_users_of(spark, root).where(~is_numeric_location("user_location"))


LOCATION_LOOKUP_KEYS_SQL = f"""
SELECT lower(trim(user_location, ' ')) AS lookup_key,
       CAST(count(DISTINCT user_location) AS BIGINT) AS variants,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({LOCATED_USERS_SQL}) u GROUP BY 1
"""


def location_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw location variants per geocoding key: how many lookups de-duplication saves."""
    users = located_users_of(spark, root)
    return (users.groupBy(lookup_key("user_location").alias("lookup_key"))
            .agg(F.countDistinct("user_location").alias("variants"),
                 F.count(F.lit(1)).alias("users")))


LOCATION_LOOKUP_BATCHES_SQL = f"""
WITH l AS (SELECT DISTINCT user_location FROM ({LOCATED_USERS_SQL}) u),
n AS (SELECT greatest(1, count(*) // 15000) AS n FROM l)
SELECT user_location,
       CAST(CAST(concat('0x', substr(md5(user_location), 1, 8)) AS BIGINT) % n AS INTEGER) AS batch_id
FROM l, n
"""


def location_lookup_batches(spark: SparkSession, root: str, batch_size: int = 15000,
                            out_dir: str | None = None) -> DataFrame:
    """Distinct raw locations split into stable geocoding batches of about ``batch_size``.

    The batch of a location depends only on its text and the batch count, so a re-run puts it
    in the same batch. The locations are written partitioned by ``batch_id`` and a per-batch
    count is written beside them as a balance report.
    """
    out_dir = out_dir or new_output_dir(spark, "lookup_batches")
    write_parquet(U.distinct_locations(located_users_of(spark, root)), f"{out_dir}/distinct")
    locations = read_parquet(spark, f"{out_dir}/distinct")
    n = G.batch_count(locations.count(), batch_size)
    batched = locations.withColumn("batch_id", G.stable_batch_id(F.col("user_location"), n))
    write_parquet(batched.repartition("batch_id"), f"{out_dir}/batches", partition_by=["batch_id"])
    written = read_parquet(spark, f"{out_dir}/batches", batched.schema)
    report = written.groupBy("batch_id").agg(F.count(F.lit(1)).alias("locations"))
    write_parquet(report, f"{out_dir}/report", n_files=1)
    log.info("lookup batches: %d, report at %s/report", n, out_dir)
    return written


def lookup_batch_report(spark: SparkSession, batches_dir: str) -> DataFrame:
    """The per-batch location counts that ``location_lookup_batches`` wrote."""
    return read_parquet(spark, f"{batches_dir}/report")


GEOCODE_LOCATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT user_location FROM ({LOCATED_USERS_SQL}) u)
SELECT l.user_location, p.latitude, p.longitude
FROM l LEFT JOIN places p ON p.place_key = lower(trim(l.user_location, ' '))
"""


def geocode_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw location of located users with its gazetteer point, or nulls."""
    places = broadcast_if_bounded(read_table(spark, root, "places",
                                             ["place_key", "latitude", "longitude"]))
    return G.gazetteer_points(U.distinct_locations(located_users_of(spark, root)), places)


SETTLE_GEOCODE_REPLIES_SQL = """
WITH r AS (SELECT *, status = 'ok' AND latitude IS NOT NULL AND longitude IS NOT NULL
                      AND NOT (latitude = 0.0 AND longitude = 0.0) AS usable,
                  status = 'not_found' OR (status = 'ok' AND latitude = 0.0 AND longitude = 0.0) AS nf
           FROM geo_replies),
a AS (SELECT location,
             min(CASE WHEN usable THEN latitude END) AS min_lat,
             bool_or(usable) AS hit, bool_or(nf) AS nf, bool_or(status = 'quota') AS quota,
             bool_or(status = 'error') AS err,
             count(*) AS replies, count(DISTINCT batch_id) AS batches
      FROM r GROUP BY location)
SELECT a.location AS user_location,
       CASE WHEN hit THEN 'ok' WHEN nf THEN 'not_found' WHEN quota THEN 'quota'
            WHEN err THEN 'error' ELSE 'timeout' END AS status,
       CASE WHEN hit THEN min_lat END AS latitude,
       CASE WHEN hit THEN (SELECT min(longitude) FROM r WHERE r.location = a.location AND r.usable
                           AND r.latitude = a.min_lat) END AS longitude,
       CAST(replies AS BIGINT) AS replies, CAST(batches AS BIGINT) AS batches
FROM a
"""


def settled_replies_of(spark: SparkSession, root: str) -> DataFrame:
    return G.settle_replies(_replies(spark, root))


def settle_geocode_replies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One final geocoding result per location text across retries and batches; written as the
    coordinates table covering all batches and returned read back."""
    out_dir = out_dir or new_output_dir(spark, "coordinates")
    write_parquet(settled_replies_of(spark, root), out_dir)
    return read_parquet(spark, out_dir)


UNION_GEOCODED_BATCHES_SQL = """
SELECT reply_id, batch_id, location AS user_location, latitude, longitude
FROM geo_replies WHERE status IN ('ok', 'not_found')
"""


def union_geocoded_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches' final answers together, a location answered twice appearing twice."""
    return G.final_answers(_replies(spark, root))


RESUME_GEOCODING_SQL = f"""
WITH l AS (SELECT DISTINCT user_location FROM ({LOCATED_USERS_SQL}) u),
s AS (SELECT location, bool_or(status IN ('ok', 'not_found')) AS settled
      FROM geo_replies GROUP BY location)
SELECT l.user_location, CASE WHEN s.location IS NULL THEN 'never_sent' ELSE 'unsettled' END AS reason
FROM l LEFT JOIN s ON s.location = l.user_location
WHERE s.location IS NULL OR NOT s.settled
"""


def pending_lookups(locations: DataFrame, replies: DataFrame) -> DataFrame:
    """Locations the reply log has not settled (no ``ok`` or ``not_found`` reply), with reason."""
    state = replies.groupBy(F.col("location").alias("user_location")).agg(
        F.max(F.col("status").isin(G.OK, G.NOT_FOUND)).alias("settled"))
    return (locations.join(state, "user_location", "left")
            .where(F.col("settled").isNull() | ~F.col("settled"))
            .select("user_location",
                    F.when(F.col("settled").isNull(), F.lit("never_sent"))
                    .otherwise(F.lit("unsettled")).alias("reason")))


def resume_geocoding(spark: SparkSession, root: str) -> DataFrame:
    """After a stopped geocoding run, the distinct located locations that still need a lookup."""
    locations = U.distinct_locations(located_users_of(spark, root))
    return pending_lookups(locations, _replies(spark, root))


GEOCODE_BATCH_REPORT_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS replies,
       CAST(count(DISTINCT location) AS BIGINT) AS locations,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'not_found') AS BIGINT) AS not_found,
       CAST(count(*) FILTER (WHERE status = 'timeout') AS BIGINT) AS timeout,
       CAST(count(*) FILTER (WHERE status = 'quota') AS BIGINT) AS quota,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error,
       CAST(count(*) FILTER (WHERE status = 'ok' AND latitude = 0.0 AND longitude = 0.0) AS BIGINT)
         AS zero_points,
       max(attempt) AS max_attempt, min(replied_at) AS first_reply, max(replied_at) AS last_reply
FROM geo_replies GROUP BY batch_id
"""


def geocode_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how the geocoding service answered."""
    return G.batch_report(_replies(spark, root))


def location_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Users by location quality: missing, short, special, then hit, miss or unsent."""
    members = drop_copies(_members(spark, root).select("user_id", "location"), "user_id")
    settled = settled_replies_of(spark, root).select(
        F.col("user_location").alias("location"), "status")
    cat = (lookup_join(members, settled, "location", "left")
           .select(F.coalesce(rejection_reason("location"),
                              F.when(F.col("status") == G.OK, F.lit("hit"))
                              .when(F.col("status").isNotNull(), F.lit("miss"))
                              .otherwise(F.lit("unsent"))).alias("category")))
    return cat.groupBy("category").agg(F.count(F.lit(1)).alias("users"))


LOCATION_QUALITY_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, location FROM members),
s AS ({SETTLE_GEOCODE_REPLIES_SQL})
SELECT CASE WHEN m.location IS NULL THEN 'missing'
            WHEN length(trim(m.location, ' ')) <= 1 THEN 'short'
            WHEN NOT regexp_matches(trim(m.location, ' '), '^[\\p{{L}}\\p{{N}}_]') THEN 'special'
            WHEN s.status = 'ok' THEN 'hit'
            WHEN s.status IS NOT NULL THEN 'miss'
            ELSE 'unsent' END AS category,
       CAST(count(*) AS BIGINT) AS users
FROM m LEFT JOIN s ON s.user_location = m.location GROUP BY 1
"""


def users_with_coordinates_of(spark: SparkSession, root: str) -> DataFrame:
    users = located_users_of(spark, root)
    settled = settled_replies_of(spark, root).select(
        "user_location", "latitude", "longitude", "status")
    return lookup_join(users, settled, "user_location").select(*U.USER_OUTPUT, "latitude", "longitude",
                                                       "status")


def users_with_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Located users with the settled geocoding result of their exact location text."""
    return users_with_coordinates_of(spark, root)


USERS_WITH_COORDINATES_SQL = f"""
SELECT u.*, s.latitude, s.longitude, s.status
FROM ({LOCATED_USERS_SQL}) u JOIN ({SETTLE_GEOCODE_REPLIES_SQL}) s ON s.user_location = u.user_location
"""


def cluster_located_users(spark: SparkSession, root: str, n: int = 4,
                          out_dir: str | None = None) -> DataFrame:
    """Located users written into at most ``n`` files, rows of one location in one file, and
    read back: the layout a later join on the location can scan file by file."""
    out_dir = out_dir or new_output_dir(spark, "located_by_location")
    write_parquet(located_users_of(spark, root), out_dir, n_files=n, cluster_by=["user_location"])
    return read_parquet(spark, out_dir)


def reverse_geocode_places(spark: SparkSession, root: str, max_km: float = 25.0) -> DataFrame:
    """City, state and country of the nearest gazetteer place to each settled hit.

    A missing part of a found place is ``''``; without a place within ``max_km`` the place
    columns and the distance are null.
    """
    hits = settled_replies_of(spark, root).where(F.col("status") == G.OK).select(
        "user_location", "latitude", "longitude")
    near = G.nearest_places(hits, read_table(spark, root, "places"), max_km)
    found = F.col("place_key").isNotNull()
    return near.select(
        "user_location", "latitude", "longitude", "place_key",
        *[F.when(found, F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("city", "state", "country")],
        "distance_km")


REVERSE_GEOCODE_PLACES_SQL = f"""
WITH h AS (SELECT user_location, latitude, longitude FROM ({SETTLE_GEOCODE_REPLIES_SQL}) s
           WHERE status = 'ok'),
d AS (SELECT h.user_location, p.place_key, p.city, p.state, p.country,
             2 * 6371.0088 * asin(sqrt(least(1.0,
               pow(sin(radians(p.latitude - h.latitude) / 2), 2)
               + cos(radians(h.latitude)) * cos(radians(p.latitude))
                 * pow(sin(radians(p.longitude - h.longitude) / 2), 2)))) AS distance_km
      FROM h, places p),
b AS (SELECT user_location, arg_min(struct_pack(place_key := place_key, city := city, state := state,
                                                country := country, distance_km := distance_km),
                                    (distance_km, place_key)) AS b
      FROM d WHERE distance_km <= 25 GROUP BY user_location)
SELECT h.user_location, h.latitude, h.longitude, b.b.place_key AS place_key,
       CASE WHEN b.b IS NOT NULL THEN coalesce(b.b.city, '') END AS city,
       CASE WHEN b.b IS NOT NULL THEN coalesce(b.b.state, '') END AS state,
       CASE WHEN b.b IS NOT NULL THEN coalesce(b.b.country, '') END AS country,
       b.b.distance_km AS distance_km
FROM h LEFT JOIN b ON b.user_location = h.user_location
"""


def reply_log(spark: SparkSession, root: str, appended: str | None = None) -> DataFrame:
    """The service's reply log: the ``geo_replies`` table plus replies appended under
    ``appended`` by earlier ``geocode_pending_locations`` runs."""
    log_ = _replies(spark, root)
    if appended and _exists(spark, appended):
        cols = log_.columns
        log_ = log_.unionByName(spark.read.parquet(appended).select(*cols))
    return log_


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


GEOCODE_PENDING_LOCATIONS_SQL = f"""
WITH s AS (SELECT location, attempt,
                  arg_min(struct_pack(status := status, latitude := latitude, longitude := longitude),
                          request_id) AS reply
           FROM geo_service GROUP BY location, attempt),
r AS (SELECT p.user_location, n.attempt, coalesce(s.reply.status, 'timeout') AS status,
             s.reply.latitude AS latitude, s.reply.longitude AS longitude
      FROM ({RESUME_GEOCODING_SQL}) p CROSS JOIN range(1, 6) n(attempt)
      LEFT JOIN s ON s.location = p.user_location AND s.attempt = n.attempt),
e AS (SELECT user_location, coalesce(min(attempt) FILTER (WHERE status <> 'timeout'), 5) AS attempts
      FROM r GROUP BY user_location)
SELECT user_location, status, CASE WHEN status = 'ok' THEN latitude END AS latitude,
       CASE WHEN status = 'ok' THEN longitude END AS longitude, CAST(attempts AS INTEGER) AS attempts
FROM e JOIN r USING (user_location) WHERE r.attempt = e.attempts
"""


def geocode_pending_locations(spark: SparkSession, root: str, service: GC.Service | None = None,
                              appended: str | None = None, batch_size: int = 15000,
                              max_attempts: int = 5, pause: tuple[float, float] = (1.0, 2.0)) -> DataFrame:
    """Ask the service for the located locations that the reply log has not settled.

    ``service`` is one of ``operators.geocode_client``; without one, the answers recorded in the
    table ``geo_service`` are taken. Requests that time out are repeated after a random pause of
    ``pause`` seconds, up to ``max_attempts`` requests in all; any other reply ends a lookup.

    Locations are sent in batches numbered after the largest in the log. The replies to each
    attempt of a batch are appended under ``appended`` before the next is made, so a run that
    follows a stopped one never asks again for a location that was answered. Returns
    ``user_location, status, latitude, longitude, attempts`` for each location looked up.
    """
    appended = appended or new_output_dir(spark, "geo_replies")
    service = service or GC.recorded_service(read_table(spark, root, "geo_service"))
    log_ = reply_log(spark, root, appended)
    stage = new_output_dir(spark, "pending_lookups")
    write_parquet(resume_locations(spark, root, log_).select("user_location"), f"{stage}/all")
    pending = read_parquet(spark, f"{stage}/all")
    n_pending = pending.count()
    if n_pending == 0:
        return spark.createDataFrame(
            [], "user_location string, status string, latitude double, longitude double, attempts int")
    last_batch, last_reply = log_.agg(F.coalesce(F.max("batch_id"), F.lit(-1)),
                                      F.coalesce(F.max("reply_id"), F.lit(0))).first()
    n = G.batch_count(n_pending, batch_size)
    # One folder per batch, so that each lookup job reads only its own locations.
    write_parquet(pending.withColumn("batch_id", F.lit(last_batch + 1) + G.stable_batch_id(
        F.col("user_location"), n)).repartition("batch_id"), f"{stage}/batches", partition_by=["batch_id"])
    batches = read_parquet(spark, f"{stage}/batches")
    for batch_id in range(last_batch + 1, last_batch + 1 + n):
        requests = batches.where(F.col("batch_id") == batch_id)
        for attempt in range(1, max_attempts + 1):
            replies = service(requests.withColumn("attempt", F.lit(attempt)))
            write_parquet(GC.with_reply_ids(replies, last_reply + 1), appended,
                          partition_by=["batch_id", "attempt"], mode="append")
            replies = read_parquet(spark, appended).where(
                (F.col("batch_id") == batch_id) & (F.col("attempt") == attempt))
            timed_out = F.col("status") == G.TIMEOUT
            largest, repeats = replies.agg(F.max("reply_id"), F.count_if(timed_out)).first()
            last_reply = largest or last_reply
            if not repeats:
                break
            requests = replies.where(timed_out).select(F.col("location").alias("user_location"), "batch_id")
            if attempt < max_attempts:
                time.sleep(random.uniform(*pause))
    return final_lookups(read_parquet(spark, appended).where(F.col("batch_id") > last_batch))


def final_lookups(replies: DataFrame) -> DataFrame:
    """``user_location, status, latitude, longitude, attempts``: the last reply of each location's lookup."""
    last = F.max_by(F.struct("status", "latitude", "longitude"), "attempt")
    hit = F.col("last.status") == G.OK
    return (replies.groupBy(F.col("location").alias("user_location"))
            .agg(last.alias("last"), F.max("attempt").alias("attempts"))
            .select("user_location", "last.status", F.when(hit, F.col("last.latitude")).alias("latitude"),
                    F.when(hit, F.col("last.longitude")).alias("longitude"), "attempts"))


def resume_locations(spark: SparkSession, root: str, replies: DataFrame) -> DataFrame:
    """Distinct located locations that ``replies`` has not settled, with the reason."""
    return pending_lookups(U.distinct_locations(located_users_of(spark, root)), replies)


LOCATION_BATCH_HISTOGRAM_SQL = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS locations
FROM ({LOCATION_LOOKUP_BATCHES_SQL}) b GROUP BY batch_id
"""


def location_batch_histogram(spark: SparkSession, root: str, batch_size: int = 15000) -> DataFrame:
    """Distinct located locations per stable lookup batch: the balance check of the batching."""
    locations = U.distinct_locations(located_users_of(spark, root))
    n = G.batch_count(locations.count(), batch_size)
    return (locations.groupBy(G.stable_batch_id(F.col("user_location"), n).alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("locations")))
