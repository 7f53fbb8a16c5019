"""Geocoding: batching lookups, settling the service's reply log, and gazetteer joins.

The reply log may hold several replies per location: retries after a timeout, repeats in later
batches, late replies. Settling reduces them to one result per exact location text with one
grouped aggregate, so a location sent many times is collapsed map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.geo import chord_for_km, haversine_km, unit_vector
from answerscope.functions.locations import lookup_key

OK, NOT_FOUND, TIMEOUT, QUOTA, ERROR = "ok", "not_found", "timeout", "quota", "error"
STATUSES = [OK, NOT_FOUND, TIMEOUT, QUOTA, ERROR]


def _is_zero_point() -> F.Column:
    return (F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)


def settle_replies(replies: DataFrame) -> DataFrame:
    """One settled result per location: ``user_location, status, latitude, longitude, replies,
    batches``.

    A usable hit is an ``ok`` reply at a point other than (0, 0); an ``ok`` at exactly (0, 0) is
    a bogus point and counts as ``not_found``. Status precedence: a usable hit, then not found,
    quota, error, timeout. Among hits the smallest latitude, then longitude, wins, so the result
    does not depend on reply order.
    """
    is_ok = F.col("status") == OK
    usable = is_ok & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~_is_zero_point()
    not_found = (F.col("status") == NOT_FOUND) | (is_ok & _is_zero_point())
    agg = replies.groupBy(F.col("location").alias("user_location")).agg(
        F.min(F.when(usable, F.struct("latitude", "longitude"))).alias("hit"),
        F.max(not_found).alias("has_not_found"),
        F.max(F.col("status") == QUOTA).alias("has_quota"),
        F.max(F.col("status") == ERROR).alias("has_error"),
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct("batch_id").alias("batches"),
    )
    status = (F.when(F.col("hit").isNotNull(), F.lit(OK))
              .when(F.col("has_not_found"), F.lit(NOT_FOUND))
              .when(F.col("has_quota"), F.lit(QUOTA))
              .when(F.col("has_error"), F.lit(ERROR))
              .otherwise(F.lit(TIMEOUT)))
    return agg.select("user_location", status.alias("status"),
                      F.col("hit.latitude").alias("latitude"), F.col("hit.longitude").alias("longitude"),
                      "replies", "batches")


def final_answers(replies: DataFrame) -> DataFrame:
    """Every ``ok`` or ``not_found`` reply of every batch, without de-duplication."""
    return (replies.where(F.col("status").isin(OK, NOT_FOUND))
            .select("reply_id", "batch_id", F.col("location").alias("user_location"),
                    "latitude", "longitude"))


def batch_count(n_locations: int, batch_size: int) -> int:
    """Number of lookup batches: the location count floor-divided by the batch size, at least 1."""
    return max(1, n_locations // batch_size)


def stable_batch_id(location: F.Column, n_batches: int) -> F.Column:
    """Batch of a location: the first 8 hex digits of its MD5, as an unsigned number, mod n."""
    head = F.conv(F.substring(F.md5(location), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n_batches)).cast("int")


def gazetteer_points(locations: DataFrame, places: DataFrame) -> DataFrame:
    """Each location's gazetteer point by exact lookup key; misses keep null coordinates."""
    keyed = locations.withColumn("place_key", lookup_key("user_location"))
    pts = places.select("place_key", "latitude", "longitude")
    return keyed.join(pts, "place_key", "left").select("user_location", "latitude", "longitude")


def batch_report(replies: DataFrame) -> DataFrame:
    """Per batch: replies, distinct locations, counts per status, bogus points, attempts, span."""
    status_counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES]
    return replies.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.countDistinct("location").alias("locations"),
        *status_counts,
        F.count(F.when((F.col("status") == OK) & _is_zero_point(), 1)).alias("zero_points"),
        F.max("attempt").alias("max_attempt"),
        F.min("replied_at").alias("first_reply"),
        F.max("replied_at").alias("last_reply"),
    ).select("batch_id", "replies", "locations", *STATUSES, "zero_points", "max_attempt",
             "first_reply", "last_reply")


def _cells(df: DataFrame, cell: float) -> DataFrame:
    x, y, z = unit_vector("latitude", "longitude")
    return df.select("*", *[F.floor(c / F.lit(cell)).cast("long").alias(n)
                            for c, n in ((x, "cx"), (y, "cy"), (z, "cz"))])


def nearest_places(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """For each point, the nearest place within ``max_km`` (ties to the smaller ``place_key``).

    Points and places are bucketed on a 3-D grid over the unit sphere whose cell side is the
    chord of ``max_km``; each place is copied into the 27 cells around its own, so every place
    within range of a point shares the point's cell. The equi-join on the cell replaces a cross
    join, and the copies grow with the gazetteer, not with the points. Points without a place
    in range keep null place columns.
    """
    cell = chord_for_km(max_km)
    if not math.isfinite(cell) or cell <= 0:
        raise ValueError("max_km must be positive")
    offsets = F.array(*[F.lit(v) for v in (-1, 0, 1)])
    near = _cells(places.select(F.col("place_key"), F.col("latitude"), F.col("longitude"),
                                "city", "state", "country"), cell)
    for axis in ("cx", "cy", "cz"):
        near = (near.select("*", F.explode(offsets).alias("step"))
                .withColumn(axis, F.col(axis) + F.col("step")).drop("step"))
    near = near.select("place_key", F.col("latitude").alias("p_lat"),
                       F.col("longitude").alias("p_lon"), "city", "state", "country",
                       "cx", "cy", "cz")
    located = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cand = (_cells(located, cell).join(near, ["cx", "cy", "cz"])
            .withColumn("distance_km", haversine_km("latitude", "longitude", "p_lat", "p_lon"))
            .where(F.col("distance_km") <= max_km))
    best = cand.groupBy("user_location").agg(
        F.min(F.struct("distance_km", "place_key", "city", "state", "country")).alias("b"))
    return (points.join(best, "user_location", "left")
            .select("user_location", "latitude", "longitude",
                    F.col("b.place_key").alias("place_key"), F.col("b.city").alias("city"),
                    F.col("b.state").alias("state"), F.col("b.country").alias("country"),
                    F.col("b.distance_km").alias("distance_km")))
