"""The expert map: who answers questions on a tag, where they are and how reputable they are.

``user_location_geo`` joins three results -- located users, the settled coordinates of their
exact location text, and answers per user and tag -- into the serving table behind the map.
The other jobs here read it for one tag or summarise it per tag.

Joins are shuffle joins on the user or the location. A user who owns a large share of all
answers, or a location typed by a large share of users, is a hot key that adaptive execution
splits across tasks; nothing here is broadcast unless its size is bounded first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.functions.geo import haversine_km
from answerscope.functions.locations import lookup_key
from answerscope.functions.markers import answer_count_size as answer_size_col
from answerscope.functions.markers import hover_label, reputation_size
from answerscope.functions.tags import split_tags
from answerscope.operators import posts as P
from answerscope.operators import users as U
from answerscope.operators.broadcast import lookup_join
from answerscope.operators.neighbours import similar_users
from answerscope.operators.similarity import jaccard_pairs
from answerscope.plans.locations import LOCATED_USERS_SQL, SETTLE_GEOCODE_REPLIES_SQL
from answerscope.plans.locations import located_users_of, settled_replies_of
from answerscope.session import new_output_dir
from answerscope.sources.files import read_parquet, write_parquet
from answerscope.sources.serving import publish_table
from answerscope.sources.tables import read_table

_POST_COLS = ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags"]


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts", _POST_COLS)


# DuckDB statements of the answer credit and of answers per user and tag.
ANSWER_QUESTION_TAGS_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL),
q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL)
SELECT a.post_id AS post_ans_id, a.owner_user_id AS post_ans_user_id, q.tags AS post_tags
FROM a JOIN q ON a.parent_id = q.post_id
"""

USER_TAG_COUNTS_SQL = f"""
WITH t AS (SELECT post_ans_user_id,
                  unnest(string_split(replace(replace(replace(post_tags, '><', ','), '<', ''), '>', ''),
                                      ',')) AS tags_distinct
           FROM ({ANSWER_QUESTION_TAGS_SQL}) x)
SELECT post_ans_user_id, tags_distinct, CAST(count(*) AS BIGINT) AS total_count
FROM t GROUP BY post_ans_user_id, tags_distinct
"""


def answer_question_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each owned answer with the raw tag string of the question it answers."""
    return P.answer_question_tags(_posts(spark, root))


def user_tag_counts_of(spark: SparkSession, root: str, tags: Sequence[str | None] | None = None) -> DataFrame:
    """Answers per user and tag; with ``tags`` only from questions that list one of them."""
    posts = _posts(spark, root)
    return P.user_tag_counts(posts if tags is None else P.only_tagged(posts, tags))


def user_tag_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Answers per user and tag, written as a Parquet table and returned read back."""
    out_dir = out_dir or new_output_dir(spark, "user_tag_counts")
    write_parquet(user_tag_counts_of(spark, root), out_dir)
    return read_parquet(spark, out_dir)


GEO_COLUMNS = [*U.USER_OUTPUT, "latitude", "longitude", "tags_distinct", "total_count"]

USER_LOCATION_GEO_SQL = f"""
SELECT u.*, s.latitude, s.longitude, c.tags_distinct, c.total_count
FROM ({LOCATED_USERS_SQL}) u
JOIN ({SETTLE_GEOCODE_REPLIES_SQL}) s ON s.user_location = u.user_location
JOIN ({USER_TAG_COUNTS_SQL}) c ON c.post_ans_user_id = u.user_id
"""


def user_location_geo_of(spark: SparkSession, root: str, tags: Sequence[str | None] | None = None) -> DataFrame:
    """Located answerers with settled coordinates and answer counts per tag (not published).

    With ``tags`` only rows of those tags.
    """
    users = located_users_of(spark, root)
    # One row per location, joined so that a location typed by a large share of all users
    # never gathers them into one task.
    coords = settled_replies_of(spark, root).select("user_location", "latitude", "longitude")
    counts = user_tag_counts_of(spark, root, tags)
    if tags is not None:
        counts = counts.where(F.col("tags_distinct").isin(list(tags)))
    located = lookup_join(users, coords, "user_location")
    return (located.join(counts, located["user_id"] == counts["post_ans_user_id"])
            .select(*GEO_COLUMNS))


def user_location_geo(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """The expert map's serving table; replaces table ``user_location_geo`` whole when
    ``publish``."""
    df = user_location_geo_of(spark, root)
    return publish_table(spark, df, "user_location_geo") if publish else df


EXPERT_POINTS_SQL = f"""
SELECT user_id, user_location, user_reputation, website_url, latitude, longitude, total_count,
       CAST(CASE WHEN user_reputation BETWEEN 1 AND 100 THEN 1
                 WHEN user_reputation BETWEEN 101 AND 1000 THEN 2
                 WHEN user_reputation BETWEEN 1001 AND 10000 THEN 3
                 WHEN user_reputation BETWEEN 10001 AND 30000 THEN 4
                 WHEN user_reputation BETWEEN 30001 AND 60000 THEN 5
                 WHEN user_reputation BETWEEN 60001 AND 100000 THEN 6
                 WHEN user_reputation BETWEEN 100001 AND 300000 THEN 7
                 WHEN user_reputation BETWEEN 300001 AND 600000 THEN 8
                 WHEN user_reputation BETWEEN 600001 AND 1000000 THEN 9
                 ELSE 10 END AS INTEGER) AS size,
       'UserId: ' || coalesce(CAST(user_id AS VARCHAR), 'null') || ' <br>Location: '
         || coalesce(user_location, 'null') || ' <br>Reputation: '
         || coalesce(CAST(user_reputation AS VARCHAR), 'null') AS label
FROM ({USER_LOCATION_GEO_SQL}) g WHERE tags_distinct = 'python'
"""


def expert_points_of(geo: DataFrame, tag: str | None) -> DataFrame:
    return (geo.where(F.col("tags_distinct") == F.lit(tag))
            .select("user_id", "user_location", "user_reputation", "website_url", "latitude",
                    "longitude", "total_count", reputation_size("user_reputation").alias("size"),
                    hover_label("user_id", "user_location", "user_reputation").alias("label")))


def expert_points(spark: SparkSession, root: str, tag: str | None = "python") -> DataFrame:
    """Every located answerer of one tag with map point, marker size and hover label.

    Users with null coordinates stay; the tag is compared exactly as data, and questions without
    it are dropped before any join.
    """
    return expert_points_of(user_location_geo_of(spark, root, [tag]), tag)


def sample_expert_points(spark: SparkSession, root: str, tag: str | None = "python",
                         fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A seeded random sample of one tag's map points, each kept with probability ``fraction``.

    The keep decision hashes the user id with the seed, so it does not depend on partitioning
    or row order: the same seed and input give the same rows on any cluster.
    """
    points = expert_points(spark, root, tag)
    draw = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return points.where(draw < F.lit(fraction))


ANSWER_COUNT_SIZE_SQL = f"""
SELECT user_id, tags_distinct, total_count, CAST(total_count // 100 AS INTEGER) AS answer_size
FROM ({USER_LOCATION_GEO_SQL}) g
"""


def answer_count_size(spark: SparkSession, root: str) -> DataFrame:
    """Marker size from the answer count for every row of the expert map."""
    return user_location_geo_of(spark, root).select(
        "user_id", "tags_distinct", "total_count", answer_size_col("total_count").alias("answer_size"))


EXPERTS_FOR_TAG_SET_SQL = f"""
SELECT user_id, user_location, user_reputation, latitude, longitude,
       CAST(count(*) AS BIGINT) AS tags_matched, CAST(sum(total_count) AS BIGINT) AS total_count
FROM ({USER_LOCATION_GEO_SQL}) g WHERE tags_distinct IN ('python', 'pandas')
GROUP BY user_id, user_location, user_reputation, latitude, longitude
"""


def experts_for_tag_set(spark: SparkSession, root: str,
                        tags: Sequence[str] = ("python", "pandas")) -> DataFrame:
    """Located answerers of any listed tag, with how many listed tags they answer and the
    combined answer count. An empty list gives no rows."""
    geo = user_location_geo_of(spark, root, tags)
    return (geo.groupBy("user_id", "user_location", "user_reputation", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("tags_matched"),
                 F.sum("total_count").cast("bigint").alias("total_count")))


TOP_EXPERTS_PER_TAG_SQL = f"""
SELECT * FROM (
  SELECT tags_distinct,
         CAST(row_number() OVER (PARTITION BY tags_distinct
              ORDER BY total_count DESC, user_reputation DESC NULLS LAST, user_id) AS INTEGER) AS rank,
         user_id, user_location, user_reputation, latitude, longitude, total_count
  FROM ({USER_LOCATION_GEO_SQL}) g) x
WHERE rank <= 10
"""


def top_experts_per_tag(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` located answerers with the most answers under each tag.

    Row numbering with a ``rank <= k`` filter lets Spark keep only the leading ``k`` rows of each
    tag in every task before the shuffle, so a tag with millions of answerers costs k rows per
    task, not one task holding them all.
    """
    w = Window.partitionBy("tags_distinct").orderBy(
        F.desc("total_count"), F.desc_nulls_last("user_reputation"), F.asc("user_id"))
    return (user_location_geo_of(spark, root)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("tags_distinct", "rank", "user_id", "user_location", "user_reputation",
                    "latitude", "longitude", "total_count"))


def busiest_point(geo: DataFrame) -> tuple[float, float] | None:
    """The coordinates of the location text typed by the most users of ``geo`` (ties to the
    smallest text), or None when no row has coordinates: one grouped pass and a top-1."""
    row = (geo.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .groupBy("user_location", "latitude", "longitude")
           .agg(F.countDistinct("user_id").alias("users"))
           .orderBy(F.desc("users"), "user_location").select("latitude", "longitude").first())
    return None if row is None else (row.latitude, row.longitude)


def experts_near_point(spark: SparkSession, root: str, lat: float | None = None,
                       lon: float | None = None, tag: str | None = "python",
                       radius_km: float = 100.0) -> DataFrame:
    """Answerers of a tag located within ``radius_km`` of a point, with their distance.

    Without ``lat`` and ``lon`` the point is the tag's busiest location (``busiest_point``), so
    the default call shows the experts around the tag's largest local community.
    """
    geo = (user_location_geo_of(spark, root, [tag])
           .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    if lat is None or lon is None:
        point = busiest_point(geo)
        if point is None:
            return geo.select("user_id", "user_location", "latitude", "longitude", "total_count",
                              F.lit(None).cast("double").alias("distance_km")).where(F.lit(False))
        lat, lon = point
    dist = haversine_km(F.lit(float(lat)), F.lit(float(lon)), "latitude", "longitude")
    return (geo.select("user_id", "user_location", "latitude", "longitude", "total_count",
                       dist.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


# The default call: around the busiest location of the python tag, within 100 km.
EXPERTS_NEAR_POINT_SQL = f"""
WITH g AS (SELECT * FROM ({USER_LOCATION_GEO_SQL}) x
           WHERE tags_distinct = 'python' AND latitude IS NOT NULL AND longitude IS NOT NULL),
p AS (SELECT latitude AS plat, longitude AS plon FROM g
      GROUP BY user_location, latitude, longitude
      ORDER BY count(DISTINCT user_id) DESC, user_location LIMIT 1),
d AS (SELECT g.*, 2 * 6371.0088 * asin(sqrt(least(1.0,
          pow(sin((radians(latitude) - radians(plat)) / 2), 2)
          + cos(radians(plat)) * cos(radians(latitude))
            * pow(sin((radians(longitude) - radians(plon)) / 2), 2)))) AS distance_km
      FROM g, p)
SELECT user_id, user_location, latitude, longitude, total_count, distance_km
FROM d WHERE distance_km <= 100.0
"""


def expert_grid_density(spark: SparkSession, root: str, cell_deg: float = 1.0) -> DataFrame:
    """Located answerers and their answers per tag on a latitude-longitude grid."""
    geo = user_location_geo_of(spark, root).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    step = F.lit(float(cell_deg))
    return (geo.groupBy("tags_distinct",
                        (F.floor(F.col("latitude") / step) * step).cast("double").alias("cell_lat"),
                        (F.floor(F.col("longitude") / step) * step).cast("double").alias("cell_lon"))
            .agg(F.countDistinct("user_id").alias("experts"),
                 F.sum("total_count").cast("bigint").alias("answers")))


EXPERT_GRID_DENSITY_SQL = f"""
SELECT tags_distinct, CAST(floor(latitude / 1.0) * 1.0 AS DOUBLE) AS cell_lat,
       CAST(floor(longitude / 1.0) * 1.0 AS DOUBLE) AS cell_lon,
       CAST(count(DISTINCT user_id) AS BIGINT) AS experts, CAST(sum(total_count) AS BIGINT) AS answers
FROM ({USER_LOCATION_GEO_SQL}) g WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3
"""


def experts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Located answerers and their answers per tag and country of the gazetteer match."""
    places = read_table(spark, root, "places", ["place_key", "country"])
    users = located_users_of(spark, root).select(
        "user_id", lookup_key("user_location").alias("place_key"))
    with_country = lookup_join(users, places, "place_key")
    counts = user_tag_counts_of(spark, root)
    joined = with_country.join(counts, with_country["user_id"] == counts["post_ans_user_id"])
    return (joined.groupBy("tags_distinct", "country")
            .agg(F.countDistinct("user_id").alias("experts"),
                 F.sum("total_count").cast("bigint").alias("answers")))


EXPERTS_BY_COUNTRY_SQL = f"""
WITH u AS (SELECT user_id, lower(trim(user_location, ' ')) AS k FROM ({LOCATED_USERS_SQL}) x)
SELECT c.tags_distinct, p.country, CAST(count(DISTINCT u.user_id) AS BIGINT) AS experts,
       CAST(sum(c.total_count) AS BIGINT) AS answers
FROM u JOIN places p ON p.place_key = u.k
JOIN ({USER_TAG_COUNTS_SQL}) c ON c.post_ans_user_id = u.user_id
GROUP BY 1, 2
"""


def reputation_size_mix_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """How each tag's located answerers spread over the map's reputation size buckets."""
    return (user_location_geo_of(spark, root)
            .groupBy("tags_distinct", reputation_size("user_reputation").alias("size"))
            .agg(F.countDistinct("user_id").alias("users")))


REPUTATION_SIZE_MIX_BY_TAG_SQL = f"""
SELECT tags_distinct,
       CAST(CASE WHEN user_reputation BETWEEN 1 AND 100 THEN 1
                 WHEN user_reputation BETWEEN 101 AND 1000 THEN 2
                 WHEN user_reputation BETWEEN 1001 AND 10000 THEN 3
                 WHEN user_reputation BETWEEN 10001 AND 30000 THEN 4
                 WHEN user_reputation BETWEEN 30001 AND 60000 THEN 5
                 WHEN user_reputation BETWEEN 60001 AND 100000 THEN 6
                 WHEN user_reputation BETWEEN 100001 AND 300000 THEN 7
                 WHEN user_reputation BETWEEN 300001 AND 600000 THEN 8
                 WHEN user_reputation BETWEEN 600001 AND 1000000 THEN 9
                 ELSE 10 END AS INTEGER) AS size,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({USER_LOCATION_GEO_SQL}) g GROUP BY 1, 2
"""


def approx_reputation_quantiles_by_tag(spark: SparkSession, root: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of answerer reputation per tag.

    Each tag keeps a mergeable quantile sketch whose rank error is about 1/``accuracy`` of its
    row count, built map-side and merged after the shuffle, so a very large tag never needs its
    values sorted in one place.
    """
    geo = user_location_geo_of(spark, root).where(F.col("user_reputation").isNotNull())
    q = F.percentile_approx("user_reputation", [0.5, 0.9, 0.99], accuracy)
    return (geo.groupBy("tags_distinct")
            .agg(F.count(F.lit(1)).alias("users"), q.alias("q"))
            .select("tags_distinct", "users", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_answerers_per_tag(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct answerers per tag from a HyperLogLog++ sketch per tag, fed by the answers."""
    answers = P.answers_with_question(_posts(spark, root)).select(
        "owner_user_id", F.explode(split_tags("q_tags")).alias("tags_distinct"))
    return (answers.groupBy("tags_distinct")
            .agg(F.approx_count_distinct("owner_user_id", rsd).cast("double").alias("answerers")))


SIMILAR_TAGS_BY_ANSWERERS_SQL = f"""
WITH c AS (SELECT post_ans_user_id AS u, tags_distinct AS t FROM ({USER_TAG_COUNTS_SQL}) x),
n AS (SELECT t, count(*) AS n FROM c GROUP BY t HAVING count(*) >= 20),
e AS (SELECT c.u, c.t, n.n FROM c JOIN n ON c.t = n.t),
s AS (SELECT a.t AS tag_a, b.t AS tag_b, count(*) AS shared, any_value(a.n) AS na, any_value(b.n) AS nb
      FROM e a JOIN e b ON a.u = b.u AND a.t < b.t GROUP BY a.t, b.t)
SELECT tag_a, tag_b, CAST(shared AS BIGINT) AS shared, shared / (na + nb - shared) AS jaccard
FROM s WHERE shared / (na + nb - shared) >= 0.1
"""


def similar_tags_by_answerers(spark: SparkSession, root: str, min_answerers: int = 20,
                              min_jaccard: float = 0.1) -> DataFrame:
    """Pairs of tags whose answerer sets overlap with Jaccard similarity >= ``min_jaccard``,
    among tags with at least ``min_answerers`` answerers: ``tag_a < tag_b``, shared, jaccard."""
    counts = user_tag_counts_of(spark, root)
    pairs = jaccard_pairs(counts, "tags_distinct", "post_ans_user_id", min_jaccard, min_answerers)
    return pairs.select(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), "shared", "jaccard")


TAG_EXPERT_SUMMARY_SQL = f"""
WITH c AS ({USER_TAG_COUNTS_SQL}),
g AS ({USER_LOCATION_GEO_SQL})
SELECT c.tags_distinct, CAST(count(*) AS BIGINT) AS answerers,
       CAST(sum(c.total_count) AS BIGINT) AS answers,
       CAST(count(g.user_id) AS BIGINT) AS located,
       CAST(count(g.latitude) AS BIGINT) AS geocoded,
       CAST(coalesce(sum(CASE WHEN g.latitude IS NOT NULL THEN c.total_count END), 0) AS BIGINT)
         AS geocoded_answers,
       count(g.latitude) / count(*) AS geocoded_share
FROM c LEFT JOIN g ON g.user_id = c.post_ans_user_id AND g.tags_distinct = c.tags_distinct
GROUP BY c.tags_distinct
"""


def tag_expert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, how much of its answering community the expert map can show.

    ``answerers`` and ``answers`` count every answerer of the tag; ``located`` those with a
    usable location that the geocoding service answered, ``geocoded`` those with a point, and
    ``geocoded_answers`` their answers. Both sides are grouped by (user, tag) already, so
    the left join is on a unique key.
    """
    counts = user_tag_counts_of(spark, root)
    geo = user_location_geo_of(spark, root).select(
        F.col("user_id").alias("post_ans_user_id"), "tags_distinct", "latitude")
    joined = counts.join(geo.withColumn("on_map", F.lit(True)),
                         ["post_ans_user_id", "tags_distinct"], "left")
    has_point = F.col("latitude").isNotNull()
    return (joined.groupBy("tags_distinct")
            .agg(F.count(F.lit(1)).alias("answerers"),
                 F.sum("total_count").cast("bigint").alias("answers"),
                 F.count("on_map").alias("located"),
                 F.count(F.when(has_point, 1)).alias("geocoded"),
                 F.coalesce(F.sum(F.when(has_point, F.col("total_count"))), F.lit(0))
                 .cast("bigint").alias("geocoded_answers"))
            .withColumn("geocoded_share", F.col("geocoded") / F.col("answerers")))


def similar_experts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each located answerer the ``k`` others with the most similar answers per tag.

    Similarity is the cosine of the answer counts per tag. It is exact for each pair returned; a few similar users may be missed.
    """
    counts = user_location_geo_of(spark, root).select(
        "user_id", F.col("tags_distinct").alias("feature"), F.col("total_count").alias("n"))
    return similar_users(counts, k)
