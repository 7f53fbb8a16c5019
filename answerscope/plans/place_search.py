"""Places for the locations that an exact gazetteer match leaves without coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscope.operators.place_match import mentioned_places, misspelt_places
from answerscope.operators.users import distinct_locations
from answerscope.plans.locations import LOCATED_USERS_SQL, located_users_of
from answerscope.sources.tables import read_table

PLACE_FREE_TEXT_LOCATIONS_SQL = f"""
WITH l AS (SELECT DISTINCT user_location FROM ({LOCATED_USERS_SQL}) u),
lw AS (SELECT user_location, ' ' || array_to_string(list_transform(
         regexp_extract_all(user_location, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: lower(w)), ' ') || ' ' AS words FROM l),
pw AS (SELECT place_key, latitude, longitude, list_transform(
         regexp_extract_all(place_key, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda w: lower(w)) AS words FROM places),
b AS (SELECT user_location, arg_min(struct_pack(place_key := place_key, latitude := latitude, longitude := longitude),
                                    (-len(pw.words), place_key)) AS place
      FROM lw JOIN pw ON len(pw.words) > 0 AND contains(lw.words, ' ' || array_to_string(pw.words, ' ') || ' ')
      GROUP BY user_location)
SELECT l.user_location, b.place.place_key AS place_key, b.place.latitude AS latitude, b.place.longitude AS longitude
FROM l LEFT JOIN b ON b.user_location = l.user_location
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (distinct_locations(located_users_of(spark, root)),
            read_table(spark, root, "places", ["place_key", "latitude", "longitude"]))


def place_free_text_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw location with the gazetteer place that it mentions, such as ``Near Rome, Italy (GMT+2)``.

    The place whose key has the most words counts; a location that mentions none keeps nulls. Case and
    the characters between words do not matter.
    """
    return mentioned_places(*_tables(spark, root))


def correct_location_spellings(spark: SparkSession, root: str) -> DataFrame:
    """For each location that no place matches, every place that it misses by one typing error."""
    return misspelt_places(*_tables(spark, root))
