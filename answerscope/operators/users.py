"""Users and their free-text locations.

Copies in the users dump repeat a whole row, so one row per ``user_id`` is exact. The location
stays exactly as typed: trimming only feeds the usability test and the geocoding key, so case
and padding variants remain different locations everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.locations import WORD_START, is_located, rejection_reason, trim_spaces
from answerscope.operators.posts import drop_copies

# The eight user columns of the expert map, as (output name, members column).
USER_COLUMNS = [
    ("user_id", "user_id"),
    ("creation_date", "creation_date"),
    ("user_location", "location"),
    ("user_reputation", "reputation"),
    ("views", "views"),
    ("upvotes", "up_votes"),
    ("downvotes", "down_votes"),
    ("website_url", "website_url"),
]
USER_OUTPUT = [name for name, _ in USER_COLUMNS]
MEMBER_INPUT = [source for _, source in USER_COLUMNS]


def project_users(members: DataFrame) -> DataFrame:
    """The eight user columns under their expert-map names."""
    return members.select(*[F.col(src).alias(name) for name, src in USER_COLUMNS])


def located_users(members: DataFrame) -> DataFrame:
    """Distinct users whose location is usable, with the eight user columns."""
    located = members.select(*MEMBER_INPUT).where(is_located("location"))
    return project_users(drop_copies(located, "user_id"))


def location_rejects(members: DataFrame) -> DataFrame:
    """Distinct users whose location is unusable: ``user_id, user_location, reason``."""
    tagged = (members.select("user_id", "location")
              .withColumn("reason", rejection_reason("location"))
              .where(F.col("reason").isNotNull()))
    return drop_copies(tagged, "user_id").select(
        "user_id", F.col("location").alias("user_location"), "reason")


def distinct_locations(users: DataFrame) -> DataFrame:
    """One row per raw location string of ``users``."""
    return users.select("user_location").distinct()


def filter_special_locations(users: DataFrame, keep_special: bool = False) -> DataFrame:
    """Users whose trimmed location starts with a letter, number or underscore, or with
    ``keep_special`` the others (null, blank and symbol-led locations)."""
    word_led = F.coalesce(trim_spaces("user_location").rlike(WORD_START), F.lit(False))
    return users.where(~word_led if keep_special else word_led)
