"""Find gazetteer places in location texts that are more, or slightly other, than a place key.

Both searches are equi-joins: on runs of words, and on texts with one character left out. No text is
ever paired with a place it has nothing in common with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.locations import lookup_key, words
from answerscope.operators.broadcast import broadcast_if_bounded, lookup_join


def _run(text_words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(text_words, start, length), " ")


def mentioned_places(locations: DataFrame, places: DataFrame) -> DataFrame:
    """``user_location, place_key, latitude, longitude``: the place with the most words that each location mentions.

    A place is mentioned when the words of its key stand next to each other in the location. Of keys
    with equally many words the smaller counts. Locations that mention none keep nulls.
    """
    keyed = (places.select("place_key", "latitude", "longitude", words("place_key").alias("words"))
             .withColumn("n_words", F.size("words")).where("n_words > 0"))
    phrases = keyed.groupBy(F.array_join("words", " ").alias("phrase")).agg(
        F.min(F.struct((-F.col("n_words")).alias("order"), "place_key", "latitude", "longitude")).alias("place"))
    lengths = [row[0] for row in keyed.select("n_words").distinct().collect()]
    # Each word starts one run of every length that a place key has.
    runs = (locations.select("user_location", words("user_location").alias("words"))
            .select("user_location", "words", F.posexplode_outer("words").alias("at", "word"))
            .select("user_location", "words", "at", F.explode_outer(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n_words"))
            .select("user_location", F.when(F.col("at") + F.col("n_words") <= F.size("words"),
                                            _run(F.col("words"), F.col("at") + 1, F.col("n_words"))).alias("phrase")))
    return (lookup_join(runs, phrases, "phrase", "left").groupBy("user_location").agg(F.min("place").alias("place"))
            .select("user_location", "place.place_key", "place.latitude", "place.longitude"))


def _with_one_left_out(texts: DataFrame, text: str, at: str, character: str) -> DataFrame:
    """Every text with each of its characters left out in turn, and once whole (``at`` is null)."""
    place = F.col(at)
    return (texts.withColumn(at, F.explode(F.sequence(F.lit(0), F.length(text))))
            .withColumn("rest", F.when(place == 0, F.col(text)).otherwise(
                F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))))
            .withColumn(character, F.when(place > 0, F.substring(text, place, F.lit(1))))
            .withColumn(at, F.when(place > 0, place)))


def misspelt_places(locations: DataFrame, places: DataFrame) -> DataFrame:
    """``user_location, place_key, latitude, longitude`` for each place whose key is one typing error away
    from the lookup key of a location that no place matches.

    An error is a character too many, missing or replaced, or two neighbours swapped. Two texts one error
    apart are equal once a character is left out of one or both: the same place with another character is a replacement,
    neighbouring places with the same character are a swap.
    """
    longest = places.agg(F.max(F.length("place_key"))).first()[0] or 0
    keyed = locations.withColumn("key", lookup_key("user_location")).join(
        places.select(F.col("place_key").alias("key")), "key", "left_anti")
    # A longer text cannot come within one error of any key.
    typed = _with_one_left_out(keyed.select("key").where(F.length("key") <= longest + 1).distinct(), "key", "typed_at", "typed")
    meant = broadcast_if_bounded(_with_one_left_out(places.select("place_key"), "place_key", "meant_at", "meant"))
    one_whole = F.col("typed_at").isNull() | F.col("meant_at").isNull()
    replaced = F.col("typed_at") == F.col("meant_at")
    swapped = (F.abs(F.col("typed_at") - F.col("meant_at")) == 1) & (F.col("typed") == F.col("meant"))
    pairs = typed.join(meant, "rest").where(one_whole | replaced | swapped).select("key", "place_key").distinct()
    found = lookup_join(pairs, places.select("place_key", "latitude", "longitude"), "place_key")
    return keyed.join(found, "key").select("user_location", "place_key", "latitude", "longitude")
