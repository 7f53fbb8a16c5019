"""Places found in free-text locations, against SQL and brute force."""

import random
import re
import unicodedata

import pytest

from answerscope.operators import place_match
from answerscope.plans import place_search as S
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_mentioned_places_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(S.place_free_text_locations(spark, root), duck(root, S.PLACE_FREE_TEXT_LOCATIONS_SQL))


PLACES = ["italy", "rome, italy", "new york, united states", "york, united kingdom", "rome", "a-b", "a b", "!", "ab", "são paulo, brazil"]


def _places(spark, keys=PLACES):
    return spark.createDataFrame([(key, float(i), -float(i)) for i, key in enumerate(keys)],
                                 "place_key string, latitude double, longitude double")


def test_longest_mention_counts(spark):
    expected = {
        "Born in Rome,Italy!": "rome, italy", "ROME (italy) Italy": "rome, italy", "Romeo": None, "Italy, Rome": "italy", "!": None,
        "New York - United States / York, United Kingdom": "new york, united states", "x A_B": "a b", "Near SÃO PAULO; Brazil": "são paulo, brazil"}
    locations = spark.createDataFrame([(text,) for text in expected], "user_location string")
    found = place_match.mentioned_places(locations, _places(spark)).collect()
    assert {r.user_location: r.place_key for r in found} == expected
    assert all((r.latitude is None) == (r.place_key is None) for r in found)
    nowhere = place_match.mentioned_places(locations, _places(spark).limit(0)).collect()
    assert len(nowhere) == len(expected) and all(r.place_key is None for r in nowhere)


def one_error_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return (a[i + 1:] == b[i + 1:] and len(a) == len(b) or a[i:] == b[i + 1:] or a[i + 1:] == b[i:]
            or a[i:i + 2] == b[i:i + 2][::-1] and a[i + 2:] == b[i + 2:])


def test_misspelt_places_match_brute_force(spark):
    rng = random.Random(4)
    keys = sorted({"".join(rng.choices("abcé😀 ", k=rng.randrange(1, 6))).strip(" ") for _ in range(150)} - {""})
    texts = {"".join(rng.choices("abcÉ😀 ", k=rng.randrange(7))) for _ in range(400)} | {"a" * 50_000}
    locations = spark.createDataFrame([(text,) for text in texts], "user_location string")
    found = place_match.misspelt_places(locations, _places(spark, keys))
    expected = {(text, key) for text in texts for key in keys
                if text.strip(" ").lower() not in keys and one_error_apart(text.strip(" ").lower(), key)}
    pairs = [(r.user_location, r.place_key) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected and expected
    assert place_match.misspelt_places(locations, _places(spark, keys).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_misspelt_places_of_whole_tables(spark, request, scale):
    root = request.getfixturevalue(scale)
    keys = {r.place_key for r in spark.read.parquet(f"{root}/places.parquet").select("place_key").collect()}
    texts = {r[0] for r in spark.read.parquet(f"{root}/members.parquet").select("location").distinct().collect() if r[0]}
    usable = {t for t in texts if len(t.strip(" ")) > 1 and (t.strip(" ")[0] == "_" or unicodedata.category(t.strip(" ")[0])[0] in "LN")}
    expected = {(text, key) for text in usable if text.strip(" ").lower() not in keys
                for key in keys if one_error_apart(text.strip(" ").lower(), key)}
    assert {(r.user_location, r.place_key) for r in S.correct_location_spellings(spark, root).collect()} == expected


def test_only_locations_and_places_with_common_words_meet(spark, small):
    plan = S.place_free_text_locations(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
