"""Suggested answerers against SQL that scores every user for every question."""

import pytest

from answerscope.plans import suggestions as S
from conftest import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(S.suggest_answerers(spark, root), duck(root, S.SUGGEST_ANSWERERS_SQL))


def test_sum_of_small_shares_beats_one_large_share(spark):
    # User 1 leads under each tag alone, user 9 over both.
    shares = [(1, "a", .30), (2, "b", .30), (9, "a", .25), (9, "b", .25)] + [(20 + i, tag, .01) for i in range(40) for tag in "ab"]
    sets = spark.createDataFrame([(["a", "b"],), (["a"],), (["none"],)], "tags array<string>")
    found = {tuple(r.tags): [tuple(user) for user in r.best] for r in S.best_for_tags(
        sets, spark.createDataFrame(shares, "user_id long, tag string, share double"), 2).collect()}
    assert found == {("a", "b"): [(1, 9, .5), (2, 1, .3)], ("a",): [(1, 1, .3), (2, 9, .25)]}


def test_users_of_a_tag_in_parts(spark, monkeypatch):
    monkeypatch.setattr(S, "HOLDERS", 7)
    shares = [(user, tag, (user * prime % 97 + 1) / 10_000) for tag, prime in (("a", 31), ("b", 53), ("c", 71)) for user in range(90) if user * prime % 3]
    sets = [["a"], ["a", "b"], ["b", "c"], ["a", "b", "c"]]
    found = {tuple(r.tags): [(user.user_id, user.score) for user in r.best] for r in S.best_for_tags(
        spark.createDataFrame([(tags,) for tags in sets], "tags array<string>"),
        spark.createDataFrame(shares, "user_id long, tag string, share double"), 5).collect()}
    for tags in sets:
        sums = {user: round(sum(share for one, tag, share in shares if one == user and tag in tags), 12) for user in range(90)}
        assert found[tuple(tags)] == sorted(sums.items(), key=lambda user: (-user[1], user[0]))[:5]
