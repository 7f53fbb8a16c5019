import math

import pytest

from answerscope.plans import experts as E
from conftest import assert_same_rows, duck

CASES = [
    (E.answer_question_tags, E.ANSWER_QUESTION_TAGS_SQL),
    (E.user_tag_counts, E.USER_TAG_COUNTS_SQL),
    (E.user_location_geo, E.USER_LOCATION_GEO_SQL),
    (E.expert_points, E.EXPERT_POINTS_SQL),
    (E.answer_count_size, E.ANSWER_COUNT_SIZE_SQL),
    (E.experts_for_tag_set, E.EXPERTS_FOR_TAG_SET_SQL),
    (E.top_experts_per_tag, E.TOP_EXPERTS_PER_TAG_SQL),
    (E.expert_grid_density, E.EXPERT_GRID_DENSITY_SQL),
    (E.experts_by_country, E.EXPERTS_BY_COUNTRY_SQL),
    (E.reputation_size_mix_by_tag, E.REPUTATION_SIZE_MIX_BY_TAG_SQL),
    (E.tag_expert_summary, E.TAG_EXPERT_SUMMARY_SQL),
    (E.experts_near_point, E.EXPERTS_NEAR_POINT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, fn, sql):
    assert_same_rows(fn(spark, small), duck(small, sql))


def test_expert_points_absent_tag_gives_no_rows(spark, small):
    assert E.expert_points(spark, small, "x' or '1'='1").count() == 0
    assert E.experts_for_tag_set(spark, small, []).count() == 0


def test_sample_is_seeded_subset_within_bound(spark, small):
    full = E.expert_points(spark, small).toPandas()
    a = E.sample_expert_points(spark, small, fraction=0.3, seed=5).toPandas()
    b = E.sample_expert_points(spark, small, fraction=0.3, seed=5).toPandas()
    assert sorted(a.user_id) == sorted(b.user_id)
    assert set(a.user_id) <= set(full.user_id)
    n = len(full)
    assert abs(len(a) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)


def test_near_point_matches_brute_force(spark, small):
    geo = E.user_location_geo_of(spark, small).where("tags_distinct = 'python' AND latitude IS NOT NULL")
    first = geo.orderBy("user_id").first()
    got = E.experts_near_point(spark, small, lat=first.latitude, lon=first.longitude, radius_km=500)
    rows = geo.toPandas()
    def dist(r):
        p1, p2 = math.radians(first.latitude), math.radians(r.latitude)
        dl = math.radians(r.longitude - first.longitude)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, a)))
    want = {r.user_id for r in rows.itertuples() if dist(r) <= 500}
    assert {r.user_id for r in got.collect()} == want


def test_approx_quantiles_within_rank_error(spark, small):
    got = E.approx_reputation_quantiles_by_tag(spark, small).toPandas().set_index("tags_distinct")
    geo = E.user_location_geo_of(spark, small).where("user_reputation IS NOT NULL").toPandas()
    for tag, grp in geo.groupby("tags_distinct"):
        vals = sorted(grp.user_reputation)
        n = len(vals)
        assert got.loc[tag, "users"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got.loc[tag, col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_approx_distinct_within_five_percent(spark, small):
    got = E.approx_distinct_answerers_per_tag(spark, small).toPandas().set_index("tags_distinct")
    exact = duck(small, f"SELECT tags_distinct, count(DISTINCT post_ans_user_id) AS n FROM ({E.USER_TAG_COUNTS_SQL}) c GROUP BY 1").set_index("tags_distinct")
    assert set(got.index) == set(exact.index)
    for tag, row in exact.iterrows():
        assert abs(got.loc[tag, "answerers"] - row.n) <= 0.05 * row.n


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd, sql))


def test_default_point_is_the_busiest_location(spark, small):
    got = E.experts_near_point(spark, small).toPandas()
    geo = E.user_location_geo_of(spark, small).where(
        "tags_distinct = 'python' AND latitude IS NOT NULL").toPandas()
    users = geo.groupby(["user_location", "latitude", "longitude"]).user_id.nunique().reset_index()
    top = users.sort_values(["user_id", "user_location"], ascending=[False, True]).iloc[0]
    at_point = set(geo[geo.user_location == top.user_location].user_id)
    assert at_point and at_point <= set(got.user_id)
    assert (got.distance_km <= 100.0).all()
