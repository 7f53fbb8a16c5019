import itertools

import pytest
from answerscope.plans import experts as E
from conftest import duck


def brute(root, min_answerers, min_jaccard):
    counts = duck(root, E.USER_TAG_COUNTS_SQL)
    sets = {t: set(g.post_ans_user_id) for t, g in counts.groupby("tags_distinct")}
    sets = {t: s for t, s in sets.items() if len(s) >= min_answerers}
    out = []
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        j = shared / len(sets[a] | sets[b])
        if j >= min_jaccard:
            out.append((a, b, shared, round(j, 9)))
    return sorted(out)


@pytest.mark.parametrize("min_answerers,min_jaccard", [(20, 0.1), (2, 0.05), (1, 0.5), (3, 0.3)])
def test_similar_tags_match_brute_force(spark, small, min_answerers, min_jaccard):
    got = E.similar_tags_by_answerers(spark, small, min_answerers, min_jaccard).toPandas()
    rows = sorted((r.tag_a, r.tag_b, r.shared, round(r.jaccard, 9)) for r in got.itertuples())
    assert rows == brute(small, min_answerers, min_jaccard)


def test_similar_tags_match_sql(spark, small):
    from conftest import assert_same_rows
    assert_same_rows(E.similar_tags_by_answerers(spark, small), duck(small, E.SIMILAR_TAGS_BY_ANSWERERS_SQL))
