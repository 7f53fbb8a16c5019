"""Estimated distinct answerers of several spans against exact counts."""

import pytest

from answerscope.plans import answerer_counts as A
from conftest import duck

EXACT_SQL = """
WITH a AS (SELECT DISTINCT post_id, parent_id, owner_user_id, creation_date FROM posts
           WHERE post_type_id = 2 AND owner_user_id IS NOT NULL AND creation_date IS NOT NULL),
q AS (SELECT DISTINCT post_id, tags FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL),
t AS (SELECT owner_user_id, strftime(creation_date, '%Y-%m') AS month,
             unnest(string_split(replace(replace(replace(tags, '><', ','), '<', ''), '>', ''), ',')) AS tag
      FROM a JOIN q ON q.post_id = a.parent_id)
SELECT tag, count(DISTINCT owner_user_id) AS n FROM t WHERE month BETWEEN '{}' AND '{}' GROUP BY tag
"""


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_every_span_from_the_stored_summaries(spark, request, tmp_path, scale):
    root, stored = request.getfixturevalue(scale), str(tmp_path / "summaries")
    A.store_answerer_summaries(spark, root, stored)
    for span in [("2019-01", "2019-12"), ("2008-01", "2020-12"), ("2018-11", "2019-02"), ("2015-06", "2015-06"), ("1999-01", "1999-12")]:
        found = A.distinct_answerers_in_period(spark, "no such folder", *span, summaries_dir=stored)
        exact = dict(duck(root, EXACT_SQL.format(*span)).itertuples(index=False))
        assert {r.tags_distinct: r.answerers for r in found.collect()} == {tag: pytest.approx(n, rel=0.05) for tag, n in exact.items()}
