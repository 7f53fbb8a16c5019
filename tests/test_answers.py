import pytest

from answerscope.plans import answers as A
from conftest import assert_same_rows, duck

CASES = [
    (A.accepted_answer_share, A.ACCEPTED_ANSWER_SHARE_SQL),
    (A.user_tag_scores, A.USER_TAG_SCORES_SQL),
    (A.answers_by_tag_month, A.ANSWERS_BY_TAG_MONTH_SQL),
    (A.answers_per_question_histogram, A.ANSWERS_PER_QUESTION_HISTOGRAM_SQL),
    (A.user_answer_span, A.USER_ANSWER_SPAN_SQL),
    (A.new_answerers_by_tag_month, A.NEW_ANSWERERS_BY_TAG_MONTH_SQL),
    (A.first_answer_delay_by_tag, A.FIRST_ANSWER_DELAY_BY_TAG_SQL),
    (A.orphan_answers, A.ORPHAN_ANSWERS_SQL),
    (A.duplicate_post_report, A.DUPLICATE_POST_REPORT_SQL),
    (A.user_top_tags, A.USER_TOP_TAGS_SQL),
    (A.approx_top_tags_per_year, A.APPROX_TOP_TAGS_PER_YEAR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, fn, sql):
    assert_same_rows(fn(spark, small), duck(small, sql))


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd, sql))


def test_histogram_sums_to_distinct_questions(spark, small):
    got = A.answers_per_question_histogram(spark, small).toPandas()
    n = duck(small, "SELECT count(DISTINCT post_id) AS n FROM posts WHERE post_type_id = 1").n[0]
    assert got.questions.sum() == n
