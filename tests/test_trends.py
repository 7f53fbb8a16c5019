import pytest

from answerscope.plans import trends as TR
from conftest import assert_same_rows, duck

CASES = [
    (TR.question_tags_year, {"publish": False}, TR.QUESTION_TAGS_YEAR_SQL),
    (TR.question_tag_rows, {}, TR.QUESTION_TAG_ROWS_SQL),
    (TR.tag_year_totals, {}, TR.TAG_YEAR_TOTALS_SQL),
    (TR.tag_catalog, {}, TR.TAG_CATALOG_SQL),
    (TR.tag_share_by_year, {}, TR.TAG_SHARE_BY_YEAR_SQL),
    (TR.tag_rank_by_year, {}, TR.TAG_RANK_BY_YEAR_SQL),
    (TR.tag_year_growth, {}, TR.TAG_YEAR_GROWTH_SQL),
    (TR.tag_pair_counts, {}, TR.TAG_PAIR_COUNTS_SQL),
    (TR.unanswered_questions_by_tag, {}, TR.UNANSWERED_QUESTIONS_BY_TAG_SQL),
    (TR.tag_spelling_variants, {}, TR.TAG_SPELLING_VARIANTS_SQL),
    (TR.tag_options, {}, TR.TAG_OPTIONS_SQL),
]


@pytest.mark.parametrize("fn,kwargs,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, fn, kwargs, sql):
    assert_same_rows(fn(spark, small, **kwargs), duck(small, sql))


def test_tag_trend_is_ordered_with_null_year_last(spark, small):
    got = TR.tag_trend(spark, small)
    assert_same_rows(got, duck(small, TR.TAG_TREND_SQL), ordered=True)


def test_tag_trend_treats_tag_as_data(spark, small):
    assert TR.tag_trend(spark, small, "x' or '1'='1").count() == 0
    assert TR.tag_trend(spark, small, None).count() == 0
    assert TR.tag_trend(spark, small, "pyth.n").count() == 0


def test_published_table_replaced_whole(spark, small):
    first = TR.question_tags_year(spark, small).count()
    second = TR.question_tags_year(spark, small).count()
    assert first == second == spark.table("question_tags_year").count()


def test_tag_options_respects_allowlist_spelling(spark, small):
    values = {r.value for r in TR.tag_options(spark, small).collect()}
    assert "nginx" not in values
    assert values <= set(TR.DEFAULT_TAG_ALLOWLIST)
    assert "python" in values


def test_spelling_variants_groups_have_two_spellings(spark, small):
    df = TR.tag_spelling_variants(spark, small).toPandas()
    assert (df.groupby("canonical").tag.nunique() >= 2).all()


def test_canonical_tag_trims_unicode_white_space(spark):
    from answerscope.functions.tags import canonical_tag
    # Made-up tag spellings padded with assorted Unicode white space.
    rows = ["\u3000Python\u00a0", "\tpython\n", "py thon", "\u0085PYTHON", "python\u200b"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r.c for r in df.select(canonical_tag("t").alias("c")).collect()]
    assert got == ["python", "python", "py thon", "python", "python\u200b"]


def test_publish_is_not_shadowed_by_a_temp_view(spark, small):
    spark.range(3).createOrReplaceTempView("question_tags_year")
    try:
        first = TR.question_tags_year(spark, small).count()
        second = TR.question_tags_year(spark, small).count()
    finally:
        spark.catalog.dropTempView("question_tags_year")
    assert first == second == len(duck(small, TR.QUESTION_TAGS_YEAR_SQL))


@pytest.mark.parametrize("fn,kwargs,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, kwargs, sql):
    assert_same_rows(fn(spark, odd, **kwargs), duck(odd, sql))
