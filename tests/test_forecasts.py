"""Forecasts against last year's questions, and what they may know."""

import pytest

from answerscope.plans import forecasts
from answerscope.plans.trends import QUESTION_TAGS_YEAR_SQL
from conftest import duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_holdout_error_beats_repeating_last_year(spark, request, scale):
    root = request.getfixturevalue(scale)
    monthly = duck(root, QUESTION_TAGS_YEAR_SQL).dropna(subset=["year"])
    counts = {(r.tags_distinct, int(r.year * 12 + r.month - 1)): r.total_count for r in monthly.itertuples()}
    last, tags = max(at for _, at in counts), {tag for tag, _ in counts}
    found = forecasts.forecast_tag_questions(spark, root).toPandas()
    at = found.year * 12 + found.month - 1
    assert set(zip(found.tags_distinct, at)) == {(tag, last + i) for tag in tags for i in range(-11, 13)}
    assert len(found) == 24 * len(tags) and (found.forecast >= 0).all() and (found.holdout == (at <= last)).all()
    before = monthly[monthly.year * 12 + monthly.month - 1 <= last - 12].groupby("tags_distinct").total_count.sum()
    error = naive = 0
    for tag, month, row in zip(found.tags_distinct, at, found.itertuples()):
        assert (counts.get((tag, month), 0) == row.actual) if row.holdout else row.actual != row.actual
        if row.holdout and before.get(tag, 0) >= 100:
            error += abs(row.forecast - row.actual)
            naive += abs(counts.get((tag, month - 12), 0) - row.actual)
    assert 0 < error <= 0.9 * naive


def _forecasts(spark, counts):
    rows = [("a", at // 12, at % 12 + 1, n) for at, n in counts.items()] + [("a", None, None, 50)]
    monthly = spark.createDataFrame(rows, "tags_distinct string, year int, month int, total_count long")
    return {(r.holdout, r.year * 12 + r.month - 1): r.forecast for r in forecasts.forecast_monthly(monthly).collect()}


def test_holdout_forecasts_know_nothing_of_the_holdout(spark):
    start = 2015 * 12
    counts = {start + i: 100 for i in range(60)}
    steady, other = _forecasts(spark, counts), _forecasts(spark, {at: n if at < start + 48 else 7 * n for at, n in counts.items()})
    assert all(forecast == pytest.approx(100) for forecast in steady.values())
    assert all(other[key] == steady[key] for key in steady if key[0]) and all(other[key] > 150 for key in steady if not key[0])


def test_seasons_come_back(spark):
    start = 2010 * 12
    found = _forecasts(spark, {start + i: 5000 if i % 12 == 3 else 1000 for i in range(72)})
    assert all((forecast > 3000) == (at % 12 == 3) for (_, at), forecast in found.items())


def test_no_questions_no_forecast(spark):
    monthly = spark.createDataFrame([], "tags_distinct string, year int, month int, total_count long")
    assert forecasts.forecast_monthly(monthly).count() == 0
