"""Plan checks: the jobs stay inside the JVM and count with grouped aggregates."""

import contextlib
import io

import pytest

from answerscope.plans import answers, experts, locations, trends

BATCH_JOBS = {
    **{n: getattr(trends, n) for n in ["question_tag_rows", "tag_year_totals", "tag_trend",
                                       "tag_options", "tag_catalog", "tag_share_by_year",
                                       "tag_rank_by_year", "tag_year_growth", "tag_pair_counts",
                                       "tag_spelling_variants", "unanswered_questions_by_tag"]},
    **{n: getattr(experts, n) for n in ["answer_question_tags", "user_location_geo_of",
                                        "expert_points", "answer_count_size", "experts_for_tag_set",
                                        "top_experts_per_tag", "expert_grid_density",
                                        "experts_by_country", "reputation_size_mix_by_tag",
                                        "approx_reputation_quantiles_by_tag",
                                        "approx_distinct_answerers_per_tag", "tag_expert_summary"]},
    **{n: getattr(locations, n) for n in ["located_users_of", "numeric_location_filter",
                                          "location_lookup_keys", "geocode_locations",
                                          "settled_replies_of", "union_geocoded_batches",
                                          "resume_geocoding", "geocode_batch_report",
                                          "location_quality_report", "users_with_coordinates",
                                          "reverse_geocode_places"]},
    **{n: getattr(answers, n) for n in ["accepted_answer_share", "user_tag_scores",
                                        "answers_by_tag_month", "answers_per_question_histogram",
                                        "user_answer_span", "new_answerers_by_tag_month",
                                        "duplicate_post_report", "user_top_tags",
                                        "approx_top_tags_per_year"]},
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_in_plan(spark, small, name):
    plan = plan_text(BATCH_JOBS[name](spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("job", [trends.question_tags_year, experts.user_tag_counts_of])
def test_counts_are_grouped_not_windowed(spark, small, job):
    kwargs = {"publish": False} if job is trends.question_tags_year else {}
    plan = plan_text(job(spark, small, **kwargs))
    assert "Window" not in plan and "HashAggregate" in plan


def test_scans_are_pruned_and_filtered(spark, small):
    plan = plan_text(experts.expert_points(spark, small))
    assert "PushedFilters: [IsNotNull(post_type_id), EqualTo(post_type_id,2)" in plan
    assert "ReadSchema: struct<post_id:bigint,post_type_id:bigint,tags:string>" in plan
    assert "body" not in plan and "about_me" not in plan


def test_questions_without_the_tag_are_dropped_before_any_shuffle(spark):
    from pyspark.sql import functions as F

    from answerscope.operators import posts as P
    # Made-up posts: the tag as a part of another, listed twice, alone, in other case; no tags; an answer.
    rows = [(1, 1, "<c++><java>"), (2, 1, "<c>"), (3, 1, "<c++><c++>"), (4, 1, ""), (5, 1, None), (6, 1, "<C++>"), (7, 2, None)]
    posts = spark.createDataFrame(rows, "post_id long, post_type_id int, tags string").withColumn(
        "creation_date", F.lit("2020-01-01").cast("timestamp_ntz"))

    def kept(tags):
        return sorted(r.post_id for r in P.only_tagged(posts, tags).collect())

    assert kept(["c++"]) == [1, 3, 7]
    assert kept(["c", ""]) == [2, 4, 7]
    assert kept([None]) == kept([]) == [7]
    counts = P.question_tags_year(P.only_tagged(posts, ["c++"])).where("tags_distinct = 'c++'")
    assert [r.total_count for r in counts.collect()] == [3]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("arrays_overlap") > plan.rindex("Aggregate")
