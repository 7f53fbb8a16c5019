"""Single operators on small made-up rows, including odd ones."""

import contextlib
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from answerscope.functions.locations import is_located, is_numeric_location, lookup_key, rejection_reason
from answerscope.functions.markers import answer_count_size, hover_label, reputation_size
from answerscope.functions.tags import split_tags
from answerscope.operators import posts as P
from answerscope.operators.users import filter_special_locations
from answerscope.sources.tables import read_table


def test_split_tags_cases(spark):
    df = spark.createDataFrame([("<c#><.net>",), ("<a><a>",), ("<a,b>",), ("plain",), ("",), (None,), ("<a><>",)], "t string")
    got = [r.s for r in df.select(split_tags("t").alias("s")).collect()]
    assert got == [["c#", ".net"], ["a", "a"], ["a", "b"], ["plain"], [""], None, ["a", ""]]


def test_reputation_sizes_and_labels(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (100,), (101,), (1000000,), (1000001,), (-5,)], "r long")
    assert [r.s for r in df.select(reputation_size("r").alias("s")).collect()] == [10, 10, 1, 1, 2, 9, 10, 10]
    row = spark.createDataFrame([(7, None, None)], "u long, l string, r long").select(
        hover_label("u", "l", "r").alias("x")).first()
    assert row.x == "UserId: 7 <br>Location: null <br>Reputation: null"
    sizes = spark.createDataFrame([(199,), (99,), (None,)], "c long").select(answer_count_size("c").alias("s"))
    assert [r.s for r in sizes.collect()] == [1, 0, None]


def test_location_rules(spark):
    rows = ["Paris", "Île", "12345", "_x", "#home", "(remote)", "\tab", "  ", None, " X ", "北京", "71.04"]
    df = spark.createDataFrame([(r,) for r in rows], "l string")
    got = df.select(is_located("l").alias("ok"), rejection_reason("l").alias("why")).collect()
    assert [r.ok for r in got] == [True, True, True, True, False, False, False, False, False, False, True, True]
    assert [r.why for r in got][4:10] == ["special", "special", "special", "short", "missing", "short"]
    nums = spark.createDataFrame([(v,) for v in ["94107", "-12.50", ".5", "12a", "1.", "+3", "10 Main"]], "l string")
    assert [r.n for r in nums.select(is_numeric_location("l").alias("n")).collect()] == [True, True, True, False, False, False, False]
    assert spark.createDataFrame([(" İSTANBUL ",)], "l string").select(lookup_key("l")).first()[0] == " İSTANBUL ".strip(" ").lower()


def test_special_filter_keeps_one_side(spark):
    df = spark.createDataFrame([(1, "Paris"), (2, "#home"), (3, None), (4, "  ")], "user_id long, user_location string")
    assert [r.user_id for r in filter_special_locations(df).collect()] == [1]
    assert sorted(r.user_id for r in filter_special_locations(df, keep_special=True).collect()) == [2, 3, 4]


def test_grouped_counts_equal_window_then_distinct(spark, small):
    posts = read_table(spark, small, "posts", ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags"])
    rows = P.answer_question_tags(posts).select(
        "post_ans_id", "post_ans_user_id", F.explode(split_tags("post_tags")).alias("tags_distinct"))
    w = Window.partitionBy("post_ans_user_id", "tags_distinct")
    windowed = (rows.select("post_ans_user_id", "tags_distinct", F.count("post_ans_id").over(w).alias("total_count"))
                .distinct())
    grouped = P.user_tag_counts(posts)
    assert windowed.exceptAll(grouped).count() == 0 and grouped.exceptAll(windowed).count() == 0
    assert grouped.agg(F.sum("total_count")).first()[0] == rows.count()


def test_plans_keep_python_out_of_counts(spark, small):
    posts = read_table(spark, small, "posts", ["post_id", "post_type_id", "parent_id", "owner_user_id", "tags"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        P.user_tag_counts(posts).explain()
    plan = out.getvalue()
    assert "Window" not in plan and "Python" not in plan
