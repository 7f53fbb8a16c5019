"""A question holding most of all answers: the join that credits answers is split by adaptive
execution rather than run as one task, and the counts stay exact."""

import contextlib
import io

from pyspark.sql import functions as F

from answerscope.operators import posts as P
from answerscope.plans.locations import located_users_of, settled_replies_of

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_question_join_is_split_and_exact(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    try:
        # Made-up posts: question 1 draws 20,000 answers from 500 users, 99 others one each.
        questions = spark.range(1, 101).select(
            F.col("id").alias("post_id"), F.lit(1).cast("long").alias("post_type_id"),
            F.lit(None).cast("long").alias("parent_id"), F.lit(7).cast("long").alias("owner_user_id"),
            F.when(F.col("id") == 1, F.lit("<hot><x>")).otherwise(F.lit("<cold>")).alias("tags"))
        answers = spark.range(0, 20_099).select(
            (F.col("id") + 1000).alias("post_id"), F.lit(2).cast("long").alias("post_type_id"),
            F.when(F.col("id") < 20_000, F.lit(1)).otherwise(F.col("id") - 20_000 + 2)
            .cast("long").alias("parent_id"),
            (F.col("id") % 500).alias("owner_user_id"), F.lit(None).cast("string").alias("tags"))
        posts = questions.unionByName(answers).repartition(16)
        counts = P.user_tag_counts(posts)
        rows = counts.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            counts.explain()
        plan = out.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "isFinalPlan=true" in plan and "skew=true" in plan
    got = {(r.post_ans_user_id, r.tags_distinct): r.total_count for r in rows}
    assert sum(v for (u, t), v in got.items() if t == "hot") == 20_000
    assert got[(0, "hot")] == 40 and got[(0, "x")] == 40
    assert sum(v for (u, t), v in got.items() if t == "cold") == 99


def test_lookup_join_splits_hot_keys_beyond_the_bound(spark):
    from answerscope.operators.broadcast import lookup_join
    # Made-up users: a third typed one location, the rest spread; some have no location.
    users = spark.range(3000).select(
        F.col("id").alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot City"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("town "), (F.col("id") % 50).cast("string"))).alias("loc"))
    lookup = spark.range(60).select(
        F.when(F.col("id") == 0, F.lit("Hot City")).otherwise(
            F.concat(F.lit("town "), F.col("id").cast("string"))).alias("loc"),
        F.col("id").cast("double").alias("lat"))
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))

    for how in ("inner", "left"):
        want = rows(users.join(lookup, "loc", how))
        assert rows(lookup_join(users, lookup, "loc", how, max_rows=10, hot_share=0.1)) == want
        assert rows(lookup_join(users, lookup, "loc", how)) == want


def test_broadcast_bound_counts_bytes_as_well_as_rows(spark):
    from answerscope.operators.broadcast import broadcast_if_bounded, is_bounded, lookup_join
    # Made-up lookup: 100 rows, each with a 1,000-byte text, about 100 KB in all.
    wide = spark.range(100).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("text"))
    assert is_bounded(wide, max_rows=100, max_bytes=200_000)
    assert not is_bounded(wide, max_rows=99, max_bytes=200_000)
    assert not is_bounded(wide, max_rows=100, max_bytes=50_000)
    assert is_bounded(wide.where(F.lit(False)), max_rows=0, max_bytes=0)

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    big = spark.range(1000).select((F.col("id") % 100).alias("k"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(big.join(broadcast_if_bounded(wide, max_bytes=200_000), "k"))
        assert "BroadcastHashJoin" not in plan(big.join(broadcast_if_bounded(wide, max_bytes=50_000), "k"))
        # No key holds half of big's rows, so none is split out for a broadcast of its rows.
        joined = lookup_join(big, wide, "k", max_bytes=50_000, hot_share=0.5)
        assert "BroadcastHashJoin" not in plan(joined)
        assert joined.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_value_at_rank_matches_sorting_with_a_hot_group(spark, monkeypatch):
    from answerscope.operators import order_stats
    # Made-up values: group "hot" holds a third of all rows, with repeated values.
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", float((i * 37) % 101)) for i in range(3000)]
    values = spark.createDataFrame(rows, "g string, v double")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    ranks = [(g, k) for g, vs in groups.items() for k in {1, (len(vs) + 1) // 2, len(vs)}]
    targets = spark.createDataFrame(ranks, "g string, k long")
    want = sorted((g, k, sorted(groups[g])[k - 1]) for g, k in ranks)

    def got():
        return sorted((r.g, r.k, r.v) for r in order_stats.value_at_rank(values, ["g"], "v", targets).collect())

    assert got() == want
    monkeypatch.setattr(order_stats, "ROWS_PER_RANGE", 100)
    assert got() == want


def test_hot_keys_and_total_in_one_pass(spark):
    from answerscope.operators.broadcast import hot_keys_and_total
    # Made-up keys: "hot" holds a third of the rows, a tenth are null, the rest spread thin.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 10 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 200).cast("string"))).alias("key"))
    hot, total = hot_keys_and_total(df, "key", 0.05)
    assert total == 3000
    assert hot == ["hot"]
    assert hot_keys_and_total(df.where(F.lit(False)), "key", 0.05) == ([], 0)


def test_size_bound_counts_nested_and_binary_values(spark):
    from answerscope.operators.broadcast import is_bounded
    # Made-up rows: each carries a 500-element array and a 500-byte binary value.
    df = spark.range(50).select(
        "id", F.array_repeat(F.col("id"), 500).alias("ids"),
        F.repeat(F.lit("b"), 500).cast("binary").alias("blob"))
    assert not is_bounded(df, max_rows=100, max_bytes=50 * 500)
    assert is_bounded(df, max_rows=100, max_bytes=50 * 2000)


def test_lookup_is_computed_once(spark, small):
    from answerscope.operators.broadcast import lookup_join

    joined = lookup_join(located_users_of(spark, small), settled_replies_of(spark, small), "user_location")
    assert {f.rsplit("/", 1)[1] for f in joined.inputFiles()} == {"members.parquet"}
    assert joined.count() > 0
