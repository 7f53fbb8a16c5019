import numpy as np
import pandas as pd

from answerscope.plans.graphs import answerer_authority_rank


def brute_pagerank(root, d=0.85, tol=1e-10):
    posts = pd.read_parquet(f"{root}/posts.parquet").drop_duplicates("post_id")
    q = posts[posts.post_type_id == 1][["post_id", "owner_user_id"]].dropna()
    a = posts[(posts.post_type_id == 2) & posts.owner_user_id.notna()][["parent_id", "owner_user_id"]]
    e = a.merge(q, left_on="parent_id", right_on="post_id", suffixes=("_a", "_q"))
    e = e[e.owner_user_id_q != e.owner_user_id_a]
    w = e.groupby(["owner_user_id_q", "owner_user_id_a"]).size().reset_index(name="w")
    nodes = sorted(set(w.owner_user_id_q) | set(w.owner_user_id_a))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in w.itertuples():
        m[idx[r.owner_user_id_a], idx[r.owner_user_id_q]] += r.w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    s = np.full(n, 1.0 / n)
    while True:
        new = (1 - d) / n + d * (m @ s + s[dangling].sum() / n)
        change = np.abs(new - s).sum()
        s = new
        if change < tol:
            break
    return {int(v): s[idx[v]] for v in nodes}


def test_authority_rank_matches_power_iteration(spark, small):
    got = {r.user_id: r.score for r in answerer_authority_rank(spark, small).collect()}
    want = brute_pagerank(small)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_hot_sources_split_gives_same_scores(spark):
    from answerscope.operators.graph import pagerank
    # Made-up graph: node 0 points at every other node, a small cycle among the rest.
    edges = [(0, i, 1) for i in range(1, 40)] + [(i, i % 39 + 1, 2) for i in range(1, 40)] + [(5, 0, 3)]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    plain = {r.node: r.score for r in pagerank(df, tolerance=0.0, max_iterations=25, hot_share=1.0).collect()}
    split = {r.node: r.score for r in pagerank(df, tolerance=0.0, max_iterations=25, hot_share=0.05).collect()}
    assert set(plain) == set(split)
    for k in plain:
        assert abs(plain[k] - split[k]) < 1e-12


def test_iterations_never_shuffle_the_edges(spark):
    import contextlib
    import io

    from pyspark.sql import functions as F

    from answerscope.operators.graph import _bucketed
    # Made-up edges and per-node scores, joined as one PageRank iteration joins them.
    edges = spark.range(2000).select((F.col("id") % 97).alias("src"), (F.col("id") % 89).alias("dst"))
    steps, name = _bucketed(edges, "src", 8)
    scores = (spark.range(97).select(F.col("id").alias("node"), F.lit(1.0).alias("s"))
              .groupBy("node").agg(F.sum("s").alias("s")).select(F.col("node").alias("src"), "s"))
    joined = steps.join(scores.hint("shuffle_hash"), "src").groupBy("dst").agg(F.sum("s"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        plan = out.getvalue()
        assert joined.count() == 89
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    scan = [line for line in plan.splitlines() if "FileScan" in line]
    assert scan and "Bucketed: true" in scan[0]
    # Two exchanges: the scores' own aggregate (already partitioned like the edge buckets) and
    # the per-target sums. Shuffling the edges would add a third.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_more_buckets_than_partitions_gives_same_scores(spark, monkeypatch):
    from answerscope.operators import graph
    # Made-up graph: a ring of 60 nodes with chords, so every node has out-edges.
    edges = [(i, (i + 1) % 60, 1) for i in range(60)] + [(i, (i * 7) % 60, 2) for i in range(60) if (i * 7) % 60 != i]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    few = {r.node: r.score for r in graph.pagerank(df, tolerance=0.0, max_iterations=20).collect()}
    monkeypatch.setattr(graph, "STEPS_PER_BUCKET", 5)
    many = {r.node: r.score for r in graph.pagerank(df, tolerance=0.0, max_iterations=20).collect()}
    assert set(few) == set(many) and len(few) == 60
    for k in few:
        assert abs(few[k] - many[k]) < 1e-12
