"""Iterative ranking on a weighted directed graph, as DataFrame joins and aggregates.

Each iteration joins the edges with the current scores on the source node and sums the
contributions per target. The edges are written once as a table bucketed by source, so no
iteration shuffles or sorts them: an iteration shuffles only the scores (one row per node) into
the buckets, where they are the build side of a hash join, and the per-target contributions,
pre-aggregated map-side. Sources holding more than a small share of all edges -- so few that
their scores can be broadcast -- have their edges spread evenly over all partitions instead and
are joined against a broadcast of just their scores, so no task holds a hot source's edges
alone. Lineage is cut by a reliable checkpoint every few iterations so the plan does not grow
with the iteration count. Each iteration runs one job whose result is two numbers (total
change, dangling mass) and the hot sources' scores, never all the scores.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.operators.broadcast import hot_keys_and_total
from answerscope.session import new_output_dir, work_dir


# Edge rows per bucket of the edge table (about 100 MB of source, target, share and flag).
STEPS_PER_BUCKET = 4_000_000


def _bucketed(df: DataFrame, key: str, buckets: int) -> tuple[DataFrame, str]:
    """``df`` written once under the work folder as a table bucketed by ``key``, and the table's
    name. Reads of the table carry its hash partitioning, so joins on ``key`` do not shuffle it."""
    spark = df.sparkSession
    name = f"pagerank_steps_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .option("path", new_output_dir(spark, "pagerank_steps")).saveAsTable(name))
    return spark.table(name), name


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int | None = None, checkpoint_every: int = 10,
             hot_share: float | None = None) -> DataFrame:
    """PageRank of the nodes of ``edges`` (``src, dst, weight``; no self-edges expected).

    score(v) = (1 - d) / N + d * (sum over u -> v of score(u) * w(u, v) / W(u) + D / N), with W
    the total out-weight and D the summed score of nodes without out-edges, iterated from 1/N
    until the summed absolute change falls below ``tolerance``. Returns ``node, score``.
    With ``max_iterations`` a run that has not converged by then is an error, unless
    ``tolerance`` is 0, which asks for exactly that many iterations.

    A source with more than ``hot_share`` of all edge rows (by default 1 / (4 * partitions))
    is hot; there are at most 1 / ``hot_share`` of them.
    """
    spark = edges.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"),
                     F.lit(False).alias("self")))
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    # Every node also gets a zero-weight row to itself, so one join per iteration carries
    # both the contributions and each node's previous score.
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                          F.lit(0.0).alias("share"), F.lit(True).alias("self"))
    all_steps = links.unionByName(selves)
    share = hot_share or 1.0 / (4 * parts)
    # At most 1 / share sources can each hold more than share of all rows.
    hot, total = hot_keys_and_total(all_steps, "src", share)
    is_hot = F.col("src").isin(hot) if hot else F.lit(False)
    # Enough buckets that none holds more than about STEPS_PER_BUCKET edge rows.
    buckets = max(parts, -(-total // STEPS_PER_BUCKET))
    steps, steps_table = _bucketed(all_steps.where(~is_hot), "src", buckets)
    hot_steps = all_steps.where(is_hot).repartition(buckets).checkpoint() if hot else None
    n = nodes.count()
    if n == 0:
        spark.sql(f"DROP TABLE IF EXISTS {steps_table}")
        return nodes.withColumn("score", F.lit(None).cast("double"))
    sources = links.select(F.col("src").alias("node")).distinct().withColumn("has_out", F.lit(True))
    ranks = (nodes.join(sources, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("score"))
             .repartition(parts, "node").checkpoint())
    hot_node = F.col("node").isin(hot) if hot else F.lit(False)
    hot_struct = F.struct(F.col("node").alias("src"), F.col("score").alias("s"), "has_out")
    first = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("score"))),
                      F.collect_list(F.when(hot_node, hot_struct))).first()
    dangling, hot_rows = first[0] or 0.0, first[1]
    base = (1.0 - damping) / n
    for i in itertools.count(1):
        scores = ranks.select(F.col("node").alias("src"), F.col("score").alias("s"), "has_out")
        joined = steps.join(scores.hint("shuffle_hash"), "src")
        if hot:
            # The hot sources' scores: a bounded handful of rows, shipped as a local table.
            hot_scores = spark.createDataFrame(
                [tuple(r) for r in hot_rows], "src long, s double, has_out boolean")
            joined = joined.unionByName(hot_steps.join(F.broadcast(hot_scores), "src"))
        grouped = joined.groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("s") * F.col("share")).alias("c"),
            F.max(F.when(F.col("self"), F.col("s"))).alias("old"),
            F.max(F.when(F.col("self"), F.col("has_out"))).alias("has_out"))
        stepped = grouped.select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("score"),
            "old")
        stepped = stepped.checkpoint() if i % checkpoint_every == 0 else stepped.persist()
        change, dangling, hot_rows = stepped.agg(
            F.sum(F.abs(F.col("score") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)),
            F.collect_list(F.when(hot_node, hot_struct))).first()
        ranks.unpersist()
        ranks = stepped.drop("old")
        if change < tolerance or (tolerance == 0 and i == max_iterations):
            break
        if i == max_iterations:
            raise RuntimeError(f"no convergence in {i} iterations: scores still change by {change:g}")
    # The result no longer needs the edge table: pin it, then drop the table's catalog entry
    # (its files stay in the work folder).
    ranks = ranks.select("node", "score").checkpoint()
    spark.sql(f"DROP TABLE IF EXISTS {steps_table}")
    return ranks
