"""Group the nodes of a weighted graph so that most links stay inside their groups.

Nodes move to the group that gains most modularity, over and over; then each group becomes one node, and the
same starts again on the smaller graph. In each step all nodes look at their neighbours' groups at the same time, but
only some of them may move, drawn anew by hash, since neighbours that change places with each other would gain nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.sources.files import stored

# One node in so many may move in each step.
MOVERS = 3
# Steps without a gain of this share of the modularity end a level.
LEAST_GAIN = 0.01
QUIET_STEPS = 2


def _moved(links: DataFrame, groups: DataFrame, total: int, step: int) -> DataFrame:
    """``node, strength, old, inside, group``: each node's group before and after the step, and its links ``inside`` the old one."""
    sizes = groups.groupBy("group").agg(F.sum("strength").alias("size"))
    toward = (links.join(groups.select(F.col("node").alias("b"), "group"), "b").where("a <> b")
              .select(F.col("a").alias("node"), "group", "weight")
              .unionByName(groups.select("node", "group", F.lit(0).cast("long").alias("weight")))
              .groupBy("node", "group").agg(F.sum("weight").alias("weight")))
    own = F.col("group") == F.col("old")
    gain = F.col("weight") - F.col("strength") * (F.col("size") - F.when(own, F.col("strength")).otherwise(0)) / F.lit(float(total))
    choices = (toward.join(sizes, "group").join(groups.select("node", "strength", F.col("group").alias("old")), "node")
               .withColumn("gain", gain).groupBy("node", "strength", "old").agg(
                   F.max(F.struct("gain", "group")).alias("best"), F.max(F.when(own, F.col("gain"))).alias("gain"),
                   F.max(F.when(own, F.col("weight"))).alias("inside")))
    moves = (F.pmod(F.xxhash64("node", F.lit(step)), F.lit(MOVERS)) == 0) & (F.col("best.gain") > F.col("gain") + 1e-9)
    return stored(choices.select("node", "strength", "old", "inside", F.when(moves, F.col("best.group")).otherwise(F.col("old"))
                                  .alias("group")), "moved_nodes")


def _settled(links: DataFrame) -> tuple[DataFrame, float, float]:
    """``node, group`` after moving single nodes, and the modularity before and after."""
    groups = stored(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength"))
                     .withColumn("group", F.col("node")), "nodes")
    total = groups.agg(F.sum("strength")).first()[0]
    loops = links.where("a = b").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    start, best, settled, step, quiet = None, None, groups, 0, 0
    while quiet < QUIET_STEPS:
        groups = _moved(links, groups, total, step)
        inside, squares = (groups.groupBy("old").agg(F.sum("inside").alias("inside"), F.sum("strength").cast("double").alias("size"))
                           .agg(F.sum("inside"), F.sum(F.col("size") * F.col("size"))).first())
        modularity = (inside + loops) / total - squares / total**2
        start = modularity if start is None else start
        quiet = quiet + 1 if best is not None and modularity <= best + LEAST_GAIN * abs(best) else 0
        if best is None or modularity > best:
            best, settled = modularity, groups.select("node", F.col("old").alias("group"))
        step += 1
    return settled, start, best


def communities(links: DataFrame) -> DataFrame:
    """``node, community`` for every node of ``links`` (a, b, weight), each pair of different nodes once.

    ``community`` is the smallest node of the group. Nodes that no chain of links connects are never in one
    group. The same links give the same groups, in whatever order they come.
    """
    both_ways = links.select("a", "b", "weight").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    level = stored(both_ways, "links")
    groups = level.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    while not level.isEmpty():
        moved, before, after = _settled(level)
        if after <= before + LEAST_GAIN * abs(before):
            break
        to_group = moved.withColumnRenamed("group", "moved")
        groups = stored(groups.join(to_group.withColumnRenamed("node", "group"), "group").select("node", F.col("moved").alias("group")),
                         "node_groups")
        level = stored(level.join(to_group.select(F.col("node").alias("a"), F.col("moved").alias("from")), "a")
                        .join(to_group.select(F.col("node").alias("b"), F.col("moved").alias("to")), "b")
                        .groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("weight").alias("weight")), "links")
    names = groups.groupBy("group").agg(F.min("node").alias("community"))
    return groups.join(names, "group").select("node", "community")
