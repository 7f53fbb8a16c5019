"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    around = _both_ways(links)
    lowest = around.groupBy("a").agg(F.min("b").alias("low"))
    return (around.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``links`` point downwards."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node: the smallest node that its links reach.

    ``links`` has two columns ``a`` and ``b`` of one sortable type; order, repeats and loops do
    not matter, links with a null are ignored. Large-star and small-star steps alternate until
    every node points straight at its smallest one, in a number of rounds that grows with the
    logarithm of the longest chain. Each round is written to the work folder; only a row count
    and a checksum reach the driver. Without links the result is empty.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
