"""Exact order statistics per group without sorting any group in a single task.

A median per tag is the value at one rank inside each tag's sorted values. Sorting a whole tag
in one task fails when one tag holds a third of all rows, so the values are range-partitioned
on (group, value) instead: the sampled range bounds split a large group over many partitions,
each holding a contiguous run of its sorted values. Per-partition counts (a small table) locate
the partition and the local rank of each wanted row, and only those partitions are ranked, each
bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.operators.broadcast import broadcast_if_bounded
from answerscope.session import work_dir


# Rows per range partition of the values (a group key and a value each).
ROWS_PER_RANGE = 4_000_000


def _ranged(values: DataFrame, keys: list[str], value: str, parts: int) -> DataFrame:
    """``values`` range-partitioned on (keys, value) into ``parts`` partitions, each row tagged
    with its partition, pinned by a reliable checkpoint so the partition ids stay fixed."""
    return (values.repartitionByRange(parts, *keys, value)
            .withColumn("_part", F.spark_partition_id())
            .checkpoint())


def value_at_rank(values: DataFrame, keys: Sequence[str], value: str, targets: DataFrame,
                  rank: str = "k", n_partitions: int | None = None) -> DataFrame:
    """For each row of ``targets`` (``keys`` plus a 1-based ``rank`` column; a group may ask for
    several ranks), the ``value`` of ``values`` at that position of the group in ascending
    order: ``*keys, rank, value``. Keys must not be null."""
    keys = list(keys)
    spark = values.sparkSession
    work_dir(spark)
    parts = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(values.select(*keys, value), keys, value, parts)
    counts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")).persist()
    if not n_partitions:
        # The counts (one row per group and range) give the total; when the ranges came out
        # larger than ROWS_PER_RANGE, re-range the pinned values into enough of them.
        total = counts.agg(F.sum("_n")).first()[0] or 0
        needed = -(-total // ROWS_PER_RANGE)
        if needed > parts:
            counts.unpersist()
            ranged = _ranged(ranged.drop("_part"), keys, value, needed)
            counts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n")).persist()
    running = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sizes = (counts.withColumn("_hi", F.sum("_n").over(running))
             .withColumn("_lo", F.col("_hi") - F.col("_n")))
    wanted = targets.select(*keys, F.col(rank).alias("_k"))
    picks = (sizes.join(wanted, keys)
             .where((F.col("_k") > F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
             .select(*keys, "_part", (F.col("_k") - F.col("_lo")).alias("_local"), "_k"))
    picks = broadcast_if_bounded(picks)
    # Number each picked (group, range) run once, then take the wanted local ranks from it; a
    # run holding several wanted ranks is still numbered once.
    local = Window.partitionBy(*keys, "_part").orderBy(value)
    numbered = (ranged.join(picks.select(*keys, "_part").distinct(), [*keys, "_part"], "left_semi")
                .withColumn("_local", F.row_number().over(local)))
    return (numbered.join(picks, [*keys, "_part", "_local"])
            .select(*keys, "_k", value).withColumnRenamed("_k", rank))
