"""Session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables do so under the folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a local-mode session without
it gets a private folder of its own, so a cluster never writes to machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans from real shuffle sizes: it merges small partitions and splits a
# partition that a hot join key (a question with a third of all answers, a location typed by
# a third of all users) makes several times the median into tasks of the advisory size, even
# where that costs an extra shuffle.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "answerscope", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution, skew-join splitting and a UTC session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not _is_local(spark) and not shuffle_partitions:
        size_shuffles_for_cluster(spark)
    return spark


# Shuffle partitions a cluster session starts from when nobody chose a count. Adaptive execution
# merges them down to the advisory size, so small shuffles end up with few tasks, while a
# shuffle of many terabytes still gets partitions that fit an executor's memory (Spark's
# default of 200 would put hundreds of GB in each).
CLUSTER_INITIAL_PARTITIONS = 16384
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles_for_cluster(spark: SparkSession, partitions: int = CLUSTER_INITIAL_PARTITIONS) -> None:
    """Start adaptive shuffles from ``partitions`` partitions unless the session set a count."""
    if spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None:
        spark.conf.set(INITIAL_PARTITIONS_KEY, str(partitions))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, or from a checkpoint folder already set on the
    context. A local-mode session with neither gets a fresh private folder, set as its
    checkpoint folder so later calls agree; a cluster without one is an error.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    context = spark.sparkContext
    if found:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(found)
        return found.rstrip("/")
    if context.getCheckpointDir() is None:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="answerscope-work-"))
    return context.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, under the work folder, for one job's output."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
