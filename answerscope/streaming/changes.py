"""Change tables: each micro-batch's rows under its own ``batch_id`` partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerscope.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of table ``name`` from the Parquet files arriving in ``folder``.

    ``glob`` picks the files (by default the single file ``<name>.parquet``); the declared
    schema is used, so no file is read to infer one.
    """
    use_disk_backed_state(spark)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", glob or f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the change table at ``path``;
    a replay of the same batch replaces that partition only."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The change rows that define the table: the newest snapshot (as its last batch) plus
    every batch after it, or every batch when there is no snapshot."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    changes = _read_or_none(spark, path, full)
    if changes is None:
        changes = spark.createDataFrame([], full)
    snaps, upto = _newest_snapshot(spark, path, schema)
    if upto is None:
        return changes
    base = snaps.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto))
    return base.unionByName(changes.where(F.col("batch_id") > upto))


def _newest_snapshot(spark: SparkSession, path: str,
                     schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    """The snapshots of the change table at ``path`` and the last batch the newest one covers."""
    snap_schema = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType(), True)])
    snaps = _read_or_none(spark, _snapshots(path), snap_schema)
    if snaps is None:
        return None, None
    return snaps, snaps.agg(F.max("upto")).first()[0]


def pending_batches(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """How many batches the change table holds after its newest snapshot (all when none)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    changes = _read_or_none(spark, path, full)
    if changes is None:
        return 0
    _, upto = _newest_snapshot(spark, path, schema)
    if upto is not None:
        changes = changes.where(F.col("batch_id") > upto)
    return changes.select("batch_id").distinct().count()


# Batches a change table may gather after its newest snapshot before a run compacts it.
DEFAULT_COMPACT_EVERY = 50


def current_table(spark: SparkSession, path: str, schema: T.StructType,
                  read: Callable[[], DataFrame], compact_every: int | None) -> DataFrame:
    """The table ``read()`` gives, after compacting the change table at ``path`` when at least
    ``compact_every`` batches follow its newest snapshot, so reads stay bounded by the snapshot
    plus fewer than ``compact_every`` batches. ``None`` or 0 never compacts."""
    if compact_every and pending_batches(spark, path, schema) >= compact_every:
        compact(spark, path, schema, read())
    return read()


def compact(spark: SparkSession, path: str, schema: T.StructType, current: DataFrame) -> str:
    """Write ``current`` (the table as read now) as a snapshot up to the last batch.

    Later reads start from the newest snapshot and add only the batches after it. Nothing is
    deleted: older batches and snapshots stay for the owner's retention policy.
    """
    upto = next_batch_id(spark, path, schema) - 1
    target = f"{_snapshots(path)}/upto={upto}"
    current.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(target)
    return target


def next_batch_id(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """One more than the largest batch id in the change table, 0 when it is empty."""
    last = _changes(spark, path, schema).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else last + 1


def latest_rows(spark: SparkSession, path: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch that changed it."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = (_changes(spark, path, schema).groupBy(*keys)
              .agg(F.max_by(F.struct(*values), "batch_id").alias("v")))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]).select(
        *[f.name for f in schema.fields])


def summed_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                value: str) -> DataFrame:
    """The current table of additive deltas: per key, the sum of ``value`` over all batches."""
    return (_changes(spark, path, schema).groupBy(*keys)
            .agg(F.sum(value).cast("bigint").alias(value))
            .where(F.col(value) != 0))


def all_rows_with_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a change table with the ``batch_id`` that wrote it."""
    return _changes(spark, path, schema)


def written_since(spark: SparkSession, path: str, schema: T.StructType, first_batch: int) -> DataFrame:
    """The rows that batches from ``first_batch`` on wrote to the change table at ``path``, read
    from the batches themselves (compaction keeps them), so a snapshot never counts as a change."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
    changes = _read_or_none(spark, path, full)
    if changes is None:
        changes = spark.createDataFrame([], full)
    return changes.where(F.col("batch_id") >= first_batch)


def all_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row appended to an append-only change table."""
    return _changes(spark, path, schema).select(*[f.name for f in schema.fields])


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state (seen ids, running aggregates, unmatched answers) in RocksDB on
    local disk rather than on the executor heap, unless the session already chose a store:
    the de-duplication state holds every id ever seen."""
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is saved in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
