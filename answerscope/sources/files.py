"""Parquet and text files written by the jobs, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerscope.session import new_output_dir


def write_parquet(df: DataFrame, path: str, n_files: int | None = None,
                  partition_by: list[str] | None = None, cluster_by: list[str] | None = None,
                  mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path``.

    ``n_files`` caps the file count with a shuffle into that many partitions (hashed on
    ``cluster_by`` when given, so equal keys share a file), rather than a ``coalesce`` that
    would also shrink the parallelism of the stage computing ``df``. Rows clustered by
    ``cluster_by`` are also sorted on it inside each file, so each row group covers a narrow key
    range and a filter on the key skips the others.
    """
    out = df
    if n_files is not None:
        out = out.repartition(n_files, *cluster_by) if cluster_by else out.repartition(n_files)
        if cluster_by:
            out = out.sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet folder (with its partition columns) or a single Parquet file.

    A table written without rows may hold no file to take the columns from: give its ``schema``.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the work folder and return it read back, so that it is computed once."""
    path = new_output_dir(df.sparkSession, name)
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one value of ``column`` per line as text, in the order of ``df``."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """Read a text folder back, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", column)
