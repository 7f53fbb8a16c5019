"""Reading the training tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.session import new_output_dir

# Rows of one or two numbers that may be broadcast: about 50 MB once hashed.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the work folder and return it read back.

    Cuts lineage, so a lost executor costs a re-read instead of a recomputation, and gives the
    planner the table's real size.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast when it has at most ``rows`` rows.

    A larger one is returned as it is and joins by shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df
