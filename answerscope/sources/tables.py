"""Declared schemas of the dump tables and a pruned, schema-first Parquet reader.

Every table is read with its declared schema, so no job pays for inference, and with only the
columns a job names, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
_TS, _I = T.TimestampNTZType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "members": _schema(
        ("user_id", _L), ("creation_date", _TS), ("display_name", _S), ("location", _S),
        ("reputation", _L), ("views", _L), ("up_votes", _L), ("down_votes", _L),
        ("website_url", _S), ("about_me", _S), ("last_access_date", _TS)),
    "posts": _schema(
        ("post_id", _L), ("post_type_id", _L), ("parent_id", _L), ("accepted_answer_id", _L),
        ("owner_user_id", _L), ("creation_date", _TS), ("score", _L), ("view_count", _L),
        ("answer_count", _L), ("title", _S), ("tags", _S), ("body", _S)),
    "geo_replies": _schema(
        ("reply_id", _L), ("batch_id", _I), ("location", _S), ("attempt", _I), ("status", _S),
        ("latitude", _D), ("longitude", _D), ("matched_name", _S), ("replied_at", _TS)),
    "geo_service": _schema(
        ("request_id", _L), ("location", _S), ("attempt", _I), ("status", _S), ("latitude", _D),
        ("longitude", _D), ("matched_name", _S)),
    "places": _schema(
        ("place_key", _S), ("latitude", _D), ("longitude", _D), ("city", _S), ("state", _S),
        ("country", _S)),
    "dump_pages": _schema(
        ("page_id", _L), ("base_url", _S), ("fetched_at", _TS), ("html", _S)),
    "dump_lines": _schema(
        ("line_id", _L), ("file_name", _S), ("line_no", _L), ("line", _S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder named ``name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema, keeping only ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df
