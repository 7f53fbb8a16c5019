"""Broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from answerscope.session import work_dir

# Bounds under which a lookup table is shipped to every task instead of shuffled: both its row
# count and its estimated in-memory size must fit.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Estimated in-memory bytes of one row: a word per value, plus the actual length of strings
    and binaries and the JSON length of nested values."""
    size = F.lit(8 * len(df.schema.fields)).cast("long")
    for field in df.schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(column)), F.lit(0))
    return size


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows taking at most ``max_bytes`` in all.

    A plain aggregate: every task sends one row of sums, however large ``df`` is.
    """
    rows, size = (df
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)))
                  .first())
    return rows <= max_rows and size <= max_bytes


def _pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the work folder, for the size check and the join to read."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is within ``max_rows`` rows and ``max_bytes`` bytes, else ``df``
    for a shuffle join. Either way ``df`` is computed once."""
    df = _pinned(df)
    if is_bounded(df, max_rows, max_bytes):
        return F.broadcast(df)
    return df


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """The non-null values of ``key`` that each hold more than ``share`` of ``df``'s rows -- at
    most 1 / ``share`` of them."""
    return hot_keys_and_total(df, key, share)[0]


def hot_keys_and_total(df: DataFrame, key: str, share: float) -> tuple[list, int]:
    """``hot_keys`` and the row count of ``df``.

    ``df`` is evaluated once: its rows are counted per key (partially aggregated in every task)
    and the per-key counts, one row per key, give both the total and the hot keys.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        hot = [r[0] for r in (counts.where(F.col(key).isNotNull()
                                           & (F.col("_n") > F.lit(share * total)))
                              .select(key).collect())]
        return hot, total
    finally:
        counts.unpersist()


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES, hot_share: float = 0.001) -> DataFrame:
    """Join ``big`` to ``lookup`` (at most one row per ``key``) without a hot-key task.

    A lookup within ``max_rows`` rows and ``max_bytes`` bytes is broadcast. A larger one is
    shuffle-joined, except for the keys of ``big`` that each hold more than ``hot_share`` of its
    rows -- at most 1 / ``hot_share`` of them -- whose rows are joined against a broadcast of just
    their lookup rows. The lookup is computed once. ``how`` is ``inner`` or ``left``; rows with a null key keep the join's semantics.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    lookup = _pinned(lookup)
    if is_bounded(lookup, max_rows, max_bytes):
        return big.join(F.broadcast(lookup), key, how)
    hot = hot_keys(big, key, hot_share)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    cold = big.where(~is_hot).join(lookup.where(~is_hot), key, how)
    warm = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, how)
    return cold.unionByName(warm)
