"""Marker size and hover label of a point on the expert map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reputation buckets of the map markers: (lowest, highest, size), bounds inclusive.
# Anything outside them, null, zero and negative values included, gets size 10.
REPUTATION_BUCKETS = [
    (1, 100, 1),
    (101, 1000, 2),
    (1001, 10000, 3),
    (10001, 30000, 4),
    (30001, 60000, 5),
    (60001, 100000, 6),
    (100001, 300000, 7),
    (300001, 600000, 8),
    (600001, 1000000, 9),
]
OTHER_SIZE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reputation_size(reputation: Column | str) -> Column:
    """Integer marker size 1..10 for a reputation value."""
    c = _col(reputation)
    expr = None
    for low, high, size in REPUTATION_BUCKETS:
        cond = c.between(low, high)
        expr = F.when(cond, F.lit(size)) if expr is None else expr.when(cond, F.lit(size))
    return expr.otherwise(F.lit(OTHER_SIZE)).cast("int")


def answer_count_size(total_count: Column | str) -> Column:
    """Marker size from an answer count: the count divided by 100, rounded toward zero."""
    c = _col(total_count)
    return F.when(c.isNotNull(), (c - c % 100) / 100).cast("int")


def hover_label(user_id: Column | str, location: Column | str, reputation: Column | str) -> Column:
    """``UserId: <id> <br>Location: <text> <br>Reputation: <n>``, each null written ``null``."""
    def text(c: Column) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit("null"))
    return F.concat(F.lit("UserId: "), text(user_id), F.lit(" <br>Location: "), text(location),
                    F.lit(" <br>Reputation: "), text(reputation))
