"""Rules for the free-text location of a user.

Trimming removes the U+0020 space only, so a tab- or ideographic-space-led text stays as it is
and fails the first-character test. A usable location keeps more than one character after
trimming and starts with a Unicode letter, number or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable location starts with a Unicode letter (L), number (N) or underscore.
WORD_START = r"^[\p{L}\p{N}_]"
# A location that is just a number: optional minus, ASCII digits, optional decimal part.
NUMERIC_TEXT = r"^-?[0-9]*(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """The text without leading and trailing U+0020 spaces; other white space stays."""
    return F.btrim(_col(c), F.lit(" "))


def rejection_reason(c: Column | str) -> Column:
    """Why a location is unusable: ``missing``, ``short`` or ``special``; null when usable."""
    c = _col(c)
    trimmed = trim_spaces(c)
    return (F.when(c.isNull(), F.lit("missing"))
            .when(F.length(trimmed) <= 1, F.lit("short"))
            .when(~trimmed.rlike(WORD_START), F.lit("special")))


def is_located(c: Column | str) -> Column:
    """True when the location is usable for the expert map, false otherwise (never null).

    Written as a conjunction so that its null test reaches the Parquet scan.
    """
    c = _col(c)
    trimmed = trim_spaces(c)
    return c.isNotNull() & (F.length(trimmed) > 1) & trimmed.rlike(WORD_START)


def lookup_key(c: Column | str) -> Column:
    """The geocoding key: spaces trimmed, then lower-cased by the locale-independent mapping."""
    return F.lower(trim_spaces(c))


def words(c: Column | str) -> Column:
    """The words of a text in order: runs of letters, marks and numbers, each in lower case."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), F.lower)


def is_numeric_location(c: Column | str) -> Column:
    """True when the trimmed location is just a number such as ``94107``, ``-12.50`` or ``.5``."""
    return trim_spaces(c).rlike(NUMERIC_TEXT)
