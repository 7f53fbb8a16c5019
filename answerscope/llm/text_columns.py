"""Column expressions over whole texts, shared by the rules, the classifier and the mixer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than the space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: str | Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def count_words(text: str | Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def count_characters(text: str | Column, pattern: str) -> Column:
    """How many characters of a text fall into runs of ``pattern``; 0 for a null text."""
    return F.coalesce(F.length(text) - F.length(F.regexp_replace(text, pattern, "")), F.lit(0)).cast("long")
