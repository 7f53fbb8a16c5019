"""Tag strings of the form ``<a><b>`` and their parsed lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(tags: Column | str) -> Column:
    """Parse a tag string into an array of tags.

    Each ``><`` becomes a comma, the remaining angle brackets are deleted and the text is split
    on commas. Case, spaces, repeats and empty tags are kept: ``<c#><.net>`` gives
    ``[c#, .net]``, ``plain`` gives ``[plain]``, the empty string gives one empty tag and null
    gives null. Tags are data, never patterns, so ``c++`` needs no escaping.
    """
    c = F.col(tags) if isinstance(tags, str) else tags
    return F.split(F.translate(F.replace(c, F.lit("><"), F.lit(",")), "<>", ""), ",", -1)


def canonical_tag(tag: Column | str) -> Column:
    """Tag with surrounding Unicode white space removed and lower-cased, to group spellings."""
    c = F.col(tag) if isinstance(tag, str) else tag
    return F.lower(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
