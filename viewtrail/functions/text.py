"""Text expressions: prefixes, empty strings, normal forms and widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title prefixes written by the export for watch and search activity.
WATCHED_PREFIX = "Watched "
SEARCHED_PREFIX = "Searched for "
# Raw search titles starting with this word are ads, not searches.
WATCHED_WORD = "Watched"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))


def strip_prefix(c, prefix: str) -> Column:
    """The text after ``prefix`` when it starts with it (case-sensitive), else the text."""
    s = _col(c)
    return F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 1 << 30)).otherwise(s)


def after_prefix(c, prefix: str) -> Column:
    """The text after ``prefix``; NULL when the text does not start with it."""
    s = _col(c)
    return F.when(s.startswith(prefix), F.substring(s, len(prefix) + 1, 1 << 30))


def strip_unicode_space(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normal_query(c) -> Column:
    """Search query normal form: Unicode lower case, white space trimmed at
    both ends and inner runs collapsed to one space."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " ")
    return strip_unicode_space(collapsed)


def utf8_bytes(c) -> Column:
    """Width of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))
