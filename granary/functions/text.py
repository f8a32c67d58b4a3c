"""Exact, locale-independent string functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return `text` if it fully matches `pattern`, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching database case folding of unquoted identifiers."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def join_sorted(names: Column) -> Column:
    """Sort an array of names by code point and join them with commas."""
    return F.array_join(F.sort_array(names), ",")
