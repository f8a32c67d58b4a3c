"""Column helpers for parsing slash-separated object keys and URIs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_prefix(key: str, prefixes: Sequence[str]) -> Column:
    """Check whether the key starts with any prefix, using a balanced OR tree that allows Parquet predicate pushdown."""
    if len(prefixes) < 2:
        return F.col(key).startswith(prefixes[0]) if prefixes else F.lit(False)
    middle = len(prefixes) // 2
    return has_prefix(key, prefixes[:middle]) | has_prefix(key, prefixes[middle:])


def count_segments(key: Column | str) -> Column:
    """Count the path segments, including empty ones."""
    return F.array_size(F.split(key, "/"))


def strip_prefix(key: Column | str, prefix: str) -> Column:
    """Remove `prefix` from a key that is known to start with it."""
    return F.substr(key, F.lit(len(prefix) + 1))


def first_segment(key: Column | str) -> Column:
    return F.substring_index(key, "/", 1)


def strip_first_segment(key: Column | str) -> Column:
    return F.substr(key, F.length(first_segment(key)) + 2)


def name(key: Column | str) -> Column:
    """Return the basename: everything after the last slash."""
    return F.substring_index(key, "/", -1)


def directory(key: Column | str) -> Column:
    """Return the directory part of the key, including the trailing slash."""
    return F.left(key, F.length(key) - F.length(name(key)))
