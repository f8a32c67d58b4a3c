"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Return the last row per key by `order` (nulls sort first), plus any per-key aggregates in `totals`.

    Uses an aggregation instead of a window, so each task shuffles one row per key regardless of the duplicate count.
    """
    return _deduplicate_by_key(F.max_by, rows, key, order, totals)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], **totals: Column
) -> DataFrame:
    """Like `keep_last`, but return the first row per key."""
    return _deduplicate_by_key(F.min_by, rows, key, order, totals)


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    values = F.struct(*[name for name in rows.columns if name not in key])
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(values, F.struct(*order)).alias("_winner"), *aggregates
    )
    return deduplicated.select(*key, "_winner.*", *totals)
