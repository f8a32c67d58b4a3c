"""DataFrame helpers that the corpus operators share."""

import json
from collections.abc import Callable, Sequence
from functools import wraps
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators.running import with_exclusive_prefix_sum
from granary.scratch import materialize, scratch_path, scratch_scope

# `monotonically_increasing_id` holds the partition above this many bits of row number.
_ROW_BITS = 33


def text_or_empty(text: Column | str) -> Column:
    """The text with null as empty, and with U+FFFD for bytes that are not UTF-8."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Sixteen bytes that stand for `text_or_empty`."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """A number in [0, 1) that depends on the seeds alone, so that a repeated task draws the same."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def pack_row(rows: DataFrame, without: Sequence[str] = ()) -> Column:
    """The caller's columns as one struct named `row`, where they cannot clash with an operator's own."""
    kept = [
        name.replace("`", "``") for name in rows.columns if name.lower() not in without
    ]
    return F.struct(*[f"`{name}`" for name in kept]).alias("row")


def long_array_literal(values: Sequence[int]) -> Column:
    """One array literal, which stays cheap to plan however many values it has."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def count_partitions(total: int | None, part: int) -> int:
    """Into how many parts of at most `part` the total falls; at least one."""
    return max(1, -(-(total or 0) // part))


def with_rank(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-sort the rows, write them down and add their `rank` from 0. One count per partition is collected."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ordered.withColumn("rank", F.monotonically_increasing_id()))
    partition = F.shiftright("rank", _ROW_BITS).cast("int")
    counts = dict(placed.groupBy(partition).count().collect())
    starts = accumulate(
        (counts.get(number, 0) for number in range(max(counts, default=0))), initial=0
    )
    return placed.withColumn(
        "rank", long_array_literal(starts)[partition] + F.col("rank") % 2**_ROW_BITS
    )


def compute_range_bounds(
    rows: DataFrame, key: Column | str, weight: Column, range_weight: int
) -> list[int]:
    """Cut the integer keys into ranges of about `range_weight`, and give the last key of each in ascending order.

    Unlike sampled borders, these depend on the rows alone. The caller bounds their number through `range_weight`.
    """
    keys = rows.select(
        F.lit(0).alias("all"), F.col(key).alias("key"), weight.alias("weight")
    ).dropna()
    placed = with_exclusive_prefix_sum(
        keys, "before", F.col("weight"), "all", ["key", "weight"]
    )
    ends = placed.groupBy(F.expr(f"before div {range_weight}")).agg(
        F.max("key").alias("last")
    )
    return sorted({row.last for row in ends.collect()})


def find_range_index(key: Column, ends: Sequence[int]) -> Column:
    """The number of `ends` that lie below the key, by binary search. A null key is in range 0."""
    steps = F.array(*[F.lit(1 << bit) for bit in range(len(ends).bit_length(), -1, -1)])
    known = long_array_literal(ends)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(F.get(known, n + step - 1) < key, n + step).otherwise(n),
    )


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make an operator write down its result and then remove the intermediate tables that it made on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, operator.__name__)
        with scratch_scope(spark):
            result = operator(rows, *args, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
