"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.scratch import MaterializedFrame, materialize, measure

# An average shuffle partition counts as this many parts. A key is hot if it is larger than one part.
_PARTS_PER_PARTITION = 2
# Salts hash to arbitrary partitions, so many small salt buckets are needed to balance them.
_SALTS_PER_PART = 32


def lookup(
    facts: DataFrame, dimension: MaterializedFrame, *join_keys: str
) -> DataFrame:
    """Left-join `facts` to a dimension that has at most one row per key.

    The dimension is broadcast if its measured size allows. Otherwise the facts are materialized and counted by key.
    Hot keys are salted in proportion to their row counts, and only their dimension rows are replicated.
    """
    if dimension.fits_broadcast:
        return facts.join(dimension.for_join(), list(join_keys), "left")
    # Materialize the row ids so that a retried task assigns the same salts.
    materialized = measure(facts.withColumn("_row", F.monotonically_increasing_id()))
    n_parts = _target_part_count(facts)
    key_hash = _key_hash(facts, join_keys)
    part_rows = materialized.count // n_parts + 1
    n_salts = F.least(
        F.ceil(F.col("count") * _SALTS_PER_PART / part_rows), "count"
    ).alias("_salts")
    # Fewer than `n_parts` keys can be hot, so they are safe to broadcast.
    hot_keys = F.broadcast(
        materialized.rows.groupBy(key_hash)
        .count()
        .filter(F.col("count") > part_rows)
        .select("_key", n_salts)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
            .drop("_key")
        )

    salted = (
        with_salt_count(materialized.rows)
        .withColumn("_salt", F.pmod(F.xxhash64("_row"), "_salts"))
        .drop("_row", "_salts")
    )
    replicated = with_salt_count(dimension.rows).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*join_keys, "_salt"], "left"
    ).drop("_salt")


def join_many(df: DataFrame, other: MaterializedFrame, *join_keys: str) -> DataFrame:
    """Perform a many-to-many inner join with skew handling.

    `other` is broadcast if its measured size allows. Otherwise each key is weighted by its input and output row counts.
    For a hot key, the larger side is salted by row hash and the smaller side is replicated to every salt.
    """
    if other.fits_broadcast:
        return df.join(other.for_join(), list(join_keys))
    has_key = reduce(and_, map(F.isnotnull, join_keys))
    key_hash = _key_hash(df, join_keys)
    left, right = materialize(df.filter(has_key)), other.rows.filter(has_key)
    left_counts, right_counts = (
        side.groupBy(key_hash).count() for side in (left, right)
    )
    counts = (
        left_counts.toDF("_key", "n_left")
        .join(right_counts.toDF("_key", "n_right"), "_key", "full")
        .fillna(0)
    )
    weight = (F.col("n_left") + 1.0) * (F.col("n_right") + 1.0)
    key_stats = measure(counts, weight=F.sum(weight))
    part_weight = (key_stats.metrics["weight"] or 0) / _target_part_count(df) + 1
    n_salts = F.least(
        F.ceil(weight * _SALTS_PER_PART / part_weight), F.greatest("n_left", "n_right")
    ).alias("_salts")
    is_left_larger = (F.col("n_left") >= F.col("n_right")).alias("_deals_left")
    # There are fewer hot keys than parts, so they are safe to broadcast.
    hot_keys = F.broadcast(
        key_stats.rows.filter(weight > part_weight).select(
            "_key", n_salts, is_left_larger
        )
    )

    def with_salt(side: DataFrame, is_larger_side: Column) -> DataFrame:
        row_salt = F.array(F.pmod(F.xxhash64(*side.columns), "_salts"))
        salts = F.when(is_larger_side, row_salt).otherwise(
            F.sequence(F.lit(0), F.col("_salts") - 1)
        )
        annotated = (
            side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )
        return annotated.select(*side.columns, F.explode(salts).alias("_salt"))

    left, right = with_salt(left, F.col("_deals_left")), with_salt(
        right, ~F.col("_deals_left")
    )
    return left.join(right.hint("merge"), [*join_keys, "_salt"]).drop("_salt")


def _target_part_count(df: DataFrame) -> int:
    return _PARTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _key_hash(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to their types in `df`, so both sides of a join hash identically."""
    return F.xxhash64(
        *[F.col(name).cast(df.schema[name].dataType) for name in join_keys]
    ).alias("_key")
