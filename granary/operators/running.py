"""Running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows in each group; `order` must be unique within a group.

    Rows are range-partitioned into evenly sized blocks. Each block computes a local prefix sum and adds the group's
    total from preceding blocks, so no task has to process a whole group.
    """
    # Range boundaries are sampled, so materialize the blocks to give both passes the same partitioning.
    blocks = materialize(
        df.repartitionByRange(group_col, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    preceding_blocks = (
        Window.partitionBy(group_col)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(group_col, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a block's first group can start in an earlier block, so at most one row per shuffle partition is broadcast.
    block_offsets = (
        blocks.groupBy(group_col, "_block")
        .agg(F.sum(weight).alias("_total"))
        .select(
            group_col,
            "_block",
            F.sum("_total").over(preceding_blocks).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        blocks.repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_block"
        )
        .withColumn(output_col, F.sum(weight).over(preceding_rows))
        .join(F.broadcast(block_offsets), [group_col, "_block"], "left")
        .select(
            *df.columns,
            (F.zeroifnull(output_col) + F.zeroifnull("_carried")).alias(output_col)
        )
    )


def with_position(
    df: DataFrame, output_col: str, group_col: str, order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based position within its group."""
    return with_exclusive_prefix_sum(df, output_col, F.lit(1), group_col, order)
