"""Event pipeline metrics. There is no watermark, because deliveries can be days late and must all be counted."""

from collections.abc import Sequence
from datetime import datetime
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import times
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.scratch import measure
from granary.sinks.table import MicroBatch, KeyedTable
from granary.sources.notifications import decode
from granary.streaming.runner import for_each_batch
from granary.warehouse import Warehouse

# Maximum gap between consecutive writes to a file within one burst.
BURST_GAP = timedelta(minutes=10)
_GAP_MICROS = BURST_GAP // timedelta(microseconds=1)


def hourly_arrivals_table(warehouse: Warehouse) -> KeyedTable:
    """Return the hourly arrivals table. Counts only increase, so the row with the most deliveries is the latest."""
    schema = "folder string, hour_start timestamp, n_deliveries bigint, total_bytes bigint, max_delay_ms bigint"
    keep_latest = partial(keep_last, order=["n_deliveries"])
    return warehouse.keyed_table(
        "hourly_arrivals", schema, ["folder", "hour_start"], keep_latest
    )


def count_arrivals(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Track delivery count, total reported bytes and maximum queue delay by folder and hour sent."""
    hourly_metrics = (
        warehouse.layout.document_files(decode(messages))
        .groupBy("folder", times.truncate_to_hour("sent_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.sum(F.zeroifnull("size")).alias("total_bytes"),
            F.max(F.unix_millis("received_at") - F.unix_millis("sent_at")).alias(
                "max_delay_ms"
            ),
        )
    )
    checkpoint = warehouse.checkpoint("count_arrivals")
    for_each_batch(
        hourly_metrics,
        checkpoint,
        hourly_arrivals_table(warehouse).upsert,
        every,
        mode="update",
    )


def write_activity_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of delivery counts per file, message and time bucket (`slot`).

    Each bucket spans one `BURST_GAP`, so it never contains two bursts.
    """
    schema = (
        "object_key string, slot bigint, message_id string, first_sent timestamp, last_sent timestamp, "
        "n_deliveries bigint"
    )
    return warehouse.keyed_table(
        "write_activity", schema, ["object_key", "slot", "message_id"], _merge_activity
    )


def track_rewrites(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Record the write activity that `find_rewrite_bursts` uses to detect repeatedly rewritten files."""
    sent_micros = F.unix_micros("sent_at")
    activity = (
        decode(messages)
        .filter(F.isnotnull("object_key"))
        .select(
            "object_key",
            (sent_micros - F.pmod(sent_micros, F.lit(_GAP_MICROS))).alias("slot"),
            "message_id",
            F.col("sent_at").alias("first_sent"),
            F.col("sent_at").alias("last_sent"),
            F.lit(1).alias("n_deliveries"),
        )
    )
    table = write_activity_table(warehouse)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.upsert(table.merge(batch_df), batch)

    for_each_batch(
        activity, warehouse.checkpoint("track_rewrites"), process_batch, every
    )


def find_rewrite_bursts(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Return the write bursts with at least two distinct messages, including ongoing bursts.

    Sessionization runs over each file's time buckets, whose count is bounded by elapsed time, not write frequency.
    If `since` is set, only bursts starting at or after it are returned, and older activity is not read.
    """
    activity = write_activity_table(warehouse).read()
    is_recent = F.lit(True)
    if since:
        # Look back two buckets to detect bursts that were already in progress.
        activity = activity.filter(
            F.col("slot") >= F.unix_micros(F.lit(since)) - 2 * _GAP_MICROS
        )
        is_recent = F.col("first_sent") >= F.lit(since)
    window = Window.partitionBy("object_key").orderBy("slot")
    gap_micros = F.unix_micros("first_sent") - F.unix_micros(
        F.lag("last_sent").over(window)
    )
    burst_by_slot = (
        activity.groupBy("object_key", "slot")
        .agg(*_sent_range_aggregates())
        .withColumn(
            "opens",
            F.when(gap_micros.isNull() | (gap_micros > _GAP_MICROS), F.col("slot")),
        )
        .select("object_key", "slot", F.max("opens").over(window).alias("burst"))
    )
    return (
        lookup(activity, measure(burst_by_slot), "object_key", "slot")
        .groupBy("object_key", "burst")
        .agg(
            *_sent_range_aggregates(),
            F.count_distinct("message_id").alias("n_messages"),
            F.sum("n_deliveries").alias("n_deliveries")
        )
        .filter((F.col("n_messages") >= 2) & is_recent)
        .drop("burst")
    )


def _sent_range_aggregates() -> tuple[Column, Column]:
    return F.min("first_sent").alias("first_sent"), F.max("last_sent").alias(
        "last_sent"
    )


def _merge_activity(activity: DataFrame, key: Sequence[str]) -> DataFrame:
    return activity.groupBy(*key).agg(
        *_sent_range_aggregates(), F.sum("n_deliveries").alias("n_deliveries")
    )
