"""Notification audits: missed files, hot keys and consistency with a bulk load."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.layout import PRODUCTION, Layout
from granary.operators import documents
from granary.sources.notifications import decode
from granary.sources.stores import ObjectStore


def find_missed_files(
    store: ObjectStore, messages: DataFrame, layout: Layout = PRODUCTION
) -> DataFrame:
    """Find files with no notification for their latest write, so they can be replayed.

    Only files written since the earliest message are checked.
    """
    last_notified = (
        decode(messages)
        .groupBy("object_key")
        .agg(F.max("sent_at").alias("last_sent_at"))
    )
    never_notified = F.isnull("last_sent_at")
    reason = F.when(never_notified, "never_announced").otherwise("earlier_write_only")
    return (
        store.list_documents(layout)
        .filter(F.col("last_modified") >= messages.agg(F.min("sent_at")).scalar())
        .join(last_notified, "object_key", "left")
        .filter(never_notified | (F.col("last_sent_at") < F.col("last_modified")))
        .select(
            "folder", "fname", reason.alias("reason"), "last_modified", "last_sent_at"
        )
    )


def find_misencoded_keys(store: ObjectStore, messages: DataFrame) -> DataFrame:
    """Find notification keys that match an object only after URL decoding, so they can be replayed."""
    existing_keys = store.listing().select("object_key")
    return (
        decode(messages)
        .filter(F.col("object_key").rlike("[%+]"))
        .groupBy(F.col("object_key").alias("announced_key"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.max("delivery_seq").alias("last_delivery_seq"),
        )
        .join(existing_keys.toDF("announced_key"), "announced_key", "left_anti")
        .withColumn("object_key", F.try_url_decode("announced_key"))
        .join(existing_keys, "object_key", "left_semi")
    )


def compare_with_bulk_load(
    store: ObjectStore,
    messages: DataFrame,
    manifest: DataFrame,
    layout: Layout = PRODUCTION,
) -> DataFrame:
    """Count ids per folder by whether the event-driven load and a bulk load would select the same file."""
    last_deliveries = (
        decode(messages)
        .groupBy("object_key")
        .agg(F.max("delivery_seq").alias("delivery_seq"))
    )
    manifest_files = manifest.select(
        layout.object_key().alias("object_key"), F.col("fname").alias("listed_fname")
    )
    listed_fname = F.when(F.col("listed_fname") == F.col("fname"), F.col("fname"))
    selected_files = (
        documents.valid(store.read_documents(layout))
        .join(last_deliveries, "object_key", "left")
        .join(manifest_files, "object_key", "left")
        .groupBy("folder", "id")
        .agg(
            F.max_by("fname", "delivery_seq").alias("event"),
            documents.bulk_winner_agg(listed_fname).alias("bulk"),
        )
    )
    event_fname = F.col("event")
    bulk_fname = F.col("bulk")
    return selected_files.groupBy("folder").agg(
        F.count_if(event_fname == bulk_fname).alias("n_same"),
        F.count_if(event_fname != bulk_fname).alias("n_different"),
        F.count_if(event_fname.isNotNull() & bulk_fname.isNull()).alias("n_event_only"),
        F.count_if(event_fname.isNull() & bulk_fname.isNotNull()).alias("n_bulk_only"),
        F.count_if(event_fname.isNull() & bulk_fname.isNull()).alias("n_neither"),
    )


def find_hot_files(messages: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all keys in at least a `min_support` fraction of deliveries. Keys below half that fraction are excluded.

    Uses a single pass with a fixed-size frequent-items sketch. With m items tracked, the count error is below
    3.5 N / m regardless of row order. The sketch is sized to keep that well under the margin between the threshold
    and either bound.
    """
    threshold = 0.75 * min_support
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("object_key"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        decode(messages)
        .filter(F.isnotnull("object_key"))
        .agg(top_k.alias("top"), F.count("*").alias("total_deliveries"))
        .select(
            F.inline("top").alias("object_key", "approx_deliveries"), "total_deliveries"
        )
        .filter(F.col("approx_deliveries") >= threshold * F.col("total_deliveries"))
    )
