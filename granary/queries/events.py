"""Notification audits and streaming queries driven by notifications and landing files."""

from pyspark.sql import DataFrame, SparkSession

from granary.audits import notifications as audits
from granary.entities import FARM
from granary.functions import json as J
from granary.jobs.compaction import count_lines
from granary.jobs.masking import MaskedArea
from granary.operators.lookup import lookup
from granary.operators.masking import apply_folder_rule
from granary.queries import (
    DEV_LAYOUT,
    NEXT_DAY,
    RUN_TIME,
    create_warehouse,
    seed_warehouse,
)
from granary.scratch import measure
from granary.sources import notifications
from granary.sources.dataset import Dataset
from granary.streaming import compaction, ingest, monitors, queue, records
from granary.warehouse import DOCUMENT_COLUMNS, MANIFEST_COLUMNS

QUEUE_PULL_BYTES = 256 * 1024 * 1024


def notification_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery into bucket, key, size, folder, file name and receive time."""
    return notifications.parse_notifications(
        Dataset(spark, data_dir).spread_table("lake_messages")
    )


def missed_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with no notification for their latest write."""
    dataset = Dataset(spark, data_dir)
    return audits.find_missed_files(
        dataset.store("lake_objects"), dataset.spread_table("lake_messages")
    )


def misencoded_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notification keys that match a file only after URL decoding."""
    dataset = Dataset(spark, data_dir)
    return audits.find_misencoded_keys(
        dataset.store("lake_objects"), dataset.spread_table("lake_messages")
    )


def event_bulk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per folder how often event-driven ingestion and a bulk load select the same file for a document."""
    dataset = Dataset(spark, data_dir)
    messages = dataset.spread_table("lake_messages")
    manifest = dataset.table("file_manifest")
    return audits.compare_with_bulk_load(
        dataset.store("lake_objects"), messages, manifest
    )


def hot_files_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: files that account for a large share of all notifications."""
    return audits.find_hot_files(Dataset(spark, data_dir).spread_table("lake_messages"))


def stream_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest documents from the notification stream and return the updated document table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    seed_warehouse(warehouse, dataset)
    ingest.ingest_documents(
        dataset.messages("lake_messages"),
        dataset.store("lake_objects"),
        warehouse,
        RUN_TIME,
    )
    return warehouse.documents.read().select(*DOCUMENT_COLUMNS)


def stream_manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert entries from the notification stream and return the updated manifest."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.manifest.replace(dataset.table("file_manifest"))
    ingest.upsert_manifest(dataset.messages("lake_messages"), warehouse, RUN_TIME)
    return warehouse.manifest.read().select(*MANIFEST_COLUMNS)


def stream_newest_version_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest version of each document, even when notifications arrive out of order."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    ingest.ingest_newest_versions(
        dataset.messages("lake_messages"), dataset.store("lake_objects"), warehouse
    )
    return ingest.versioned_documents(warehouse).read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route deliveries that cannot produce a document to the dead-letter table, with the failure reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    ingest.route_dead_letters(
        dataset.messages("lake_messages"), dataset.store("lake_objects"), warehouse
    )
    return ingest.dead_letters(warehouse, "route_dead_letters").read()


def queue_pull_acknowledge(
    spark: SparkSession, data_dir: str, pull_bytes: int = QUEUE_PULL_BYTES
) -> DataFrame:
    """Drain the queue and return each message's acknowledgement status."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    queue.drain_queue(
        dataset.messages("lake_messages", pull_bytes),
        dataset.store("lake_objects"),
        warehouse,
        RUN_TIME,
    )
    return queue.acknowledgements_table(warehouse).read()


def queue_retry(
    spark: SparkSession, data_dir: str, pull_bytes: int = QUEUE_PULL_BYTES
) -> DataFrame:
    """Drain the queue, retry unacknowledged messages against the next day's store and return their outcomes."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    queue.drain_queue(
        dataset.messages("lake_messages", pull_bytes),
        dataset.store("lake_objects"),
        warehouse,
        RUN_TIME,
    )
    acknowledgements = queue.acknowledgements_table(warehouse)
    next_day_store = dataset.store("lake_objects_later")
    backlog = acknowledgements.read().filter("not acknowledged").select("message_id")
    delivery_keys = queue.read_unacknowledged(warehouse).selectExpr(
        "message_id", "delivery_seq as ack_seq", "object_key"
    )
    queue.retry_unacknowledged(next_day_store, warehouse, NEXT_DAY)

    retried = backlog.join(acknowledgements.read(), "message_id").join(
        delivery_keys, ["message_id", "ack_seq"], "left"
    )
    files = next_day_store.fetch(
        retried.select("object_key").dropna().distinct(), warehouse.layout.prefixes_of()
    )
    contents = measure(files.selectExpr("object_key", "content as json"))
    return lookup(retried, contents, "object_key").select(
        *acknowledgements.schema.names, "json"
    )


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and return one row per message."""
    warehouse = create_warehouse(spark)
    queue.deduplicate_messages(
        Dataset(spark, data_dir).messages("lake_messages"), warehouse
    )
    return queue.distinct_messages_table(warehouse).read()


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery count, reported bytes and queue delay per folder and hour."""
    warehouse = create_warehouse(spark)
    monitors.count_arrivals(
        Dataset(spark, data_dir).messages("lake_messages"), warehouse
    )
    return monitors.hourly_arrivals_table(warehouse).read()


def stream_rewrite_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of writes to the same file that occur within minutes of each other."""
    warehouse = create_warehouse(spark)
    monitors.track_rewrites(
        Dataset(spark, data_dir).messages("lake_messages"), warehouse
    )
    return monitors.find_rewrite_bursts(warehouse)


def stream_mask_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the record files referenced by notifications and return each record with its id and first mask token."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark, DEV_LAYOUT)
    masked_area = MaskedArea(warehouse)
    records.mask_announced_files(
        dataset.messages("record_messages"),
        dataset.store("record_files"),
        warehouse,
        masked_area,
        RUN_TIME,
    )
    return masked_area.records().select(
        "masked_key",
        "pos",
        apply_folder_rule(
            masked_area.rules, lambda rule: rule.identifier("record")
        ).alias("mask_id"),
        apply_folder_rule(
            masked_area.rules, lambda rule: J.string("record", rule.paths[0])
        ).alias("name_token"),
        J.render("record").alias("record"),
    )


def stream_delta_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply record files as they arrive and return the current farm records per directory."""
    farms = records.LiveRecords(create_warehouse(spark), FARM)
    farms.apply(Dataset(spark, data_dir).landing_objects("record_files"))
    return farms.read().select(
        "directory", "id", "name", "accountid", "acres", "active", "source_file"
    )


def stream_ndjson_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming compaction and count NDJSON lines and distinct ids per folder and month."""
    warehouse = create_warehouse(spark)
    compaction.append_lines(
        Dataset(spark, data_dir).landing_objects("lake_objects"), warehouse
    )
    return count_lines(compaction.read_appended_lines(warehouse), "month")
