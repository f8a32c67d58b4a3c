"""Notification queue processing: draining, acknowledgement and deduplication of redelivered messages."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.lookup import lookup
from granary.scratch import cached, measure
from granary.sinks.table import MicroBatch, KeyedTable, Table
from granary.sources.notifications import decode
from granary.sources.stores import ObjectStore
from granary.streaming.ingest import (
    arrived_documents,
    dead_letters,
    read_announced,
    with_outcome,
)
from granary.streaming.runner import for_each_batch
from granary.tasks import register_pickle_by_value, run_concurrently
from granary.warehouse import AUDIT_COLUMNS, Warehouse

register_pickle_by_value(__name__)


def acknowledgements_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table tracking each message's delivery count and the first delivery that wrote a document."""
    schema = "message_id string, n_deliveries bigint, acknowledged boolean, ack_seq bigint, folder string, id string"
    return warehouse.keyed_table(
        "acknowledgements", schema, ["message_id"], _merge_acknowledgements
    )


def drain_queue(
    messages: DataFrame, store: ObjectStore, warehouse: Warehouse, run_time: datetime
) -> None:
    """Process the backlog in micro-batches, then stop. A message is acknowledged once its row is committed."""

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        with cached(deliveries):
            outcomes = _write_documents(deliveries, store, warehouse, run_time, batch)
            dead_letters(warehouse, "drain_queue").append(
                outcomes.filter(F.isnotnull("reason")), batch
            )
            _acknowledge(
                outcomes.withColumn("n_deliveries", F.lit(1)), warehouse, batch
            )

    for_each_batch(decode(messages), warehouse.checkpoint("drain_queue"), process_batch)


def read_unacknowledged(warehouse: Warehouse) -> DataFrame:
    """Return the dead-lettered deliveries of messages that have not yet written a row."""
    is_pending = ~F.col("acknowledged")
    pending = measure(
        acknowledgements_table(warehouse)
        .read()
        .filter(is_pending)
        .select("message_id", "acknowledged")
    )
    dead_letter_df = dead_letters(warehouse, "drain_queue").read()
    return (
        lookup(dead_letter_df, pending, "message_id")
        .filter(is_pending)
        .select(*dead_letter_df.columns)
    )


def retry_unacknowledged(
    store: ObjectStore, warehouse: Warehouse, run_time: datetime
) -> int:
    """Retry unacknowledged messages, whose files may have been repaired, and return the number that succeed.

    A retry reads newer data than any previous read, so it overwrites the document from any earlier delivery.
    """
    table = warehouse.documents
    layout = warehouse.layout
    pending = decode(
        read_unacknowledged(warehouse).withColumn(
            "first_receive_ms", F.lit(None).cast("string")
        )
    )
    with cached(pending), cached(read_announced(pending, store, layout)) as files:
        existing = table.read().select(
            "folder", "id", F.col("delivery_seq").alias("stored_seq"), *AUDIT_COLUMNS
        )
        version_cols = {
            "delivery_seq": F.greatest("delivery_seq", "stored_seq"),
            "revision": F.lit(table.version() + 1),
        }
        table.upsert(
            arrived_documents(files, run_time)
            .join(existing, ["folder", "id"], "left")
            .withColumns(version_cols)
        )
        succeeded = with_outcome(pending, files, layout).filter(F.isnull("reason"))
        return _acknowledge(succeeded.withColumn("n_deliveries", F.lit(0)), warehouse)


def _write_documents(
    deliveries: DataFrame,
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    batch: MicroBatch,
) -> DataFrame:
    """Upsert the documents referenced by the deliveries and return each delivery's outcome."""
    with cached(read_announced(deliveries, store, warehouse.layout)) as files:
        outcomes, _ = run_concurrently(
            warehouse.spark,
            partial(with_outcome, deliveries, files, warehouse.layout),
            partial(
                warehouse.documents.upsert, arrived_documents(files, run_time), batch
            ),
        )
    return outcomes


def _acknowledge(
    outcomes: DataFrame, warehouse: Warehouse, batch: MicroBatch | None = None
) -> int:
    entries = outcomes.withColumn(
        "ack_seq", F.when(F.isnull("reason"), F.col("delivery_seq"))
    )
    table = acknowledgements_table(warehouse)
    return table.upsert(table.merge(entries), batch)


def _merge_acknowledgements(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    first_ack = F.min(
        F.when(F.isnotnull("ack_seq"), F.struct("ack_seq", "folder", "id"))
    )
    merged_df = entries.groupBy(*key).agg(
        F.sum("n_deliveries").alias("n_deliveries"), first_ack.alias("first")
    )
    return merged_df.select(
        "message_id",
        "n_deliveries",
        F.isnotnull("first").alias("acknowledged"),
        "first.*",
    )


def distinct_messages_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "distinct_messages",
        "message_id string, sent_at timestamp, body string, object_key string",
    )


def deduplicate_messages(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Append each message once. Redeliveries can arrive at any time, so the state keeps every message's digest.

    Streaming deduplication has no map-side step, so a stateless first pass limits skew from heavily duplicated messages.
    """
    dedup_key = F.to_json(
        F.struct("message_id", F.unix_micros("sent_at").alias("sent_at"), "body")
    )
    hashed_df = messages.withColumn("digest", F.unhex(F.sha2(dedup_key, 256)))
    deduplicated_df = hashed_df.mapInArrow(
        _deduplicate_within_batches, hashed_df.schema
    ).dropDuplicates(["digest"])
    table = distinct_messages_table(warehouse)
    for_each_batch(
        decode(deduplicated_df),
        warehouse.checkpoint("drop_redeliveries"),
        table.append,
        every,
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
