"""Streaming jobs that mask record files on notification and upsert their records on arrival."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.entities import Entity
from granary.functions import times
from granary.jobs.masking import MaskedArea
from granary.jobs.validation import FAULT_SCHEMA
from granary.layout import MASKED_RECORD_PREFIX
from granary.operators import records
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.plans import snapshots
from granary.scratch import cached, measure
from granary.sinks.table import MicroBatch
from granary.sources.notifications import decode
from granary.sources.stores import ObjectStore
from granary.streaming.ingest import dead_letters
from granary.streaming.runner import for_each_batch
from granary.warehouse import Warehouse


def mask_announced_files(
    messages: DataFrame,
    store: ObjectStore,
    warehouse: Warehouse,
    masked_area: MaskedArea,
    run_time: datetime | None,
    every: str | None = None,
) -> None:
    """Write a masked copy of each notification's record file. A repeat notification overwrites the copy."""

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        with cached(deliveries):
            object_keys = (
                deliveries.filter(F.isnotnull("object_key"))
                .select("object_key")
                .distinct()
            )
            masked_area.add(store.fetch(object_keys), run_time or times.now(), batch)
            reason = F.when(F.col("is_json"), "no_key").otherwise("bad_body")
            invalid_df = deliveries.filter(F.isnull("object_key")).withColumn(
                "reason", reason
            )
            dead_letters(warehouse, "mask_announced_files").append(invalid_df, batch)

    for_each_batch(
        decode(messages),
        warehouse.checkpoint("mask_announced_files"),
        process_batch,
        every,
    )


class LiveRecords:
    """Maintains an entity's current records per directory from files that may arrive out of order.

    Tracks each record's latest version and each directory's latest FULL snapshot, both independent of arrival order.
    A version is current unless that snapshot is newer, so change files can safely arrive before their FULL snapshot.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._entity = entity
        self._prefix = f"{'' if warehouse.layout.is_production else MASKED_RECORD_PREFIX}{entity.folder}/"
        self._checkpoint = warehouse.checkpoint(f"live_{entity.folder}")
        fields_ddl = ", ".join(f"`{field.lower()}` string" for field in entity.members)
        self._versions = warehouse.keyed_table(
            f"live/{entity.folder}_versions",
            f"directory string, {fields_ddl}, source_file string, file_date date, kind string, pos int",
            ["directory", entity.id_member.lower()],
            partial(keep_last, order=["file_date", snapshots.kind_rank(), "pos"]),
        )
        self._fulls = warehouse.keyed_table(
            f"live/{entity.folder}_fulls",
            "directory string, full_date date",
            ["directory"],
            partial(keep_last, order=["full_date"]),
        )
        self.faults = warehouse.table(f"live/{entity.folder}_faults", FAULT_SCHEMA)

    def apply(self, objects: DataFrame, every: str | None = None) -> None:
        """Upsert records from a stream of objects. Invalid files and elements are written to `faults`."""
        files = snapshots.filter_dated_files(
            objects.filter(F.col("object_key").startswith(self._prefix))
        )
        for_each_batch(
            records.validate(files), self._checkpoint, self._apply_batch, every
        )

    def read(self) -> DataFrame:
        versions = lookup(
            self._versions.read(), measure(self._fulls.read()), "directory"
        )
        return versions.filter(F.col("file_date") >= F.col("full_date")).drop(
            "file_date", "kind", "pos", "full_date"
        )

    def _apply_batch(self, validated_df: DataFrame, batch: MicroBatch) -> None:
        with cached(validated_df):
            columns = records.project("record", self._entity.members)
            versions = validated_df.filter("is_record").select(
                "directory",
                *columns,
                F.col("object_key").alias("source_file"),
                "file_date",
                "kind",
                "pos",
            )
            self._versions.upsert(
                self._versions.merge(versions.dropna(subset=self._versions.key)), batch
            )
            # Activate a FULL snapshot only after its records are committed, so readers never see an empty directory.
            full_snapshots = validated_df.filter(
                (F.col("kind") == "FULL") & F.isnull("file_fault")
            )
            self._fulls.upsert(
                self._fulls.merge(
                    full_snapshots.withColumnRenamed("file_date", "full_date")
                ),
                batch,
            )
            self.faults.append(records.faults(validated_df), batch)
