"""Jobs that merge the store's documents into the existing document table, writing only the rows that change."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import times
from granary.jobs.runs import filter_folders
from granary.layout import AUDITED_FOLDERS
from granary.operators import documents
from granary.operators.keyed import keep_last
from granary.scratch import cached, materialize
from granary.sinks.reports import append_report
from granary.sources.stores import ObjectStore
from granary.warehouse import Warehouse

_WRITE_ACTIONS = ("inserted", "updated")


@dataclass(frozen=True)
class MergeResult:
    """The merge `action` for each source (folder, id) key, and a report of per-folder totals."""

    actions: DataFrame
    report: DataFrame


def upsert_audited(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folders: Sequence[str] | None = None,
) -> MergeResult:
    """Upsert the documents of audited folders and reset their audit columns, so that they are reconciled again."""
    audited_folders = [
        folder for folder in AUDITED_FOLDERS if folders is None or folder in folders
    ]
    with cached(
        _classify_files(store.read_documents(warehouse.layout, audited_folders))
    ) as files_df:
        source_df = documents.deduplicate_bulk_files(files_df)
        return _merge(
            warehouse,
            "refresh_audited",
            files_df,
            source_df,
            F.lit("updated"),
            run_time,
        )


def insert_missing(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folders: Sequence[str] | None = None,
) -> MergeResult:
    """Insert new documents from unaudited folders, leaving existing rows unchanged."""
    candidate_folders = store.folders(warehouse.layout) if folders is None else folders
    unaudited_folders = [
        folder for folder in candidate_folders if folder not in AUDITED_FOLDERS
    ]
    with cached(
        _classify_files(store.read_documents(warehouse.layout, unaudited_folders))
    ) as files_df:
        source_df = documents.deduplicate_bulk_files(files_df)
        return _merge(
            warehouse, "insert_missing", files_df, source_df, F.lit("ignored"), run_time
        )


def load_changed(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folders: Sequence[str] | None = None,
) -> MergeResult:
    """Incrementally upsert documents, reading only the files that are new or changed relative to the manifest.

    An existing row is kept if it was appended after its file was last modified. The manifest is updated only after
    the documents are committed, so a run interrupted between the two steps can safely be retried.
    """
    manifest = warehouse.manifest
    manifest_df = filter_folders(manifest.read(), folders).withColumnRenamed(
        "size", "recorded_size"
    )
    modified_at = times.truncate_to_second("last_modified")
    is_unchanged = (F.col("recorded_size") == F.col("size")) & (
        F.col("date") >= modified_at
    )
    changed_files_df = materialize(
        store.list_documents(warehouse.layout, folders)
        .join(manifest_df, ["folder", "fname"], "left")
        .filter(~is_unchanged.eqNullSafe(True))
        .select(
            "object_key", "folder", "fname", "size", "last_modified", "delivery_seq"
        )
    )
    with cached(
        _classify_files(
            store.fetch(changed_files_df, warehouse.layout.prefixes_of(folders))
        )
    ) as files_df:
        latest_df = keep_last(
            files_df.filter(F.isnotnull("id")),
            ["folder", "id"],
            ["last_modified", "fname"],
        )
        source_df = latest_df.select(
            "folder", "id", F.col("content").alias("json"), "last_modified"
        )
        on_conflict = F.when(
            F.col("stored_at") > F.col("last_modified"), "kept"
        ).otherwise("updated")
        result = _merge(
            warehouse, "load_changed", files_df, source_df, on_conflict, run_time
        )
    manifest.upsert(
        changed_files_df.withColumns(
            {
                "date": modified_at,
                "updated_at": F.lit(run_time),
                "revision": F.lit(manifest.version() + 1),
            }
        )
    )
    return result


def _classify_files(files_df: DataFrame) -> DataFrame:
    return documents.classify(files_df).select(
        "folder", "fname", "last_modified", "content", "id", "fault"
    )


def _merge(
    warehouse: Warehouse,
    job: str,
    files_df: DataFrame,
    source_df: DataFrame,
    on_conflict: Column,
    run_time: datetime,
) -> MergeResult:
    """Merge `source_df`, which must have one document per key, into the document table.

    `on_conflict` is the action for keys that already exist; only 'updated' overwrites the row.
    """
    table = warehouse.documents
    target_df = table.read().select(
        "folder",
        "id",
        "delivery_seq",
        F.col("appended_at").alias("stored_at"),
        F.lit(True).alias("is_stored"),
    )
    actions_df = materialize(
        source_df.join(target_df, ["folder", "id"], "left")
        .withColumn(
            "action", F.when(F.col("is_stored"), on_conflict).otherwise("inserted")
        )
        .withColumn(
            "json", F.when(F.col("action").isin(*_WRITE_ACTIONS), F.col("json"))
        )
    )
    changes_df = actions_df.filter(F.col("action").isin(*_WRITE_ACTIONS)).withColumn(
        "revision", F.lit(table.version() + 1)
    )
    table.upsert(documents.with_audit_columns(changes_df, run_time))

    file_counts_df = files_df.groupBy("folder").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("fault") == "empty").alias("n_empty"),
        F.count_if(F.col("fault") != "empty").alias("n_unusable"),
    )
    merge_counts_df = actions_df.groupBy("folder").agg(
        F.count("*").alias("n_offered"),
        F.count_if(F.col("action").isin(*_WRITE_ACTIONS)).alias("n_written"),
    )
    report_df = materialize(
        file_counts_df.join(merge_counts_df, "folder", "left").fillna(0)
    )
    append_report(report_df, warehouse.path(f"reports/{job}"), run_time)
    return MergeResult(actions_df.select("folder", "id", "action"), report_df)
