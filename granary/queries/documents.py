"""Queries for loading, merging, compacting and auditing vendor documents."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.audits import documents as audits
from granary.jobs import bulk_load, compaction, merges, paced_load, sync, validation
from granary.jobs.runs import Run
from granary.layout import AUDITED_FOLDERS
from granary.models import rejection
from granary.operators import schemas
from granary.plans import statements
from granary.queries import (
    DEV_LAYOUT,
    NEXT_DAY,
    RUN_TIME,
    create_warehouse,
    seed_warehouse,
)
from granary.queries.manifests import SMALL_CHUNK_LIMIT
from granary.sources.dataset import Dataset
from granary.warehouse import DOCUMENT_COLUMNS, PLAIN_DOCUMENT_COLUMNS, Warehouse

TRAIN_BEFORE = datetime(2024, 1, 20, tzinfo=UTC)


def _bulk_load(data_dir: str, warehouse: Warehouse, plain: bool = False) -> Run:
    dataset = Dataset(warehouse.spark, data_dir)
    manifest = dataset.table("file_manifest")
    return bulk_load.load_documents(
        dataset.store("lake_objects"), warehouse, manifest, RUN_TIME, plain=plain
    )


def _compact(data_dir: str, warehouse: Warehouse) -> tuple[Run, str]:
    """Run compaction and return the run result and catalog database name.

    A new database is created to avoid overwriting existing tables.
    """
    dataset = Dataset(warehouse.spark, data_dir)
    database = f"granary_{uuid.uuid4().hex}"
    warehouse.spark.sql(
        f"CREATE DATABASE {database} LOCATION '{warehouse.path('catalog')}'"
    )
    store = dataset.store("lake_objects")
    table_statements = dataset.table("table_statements")
    return (
        compaction.compact_folders(
            store, warehouse, table_statements, RUN_TIME, database=database
        ),
        database,
    )


def _with_actions(
    warehouse: Warehouse, merge_result: merges.MergeResult, columns: tuple[str, ...]
) -> DataFrame:
    merged = warehouse.documents.read().join(
        merge_result.actions, ["folder", "id"], "left"
    )
    return merged.select(*columns, F.coalesce("action", F.lit("kept")).alias("action"))


def bulk_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the production document table from the files in the manifest."""
    warehouse = create_warehouse(spark)
    _bulk_load(data_dir, warehouse).require_written()
    return warehouse.documents.read().select(*DOCUMENT_COLUMNS)


def bulk_document_load_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the development document table, reading PII folders only from masked copies."""
    warehouse = create_warehouse(spark, DEV_LAYOUT)
    _bulk_load(data_dir, warehouse).require_written()
    return warehouse.documents.read().select(*DOCUMENT_COLUMNS)


def bulk_document_load_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the plain document table, keeping the first file for each id."""
    warehouse = create_warehouse(spark)
    _bulk_load(data_dir, warehouse, plain=True).require_written()
    return warehouse.plain_documents.read()


def bulk_load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a production bulk load and report the outcomes of the listed files per folder."""
    return _bulk_load(data_dir, create_warehouse(spark)).report.drop("error")


def load_time_estimate(
    spark: SparkSession, data_dir: str, n_waves: int = 4
) -> DataFrame:
    """Compare estimated and actual remaining load time after each wave (batch of chunks)."""
    dataset = Dataset(spark, data_dir)
    store = dataset.store("lake_objects")
    manifest = dataset.table("file_manifest")
    run_result, progress = paced_load.load_in_waves(
        store,
        create_warehouse(spark),
        manifest,
        RUN_TIME,
        chunk_limit=SMALL_CHUNK_LIMIT,
        n_waves=n_waves,
    )
    run_result.require_written()
    return progress


def folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each folder into NDJSON files and summarize the resulting chunks."""
    warehouse = create_warehouse(spark)
    run_result, _ = _compact(data_dir, warehouse)
    run_result.require_written()
    return compaction.read_back_chunks(warehouse)


def catalog_table_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate each folder's catalog table over its compacted files and report the rows read from it."""
    return compaction.read_back_tables(*_compact(data_dir, create_warehouse(spark)))


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine document files that cannot be loaded and return each with its failure reason and content."""
    warehouse = create_warehouse(spark)
    validation.quarantine_documents(
        Dataset(spark, data_dir).store("lake_objects"), warehouse
    )
    return warehouse.quarantine.read()


def merge_documents_audit_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert documents in audited folders, reset their audit columns and return those folders' rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.documents.replace(
        dataset.table("stored_documents").filter(F.col("folder").isin(*AUDITED_FOLDERS))
    )
    merge_result = merges.upsert_audited(
        dataset.store("lake_objects"), warehouse, RUN_TIME
    )
    return _with_actions(warehouse, merge_result, DOCUMENT_COLUMNS)


def merge_documents_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the new documents in non-audited folders and return those folders' rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.documents.replace(
        dataset.table("stored_documents").filter(
            ~F.col("folder").isin(*AUDITED_FOLDERS)
        )
    )
    merge_result = merges.insert_missing(
        dataset.store("lake_objects"), warehouse, RUN_TIME
    )
    return _with_actions(warehouse, merge_result, PLAIN_DOCUMENT_COLUMNS)


def incremental_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that are new or changed relative to the manifest and return the updated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    seed_warehouse(warehouse, dataset)
    merge_result = merges.load_changed(
        dataset.store("lake_objects"), warehouse, RUN_TIME
    )
    return _with_actions(warehouse, merge_result, PLAIN_DOCUMENT_COLUMNS)


def document_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the table with two daily store snapshots, including deletes, and report each run's action per row."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    join_keys = ["folder", "id"]
    warehouse.documents.replace(dataset.table("stored_documents"))
    day1_actions = sync.sync_documents(
        dataset.store("lake_objects"), warehouse, RUN_TIME
    ).actions.toDF(*join_keys, "action_1")
    day2_actions = sync.sync_documents(
        dataset.store("lake_objects_later"), warehouse, NEXT_DAY
    ).actions.toDF(*join_keys, "action_2")
    all_documents = day1_actions.join(day2_actions, join_keys, "full").join(
        warehouse.documents.read(), join_keys, "left"
    )
    return all_documents.select(*DOCUMENT_COLUMNS, "action_1", "action_2")


def document_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the member paths and their JSON types for each folder's documents."""
    return schemas.infer_member_types(
        Dataset(spark, data_dir).store("lake_objects").read_documents()
    )


def table_statement_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL for a typed, nested table over each folder's compacted documents."""
    return statements.propose_statements(
        Dataset(spark, data_dir).store("lake_objects").read_documents()
    )


def declared_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema drift status of each member found in the documents or declared in the stored DDL."""
    dataset = Dataset(spark, data_dir)
    return statements.schema_drift(
        dataset.store("lake_objects").read_documents(),
        dataset.table("table_statements"),
    )


def duplicate_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that appear in multiple files and flag whether the deduplication policy affects the result."""
    return audits.find_duplicate_ids(Dataset(spark, data_dir).store("lake_objects"))


def document_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the object store to find unloaded, orphaned or stale documents."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_table(
        dataset.store("lake_objects"), dataset.table("stored_documents")
    )


def orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that reference a missing parent document."""
    return audits.find_orphaned_files(Dataset(spark, data_dir).store("lake_objects"))


def grower_acreage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate farm count, field count and total acreage per grower."""
    return audits.aggregate_grower_acreage(
        Dataset(spark, data_dir).store("lake_objects")
    )


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct document count per folder and month."""
    return audits.estimate_distinct_ids(Dataset(spark, data_dir).store("lake_objects"))


def reconciliation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending, matched and rejected documents per audited folder."""
    return audits.summarize_reconciliation_backlog(
        Dataset(spark, data_dir).table("stored_documents")
    )


def rejection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each audited document's rejection risk with a model trained on earlier reconciliation outcomes."""
    stored_documents = Dataset(spark, data_dir).spread_table("stored_documents")
    return rejection.train_and_score(
        stored_documents, TRAIN_BEFORE, create_warehouse(spark).path("models/rejection")
    )
