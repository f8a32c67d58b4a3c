"""Sync the document table with the store, preserving reconciliation results for unchanged documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.jobs.merges import MergeResult
from granary.jobs.runs import filter_folders
from granary.operators import documents
from granary.scratch import measure
from granary.sinks.reports import append_report
from granary.sources.stores import ObjectStore
from granary.warehouse import Warehouse

_ACTIONS = ("inserted", "updated", "deleted", "kept")


def sync_documents(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folders: Sequence[str] | None = None,
) -> MergeResult:
    """Insert, update and delete rows in a single commit so that some or all folders match the result of a bulk load.

    Rows with equivalent JSON are left unchanged, and folders without changes are not rewritten. Documents written
    concurrently by event ingestion are preserved.
    """
    table = warehouse.documents
    action = F.col("action")
    with table.rebuilding() as base_version:
        source_df = documents.deduplicate_bulk_files(
            documents.classify(store.read_documents(warehouse.layout, folders))
        )
        actions_df = _compute_sync_actions(
            filter_folders(table.read(), folders), source_df
        )
        diff = measure(
            actions_df, changed=F.collect_set(F.when(action != "kept", F.col("folder")))
        )
        if changed_folders := list(diff.metrics["changed"]):
            affected_df = filter_folders(diff.rows, changed_folders)
            upserts_df = documents.with_audit_columns(
                affected_df.filter(action.isin("inserted", "updated")), run_time
            )
            output_df = upserts_df.withColumn(
                "revision", F.lit(base_version + 1)
            ).unionByName(affected_df.filter(action == "kept"))
            table.publish(table.stage(output_df), changed_folders, as_of=base_version)
    report_df = diff.rows.groupBy("folder").agg(
        *[F.count_if(action == name).alias(f"n_{name}") for name in _ACTIONS]
    )
    append_report(report_df, warehouse.path("reports/sync_documents"), run_time)
    return MergeResult(diff.rows.select("folder", "id", "action"), report_df)


def _compute_sync_actions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row per source or target key with its `action`, existing column values and resulting `json`."""
    join_inputs = target_df.withColumn(
        "is_stored", F.lit(True)
    ), source_df.withColumnRenamed("json", "offered")
    # Skip parsing when the JSON strings are identical.
    text_differs = F.col("json") != F.col("offered")
    joined_df = J.with_parsed_value(
        join_inputs[0].join(join_inputs[1], ["folder", "id"], "full"),
        F.when(text_differs, F.col("json")),
        "old",
    )
    joined_df = J.with_parsed_value(
        joined_df, F.when(text_differs, F.col("offered")), "new"
    )
    action = (
        F.when(F.isnull("offered"), "deleted")
        .when(F.isnull("is_stored"), "inserted")
        .when(~text_differs | J.is_equal("old", "new"), "kept")
        .otherwise("updated")
    )
    content = F.when(F.col("action") == "kept", F.col("json")).otherwise(
        F.col("offered")
    )
    return (
        J.with_column_computed_once(joined_df, "action", action)
        .withColumn("json", content)
        .select(*target_df.columns, "action")
    )
