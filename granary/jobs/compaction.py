"""Compact small document files into a few JSON Lines files registered as a catalog table."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.jobs.runs import (
    FolderMetrics,
    Run,
    figures_by_folder,
    finish_run,
    filter_folders,
    run_folders,
)
from granary.operators import documents
from granary.plans.chunks import plan_greedy
from granary.scratch import cached
from granary.sinks import catalog
from granary.sinks.table import Table
from granary.sources.stores import ObjectStore
from granary.tasks import run_concurrently
from granary.warehouse import Warehouse

MAX_CHUNK_BYTES = 1_500_000_000
_REPORT_COLUMNS = (
    "n_files bigint, n_skipped bigint, table_name string, table_status string"
)


def get_chunk_index_table(warehouse: Warehouse) -> Table:
    """Return the table of input file counts and sizes per chunk."""
    schema = "folder string, chunk bigint, n_files bigint, total_bytes bigint, n_skipped bigint"
    return warehouse.table("compacted_chunks", schema, "folder")


def get_skipped_files_table(warehouse: Warehouse) -> Table:
    """Return the table of files skipped during compaction."""
    return warehouse.table(
        "uncompacted_files", "folder string, fname string, reason string", "folder"
    )


def compact_folders(
    store: ObjectStore,
    warehouse: Warehouse,
    statements_df: DataFrame,
    run_time: datetime,
    folders: Sequence[str] | None = None,
    chunk_limit: int = MAX_CHUNK_BYTES,
    database: str | None = None,
) -> Run:
    """Overwrite the compacted files of some or all folders and recreate their catalog tables in `database`.

    Each file containing a JSON object becomes one line, without deduplication. `statements_df` provides the DDL
    `statement` for each `folder`. A folder fails if its files cannot be written or its DDL statement fails.
    """
    compacted = warehouse.compacted
    index_table = get_chunk_index_table(warehouse)
    skipped_table = get_skipped_files_table(warehouse)
    statements_by_folder = figures_by_folder(filter_folders(statements_df, folders))

    def compact_batch(folder_batch: list[str]) -> FolderMetrics:
        planned_df = plan_greedy(
            store.list_documents(warehouse.layout, folder_batch).drop("last_modified"),
            chunk_limit,
        )
        with cached(
            documents.classify(
                store.fetch_in_ranges(
                    planned_df, warehouse.layout.prefixes_of(folder_batch)
                )
            )
        ) as files_df:
            is_skipped = ~F.col("is_object")
            chunks_df = files_df.groupBy("folder", "chunk").agg(
                F.count("*").alias("n_files"),
                F.sum("size").alias("total_bytes"),
                F.count_if(is_skipped).alias("n_skipped"),
            )
            staged_index = index_table.stage(chunks_df)
            staged_lines, staged_skipped = run_concurrently(
                warehouse.spark,
                partial(compacted.stage, files_df),
                partial(
                    skipped_table.stage,
                    files_df.filter(is_skipped).withColumnRenamed("fault", "reason"),
                ),
            )
        compacted.publish(staged_lines, folder_batch)
        index_table.publish(staged_index, folder_batch)
        skipped_table.publish(staged_skipped, folder_batch)
        totals_df = (
            index_table.read()
            .groupBy("folder")
            .agg(*[F.sum(name).alias(name) for name in ("n_files", "n_skipped")])
        )
        counts, *table_results = run_concurrently(
            warehouse.spark,
            partial(figures_by_folder, totals_df),
            *[partial(register_table, folder) for folder in folder_batch],
        )
        zero_counts = {"n_files": 0, "n_skipped": 0}
        return {
            folder: counts.get(folder, zero_counts) | result
            for folder, result in zip(folder_batch, table_results)
        }

    def register_table(folder: str) -> dict[str, Any]:
        statement = statements_by_folder.get(folder, {}).get("statement")
        table_status = catalog.recreate_table(
            warehouse.spark, folder, statement, str(compacted.root), database
        )
        status = "failed" if table_status == "failed" else "ok"
        return {
            "table_name": catalog.table_name(folder),
            "table_status": table_status,
            "status": status,
        }

    if folders is None:
        folders = [*store.folders(warehouse.layout), *index_table.partitions()]
    return finish_run(
        warehouse,
        "compact_folders",
        run_time,
        run_folders(folders, compact_batch),
        _REPORT_COLUMNS,
    )


def read_back_chunks(warehouse: Warehouse) -> DataFrame:
    """Return each chunk's input totals with the line and distinct id counts read from its output files."""
    index_table = get_chunk_index_table(warehouse)
    line_counts_df = count_lines(
        warehouse.compacted.read(index_table.partitions()), "chunk"
    )
    return (
        index_table.read()
        .drop("n_skipped")
        .join(line_counts_df, ["folder", "chunk"], "left")
        .fillna(0)
    )


def read_back_tables(run: Run, database: str | None = None) -> DataFrame:
    """Return each catalog table's `status` after a run, with `n_rows` queried from the recreated tables."""
    spark = run.report.sparkSession
    tables_df = run.report.select(
        "folder", "table_name", F.coalesce("table_status", "status").alias("status")
    )
    rows_df = tables_df.select("folder").filter(F.lit(False))
    for folder in figures_by_folder(tables_df.filter(F.col("status") == "ok")):
        rows_df = rows_df.union(
            spark.table(catalog.qualified_name(folder, database)).select(F.lit(folder))
        )
    n_rows = F.when(F.col("status") == "ok", F.zeroifnull("count"))
    return tables_df.join(rows_df.groupBy("folder").count(), "folder", "left").select(
        *tables_df.columns, n_rows.alias("n_rows")
    )


def count_lines(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Count compacted lines (`n_lines`) and distinct ids (`n_ids`) by folder and `group_col`."""
    aggregations = (
        F.count("*").alias("n_lines"),
        F.count_distinct("id").alias("n_ids"),
    )
    return documents.parse(lines_df).groupBy("folder", group_col).agg(*aggregations)
