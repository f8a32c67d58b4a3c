"""Reload the flat farm, field and user tables from each directory's latest snapshot and subsequent change files."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.entities import (
    ACCOUNT_MEMBERS,
    ENTITIES,
    FARM,
    FIELD,
    ORGANIZATION_MEMBERS,
    USER,
)
from granary.functions import keys
from granary.jobs.masking import MaskedArea
from granary.jobs.runs import Run
from granary.jobs.validation import FAULT_SCHEMA
from granary.layout import MASKED_RECORD_PREFIX
from granary.operators import nested, records
from granary.operators.keyed import keep_last
from granary.plans import snapshots
from granary.scratch import cached, measure
from granary.sinks.reports import append_report
from granary.sinks.table import Table
from granary.sources.stores import ObjectStore
from granary.tasks import run_concurrently
from granary.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_COUNTRIES = ("USA",)
ALL_COUNTRIES = ("USA", "CAN")

_MEMBERS_BY_TABLE = {
    "farm": FARM.members,
    "field": FIELD.members,
    "user": (*USER.members, "PhoneNumbers"),
    "organization": (*ORGANIZATION_MEMBERS, "User_Eid"),
    "account": (*ACCOUNT_MEMBERS, "Organization_Eid"),
}
TABLES = tuple(_MEMBERS_BY_TABLE)
_USER_TABLES = ["user", "organization", "account"]
_FAILED_STATUSES = ("no_full", "bad_file")


def _build_string_schema(table_name: str) -> str:
    return ", ".join(
        f"`{member.lower()}` string" for member in _MEMBERS_BY_TABLE[table_name]
    )


def get_snapshot_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return the farm, field, user, organization or account snapshot table."""
    schema = f"{_build_string_schema(table_name)}, row_loaded_timestamp timestamp, source_file string"
    return warehouse.table(f"snapshots/{table_name}", schema)


def get_current_table(warehouse: Warehouse, folder: str) -> Table:
    """Return the current-state table, which has one row per farm or field."""
    return warehouse.table(
        f"current/{folder}",
        f"{_build_string_schema(folder)}, source_file string, n_versions bigint",
    )


def get_missing_id_table(warehouse: Warehouse, folder: str) -> Table:
    return warehouse.table(f"current/{folder}_without_id", "object_key string, pos int")


def get_snapshot_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for invalid files and elements among the selected files."""
    return warehouse.table(
        "snapshot_quarantine", f"folder string, {FAULT_SCHEMA}", "folder"
    )


def get_load_log_table(warehouse: Warehouse) -> Table:
    """Return the log of which file was loaded into which table and when, across all runs."""
    return warehouse.table(
        "load_log", "table_name string, source_file string, loaded_at timestamp"
    )


def _get_source_prefixes(folders: Sequence[str], countries: Sequence[str]) -> list[str]:
    return [
        prefix
        for folder in folders
        for prefix in ENTITIES[folder].source_prefixes(countries)
    ]


def mask_snapshots(
    store: ObjectStore,
    masked_area: MaskedArea,
    run_time: datetime,
    folders: Sequence[str] = tuple(ENTITIES),
    countries: Sequence[str] = DEFAULT_COUNTRIES,
) -> None:
    """Write masked copies of the files that a load of these folders would select."""
    masked_area.add(
        store.read_chosen(
            snapshots.current_files, _get_source_prefixes(folders, countries)
        ),
        run_time,
    )


def load_snapshots(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folders: Sequence[str] = tuple(ENTITIES),
    countries: Sequence[str] = DEFAULT_COUNTRIES,
) -> Run:
    """Overwrite the given folders' tables, each in one write covering all `countries`, and report on every directory.

    The farm and field tables keep every version of a record. Users are normalized into distinct users, organizations
    and accounts. All tables are fully staged before any is published.
    """
    loaded_at = F.lit(run_time)
    with _read_current_snapshot(
        store, warehouse, _get_source_prefixes(folders, countries)
    ) as snapshot:
        outputs = [
            (
                get_snapshot_table(warehouse, table_name),
                df.withColumn("row_loaded_timestamp", loaded_at),
            )
            for folder in dict.fromkeys(folders)
            for table_name, df in _flatten(snapshot.records, folder).items()
        ]
        quarantine_table = get_snapshot_quarantine_table(warehouse)
        staged_quarantine, *staged_writes = run_concurrently(
            warehouse.spark,
            partial(quarantine_table.stage, snapshot.faults),
            *[partial(table.stage, df) for table, df in outputs],
        )
        for (table, _), staged_write in zip(outputs, staged_writes):
            table.publish(staged_write)
        quarantine_table.publish(staged_quarantine, folders)

        table_names = F.when(
            F.col("folder") == USER.folder, F.lit(_USER_TABLES)
        ).otherwise(F.array("folder"))
        files_df = snapshot.records.select(
            "folder", F.col("object_key").alias("source_file")
        ).distinct()
        load_log_df = files_df.select(
            F.explode(table_names).alias("table_name"),
            "source_file",
            loaded_at.alias("loaded_at"),
        )
        run_concurrently(
            warehouse.spark,
            partial(get_load_log_table(warehouse).append, load_log_df),
            partial(
                append_report,
                snapshot.run.report,
                warehouse.path("reports/load_snapshots"),
                run_time,
            ),
        )
    return snapshot.run


def load_current_state(
    store: ObjectStore,
    warehouse: Warehouse,
    run_time: datetime,
    folder: str,
    countries: Sequence[str] = ALL_COUNTRIES,
) -> Run:
    """Overwrite the current farm or field table with each id's full record from its latest file."""
    with _read_current_snapshot(
        store, warehouse, _get_source_prefixes([folder], countries)
    ) as snapshot:
        versions_df = snapshot.records.withColumn("record_id", records.record_id())
        latest_df = keep_last(
            versions_df.filter(F.isnotnull("record_id")),
            ["record_id"],
            ["file_date", snapshots.kind_rank(), "object_key", "pos"],
            n_versions=F.count("*"),
        )
        columns = records.project("record", ENTITIES[folder].members)
        current_df = latest_df.select(
            *columns, F.col("object_key").alias("source_file"), "n_versions"
        )
        run_concurrently(
            warehouse.spark,
            partial(get_current_table(warehouse, folder).replace, current_df),
            partial(
                get_missing_id_table(warehouse, folder).replace,
                versions_df.filter(F.isnull("record_id")),
            ),
        )
    append_report(
        snapshot.run.report, warehouse.path("reports/load_current_state"), run_time
    )
    return snapshot.run


def _flatten(records_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    folder_df = records_df.filter(F.col("folder") == folder)
    if folder == USER.folder:
        return nested.normalize(folder_df)
    columns = records.project("record", ENTITIES[folder].members)
    return {
        folder: folder_df.select(*columns, F.col("object_key").alias("source_file"))
    }


@dataclass(frozen=True)
class _CurrentSnapshot:
    records: DataFrame
    faults: DataFrame
    run: Run


@contextmanager
def _read_current_snapshot(
    store: ObjectStore, warehouse: Warehouse, prefixes: Sequence[str]
) -> Iterator[_CurrentSnapshot]:
    """Parse and cache the selected files. A directory with an invalid selected file is excluded as incomplete.

    Outside production, files are selected by their raw keys but read from the masked area, so a file that could not
    be masked fails its directory instead of being silently skipped.
    """
    listing_df = store.listing(prefixes)
    selected_df = snapshots.current_files(listing_df).select(
        "object_key",
        "directory",
        "kind",
        "file_date",
        keys.first_segment("object_key").alias("folder"),
    )
    if not warehouse.layout.is_production:
        store = MaskedArea(warehouse).store()
        selected_df = selected_df.withColumn(
            "object_key", F.concat(F.lit(MASKED_RECORD_PREFIX), "object_key")
        )
        prefixes = [MASKED_RECORD_PREFIX + prefix for prefix in prefixes]
    with ExitStack() as stack:
        validated_df = stack.enter_context(
            cached(records.validate(store.fetch(selected_df, prefixes)))
        )
        report = measure(
            _build_directory_report(listing_df, validated_df),
            n_failed=F.count_if(F.col("status").isin(*_FAILED_STATUSES)),
        )
        log.info(
            "%d of %d directories failed", report.metrics["n_failed"], report.count
        )
        invalid_dirs_df = report.rows.filter(F.col("status") == "bad_file").select(
            "directory"
        )
        if (
            not report.metrics["n_failed"]
            or report.fits_broadcast
            or measure(invalid_dirs_df).fits_broadcast
        ):
            valid_records_df = validated_df.filter("is_record").join(
                F.broadcast(invalid_dirs_df), "directory", "left_anti"
            )
        else:
            # Re-reading the valid directories is cheaper than shuffling every parsed record.
            valid_files_df = store.fetch(
                selected_df.join(invalid_dirs_df, "directory", "left_anti"), prefixes
            )
            valid_records_df = stack.enter_context(
                cached(records.records(valid_files_df))
            )
        yield _CurrentSnapshot(
            valid_records_df.select(
                "folder", "object_key", "kind", "file_date", "pos", "record"
            ),
            records.faults(validated_df),
            Run(report.rows, report.metrics["n_failed"]),
        )


def _build_directory_report(
    listing_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    listing_counts_df = listing_df.groupBy(
        keys.directory("object_key").alias("directory")
    ).agg(F.count_if(F.col("object_key").endswith("json")).alias("n_listed"))
    validation_metrics_df = validated_df.groupBy("directory").agg(
        F.count_if(F.col("pos").isin(records.WHOLE_FILE_POS, 0)).alias("n_chosen"),
        F.min(F.when(F.isnotnull("file_fault"), F.col("object_key"))).alias(
            "first_bad_file"
        ),
        F.count_if("is_record").alias("n_records"),
        F.count_if(
            ~F.col("is_record") & (F.col("pos") != records.WHOLE_FILE_POS)
        ).alias("n_invalid"),
    )
    status = (
        F.when(F.isnull("n_chosen"), "no_full")
        .when(F.isnotnull("first_bad_file"), "bad_file")
        .when(F.col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    return listing_counts_df.join(validation_metrics_df, "directory", "left").select(
        "directory",
        keys.first_segment("directory").alias("folder"),
        status.alias("status"),
        "n_listed",
        F.zeroifnull("n_chosen").alias("n_chosen"),
        "first_bad_file",
        *[
            F.when(status == "ok", F.col(name)).otherwise(0).alias(name)
            for name in ("n_records", "n_invalid")
        ],
    )
