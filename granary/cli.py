"""Command-line interface: `python -m granary <job> ...`. The exit status is 1 if any folder or directory failed."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from granary.entities import DEFAULT_MASKS, ENTITIES, SHARED_OBJECT_MASKS
from granary.extracts import EXTRACTS
from granary.functions import times
from granary.jobs import (
    bulk_load,
    compaction,
    database,
    imports,
    manifest,
    merges,
    paced_load,
    snapshot_load,
    sync,
    validation,
)
from granary.jobs.masking import MaskedArea
from granary.jobs.runs import Run, filter_folders
from granary.layout import AUDITED_FOLDERS, ENVIRONMENTS, PRODUCTION, Layout
from granary.models.rejection import RejectionModel
from granary.plans.chunks import DEFAULT_CHUNK_LIMIT
from granary.queries import databases, documents, events, extracts, manifests, records
from granary.scratch import scratch_scope
from granary.session import build_session
from granary.sinks.database import Database
from granary.sinks.table import Table
from granary.sources import exports, streams
from granary.sources.files import FileStore
from granary.sources.stores import ObjectStore, TableStore
from granary.streaming import ingest, monitors, queue
from granary.streaming.compaction import append_lines as append_landed_lines
from granary.streaming.records import LiveRecords, mask_announced_files
from granary.warehouse import Warehouse

QUERIES = {
    name: function
    for module in (manifests, documents, records, extracts, events, databases)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _names(text: str) -> list[str]:
    return text.split(",")


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS: dict[str, dict[str, Any]] = {
    "--warehouse": {
        "required": True,
        "help": "root of the outputs; each environment gets a folder in it",
    },
    "--environment": {
        "choices": ENVIRONMENTS,
        "required": True,
        "help": "all but prd read personal data masked",
    },
    "--run-time": {
        "type": _moment,
        "help": "time to stamp the rows with, in UTC unless stated (default: now)",
    },
    "--raw-prefix": {
        "default": PRODUCTION.raw_prefix,
        "help": "prefix of the document folders",
    },
    "--masked-prefix": {
        "default": PRODUCTION.masked_prefix,
        "help": "prefix of their masked copies",
    },
    "--store": {
        "required": True,
        "help": "directory or bucket of files, or an object table named *.parquet",
    },
    "--folders": {"type": _names, "help": "comma-separated folders (default: all)"},
    "--countries": {"type": _names, "help": "comma-separated country sources"},
    "--chunk-limit": {"type": int, "help": "bytes per chunk"},
    "--manifest": {
        "help": "a Parquet manifest, or 'database' (default: the warehouse's own)"
    },
    "--plain": {
        "action": "store_true",
        "help": "no audit columns, and the first file of an id wins",
    },
    "--waves": {"type": int, "default": 20, "help": "number of waves"},
    "--statements": {"required": True, "help": "Parquet table of folder and statement"},
    "--catalog-database": {
        "help": "where to create the tables (default: the current database)"
    },
    "--nested": {
        "action": "store_true",
        "help": "also mask the users' phones, organizations and accounts",
    },
    "--mirror": {
        "help": "directory or bucket that also gets each masked copy as a file"
    },
    "--source": {
        "required": True,
        "help": "directory of exports, or the name of a partitioned catalog table",
    },
    "--messages": {
        "required": True,
        "help": "directory in which Parquet files of queue deliveries land",
    },
    "--objects": {
        "required": True,
        "help": "directory in which Parquet files of objects land",
    },
    "--pull-bytes": {
        "type": int,
        "default": streams.DEFAULT_PULL_BYTES,
        "help": "input bytes per batch",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: end when nothing waits)"
    },
    "--to-database": {
        "action": "store_true",
        "help": "also upsert into the relational database",
    },
    "--keep-stored": {
        "action": "store_true",
        "help": "only add missing rows, changing none",
    },
    "--target": {"required": True, "help": "name of the database table"},
    "--append": {
        "action": "store_true",
        "help": "add to the database table instead of replacing it",
    },
    "--into": {"help": "append to this database table instead of the warehouse"},
    "--model": {"required": True, "help": "directory of the rejection model"},
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new directory for the result as Parquet (default: show the first rows)"
    },
    "entity": {"choices": ["farm", "field"]},
    "extract": {"choices": list(EXTRACTS)},
    "table": {
        "choices": [
            *(f"snapshots/{name}" for name in snapshot_load.TABLES),
            *(f"imports/{name}" for name in EXTRACTS),
        ]
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--environment", "--run-time")
_PREFIX_OPTIONS = ("--raw-prefix", "--masked-prefix")
_DOCUMENT_OPTIONS = ("--store", *_WAREHOUSE_OPTIONS, *_PREFIX_OPTIONS)
_MESSAGE_OPTIONS = ("--messages", "--pull-bytes")


def _require_table(table: Table) -> Table:
    """Return the table, or exit if it is missing. A missing table reads as empty and could wipe a downstream table."""
    if not table.exists():
        raise SystemExit(f"{table.path} has not been loaded yet")
    return table


class Invocation:
    """Builds job dependencies from the parsed options of a CLI invocation."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        option_values = vars(options)
        self.run_time = option_values.get("run_time") or times.now()
        self.layout = Layout(
            **{
                name: option_values[name]
                for name in ("environment", "raw_prefix", "masked_prefix")
                if name in option_values
            }
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.layout)

    @property
    def store(self) -> ObjectStore:
        path = self.options.store.rstrip("/")
        return (
            TableStore(self.spark.read.parquet(path))
            if path.endswith(".parquet")
            else FileStore(self.spark, path)
        )

    @property
    def database(self) -> Database:
        if configured_db := Database.configured(self.spark):
            return configured_db
        raise SystemExit("set spark.granary.database.url")

    @property
    def manifest(self) -> DataFrame:
        source = self.options.manifest
        if source == "database":
            return self.database.read(database.MANIFEST)
        return (
            self.spark.read.parquet(source)
            if source
            else _require_table(self.warehouse.manifest).read()
        )

    @property
    def masked_area(self) -> MaskedArea:
        mirror = (
            FileStore(self.spark, self.options.mirror) if self.options.mirror else None
        )
        return MaskedArea(
            self.warehouse,
            SHARED_OBJECT_MASKS if self.options.nested else DEFAULT_MASKS,
            mirror,
        )

    @property
    def messages(self) -> DataFrame:
        return streams.read_messages(
            self.spark, self.options.messages, self.options.pull_bytes
        )

    @property
    def objects(self) -> DataFrame:
        return streams.read_objects(
            self.spark, self.options.objects, self.options.pull_bytes
        )


Command = Callable[[Invocation], Run | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def rebuild_manifest(call: Invocation) -> Run:
    """rebuild the manifest from a fresh file listing"""
    return manifest.rebuild_manifest(
        call.store, call.warehouse, call.run_time, call.options.folders
    )


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def extend_manifest(call: Invocation) -> Run:
    """add new files to the manifest without updating existing rows"""
    return manifest.extend_manifest(
        call.store, call.warehouse, call.run_time, call.options.folders
    )


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def save_listing(call: Invocation) -> None:
    """save each folder's ordered file names and sizes"""
    manifest.save_listing_snapshot(call.store, call.warehouse, call.options.folders)


@_register_command(
    *_DOCUMENT_OPTIONS, "--folders", "--manifest", "--chunk-limit", "--plain"
)
def load_documents(call: Invocation) -> Run:
    """rebuild the document table and the compacted files from the files in the manifest"""
    folders = call.options.folders
    chunk_limit = call.options.chunk_limit or DEFAULT_CHUNK_LIMIT
    return bulk_load.load_documents(
        call.store,
        call.warehouse,
        call.manifest,
        call.run_time,
        folders,
        chunk_limit,
        call.options.plain,
    )


@_register_command(
    *_DOCUMENT_OPTIONS, "--folders", "--manifest", "--chunk-limit", "--waves"
)
def load_in_waves(call: Invocation) -> Run:
    """like load-documents, but in batches (waves), logging the estimated time remaining after each"""
    folders = call.options.folders
    chunk_limit = call.options.chunk_limit or DEFAULT_CHUNK_LIMIT
    result, _ = paced_load.load_in_waves(
        call.store,
        call.warehouse,
        call.manifest,
        call.run_time,
        folders,
        chunk_limit,
        call.options.waves,
    )
    return result


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def sync_documents(call: Invocation) -> None:
    """insert, update and delete documents to match the store, preserving reconciliation results for unchanged ones"""
    sync.sync_documents(call.store, call.warehouse, call.run_time, call.options.folders)


@_register_command("--warehouse", "--environment")
def compact_tables(call: Invocation) -> None:
    """compact the upserts in the manifest, document and acknowledgement tables to speed up reads"""
    warehouse = call.warehouse
    streaming_tables = ingest.versioned_documents(
        warehouse
    ), queue.acknowledgements_table(warehouse)
    for table in (warehouse.manifest, warehouse.documents, *streaming_tables):
        table.compact()


@_register_command("--warehouse", "--environment", "--model")
def train_rejection_model(call: Invocation) -> None:
    """train the rejection model on reconciled documents and save it to a new directory"""
    labeled_df = (
        _require_table(call.warehouse.documents)
        .read()
        .dropna(subset=["reconciled_at", "is_rejected"])
    )
    RejectionModel.train(
        filter_folders(labeled_df, AUDITED_FOLDERS), call.options.model
    )


@_register_command("--warehouse", "--environment", "--model")
def score_rejection_risk(call: Invocation) -> None:
    """score the documents pending reconciliation and overwrite the rejection_risk table"""
    pending_df = filter_folders(
        _require_table(call.warehouse.documents).read(), AUDITED_FOLDERS
    ).filter("reconciled_at is null")
    scored_df = RejectionModel.load(call.spark, call.options.model).score(pending_df)
    call.warehouse.table(
        "rejection_risk", "folder string, id string, risk double"
    ).replace(scored_df)


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def load_changed(call: Invocation) -> None:
    """upsert documents from files that are new or changed relative to the manifest"""
    merges.load_changed(call.store, call.warehouse, call.run_time, call.options.folders)


@_register_command(*_DOCUMENT_OPTIONS, "--folders")
def merge_documents(call: Invocation) -> None:
    """upsert documents from audited folders, resetting their audit columns, and insert new ones from other folders"""
    merges.upsert_audited(
        call.store, call.warehouse, call.run_time, call.options.folders
    )
    merges.insert_missing(
        call.store, call.warehouse, call.run_time, call.options.folders
    )


@_register_command(
    *_DOCUMENT_OPTIONS,
    "--folders",
    "--statements",
    "--chunk-limit",
    "--catalog-database",
)
def compact(call: Invocation) -> Run:
    """compact each folder into newline-delimited files and re-create its catalog table"""
    options = call.options
    ddl_df = call.spark.read.parquet(options.statements)
    chunk_limit = options.chunk_limit or compaction.MAX_CHUNK_BYTES
    return compaction.compact_folders(
        call.store,
        call.warehouse,
        ddl_df,
        call.run_time,
        options.folders,
        chunk_limit,
        options.catalog_database,
    )


@_register_command(*_DOCUMENT_OPTIONS)
def quarantine_documents(call: Invocation) -> None:
    """quarantine every document file that cannot be loaded"""
    validation.quarantine_documents(call.store, call.warehouse)


@_register_command("--store", *_WAREHOUSE_OPTIONS)
def validate_records(call: Invocation) -> None:
    """split all record files into valid records and validation errors"""
    validation.validate_records(call.store, call.warehouse)


@_register_command(
    "--store", *_WAREHOUSE_OPTIONS, "--folders", "--countries", "--nested", "--mirror"
)
def mask_snapshots(call: Invocation) -> None:
    """write masked copies of the current snapshot and change files"""
    folders = call.options.folders or list(ENTITIES)
    countries = call.options.countries or snapshot_load.ALL_COUNTRIES
    snapshot_load.mask_snapshots(
        call.store, call.masked_area, call.run_time, folders, countries
    )


@_register_command("--store", *_WAREHOUSE_OPTIONS, "--folders", "--countries")
def load_snapshots(call: Invocation) -> Run:
    """reload the farm, field, user, organization and account tables"""
    folders = call.options.folders or list(ENTITIES)
    countries = call.options.countries or snapshot_load.DEFAULT_COUNTRIES
    return snapshot_load.load_snapshots(
        call.store, call.warehouse, call.run_time, folders, countries
    )


@_register_command("entity", "--store", *_WAREHOUSE_OPTIONS, "--countries")
def load_current_state(call: Invocation) -> Run:
    """merge snapshot and change files into one current row per farm or field"""
    countries = call.options.countries or snapshot_load.ALL_COUNTRIES
    return snapshot_load.load_current_state(
        call.store, call.warehouse, call.run_time, call.options.entity, countries
    )


@_register_command("extract", "--source", *_WAREHOUSE_OPTIONS, "--pull-bytes", "--into")
def import_exports(call: Invocation) -> None:
    """mask, clean and append exports that have not been loaded yet"""
    extract = EXTRACTS[call.options.extract]
    source = call.options.source
    if "/" in source:
        df = exports.read_exports(
            call.spark, source, extract.source_schema, call.options.pull_bytes
        )
    else:
        df = exports.read_catalog_exports(call.spark, source, call.options.pull_bytes)
    if call.options.into:
        imports.import_into_database(
            df, call.warehouse, extract, call.run_time, call.database, call.options.into
        )
    else:
        imports.import_exports(df, call.warehouse, extract, call.run_time)


@_register_command(
    "--store", "--environment", "--run-time", *_PREFIX_OPTIONS, "--keep-stored"
)
def publish_manifest(call: Invocation) -> None:
    """re-create the manifest table in the relational database"""
    keep_stored = call.options.keep_stored
    database.publish_manifest(
        call.store, call.database, call.run_time, call.layout, keep_stored=keep_stored
    )


@_register_command("--store", "--environment", "--run-time", *_PREFIX_OPTIONS)
def publish_documents(call: Invocation) -> None:
    """upsert the documents into the relational database and verify them"""
    database.publish_documents(call.store, call.database, call.run_time, call.layout)


@_register_command("--store", "--environment", "--run-time", *_PREFIX_OPTIONS)
def merge_into_database(call: Invocation) -> None:
    """merge the files in the database's manifest into its document table, resetting the audit columns"""
    database.merge_documents(call.store, call.database, call.run_time, call.layout)


@_register_command(*_MESSAGE_OPTIONS, *_DOCUMENT_OPTIONS, "--every")
def ingest_into_database(call: Invocation) -> None:
    """upsert documents from file notifications into the database's document table, preserving the audit columns"""
    run_time = call.options.run_time
    trigger_interval = call.options.every
    ingest.ingest_into_database(
        call.messages,
        call.store,
        call.warehouse,
        call.database,
        run_time,
        trigger_interval,
    )


@_register_command("table", "--warehouse", "--environment", "--target", "--append")
def publish_table(call: Invocation) -> None:
    """atomically copy a snapshot or import table into the relational database"""
    group, name = call.options.table.split("/")
    if group == "imports":
        table = imports.import_table(call.warehouse, EXTRACTS[name])
    else:
        table = snapshot_load.get_snapshot_table(call.warehouse, name)
    database.publish_table(
        _require_table(table).read(),
        call.database,
        call.options.target,
        call.options.append,
    )


@_register_command("--warehouse", "--environment", "--target")
def publish_document_table(call: Invocation) -> None:
    """copy the loaded document table, with its audit columns, into the relational database"""
    _require_table(call.warehouse.documents)
    database.publish_document_table(call.warehouse, call.database, call.options.target)


@_register_command(*_MESSAGE_OPTIONS, *_DOCUMENT_OPTIONS, "--every", "--to-database")
def ingest_documents(call: Invocation) -> None:
    """upsert the manifest row and the document for each file notification"""
    options = call.options
    mirror = call.database if options.to_database else None
    ingest.ingest_documents(
        call.messages,
        call.store,
        call.warehouse,
        options.run_time,
        options.every,
        mirror,
    )


@_register_command(*_MESSAGE_OPTIONS, *_DOCUMENT_OPTIONS, "--every")
def ingest_newest_versions(call: Invocation) -> None:
    """upsert documents from file notifications with last-write-wins semantics"""
    ingest.ingest_newest_versions(
        call.messages, call.store, call.warehouse, call.options.every
    )


@_register_command(*_MESSAGE_OPTIONS, *_WAREHOUSE_OPTIONS, *_PREFIX_OPTIONS, "--every")
def upsert_manifest(call: Invocation) -> None:
    """upsert the manifest row for each file notification"""
    ingest.upsert_manifest(
        call.messages, call.warehouse, call.options.run_time, call.options.every
    )


@_register_command(*_MESSAGE_OPTIONS, *_DOCUMENT_OPTIONS, "--every")
def route_dead_letters(call: Invocation) -> None:
    """dead-letter the messages that cannot produce a document"""
    ingest.route_dead_letters(
        call.messages, call.store, call.warehouse, call.options.every
    )


@_register_command(*_MESSAGE_OPTIONS, *_DOCUMENT_OPTIONS)
def drain_queue(call: Invocation) -> None:
    """retry unacknowledged messages, then process and acknowledge the backlog"""
    queue.retry_unacknowledged(call.store, call.warehouse, call.run_time)
    queue.drain_queue(call.messages, call.store, call.warehouse, call.run_time)


@_register_command(*_MESSAGE_OPTIONS, *_WAREHOUSE_OPTIONS, "--every")
def drop_redeliveries(call: Invocation) -> None:
    """deduplicate and append queue messages"""
    queue.deduplicate_messages(call.messages, call.warehouse, call.options.every)


@_register_command(*_MESSAGE_OPTIONS, *_WAREHOUSE_OPTIONS, *_PREFIX_OPTIONS, "--every")
def count_arrivals(call: Invocation) -> None:
    """aggregate delivery counts, bytes and queue delay per folder and hour"""
    monitors.count_arrivals(call.messages, call.warehouse, call.options.every)


@_register_command(*_MESSAGE_OPTIONS, *_WAREHOUSE_OPTIONS, "--every")
def track_rewrites(call: Invocation) -> None:
    """track file write activity to detect bursts of rewrites"""
    monitors.track_rewrites(call.messages, call.warehouse, call.options.every)


@_register_command(
    *_MESSAGE_OPTIONS, "--store", *_WAREHOUSE_OPTIONS, "--nested", "--mirror", "--every"
)
def mask_announced(call: Invocation) -> None:
    """write a masked copy of each record file referenced by a file notification"""
    options = call.options
    mask_announced_files(
        call.messages,
        call.store,
        call.warehouse,
        call.masked_area,
        options.run_time,
        options.every,
    )


@_register_command(
    "entity", "--objects", "--pull-bytes", *_WAREHOUSE_OPTIONS, "--every"
)
def apply_changes(call: Invocation) -> None:
    """maintain the current state of farms or fields as their files arrive, in any order"""
    LiveRecords(call.warehouse, ENTITIES[call.options.entity]).apply(
        call.objects, call.options.every
    )


@_register_command(
    "--objects", "--pull-bytes", *_WAREHOUSE_OPTIONS, *_PREFIX_OPTIONS, "--every"
)
def append_lines(call: Invocation) -> None:
    """append incoming documents to newline-delimited files partitioned by folder and month"""
    append_landed_lines(call.objects, call.warehouse, call.options.every)


@_register_command("name", "--data", "--output")
def query(call: Invocation) -> None:
    """run a query from granary.queries on a folder of input tables"""
    result_df = QUERIES[call.options.name](call.spark, call.options.data)
    if call.options.output:
        result_df.write.parquet(call.options.output)
    else:
        result_df.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="granary",
        description="Load, mask, compact and check a lake of JSON files.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        if command is query:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("granary").setLevel(logging.INFO)
    spark = spark or build_session(f"granary {options.command.__name__}")
    with scratch_scope(spark):
        result = options.command(Invocation(spark, options))
    return result.exit_status if result else 0
