"""Data lake outputs for one environment: tables, compacted files, reports and stream checkpoints."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.layout import PRODUCTION, Layout
from granary.operators.keyed import keep_last
from granary.sinks.compacted import CompactedFiles
from granary.sinks.table import KeyedTable, MergeFunction, Table

MANIFEST_SCHEMA = (
    "folder string, fname string, size bigint, date timestamp, updated_at timestamp"
)
MANIFEST_COLUMNS = ("folder", "fname", "size", "date", "updated_at")

PLAIN_DOCUMENT_SCHEMA = "folder string, id string, json string, appended_at timestamp"
PLAIN_DOCUMENT_COLUMNS = ("folder", "id", "json", "appended_at")
_AUDIT_SCHEMA = "updated_at timestamp, external_id string, reconciled_at timestamp, is_rejected boolean"
AUDIT_COLUMNS = ("updated_at", "external_id", "reconciled_at", "is_rejected")
DOCUMENT_COLUMNS = (*PLAIN_DOCUMENT_COLUMNS, *AUDIT_COLUMNS)

# Streaming and batch jobs share the manifest and the document table. A stream writes its message's `delivery_seq`, so
# the latest delivery wins regardless of read order. A batch upsert preserves the stored `delivery_seq` and writes a
# higher `revision`.
_VERSION_SCHEMA = "delivery_seq bigint, revision bigint"
_VERSION_COLUMNS = ("delivery_seq", "revision")


class Warehouse:
    """Access to all job outputs for one environment, stored under `<root>/<environment>`."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout = PRODUCTION):
        self.spark = spark
        self.layout = layout
        self.root = f"{root.rstrip('/')}/{layout.environment}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    def table(self, name: str, schema: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(f"tables/{name}"), schema, partition_by)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        merge: MergeFunction,
        partition_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(f"tables/{name}"), schema, key, merge, partition_by
        )

    @property
    def manifest(self) -> KeyedTable:
        """The file manifest, with one row per document file, so loads can avoid listing the object store."""
        schema = f"{MANIFEST_SCHEMA}, {_VERSION_SCHEMA}"
        return self.keyed_table(
            "manifest",
            schema,
            ["folder", "fname"],
            partial(keep_last, order=_VERSION_COLUMNS),
            "folder",
        )

    @property
    def documents(self) -> KeyedTable:
        """The document table, keyed by folder and document id."""
        schema = f"{PLAIN_DOCUMENT_SCHEMA}, {_AUDIT_SCHEMA}, {_VERSION_SCHEMA}"
        return self.keyed_table(
            "documents", schema, ["folder", "id"], _merge_documents, "folder"
        )

    @property
    def plain_documents(self) -> Table:
        """The document table without audit columns, deduplicated to the first file per id in every folder."""
        return self.table("plain_documents", PLAIN_DOCUMENT_SCHEMA, "folder")

    @property
    def quarantine(self) -> Table:
        """The document files that could not be loaded."""
        return self.table(
            "document_quarantine",
            "folder string, fname string, reason string, content string",
            "folder",
        )

    @property
    def compacted(self) -> CompactedFiles:
        return CompactedFiles(self.spark, self.path("compacted"))


def _merge_documents(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge each key's latest content with the last batch write's audit columns, which streams do not update."""
    # Aggregate each column separately, so queries that do not need `json` can prune it before the shuffle.
    latest_aggs = [
        F.max_by(name, F.struct(*_VERSION_COLUMNS)).alias(name)
        for name in ("json", "appended_at", "delivery_seq")
    ]
    merged_df = rows.groupBy(*key).agg(
        *latest_aggs, F.max(F.struct("revision", *AUDIT_COLUMNS)).alias("audit")
    )
    return merged_df.select("*", "audit.*").drop("audit")
