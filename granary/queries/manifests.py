"""Queries for object store listings, manifests and chunk plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.audits import store as audits
from granary.jobs import manifest as jobs
from granary.layout import PRODUCTION, Layout
from granary.plans import chunks, routing
from granary.queries import DEV_LAYOUT, RUN_TIME, create_warehouse
from granary.sources.dataset import Dataset
from granary.warehouse import MANIFEST_COLUMNS

SMALL_CHUNK_LIMIT = 100_000
BUCKET = "landing-example"


def _rebuild_manifest(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    warehouse = create_warehouse(spark, layout)
    jobs.rebuild_manifest(
        Dataset(spark, data_dir).store("lake_objects"), warehouse, RUN_TIME
    ).require_written()
    return warehouse.manifest.read().select(*MANIFEST_COLUMNS)


def _read_manifest_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("file_manifest")
        .select("folder", "fname", "size")
    )


def manifest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the production manifest from the object store listing."""
    return _rebuild_manifest(spark, data_dir, PRODUCTION)


def manifest_rebuild_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the development manifest, listing masked copies for PII folders."""
    return _rebuild_manifest(spark, data_dir, DEV_LAYOUT)


def manifest_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly listed files into the manifest, leaving existing rows unchanged."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.manifest.replace(dataset.table("file_manifest"))
    jobs.extend_manifest(dataset.store("lake_objects"), warehouse, RUN_TIME)
    return warehouse.manifest.read().select(
        *MANIFEST_COLUMNS, F.isnotnull("revision").alias("inserted")
    )


def manifest_snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a snapshot of each folder's ordered file names and sizes."""
    warehouse = create_warehouse(spark)
    jobs.save_listing_snapshot(
        Dataset(spark, data_dir).store("lake_objects"), warehouse
    )
    return jobs.load_listing_snapshot(warehouse)


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are unlisted, deleted or changed relative to the manifest."""
    dataset = Dataset(spark, data_dir)
    return audits.detect_manifest_drift(
        dataset.store("lake_objects"), dataset.table("file_manifest")
    )


def masked_copy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current, stale, missing and orphaned masked copies per PII folder."""
    return audits.compute_masked_copy_coverage(
        Dataset(spark, data_dir).store("lake_objects")
    )


def listing_text_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a text listing into manifest entries."""
    return jobs.read_text_listing(
        Dataset(spark, data_dir).table("listing_lines"), create_warehouse(spark)
    )


def listing_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects excluded from a production listing, with the reason for each."""
    return audits.find_listing_exclusions(
        Dataset(spark, data_dir).store("lake_objects")
    )


def source_uri_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed file's development and production source URIs and check whether they exist."""
    dataset = Dataset(spark, data_dir)
    listing = dataset.store("lake_objects").listing()
    return routing.route(
        dataset.table("file_manifest"), listing, BUCKET, [DEV_LAYOUT, PRODUCTION]
    )


def folder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file, byte and concatenated payload totals per folder."""
    return audits.compute_folder_totals(Dataset(spark, data_dir).store("lake_objects"))


def read_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the manifest that are missing, are unreadable or have a size mismatch."""
    dataset = Dataset(spark, data_dir)
    return audits.check_read_completeness(
        dataset.store("lake_objects"), dataset.table("file_manifest")
    )


def file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles per folder."""
    return audits.estimate_size_quantiles(_read_manifest_sizes(spark, data_dir))


def chunk_plan_greedy(
    spark: SparkSession, data_dir: str, limit: int = SMALL_CHUNK_LIMIT
) -> DataFrame:
    """Assign each listed file to a chunk using sequential greedy packing."""
    return chunks.plan_greedy(_read_manifest_sizes(spark, data_dir), limit)


def chunk_plan_by_offset(
    spark: SparkSession, data_dir: str, limit: int = SMALL_CHUNK_LIMIT
) -> DataFrame:
    """Assign each listed file to a chunk by its cumulative byte offset within its folder."""
    return chunks.plan_by_offset(_read_manifest_sizes(spark, data_dir), limit)


def chunk_statistics(
    spark: SparkSession, data_dir: str, limit: int = SMALL_CHUNK_LIMIT
) -> DataFrame:
    """Summarize file sizes and read tasks per chunk."""
    return chunks.chunk_statistics(chunk_plan_greedy(spark, data_dir, limit), limit)
