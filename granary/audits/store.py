"""Document store audits: file inventory, listing exclusions and manifest drift."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions import times
from granary.layout import PERSONAL_FOLDERS, PRODUCTION, Layout
from granary.plans.chunks import DEFAULT_CHUNK_LIMIT
from granary.sources.stores import ObjectStore

# The rank error of each quantile is at most the file count divided by this value.
_QUANTILE_ACCURACY = 2000


def find_listing_exclusions(
    store: ObjectStore, layout: Layout = PRODUCTION
) -> DataFrame:
    """Find objects excluded from the raw listing by the prefix, suffix and depth rules, with the reason for each."""
    objects = store.listing().select(
        "object_key", layout.exclusion().alias("reason"), "size"
    )
    return objects.filter(F.isnotnull("reason"))


def compute_folder_totals(
    store: ObjectStore,
    layout: Layout = PRODUCTION,
    chunk_limit: int = DEFAULT_CHUNK_LIMIT,
) -> DataFrame:
    """Compute the file count, total bytes and newline-delimited payload size per folder."""
    payload_bytes = F.sum(F.octet_length("content").cast("bigint") + 1) - 1
    return (
        store.read_documents(layout)
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size").alias("total_bytes"),
            F.count("content").alias("n_read"),
            F.zeroifnull(payload_bytes).alias("payload_bytes"),
            (F.sum("size") > chunk_limit).alias("needs_chunks"),
        )
    )


def check_read_completeness(
    store: ObjectStore, manifest: DataFrame, layout: Layout = PRODUCTION
) -> DataFrame:
    """Find files in the manifest that are missing, unreadable or differ from their listed size when read."""
    manifest_files = manifest.select(
        "folder",
        "fname",
        F.col("size").alias("listed_size"),
        layout.object_key().alias("object_key"),
    )
    read_bytes = F.octet_length("content").cast("bigint")
    problem = (
        F.when(~F.col("found"), "missing")
        .when(F.isnull("content"), "unreadable")
        .when(F.col("listed_size") != read_bytes, "size_differs")
    )
    return (
        store.fetch(manifest_files, layout.prefixes_of())
        .select(
            "folder",
            "fname",
            problem.alias("problem"),
            "listed_size",
            read_bytes.alias("read_bytes"),
        )
        .filter(F.isnotnull("problem"))
    )


def detect_manifest_drift(
    store: ObjectStore, manifest: DataFrame, layout: Layout = PRODUCTION
) -> DataFrame:
    """Find files that are missing from the manifest, or were deleted or modified after it recorded them."""
    manifest_files = manifest.select(
        "folder",
        "fname",
        F.col("size").alias("listed_size"),
        F.col("date").alias("listed_date"),
        F.lit(1).alias("listed"),
    )
    store_files = store.list_documents(layout).select(
        "folder",
        "fname",
        F.col("size").alias("store_size"),
        times.truncate_to_second("last_modified").alias("store_date"),
    )
    is_unchanged = (F.col("listed_size") == F.col("store_size")) & (
        F.col("listed_date") >= F.col("store_date")
    )
    drift = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("store_date"), "gone")
        .otherwise("changed")
    )
    return (
        manifest_files.join(store_files, ["folder", "fname"], "full")
        .filter(~is_unchanged.eqNullSafe(True))
        .select(
            "folder",
            "fname",
            drift.alias("drift"),
            "listed_size",
            "store_size",
            "listed_date",
            "store_date",
        )
    )


def compute_masked_copy_coverage(
    store: ObjectStore, layout: Layout = PRODUCTION
) -> DataFrame:
    """Count current, outdated, missing and orphaned masked copies per PII folder.

    Non-production environments see only the masked copies of these folders.
    """
    raw_files, masked_files = (
        store.list_documents(
            replace(layout, environment=environment), PERSONAL_FOLDERS
        ).select("folder", "fname", F.col("last_modified").alias(timestamp_column))
        for environment, timestamp_column in (
            ("prd", "written_at"),
            ("dev", "masked_at"),
        )
    )
    written_at = F.col("written_at")
    masked_at = F.col("masked_at")
    return (
        raw_files.join(masked_files, ["folder", "fname"], "full")
        .groupBy("folder")
        .agg(
            F.count_if(masked_at >= written_at).alias("n_current"),
            F.count_if(masked_at < written_at).alias("n_outdated"),
            F.count_if(masked_at.isNull()).alias("n_without_copy"),
            F.count_if(written_at.isNull()).alias("n_without_source"),
        )
    )


def estimate_size_quantiles(manifest: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and approximate p50, p90 and p99 file size per folder."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        manifest.filter(F.isnotnull("size"))
        .groupBy("folder")
        .agg(
            F.count("*").alias("n_files"),
            F.min("size").alias("min_bytes"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("size").alias("max_bytes"),
        )
    )
