"""Document audits: duplicate ids, referential integrity and reconciliation of the document table with source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions import json as J
from granary.functions import times
from granary.layout import AUDITED_FOLDERS, PRODUCTION, Layout
from granary.operators import documents
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.scratch import materialize, measure
from granary.sources.stores import ObjectStore

# Child folder -> parent folder. Child documents hold the foreign key in their `<parent>_id` field.
PARENT_FOLDERS = {
    "grower": "organization",
    "farm": "grower",
    "field": "farm",
    "field_event": "field",
}
# HyperLogLog with 2**16 buckets has a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def find_duplicate_ids(store: ObjectStore, layout: Layout = PRODUCTION) -> DataFrame:
    """Find ids that appear in multiple files. `policy_matters` is true if the first and last file differ as JSON.

    The store's objects must have an `owner_id`.
    """
    files = documents.valid(store.read_documents(layout))
    versions = J.with_column_computed_once(files, "version", J.fingerprint("document"))
    first_file = F.min(F.struct("fname", "version"))
    last_file = F.max(F.struct("fname", "version"))
    return (
        versions.groupBy("folder", "id")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("owner_id").alias("n_owners"),
            F.count_distinct("version").alias("n_versions"),
            first_file["fname"].alias("first_fname"),
            last_file["fname"].alias("last_fname"),
            (first_file["version"] != last_file["version"]).alias("policy_matters"),
        )
        .filter(F.col("n_files") > 1)
    )


def reconcile_table(
    store: ObjectStore, document_table: DataFrame, layout: Layout = PRODUCTION
) -> DataFrame:
    """Find documents that are `not_loaded`, `orphaned` (no source file) or `stale` (differ from every source file)."""
    source_docs = documents.valid(store.read_documents(layout)).select(
        "folder",
        "id",
        J.fingerprint("document").alias("version"),
        "last_modified",
        F.lit(False).alias("is_stored"),
    )
    loaded_docs = J.with_parsed_value(document_table, "json", "document").select(
        "folder",
        "id",
        J.fingerprint("document").alias("version"),
        "appended_at",
        F.lit(True).alias("is_stored"),
    )
    versions = (
        source_docs.unionByName(loaded_docs, allowMissingColumns=True)
        .groupBy("folder", "id", "version")
        .agg(
            F.count_if(~F.col("is_stored")).alias("n_files"),
            F.bool_or("is_stored").alias("is_stored"),
            F.max("last_modified").alias("newest_file_at"),
            F.max("appended_at").alias("appended_at"),
        )
    )
    problem = (
        F.when(~F.bool_or("is_stored"), "not_loaded")
        .when(F.sum("n_files") == 0, "orphaned")
        .when(~F.bool_or(F.col("is_stored") & (F.col("n_files") > 0)), "stale")
    )
    return (
        versions.groupBy("folder", "id")
        .agg(
            problem.alias("problem"),
            F.sum("n_files").alias("n_files"),
            F.max("newest_file_at").alias("newest_file_at"),
            F.max("appended_at").alias("appended_at"),
        )
        .filter(F.isnotnull("problem"))
    )


def find_orphaned_files(store: ObjectStore, layout: Layout = PRODUCTION) -> DataFrame:
    """Find files that reference a parent document missing from the store."""
    folders = sorted({*PARENT_FOLDERS, *PARENT_FOLDERS.values()})
    parent_folder = F.coalesce(
        *[
            F.when(F.col("folder") == child, parent)
            for child, parent in PARENT_FOLDERS.items()
        ]
    )
    files = materialize(
        documents.valid(store.read_documents(layout, folders)).select(
            "folder",
            "fname",
            "id",
            parent_folder.alias("parent_folder"),
            J.identifier(_get_parent_id()).alias("parent_id"),
        )
    )
    parents = files.filter(F.col("folder").isin(*PARENT_FOLDERS.values())).select(
        F.col("folder").alias("parent_folder"),
        F.col("id").alias("parent_id"),
        F.lit(True).alias("arrived"),
    )
    children = lookup(
        files.filter(F.isnotnull("parent_id")),
        measure(parents.distinct()),
        "parent_folder",
        "parent_id",
    )
    return children.filter(F.isnull("arrived")).select(*files.columns)


def aggregate_grower_acreage(
    store: ObjectStore, layout: Layout = PRODUCTION
) -> DataFrame:
    """Compute the farm count, field count and total field acreage per grower.

    Each level is pre-aggregated, so all joins are one-to-one.
    """
    files = documents.valid(
        store.read_documents(layout, ["grower", "farm", "field"])
    ).select(
        "folder",
        "id",
        "fname",
        J.text(_get_parent_id()).alias("parent_id"),
        J.quantity("entity", "acres").alias("acres"),
    )
    latest_docs = materialize(
        keep_last(files, ["folder", "id"], ["fname"]).drop("fname")
    )
    growers, farms, fields = (
        latest_docs.filter(F.col("folder") == folder)
        for folder in ("grower", "farm", "field")
    )
    farm_totals = fields.groupBy(F.col("parent_id").alias("id")).agg(
        F.count("*").alias("n_fields"), F.sum("acres").alias("total_acres")
    )
    grower_totals = (
        farms.join(farm_totals, "id", "left")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(
            F.count("*").alias("n_farms"),
            F.sum("n_fields").alias("n_fields"),
            F.sum("total_acres").alias("total_acres"),
        )
    )
    totals = growers.join(grower_totals, "id", "left")
    return totals.select(
        F.col("id").alias("grower_id"), "n_farms", "n_fields", "total_acres"
    ).fillna(0)


def _get_parent_id() -> Column:
    return F.coalesce(
        *[
            F.when(F.col("folder") == child, J.get_path("entity", f"{parent}_id"))
            for child, parent in PARENT_FOLDERS.items()
        ]
    )


def estimate_distinct_ids(store: ObjectStore, layout: Layout = PRODUCTION) -> DataFrame:
    """Count valid files and estimate distinct ids per folder and month. Month 'all' merges the monthly HLL sketches."""
    monthly_sketches = (
        documents.valid(store.read_documents(layout))
        .groupBy("folder", times.format_month("last_modified").alias("month"))
        .agg(
            F.count("*").alias("n_files"),
            F.hll_sketch_agg(F.xxhash64("id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("folder", "month")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ids"),
        )
    )


def summarize_reconciliation_backlog(document_table: DataFrame) -> DataFrame:
    """Report pending, matched and rejected document counts and reconciliation latency per audited folder."""
    is_rejected = F.col("is_rejected").eqNullSafe(True)
    is_matched = (
        ~is_rejected & F.isnotnull("reconciled_at") & F.isnotnull("external_id")
    )
    is_pending = ~is_rejected & ~is_matched
    wait_hours = (F.unix_micros("reconciled_at") - F.unix_micros("appended_at")) / 3.6e9
    return (
        document_table.filter(F.col("folder").isin(*AUDITED_FOLDERS))
        .groupBy("folder")
        .agg(
            F.count_if(is_pending).alias("n_pending"),
            F.count_if(is_matched).alias("n_matched"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.min(F.when(is_pending, F.col("appended_at"))).alias("oldest_pending"),
            F.avg(wait_hours).alias("mean_wait_hours"),
        )
    )
