"""Queries for importing and auditing master data exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.audits import masking, masters
from granary.extracts import (
    CUSTOMER,
    CUSTOMER_CATALOG_TYPES,
    EXTRACTS,
    FARM,
    SALESREP,
    Extract,
)
from granary.jobs import imports
from granary.models import linkage
from granary.operators.shaping import apply_mapping
from granary.queries import RUN_TIME, create_warehouse
from granary.sources.dataset import Dataset
from granary.sources.exports import read_exports
from granary.tasks import run_concurrently


def _extract_table_name(extract: Extract) -> str:
    return f"{extract.name}_extract"


def _with_table_name(extract: Extract, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(_extract_table_name(extract)).alias("table_name"), "*")


def _import_extract(spark: SparkSession, data_dir: str, extract: Extract) -> DataFrame:
    warehouse = create_warehouse(spark)
    exports = read_exports(
        spark,
        Dataset(spark, data_dir).stream_path(_extract_table_name(extract)),
        extract.source_schema,
    )
    imports.import_exports(exports, warehouse, extract, RUN_TIME)
    return imports.import_table(warehouse, extract).read()


def farm_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask, clean and append the farm exports, then return the farm table."""
    return _import_extract(spark, data_dir, FARM)


def salesrep_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask, clean and append the export rows that have an id, then return the salesrep table."""
    return _import_extract(spark, data_dir, SALESREP)


def customer_typed_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast customer exports to their catalog types and count failed casts per row."""
    return apply_mapping(
        Dataset(spark, data_dir).table("customer_extract"),
        CUSTOMER_CATALOG_TYPES,
        "n_failed",
    )


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exports without their unpopulated columns and return null, empty and non-empty counts per column."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)

    def write_and_profile(extract: Extract) -> DataFrame:
        column_stats, _ = imports.write_without_null_columns(
            dataset.table(_extract_table_name(extract)), warehouse, extract.name
        )
        return _with_table_name(extract, column_stats)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            *[partial(write_and_profile, extract) for extract in EXTRACTS.values()],
        ),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's status, credit and sales representative."""
    return masters.build_customer_history(
        Dataset(spark, data_dir).table("customer_extract")
    )


def customer_master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest customer snapshot, masked and enriched with farm counts and sales representatives."""
    dataset = Dataset(spark, data_dir)
    return masters.build_customer_master(
        *[
            dataset.table(_extract_table_name(extract))
            for extract in (CUSTOMER, FARM, SALESREP)
        ]
    )


def masking_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often PII values masked on import also appear in free-text columns."""
    dataset = Dataset(spark, data_dir)
    customer_leaks, salesrep_leaks = (
        _with_table_name(
            extract,
            masking.count_pii_leaks(
                dataset.table(_extract_table_name(extract)), extract
            ),
        )
        for extract in (CUSTOMER, SALESREP)
    )
    return customer_leaks.unionByName(salesrep_leaks)


def farm_cross_source_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match vendor farms to the farm master on normalized name, state and county."""
    dataset = Dataset(spark, data_dir)
    return masters.match_farms(
        dataset.spread_table("stored_documents"), dataset.table("farm_extract")
    )


def farm_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vendor farms to the farm master with a record linkage model that tolerates errors and missing values."""
    dataset = Dataset(spark, data_dir)
    return linkage.link_farms(
        dataset.spread_table("stored_documents"), dataset.table("farm_extract")
    )
