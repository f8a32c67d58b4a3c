"""Master data audits: export history, joins across exports and matching of vendor farms to master records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.extracts import CUSTOMER, SALESREP
from granary.functions import json as J
from granary.functions.text import lower_ascii, null_if_empty
from granary.operators.keyed import keep_last
from granary.operators.lookup import lookup
from granary.operators.masking import mask_token
from granary.operators.shaping import empty_to_null
from granary.scratch import measure

TRACKED_COLUMNS = (
    "customerstatus",
    "creditstatus",
    "currentcreditlimit",
    "defaultsalesrepid",
)
FARM_JOIN_KEY = ("name", "state", "county")


def count_export_rows(customers: DataFrame) -> DataFrame:
    """Count rows and distinct customers per export."""
    n_customers = F.count_distinct(null_if_empty(CUSTOMER.id_column))
    return customers.groupBy("dt").agg(
        F.count("*").alias("n_rows"), n_customers.alias("n_customers")
    )


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer history, with a new version for each export in which a tracked column changes.

    Rows are deduplicated first, so the window has one row per customer and export.
    """
    id_column = CUSTOMER.id_column
    cleaned = customers.select(
        "dt",
        *[
            null_if_empty(name).alias(name)
            for name in (id_column, "extractdate", *TRACKED_COLUMNS)
        ],
    )
    deduped = keep_last(
        cleaned.filter(F.isnotnull(id_column)),
        [id_column, "dt"],
        ["extractdate", *TRACKED_COLUMNS],
    )
    window = Window.partitionBy(id_column).orderBy("dt")
    tracked = F.struct(*TRACKED_COLUMNS)
    changes = deduped.withColumn(
        "changed", ~tracked.eqNullSafe(F.lag(tracked).over(window))
    ).filter("changed")
    return changes.select(
        id_column,
        F.row_number().over(window).alias("version"),
        F.col("dt").alias("valid_from"),
        F.lead("dt").over(window).alias("valid_to"),
        *TRACKED_COLUMNS,
    )


def build_customer_master(
    customers: DataFrame, farms: DataFrame, salesreps: DataFrame
) -> DataFrame:
    """Return masked customers from the latest export, enriched with their sales representative and farm counts."""
    id_column = CUSTOMER.id_column
    latest_customers = (
        _get_latest_export(customers)
        .filter(F.isnotnull(id_column))
        .groupBy(id_column)
        .agg(F.max("defaultsalesrepid").alias("defaultsalesrepid"))
    )
    farm_counts = (
        _get_latest_export(farms)
        .filter(F.isnotnull("farmid"))
        .groupBy(F.col("customerid").alias(id_column), "farmid")
        .agg(F.bool_or(F.col("status") == "Active").alias("active"))
        .groupBy(id_column)
        .agg(
            F.count("*").alias("n_farms"), F.count_if("active").alias("n_active_farms")
        )
    )
    rep_lookup = (
        empty_to_null(salesreps.select("legacysalesrepid", "employeeid"))
        .groupBy(F.col("legacysalesrepid").alias("defaultsalesrepid"))
        .agg(F.min("employeeid").alias("employeeid"))
    )
    return lookup(
        latest_customers.join(farm_counts, id_column, "left"),
        measure(rep_lookup),
        "defaultsalesrepid",
    ).select(
        id_column,
        mask_token(CUSTOMER.labels["customername"], F.col(id_column)).alias(
            "customername"
        ),
        "defaultsalesrepid",
        "employeeid",
        mask_token(SALESREP.labels["lastname"], F.col("employeeid")).alias(
            "salesrep_lastname"
        ),
        F.zeroifnull("n_farms").alias("n_farms"),
        F.zeroifnull("n_active_farms").alias("n_active_farms"),
    )


def _get_latest_export(exports: DataFrame) -> DataFrame:
    return empty_to_null(
        exports.filter(F.col("dt") == exports.agg(F.max("dt")).scalar())
    )


def select_vendor_farms(document_table: DataFrame) -> DataFrame:
    """Select `id`, `name`, `state` and `county` from the farm documents in the document table."""
    farms = J.with_parsed_value(
        document_table.filter(F.col("folder") == "farm"), "json", "document"
    )
    return farms.select(
        "id",
        *[J.string("document", "farm", name).alias(name) for name in FARM_JOIN_KEY],
    )


def select_master_farms(farms: DataFrame) -> DataFrame:
    """Select `farmid`, `name`, `state` and `county` from farm master rows with a non-empty id."""
    return farms.filter(F.col("farmid") != "").select(
        "farmid", F.col("farmname").alias("name"), "state", "county"
    )


def match_farms(document_table: DataFrame, farms: DataFrame) -> DataFrame:
    """Match vendor farms to master farms on name, state and county, ignoring ASCII case and extra spaces."""
    join_key = [_normalize_text(name).alias(name) for name in FARM_JOIN_KEY]
    candidates = (
        select_master_farms(farms)
        .groupBy(*join_key)
        .agg(
            F.count_distinct("farmid").alias("n_candidates"),
            F.min("farmid").alias("farmid"),
        )
    )
    n_candidates = F.zeroifnull("n_candidates")
    return lookup(
        select_vendor_farms(document_table).select("id", *join_key),
        measure(candidates),
        *FARM_JOIN_KEY,
    ).select(
        "id",
        n_candidates.alias("n_candidates"),
        F.when(n_candidates == 0, "none")
        .when(n_candidates == 1, "unique")
        .otherwise("ambiguous")
        .alias("outcome"),
        F.when(n_candidates == 1, F.col("farmid")).alias("farmid"),
    )


def _normalize_text(column: str) -> Column:
    return null_if_empty(F.trim(F.regexp_replace(lower_ascii(column), " +", " ")))
