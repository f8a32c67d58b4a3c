"""Queries that load snapshots from, flatten, mask and validate the internal record files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.audits import masking as masking_audits
from granary.audits import snapshots as snapshot_audits
from granary.audits import users as user_audits
from granary.entities import (
    ENTITIES,
    NESTED_MASKS,
    NESTED_USER_MASK,
    SHARED_OBJECT_MASKS,
)
from granary.jobs import snapshot_load, validation
from granary.jobs.masking import MaskedArea
from granary.operators import nested, records
from granary.plans import snapshots
from granary.queries import DEV_LAYOUT, RUN_TIME, create_warehouse
from granary.sources.dataset import Dataset
from granary.sources.stores import ObjectStore


def _record_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    return Dataset(spark, data_dir).store("record_files")


def _records(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return records.records(_record_store(spark, data_dir).read_json_files([prefix]))


def _load_snapshot_table(
    spark: SparkSession, data_dir: str, folder: str, table: str
) -> DataFrame:
    warehouse = create_warehouse(spark)
    snapshot_load.load_snapshots(
        _record_store(spark, data_dir), warehouse, RUN_TIME, [folder]
    )
    return snapshot_load.get_snapshot_table(warehouse, table).read()


def snapshot_load_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the farm table from each directory's latest snapshot and subsequent change files."""
    return _load_snapshot_table(spark, data_dir, "farm", "farm")


def snapshot_load_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the field table from each directory's latest snapshot and subsequent change files."""
    return _load_snapshot_table(spark, data_dir, "field", "field")


def snapshot_load_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the deduplicated user table, with phone lists serialized as JSON."""
    return _load_snapshot_table(spark, data_dir, "user", "user")


def snapshot_load_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the organization table, with a foreign key to the parent user."""
    return _load_snapshot_table(spark, data_dir, "user", "organization")


def snapshot_load_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the account table, with a foreign key to the parent organization."""
    return _load_snapshot_table(spark, data_dir, "user", "account")


def snapshot_load_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the selected files and load the development field table from the masked copies only."""
    store = _record_store(spark, data_dir)
    warehouse = create_warehouse(spark, DEV_LAYOUT)
    snapshot_load.mask_snapshots(store, MaskedArea(warehouse), RUN_TIME, ["field"])
    snapshot_load.load_snapshots(store, warehouse, RUN_TIME, ["field"])
    return snapshot_load.get_snapshot_table(warehouse, "field").read()


def snapshot_load_masked_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask user records, including nested accounts, and load the development account table from them."""
    store = _record_store(spark, data_dir)
    warehouse = create_warehouse(spark, DEV_LAYOUT)
    snapshot_load.mask_snapshots(
        store, MaskedArea(warehouse, SHARED_OBJECT_MASKS), RUN_TIME, ["user"]
    )
    snapshot_load.load_snapshots(store, warehouse, RUN_TIME, ["user"])
    return snapshot_load.get_snapshot_table(warehouse, "account").read()


def snapshot_load_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both countries into the farm and field tables, then count rows, files and IDs per country."""
    warehouse = create_warehouse(spark)
    countries = snapshot_load.ALL_COUNTRIES
    snapshot_load.load_snapshots(
        _record_store(spark, data_dir),
        warehouse,
        RUN_TIME,
        ["farm", "field"],
        countries,
    )
    farm_counts_df, field_counts_df = (
        snapshot_audits.count_rows_per_country(
            snapshot_load.get_snapshot_table(warehouse, name).read(),
            ENTITIES[name],
            countries,
        )
        for name in ("farm", "field")
    )
    return farm_counts_df.unionByName(field_counts_df)


def snapshot_load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload farms, fields and users, and report the outcome for each source directory."""
    return snapshot_load.load_snapshots(
        _record_store(spark, data_dir), create_warehouse(spark), RUN_TIME
    ).report


def field_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each field, merging the latest snapshots and their change files by ID."""
    warehouse = create_warehouse(spark)
    snapshot_load.load_current_state(
        _record_store(spark, data_dir), warehouse, RUN_TIME, "field"
    )
    return (
        snapshot_load.get_current_table(warehouse, "field")
        .read()
        .select(
            "id",
            "name",
            "farmid",
            "accountid",
            "acres",
            "active",
            "modifiedtimestamp",
            "source_file",
            "n_versions",
        )
    )


def snapshot_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each directory's latest snapshot and the change files dated on or after it."""
    return snapshots.current_files(_record_store(spark, data_dir).listing())


def snapshot_selection_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the files to load using lexicographic file name order."""
    return snapshots.select_files_lexicographically(
        _record_store(spark, data_dir).listing()
    )


def snapshot_selection_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that lexicographic selection incorrectly omits or includes."""
    return snapshot_audits.find_selection_differences(_record_store(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between each directory's two latest snapshots."""
    return snapshot_audits.diff_full_snapshots(_record_store(spark, data_dir))


def delta_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether replaying change files on each directory's previous snapshot reproduces the latest one."""
    return snapshot_audits.check_replay_consistency(_record_store(spark, data_dir))


def farm_field_acreage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each farm's acreage with the total acreage of its fields."""
    return snapshot_audits.check_acreage_totals(_record_store(spark, data_dir))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid record files and array elements that are not JSON objects."""
    warehouse = create_warehouse(spark)
    validation.validate_records(_record_store(spark, data_dir), warehouse)
    return validation.record_faults(warehouse).read()


def canonical_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the records in each folder without requiring a schema."""
    return records.distinct(_record_store(spark, data_dir).read_json_files())


def inferred_insert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's insert columns from its first record and count records with missing or extra keys."""
    return records.infer_columns(_record_store(spark, data_dir).read_json_files())


def resolve_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mixed-type JSON members of field records into one column per type."""
    return records.split_by_type(
        _records(spark, data_dir, "field/"), ["Id", "Acres", "Section"]
    )


def user_scalar_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scalar members and phone list of each user record."""
    return records.select_scalar_members(
        _records(spark, data_dir, "user/"), keep=["PhoneNumbers"]
    )


def parent_keys_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account occurrence, with its parent organization and user keys."""
    return nested.accounts_with_parent_keys(_records(spark, data_dir, "user/"))


def child_keys_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user row per organization membership, with that organization's keys."""
    return nested.users_with_child_keys(_records(spark, data_dir, "user/"))


def mask_nested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask users, including nested phones, organizations and accounts, and return every token written."""
    masked_area = MaskedArea(create_warehouse(spark, DEV_LAYOUT), NESTED_MASKS)
    masked_area.add(_record_store(spark, data_dir).read_json_files(["user/"]), RUN_TIME)
    return masked_area.records().select(
        "object_key", "pos", F.inline(NESTED_USER_MASK.values(F.col("record")))
    )


def mask_token_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masking IDs shared by multiple farms, fields or users."""
    return masking_audits.find_token_collisions(_record_store(spark, data_dir))


def user_farm_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts and farms each user can access."""
    return user_audits.summarize_farm_access(_record_store(spark, data_dir))


def user_organization_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components linked by shared organizations."""
    return user_audits.group_users_by_organization(_record_store(spark, data_dir))


def managing_user_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top-level manager, or null if there is none because of a cycle."""
    return user_audits.find_top_managers(_record_store(spark, data_dir))
