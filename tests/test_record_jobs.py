"""Test side outputs, reruns and failure handling in snapshot load and masking jobs. All personal data is synthetic."""

import json
from datetime import timedelta
from unittest.mock import patch

import pytest

from granary.entities import SHARED_OBJECT_MASKS
from granary.jobs import snapshot_load as jobs
from granary.jobs.masking import MaskedArea, mask_files
from granary.layout import Layout
from granary.operators.masking import MaskRule
from granary.sinks.table import Table
from granary.warehouse import Warehouse
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    create_objects_df,
    collect_rows,
    create_store,
)

FARMS = "farm/PROD/staging/USA/"
USERS = "user/PROD/staging/a/FULL_01-02-2024.json"


def collect_sorted_column(table, column):
    return sorted(value for (value,) in collect_rows(table.read().select(column)))


def make_user_file(eid):
    return {
        USERS: json.dumps(
            [{"Eid": eid, "Organizations": [{"Eid": eid, "Accounts": [{"Eid": eid}]}]}]
        )
    }


def test_reports_invalid_directories_and_loads_valid_ones(spark, warehouse):
    valid_key = f"{FARMS}a/FULL_01-02-2024.json"
    invalid_key = f"{FARMS}b/DELTA_01-03-2024.json"
    contents = {
        valid_key: '[{"Id":1},7,{}]',
        f"{FARMS}a/FULL_12-30-2023.json": "[cut",
        invalid_key: "{}",
    }
    store = create_store(
        spark, contents | {f"{FARMS}b/FULL_01-02-2024.json": '[{"Id":2}]'}
    )
    for day in range(2):
        run = jobs.load_snapshots(
            store, warehouse, RUN_TIME + timedelta(days=day), ["farm"]
        )
    assert run.exit_status == 1
    assert_same_rows(
        collect_rows(jobs.get_snapshot_table(warehouse, "farm").read().select("id")),
        [("1",), (None,)],
    )
    expected_quarantine = [
        ("farm", valid_key, 1, "number", "7"),
        ("farm", invalid_key, -1, "not_array", None),
    ]
    assert_same_rows(
        collect_rows(jobs.get_snapshot_quarantine_table(warehouse).read()),
        expected_quarantine,
    )
    assert collect_sorted_column(jobs.get_load_log_table(warehouse), "source_file") == [
        valid_key,
        valid_key,
    ]
    assert spark.read.json(warehouse.path("reports/load_snapshots")).count() == 4

    jobs.load_current_state(store, warehouse, RUN_TIME, "farm")
    assert collect_sorted_column(jobs.get_current_table(warehouse, "farm"), "id") == [
        "1"
    ]
    assert collect_rows(jobs.get_missing_id_table(warehouse, "farm").read()) == [
        (valid_key, 2)
    ]


def test_staging_failure_leaves_all_user_tables_unchanged(spark, warehouse):
    assert (
        jobs.load_snapshots(
            create_store(spark, make_user_file("old")), warehouse, RUN_TIME, ["user"]
        ).exit_status
        == 0
    )
    original_stage = Table.stage

    def fail_for_accounts(table, df):
        if "accountnumber" in df.columns:
            raise OSError("stopped")
        return original_stage(table, df)

    with patch.object(Table, "stage", fail_for_accounts), pytest.raises(OSError):
        jobs.load_snapshots(
            create_store(spark, make_user_file("new")), warehouse, RUN_TIME, ["user"]
        )
    for entity in ("user", "organization", "account"):
        assert collect_sorted_column(
            jobs.get_snapshot_table(warehouse, entity), "eid"
        ) == ["old"]


def test_mask_rule_applies_to_nested_field(spark):
    files_df = create_objects_df(
        spark,
        {"shop/1.json": '[{"No":"1","Price":1.50,"Owner":{"Name":"Ada","Age":40}}]'},
    )
    content = (
        mask_files(files_df, {"shop": MaskRule("No", ("Owner.Name",))}).first().content
    )
    assert (
        content == '[{"No":"1","Owner":{"Age":40,"Name":"Name_for_id_1"},"Price":1.50}]'
    )


def test_shared_account_deduplicates_to_one_masked_row(spark, tmp_path):
    organization = {
        "Eid": "o",
        "Name": "Lind Co-op",
        "Accounts": [{"AccountNumber": 42, "Name": "Lind"}],
    }
    users = [
        {"Eid": n, "DefaultAccountNumber": str(n), "Organizations": [organization]}
        for n in range(100)
    ]
    store = create_store(spark, {USERS: json.dumps(users)})
    warehouse = Warehouse(spark, str(tmp_path), Layout("dev"))
    jobs.mask_snapshots(
        store, MaskedArea(warehouse, SHARED_OBJECT_MASKS), RUN_TIME, ["user"]
    )
    jobs.load_snapshots(store, warehouse, RUN_TIME, ["user"])
    assert collect_sorted_column(
        jobs.get_snapshot_table(warehouse, "account"), "name"
    ) == ["Name_for_id_42"]
    assert (
        collect_sorted_column(
            jobs.get_snapshot_table(warehouse, "organization"), "name"
        )
        == ["Name_for_id_o"] * 100
    )
