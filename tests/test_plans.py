"""Tests for the execution plan properties that determine how jobs scale."""

import base64
import json
import random

import pytest

from granary.cli import QUERIES
from granary.jobs.compaction import compact_folders
from granary.jobs.masking import MaskedArea
from granary.jobs.snapshot_load import load_snapshots
from granary.operators import documents, nested, records
from granary.plans.snapshots import current_files
from granary.sources.stores import TableStore
from tests.support import RUN_TIME, force_large_data_plans, event_log, create_objects_df


@pytest.mark.parametrize("is_small", [True, False])
def test_masking_bounds_input_bytes_per_task(
    spark, warehouse, tmp_path, any_size, is_small
):
    # These records are synthetic.
    farms = [{"AccountId": str(i), "Notes": "x" * 2_000} for i in range(1_000)]
    contents = {
        f"farm/a/{farm['AccountId']}.json": json.dumps([farm]) for farm in farms
    }
    create_objects_df(spark, contents).write.parquet(str(tmp_path / "store"))
    store = TableStore(spark.read.parquet(str(tmp_path / "store")), is_small)
    masked_area = MaskedArea(warehouse)
    store.task_bytes = 80_000
    files_df = store.fetch(store.listing().select("object_key").distinct())
    with event_log(spark, tmp_path / "events"):
        masked_area.add(files_df, RUN_TIME)
    task_metrics = [
        json.loads(line)["Task Metrics"]
        for line in (tmp_path / "events").open()
        if '"Task Metrics"' in line
    ]
    assert (
        max(task["Input Metrics"]["Bytes Read"] for task in task_metrics)
        < 2 * store.task_bytes
    )
    assert sorted(
        row.object_key for row in masked_area.records().select("object_key").collect()
    ) == sorted(contents)


def count_shuffles_and_writes(spark, tmp_path, key_template, build_document, job):
    """Run a job with large-data plans and return bytes shuffled and written as rounded multiples of the payload size."""
    payloads = [
        base64.b64encode(random.Random(seed).randbytes(75_000)).decode()
        for seed in range(30)
    ]
    contents = {
        key_template.format(i): json.dumps(build_document(i, text))
        for i, text in enumerate(payloads)
    }
    create_objects_df(spark, contents).write.parquet(str(tmp_path / "store"))
    with force_large_data_plans(spark), event_log(spark, tmp_path / "events"):
        assert (
            job(TableStore(spark.read.parquet(str(tmp_path / "store")))).exit_status
            == 0
        )
    task_metrics = [
        json.loads(line)["Task Metrics"]
        for line in (tmp_path / "events").open()
        if '"Task Metrics"' in line
    ]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    output_bytes = sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics)
    return tuple(
        round(n_bytes / sum(map(len, payloads)))
        for n_bytes in (shuffle_bytes, output_bytes)
    )


def as_document(farm_id, text):
    return {"farm": {"id": farm_id, "notes": text}}


def test_snapshot_load_shuffles_records_only_during_fetch(spark, warehouse, tmp_path):
    def run_load(store):
        return load_snapshots(store, warehouse, RUN_TIME, ["farm"])

    key_template = "farm/PROD/staging/USA/{}/FULL_01-02-2024.json"
    assert count_shuffles_and_writes(
        spark,
        tmp_path,
        key_template,
        lambda farm_id, text: [{"Id": farm_id, "Name": text}],
        run_load,
    ) == (1, 1)
