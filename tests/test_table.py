"""Tests for atomic table commits, idempotent micro-batch writes and scratch storage."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from granary.operators.keyed import keep_last
from granary.paths import SharedPath
from granary.scratch import materialize, measure, scratch_path, scratch_scope
from granary.sinks.table import MicroBatch
from granary.tasks import run_concurrently
from tests.support import assert_same_rows, get_executed_plan, collect_rows

SCHEMA = "folder string, id bigint, value bigint"


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", SCHEMA, "folder")


def create_sample_df(spark, folder, num_rows, value=0):
    return spark.range(0, num_rows, 1, 2).select(
        F.lit(folder).alias("folder"), "id", F.lit(value).alias("value")
    )


def test_missing_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        [("folder", "string"), ("id", "bigint"), ("value", "bigint")],
        0,
    )


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(create_sample_df(spark, "a", 2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            create_sample_df(
                spark,
                "a",
                100,
                F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(1),
            )
        )
    assert_same_rows(collect_rows(table.read()), [("a", 0, 0), ("a", 1, 0)])


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    table.replace(
        create_sample_df(spark, "a", 1)
        .union(create_sample_df(spark, "", 1))
        .union(create_sample_df(spark, "b/../%", 1))
    )
    snapshot_df = table.read()
    table.replace(create_sample_df(spark, "a", 1, 5), partitions=["a", ""])
    assert_same_rows(collect_rows(table.read()), [("a", 0, 5), ("b/../%", 0, 0)])
    assert_same_rows(
        collect_rows(snapshot_df), [("a", 0, 0), ("", 0, 0), ("b/../%", 0, 0)]
    )
    with pytest.raises(ValueError, match="beyond"):
        table.replace(create_sample_df(spark, "c", 1), partitions=["a"])


def test_micro_batch_append_is_idempotent_per_stream(spark, table):
    batches = [
        MicroBatch("one", 0),
        MicroBatch("one", 0),
        MicroBatch("other", 0),
        MicroBatch("one", 1),
        MicroBatch("one", 0),
    ]
    assert [
        table.append(create_sample_df(spark, "a", 3), batch) for batch in batches
    ] == [3, 0, 3, 3, 0]
    assert table.read().count() == 9


def test_upserts_are_compacted_without_rewriting_base_files(spark, warehouse):
    table = warehouse.keyed_table(
        "things", SCHEMA, ["id"], partial(keep_last, order=["value"])
    )
    table.max_writes = 3
    table.replace(create_sample_df(spark, "a", 500))
    base_files = set(table.read().inputFiles())
    for value in range(1, 8):
        table.upsert(create_sample_df(spark, "a", 2, value))
    expected = [("a", row_id, 7 if row_id < 2 else 0) for row_id in range(500)]
    assert_same_rows(collect_rows(table.read()), expected)
    assert "LeftAnti" in get_executed_plan(table.read())
    assert base_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3

    table.compact()
    assert_same_rows(collect_rows(table.read()), expected)
    assert all(
        any(superseded_path in file for superseded_path in table.superseded())
        for file in base_files
    )
    assert not any(
        superseded_path in file
        for superseded_path in table.superseded()
        for file in table.read().inputFiles()
    )


def test_conflicting_commit_is_retried_on_latest_version(spark, table):
    original_publish = SharedPath.publish_text
    concurrent_dfs = [create_sample_df(spark, "rival", 1)]

    def publish_after_concurrent_append(path, text):
        if concurrent_dfs:
            table.append(concurrent_dfs.pop())
        original_publish(path, text)

    with patch.object(SharedPath, "publish_text", publish_after_concurrent_append):
        table.append(create_sample_df(spark, "a", 1))
    assert (table.version(), table.partitions()) == (2, {"a", "rival"})


def test_compaction_does_not_restore_concurrently_overwritten_rows(spark, table):
    table.append(create_sample_df(spark, "old", 1))
    table.append(create_sample_df(spark, "old", 1))
    original_stage = table.stage
    staged_overwrite = table.stage(create_sample_df(spark, "new", 1))
    with patch.object(
        table, "stage", lambda df: table.publish(staged_overwrite) or original_stage(df)
    ):
        table.compact()
    assert collect_rows(table.read()) == [("new", 0, 0)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": "hdfs://shared/checkpoints/",
            "sparkContext.master": "yarn",
        }
    )
    assert scratch_path(session, "step").startswith(
        "hdfs://shared/checkpoints/granary/step-"
    )
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "step")


def test_sizes_are_measured_before_compression(spark):
    assert measure(spark.range(10)).fits_broadcast
    assert not measure(
        spark.range(40).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    ).fits_broadcast
