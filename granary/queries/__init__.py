"""Jobs and audits as functions that take a Spark session and a folder of input tables (see `granary.sources.dataset`).

Queries that write use a new warehouse under `spark.checkpoint.dir` and a fixed run time, then return the data they
read back. The `_sql` modules define the expected results in DuckDB SQL for the tests.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from granary.layout import PRODUCTION, Layout
from granary.scratch import scratch_path
from granary.sources.dataset import Dataset
from granary.tasks import run_concurrently
from granary.warehouse import Warehouse

RUN_TIME = datetime(2024, 3, 1, tzinfo=UTC)
NEXT_DAY = RUN_TIME + timedelta(days=1)
DEV_LAYOUT = Layout("dev")


def create_warehouse(spark: SparkSession, layout: Layout = PRODUCTION) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"), layout)


def seed_warehouse(warehouse: Warehouse, dataset: Dataset) -> None:
    """Seed the manifest and document tables with the state from previous runs."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.manifest.replace(dataset.table("file_manifest")),
        lambda: warehouse.documents.replace(dataset.table("stored_documents")),
    )
