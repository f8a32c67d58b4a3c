"""Run a job across folders, isolating failures so that one folder does not stop the others.

A folder holds one document type, comparable to a table. Jobs collect only folder names and a few per-folder metrics
to the driver.
"""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from granary.sinks.reports import append_report
from granary.warehouse import Warehouse

log = logging.getLogger(__name__)

FolderMetrics = dict[str, dict[str, Any]]


@dataclass(frozen=True)
class Run:
    """A finished job's report, its number of failed folders or directories, and the folders it could not write."""

    report: DataFrame
    n_failed: int = 0
    unwritten: Sequence[str] = ()

    @property
    def exit_status(self) -> int:
        return 1 if self.n_failed else 0

    def require_written(self) -> None:
        """Raise if any folder could not be written, so that callers do not treat partial output as complete."""
        if self.unwritten:
            raise RuntimeError(
                f"the folders {list(self.unwritten)} could not be written; see the log"
            )


def filter_folders(df: DataFrame, folders: Sequence[str] | None) -> DataFrame:
    """Filter to the given folders, or return all rows if `folders` is None."""
    return df if folders is None else df.where(F.col("folder").isin(list(folders)))


def figures_by_folder(totals: DataFrame) -> FolderMetrics:
    """Collect an aggregate with one row per folder into a dict keyed by folder."""
    return {row.folder: row.asDict() for row in totals.collect()}


def create_report_df(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of report rows. Missing values become null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_folders(
    folders: Iterable[str], step: Callable[[list[str]], FolderMetrics]
) -> list[dict[str, Any]]:
    """Run `step` on all folders in one pass, retrying each folder individually if that fails.

    `step` must be idempotent. Returns each folder's metrics with its `status`, `seconds` and any `error`.
    """
    folder_names = sorted(set(folders))
    if not folder_names:
        return []
    start_time = time.monotonic()
    try:
        metrics = step(folder_names)
    except Exception as error:
        if len(folder_names) > 1:
            log.warning(
                "a pass over %d folders failed, running them one by one",
                len(folder_names),
            )
            return [
                result for name in folder_names for result in run_folders([name], step)
            ]
        log.exception("folder %r failed", folder_names[0])
        metrics = {folder_names[0]: {"status": "failed", "error": type(error).__name__}}
    elapsed_seconds = time.monotonic() - start_time
    return [
        {
            "folder": name,
            "status": "ok",
            "seconds": elapsed_seconds,
            **metrics.get(name, {}),
        }
        for name in folder_names
    ]


def finish_run(
    warehouse: Warehouse,
    job: str,
    run_time: datetime,
    results: list[dict[str, Any]],
    metrics_schema: str,
) -> Run:
    """Append the results of `run_folders` to the job's report history. `metrics_schema` is the metric columns' DDL."""
    schema = (
        f"folder string, {metrics_schema}, status string, seconds double, error string"
    )
    report_df = create_report_df(warehouse.spark, results, schema)
    append_report(report_df, warehouse.path(f"reports/{job}"), run_time)
    for result in results:
        log.info("%s: %s", job, result)
    failures = [result for result in results if result["status"] == "failed"]
    return Run(
        report_df,
        len(failures),
        [result["folder"] for result in failures if "error" in result],
    )
