"""Append-only run reports, written as JSON Lines under `<root>/run=<run time>/folder=<folder>/`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_report(report: DataFrame, root: str, run_time: datetime) -> None:
    run_partition = run_time.astimezone(UTC).strftime("%Y_%m_%d_at_%H_%M_%S")
    report.withColumn("run", F.lit(run_partition)).write.partitionBy(
        "run", "folder"
    ).json(root, mode="append")
