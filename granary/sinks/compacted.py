"""Read and write compacted documents as JSON Lines under `<root>/<folder>_all/chunk=<n>/`."""

import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.documents import to_single_line
from granary.paths import HIVE_DEFAULT_PARTITION, SharedPath


def directory_name(folder: str) -> str:
    """Return `<folder>_all`, percent-encoded to prevent path traversal and glob expansion."""
    return re.sub(r"[^\w .-]", lambda match: quote(match[0], safe=""), folder) + "_all"


class CompactedFiles:
    """Sink that stages all new files before swapping them in per folder, so old and new chunks never mix."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, root)

    def directory(self, folder: str) -> SharedPath:
        return self.root / directory_name(folder)

    def stage(self, files_df: DataFrame) -> SharedPath:
        """Stage `content` of files classified as JSON objects, partitioned by `folder` and `chunk`, sorted by `fname`.

        `files_df` should come from `fetch_in_ranges`, so each task writes to only a few chunks without a shuffle.
        """
        staging_dir = self.root / f"_staging/{uuid.uuid4().hex}"
        sort_cols = ("folder", "chunk", "fname")
        lines_df = files_df.filter("is_object").select(
            *sort_cols, to_single_line("content").alias("line")
        )
        lines_df.sortWithinPartitions(*sort_cols).drop("fname").write.partitionBy(
            "folder", "chunk"
        ).text(str(staging_dir))
        return staging_dir

    def read(self, folders: Iterable[str]) -> DataFrame:
        """Read the published lines of the given folders, with columns `folder`, `chunk` and `content`."""
        lines_df = self.spark.createDataFrame(
            [], "content string, chunk bigint, folder string"
        ).filter(F.lit(False))
        for folder in folders:
            if self.directory(folder).names():
                folder_df = self.spark.read.schema("content string, chunk bigint").text(
                    str(self.directory(folder))
                )
                lines_df = lines_df.unionByName(
                    folder_df.withColumn("folder", F.lit(folder))
                )
        return lines_df

    def publish(self, staging_dir: SharedPath, folders: Sequence[str]) -> None:
        """Move the staged folders into place, backing up the files they replace under `_previous`."""
        staged = {
            _parse_partition_folder(name): staging_dir / name
            for name in staging_dir.names()
            if name.startswith("folder=")
        }
        backup_dir = self.root / f"_previous/{uuid.uuid4().hex}"
        for folder in folders:
            target_dir = self.directory(folder)
            if target_dir.exists():
                target_dir.move_to(backup_dir / directory_name(folder))
            if folder in staged:
                staged[folder].move_to(target_dir)
            else:
                target_dir.make_directory()


def _parse_partition_folder(partition: str) -> str:
    value = partition.removeprefix("folder=")
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
