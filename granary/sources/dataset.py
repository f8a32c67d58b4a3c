"""A folder containing one Parquet table per data lake input, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from granary.paths import SharedPath
from granary.sources import streams
from granary.sources.stores import TableStore

_SPLIT_BYTES = 128 * 1024 * 1024


class Dataset:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Return the table path as a glob, because the streaming file source rejects single-file paths."""
        return f"{self.folder}/{{{name}.parquet}}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def spread_table(self, name: str) -> DataFrame:
        return self._spread(name, self.table(name))

    def messages(
        self, name: str, max_batch_bytes: int = streams.DEFAULT_PULL_BYTES
    ) -> DataFrame:
        """Read a table of queue deliveries as a stream."""
        return self._spread(
            name,
            streams.read_messages(self.spark, self.stream_path(name), max_batch_bytes),
        )

    def landing_objects(self, name: str) -> DataFrame:
        """Read an object table as a stream."""
        return self._spread(
            name, streams.read_objects(self.spark, self.stream_path(name))
        )

    def store(self, name: str) -> TableStore:
        return TableStore(self.table(name), is_small=self._is_small(name))

    def _is_small(self, name: str) -> bool:
        """Check if a scan would leave cores idle. A file may be a single row group, which only one task can read."""
        n_files, n_bytes = SharedPath(self.spark, self.path(name)).usage()
        return (
            max(n_files, n_bytes / _SPLIT_BYTES)
            < self.spark.sparkContext.defaultParallelism
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition a small table across all cores before parsing. Large tables keep their partitioning."""
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism)
            if self._is_small(name)
            else df
        )
