"""Object stores: a common interface for listing and reading objects backed by table rows or files."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions import keys
from granary.layout import PRODUCTION, Layout
from granary.scratch import materialize, measure

ALL_PREFIXES = ("",)
LISTING_COLUMNS = ("object_key", "size", "last_modified")
# Spark strings and rows must be under 2 GiB, so content is null for files near that size.
MAX_TEXT_BYTES = 1920 * 1024 * 1024
_MAX_KEY_RANGES = 32


class ObjectStore(ABC):
    @abstractmethod
    def listing(self, prefixes: Sequence[str] = ALL_PREFIXES) -> DataFrame:
        """List `object_key`, `size` and `last_modified` for objects under the prefixes, without reading content."""

    @abstractmethod
    def fetch(
        self, files: DataFrame, prefixes: Sequence[str] = ALL_PREFIXES
    ) -> DataFrame:
        """Read the object at each row's `object_key`, adding `found` and `content` (null if unreadable).

        All keys must be under `prefixes`, so that the rest of the store can be skipped.
        """

    @abstractmethod
    def fetch_in_ranges(
        self, files: DataFrame, prefixes: Sequence[str] = ALL_PREFIXES
    ) -> DataFrame:
        """Like `fetch`, but for bulk reads: range-partition by key and shuffle content at most once."""

    @abstractmethod
    def folders(self, layout: Layout = PRODUCTION) -> list[str]:
        """List the document folders. There is one per document type, so the list is small."""

    def read_chosen(
        self,
        selector: Callable[[DataFrame], DataFrame],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> DataFrame:
        """Apply `selector` to the listing and fetch `content` for each resulting row."""
        return self.fetch(selector(self.listing(prefixes)), prefixes).drop("found")

    def scan(
        self,
        selector: Callable[[DataFrame], DataFrame],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> DataFrame:
        """Like `read_chosen`, but for a row-wise selector that the store may push down into the scan."""
        return self.read_chosen(selector, prefixes)

    def scan_by_key(
        self,
        selector: Callable[[DataFrame], DataFrame],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> DataFrame:
        """Like `scan`, but for a selector that depends only on `object_key` and passes other columns through."""
        return self.scan(selector, prefixes)

    def list_documents(
        self, layout: Layout = PRODUCTION, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """List the document files in the given folders (all by default), adding `folder` and `fname`."""
        return layout.document_files(self.listing(layout.prefixes_of(folders)))

    def read_documents(
        self, layout: Layout = PRODUCTION, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Like `list_documents`, with each file's `content`."""
        return self.scan_by_key(layout.document_files, layout.prefixes_of(folders))

    def read_json_files(self, prefixes: Sequence[str] = ALL_PREFIXES) -> DataFrame:
        """Read all objects under the prefixes whose key ends in 'json', including their `content`."""
        return self.scan_by_key(
            lambda objects: objects.filter(F.col("object_key").endswith("json")),
            prefixes,
        )


class TableStore(ObjectStore):
    """A store backed by a table with one row per object: the listing columns and `content`."""

    # Target content size per task, so that task count rather than task size grows with the store.
    task_bytes = 32 * 1024 * 1024

    def __init__(self, objects: DataFrame, is_small: bool = False):
        """If `is_small` is set, the table is repartitioned by key across all cores before content is processed."""
        self._spark = objects.sparkSession
        self._stored = objects
        self._is_small = is_small

    @property
    def _objects(self) -> DataFrame:
        return (
            self._dealt_out(self._stored, self._n_tasks_for_all)
            if self._is_small
            else self._stored
        )

    def listing(self, prefixes: Sequence[str] = ALL_PREFIXES) -> DataFrame:
        return self._stored.select(*LISTING_COLUMNS).filter(
            keys.has_prefix("object_key", prefixes)
        )

    def fetch(
        self, files: DataFrame, prefixes: Sequence[str] = ALL_PREFIXES
    ) -> DataFrame:
        key_filter = keys.has_prefix("object_key", prefixes)
        if not self._is_small:
            requested = measure(files)
            files, key_filter = requested.rows, key_filter & _build_key_range_filter(
                requested.rows, prefixes
            )
            if requested.fits_broadcast:
                # Broadcast the small file list to avoid shuffling all content.
                existing = (
                    self.listing()
                    .filter(key_filter)
                    .join(F.broadcast(files), "object_key", "left_semi")
                )
                missing = files.join(
                    F.broadcast(existing), "object_key", "left_anti"
                ).withColumn("found", F.lit(False))
                matched = _select_contents(self._objects, key_filter).join(
                    F.broadcast(files), "object_key"
                )
                # The content may be large and concentrated in one split. The listed sizes usually rule this out.
                if (
                    self._n_tasks(existing, F.col("size")) > 1
                    and (n_tasks := self._n_tasks(matched)) > 1
                ):
                    matched = self._dealt_out(matched, n_tasks)
                return matched.unionByName(missing, allowMissingColumns=True)
        contents = _select_contents(self._objects, key_filter)
        n_tasks = self._n_tasks_for_all if self._is_small else self._n_tasks(contents)
        if n_tasks > int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            # Repartition both sides, or the join would shuffle the content down to the other side's partition count.
            files, contents = (
                self._dealt_out(df, n_tasks)
                for df in (files, _select_contents(self._stored, key_filter))
            )
        return files.join(contents.hint("merge"), "object_key", "left").fillna(
            {"found": False}
        )

    def fetch_in_ranges(
        self, files: DataFrame, prefixes: Sequence[str] = ALL_PREFIXES
    ) -> DataFrame:
        """Replace the join with one sort: order each content row before its request rows, then forward-fill."""
        files = materialize(files)
        contents = _select_contents(
            self._stored,
            keys.has_prefix("object_key", prefixes)
            & _build_key_range_filter(files, prefixes),
        )
        union_df = files.unionByName(contents, allowMissingColumns=True).withColumn(
            "_is_asked", F.isnull("found")
        )
        window = (
            Window.partitionBy("object_key")
            .orderBy("_is_asked")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        filled_cols = {
            "content": F.first("content").over(window),
            "found": F.first("found").over(window).isNotNull(),
        }
        return (
            union_df.repartitionByRange("object_key")
            .withColumns(filled_cols)
            .filter("_is_asked")
            .drop("_is_asked")
        )

    def folders(self, layout: Layout = PRODUCTION) -> list[str]:
        return sorted(
            row.folder
            for row in self.list_documents(layout).select("folder").distinct().collect()
        )

    def scan(
        self,
        selector: Callable[[DataFrame], DataFrame],
        prefixes: Sequence[str] = ALL_PREFIXES,
    ) -> DataFrame:
        return selector(self._objects.filter(keys.has_prefix("object_key", prefixes)))

    @cached_property
    def _n_tasks_for_all(self) -> int:
        return self._n_tasks(self._stored)

    def _n_tasks(self, objects: DataFrame, size: Column | None = None) -> int:
        """Estimate the task count from the total object size.

        Defaults to the actual content length, since Parquet compresses it heavily and a listed object may have none.
        """
        size = F.octet_length("content") if size is None else size
        (n_bytes,) = objects.agg(F.zeroifnull(F.sum(size.cast("double")))).first()
        return max(1, ceil(n_bytes / self.task_bytes))

    def _dealt_out(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition `df` by key into `n_tasks` partitions, rounded up to a multiple of the core count."""
        n_cores = self._spark.sparkContext.defaultParallelism
        return df.repartition(n_cores * ceil(n_tasks / n_cores), "object_key")


def _select_contents(objects: DataFrame, condition: Column) -> DataFrame:
    return objects.filter(condition).select(
        "object_key", "content", F.lit(True).alias("found")
    )


def _build_key_range_filter(files: DataFrame, prefixes: Sequence[str]) -> Column:
    """Build a range predicate covering every key in `files`, so that a Parquet scan can skip the rest of the store.

    Uses one key range per directory directly under the prefixes, or a single range if there are too many.
    """
    depth = max((prefix.count("/") for prefix in prefixes), default=0) + 1
    bounds = F.min("object_key"), F.max("object_key")
    ranges = (
        files.groupBy(F.substring_index("object_key", "/", depth))
        .agg(*bounds)
        .take(_MAX_KEY_RANGES + 1)
    )
    if len(ranges) > _MAX_KEY_RANGES:
        ranges = files.agg(*bounds).collect()
    return reduce(
        or_, [F.col("object_key").between(*row[-2:]) for row in ranges], F.lit(False)
    )
