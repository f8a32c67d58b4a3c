"""Parquet tables with atomic commits.

Plain Parquet has no transactions: an interrupted overwrite leaves a partial table, and a retried append duplicates
rows. Each write therefore goes to a new directory, and a small numbered commit file lists the directories in the
table. Nothing is modified or deleted in place, so a DataFrame remains a snapshot of the version it was read from.
Commits use optimistic concurrency: on conflict, one writer retries against the new version. This requires exclusive
file creation (see `SharedPath.publish_text`); on a plain object store, use a single writer per table.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.paths import SharedPath

# Takes a DataFrame and its key column names, and returns one row per key.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch, so that a table applies it exactly once even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class DataDirectory:
    """A directory of data files, with its active partitions and the table version that added it."""

    name: str
    rows: int
    partitions: list[str]
    version: int | None = None


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    writes: list[DataDirectory] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    # Start versions of in-progress rebuilds. Compaction never merges rows across a fence.
    fences: list[int] = field(default_factory=list)

    def eras(self) -> list[list[DataDirectory]]:
        """Group the data directories by version, splitting at each fence."""
        groups = defaultdict(list)
        for write in self.writes:
            groups[bisect_left(self.fences, write.version)].append(write)
        return list(groups.values())


class Table:
    """A table with an explicit schema, optionally partitioned by one non-null string column."""

    # Above this many directories, the smaller ones are compacted into one.
    max_writes = 16
    # A killed rebuild leaves a stale fence; above this many fences, the oldest is dropped.
    max_rebuilds = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def partitions(self) -> set[str]:
        return {value for write in self._current().writes for value in write.partitions}

    def read(self) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table has never been written."""
        return self._read(self._current().writes)

    def stage(self, rows: DataFrame) -> DataDirectory:
        """Write rows without committing them. Missing columns are filled with nulls."""
        name = uuid.uuid4().hex
        partition_by = [self.partition_by] if self.partition_by else []
        observation = Observation()
        metrics = [
            F.count("*").alias("rows"),
            *[F.collect_set(column).alias("partitions") for column in partition_by],
        ]
        observed_df = self._conform(rows).observe(observation, *metrics)
        observed_df.write.partitionBy(*partition_by).parquet(self._directory(name))
        stats = observation.get
        return DataDirectory(name, stats["rows"], sorted(stats.get("partitions", [])))

    @contextmanager
    def rebuilding(self) -> Iterator[int]:
        """Register a rebuild and yield the version to pass to `publish` as `as_of`."""

        def add_fence(version: _TableVersion) -> _TableVersion:
            return replace(
                version,
                fences=[*version.fences, version.number + 1][-self.max_rebuilds :],
            )

        as_of = self._commit(add_fence) if self.exists() else 0
        try:
            yield as_of
        finally:
            if as_of:
                self._commit(
                    lambda version: replace(
                        version, fences=[f for f in version.fences if f != as_of]
                    )
                )

    def publish(
        self,
        staged: DataDirectory,
        partitions: Collection[str] | None = None,
        as_of: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with the staged rows.

        Rows committed after version `as_of` (from `rebuilding`), such as by a concurrent stream, are preserved.
        """
        if partitions is not None and not (
            self.partition_by and set(staged.partitions) <= set(partitions)
        ):
            raise ValueError(
                "the staged rows reach beyond the partitions to be replaced"
            )

        def apply_overwrite(version: _TableVersion) -> _TableVersion:
            if as_of and as_of not in version.fences:
                raise RuntimeError(
                    f"no rebuild of {self.path} is running since version {as_of}"
                )
            retained = []
            for write in version.writes:
                if as_of is not None and write.version > as_of:
                    retained.append(write)
                elif partitions is not None and (
                    remaining := sorted(set(write.partitions) - set(partitions))
                ):
                    retained.append(replace(write, partitions=remaining))
            return replace(version, writes=[*retained, staged])

        self._commit(apply_overwrite)

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> int:
        """Stage and publish `rows`, and return the row count."""
        staged = self.stage(rows)
        self.publish(staged, partitions)
        return staged.rows

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Append `rows` and return the row count, or 0 if the batch was already committed."""
        if batch and self._current().batches.get(batch.stream, -1) >= batch.number:
            # A replayed batch of a stateful stream must still be computed, or its state would not be committed.
            rows.write.format("noop").mode("append").save()
            return 0
        # Rebalance so that the tasks of a micro-batch do not each write a small file per partition.
        staged = self.stage(
            rows.hint("rebalance", self.partition_by)
            if batch and self.partition_by
            else rows
        )
        batch_ids = {batch.stream: batch.number} if batch else {}
        self._commit(
            lambda old: replace(
                old, writes=[*old.writes, staged], batches=old.batches | batch_ids
            )
        )
        for write_group in self._current().eras():
            if len(write_group) > self.max_writes:
                self._rewrite(_select_compaction_candidates(write_group))
        return staged.rows

    def compact(self) -> None:
        """Compact the table into one directory to minimize read cost, or two if a rebuild is in progress."""
        for write_group in self._current().eras():
            if len(write_group) > 1:
                self._rewrite(write_group)

    def superseded(self) -> list[str]:
        """List unreferenced directories, which a retention job can delete while no other job is running."""
        active_names = {write.name for write in self._current().writes}
        return [
            self._directory(name)
            for name in (self.path / "data").names()
            if name not in active_names
        ]

    def _directory(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _conform(self, rows: DataFrame) -> DataFrame:
        source_cols = {column.name: f"`{column.name}`" for column in rows.schema}
        return rows.selectExpr(
            *[
                f"CAST({source_cols.get(column.name, 'NULL')} AS {column.dataType.simpleString()}) AS `{column.name}`"
                for column in self.schema
            ]
        )

    def _read(self, writes: list[DataDirectory]) -> DataFrame:
        if not writes:
            return self._conform(self.spark.range(0).select())
        return reduce(DataFrame.unionByName, [self._scan(write) for write in writes])

    def _scan(self, write: DataDirectory) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self._directory(write.name))
        if not self.partition_by:
            return df
        # Partition directory names do not distinguish an empty string from null.
        value = F.coalesce(self.partition_by, F.lit(""))
        return (
            df.filter(value.isin(write.partitions))
            .withColumn(self.partition_by, value)
            .select(*self.schema.names)
        )

    def _rewrite(self, sources: list[DataDirectory]) -> None:
        """Compact directories into one with their highest version, unless a concurrent writer changed them first."""
        compacted = replace(
            self.stage(self._read(sources)),
            version=max(source.version for source in sources),
        )

        def apply_compaction(version: _TableVersion) -> _TableVersion:
            retained = [write for write in version.writes if write not in sources]
            sources_unchanged = len(retained) + len(sources) == len(version.writes)
            return (
                replace(version, writes=[*retained, compacted])
                if sources_unchanged
                else version
            )

        self._commit(apply_compaction)

    def _current(self) -> _TableVersion:
        commit_dir = self.path / "commits"
        latest_version = _find_last_sequence_number(
            lambda candidate: (commit_dir / f"{candidate}.json").exists()
        )
        if not latest_version:
            return _TableVersion()
        metadata = json.loads((commit_dir / f"{latest_version}.json").read_text())
        return _TableVersion(
            **metadata
            | {"writes": [DataDirectory(**write) for write in metadata["writes"]]}
        )

    def _commit(self, update_fn: Callable[[_TableVersion], _TableVersion]) -> int:
        """Apply `update_fn` to the latest version and commit, retrying on conflict. Return the new version number."""
        while True:
            updated = update_fn(self._current())
            next_version = updated.number + 1
            writes = [
                replace(write, version=write.version or next_version)
                for write in updated.writes
                if write.rows
            ]
            commit_json = json.dumps(
                asdict(replace(updated, number=next_version, writes=writes))
            )
            with suppress(FileExistsError):
                (self.path / f"commits/{next_version}.json").publish_text(commit_json)
                return next_version


def _select_compaction_candidates(writes: list[DataDirectory]) -> list[DataDirectory]:
    """Select directories to compact, skipping those larger than all smaller ones combined to limit rewrites."""
    candidates = sorted(writes, key=lambda write: write.rows)
    while len(candidates) > 2 and candidates[-1].rows > sum(
        write.rows for write in candidates[:-1]
    ):
        candidates.pop()
    return candidates


def _find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Binary search for the end of the gapless sequence 1, 2, ..., since a stream has too many commits to list."""
    low, high = 0, 1
    while exists(high):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if exists(mid) else (low, mid)
    return low


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Upserted rows are stored alongside existing ones, and `merge` reduces them to one row per key on read or
    compaction. The merge function must be commutative and associative, like max or sum.
    """

    # Maximum number of changed keys to broadcast, as 8-byte hashes.
    max_broadcast_keys = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        merge: MergeFunction,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = key
        self._merge = merge

    def merge(self, rows: DataFrame) -> DataFrame:
        """Reduce `rows` to one row per key using the table's merge function."""
        return self._merge(self._conform(rows), self.key).select(*self.schema.names)

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Upsert `rows`, which must have unique keys."""
        return self.append(rows, batch)

    def _read(self, writes: list[DataDirectory]) -> DataFrame:
        """Read and merge the directories, shuffling only rows that may have another version."""
        if len(writes) < 2:
            return super()._read(writes)
        *deltas, base = sorted(writes, key=lambda write: write.rows)
        base_df, delta_df = self._scan(base), super()._read(deltas)
        if sum(write.rows for write in deltas) <= min(
            self.max_broadcast_keys, base.rows // 10
        ):
            changed_keys = F.broadcast(
                delta_df.select(F.xxhash64(*self.key).alias("_changed"))
            )
            is_changed = F.xxhash64(*self.key) == F.col("_changed")
            unchanged, changed = (
                base_df.join(changed_keys, is_changed, how)
                for how in ("left_anti", "left_semi")
            )
            return unchanged.unionByName(self.merge(changed.unionByName(delta_df)))
        writes_per_partition = Counter(
            value for write in writes for value in write.partitions
        )
        compacted_partitions = [
            value for value, count in writes_per_partition.items() if count == 1
        ]
        is_compacted = (
            F.col(self.partition_by).isin(compacted_partitions)
            if compacted_partitions
            else F.lit(False)
        )
        df = base_df.unionByName(delta_df)
        return df.filter(is_compacted).unionByName(self.merge(df.filter(~is_compacted)))
