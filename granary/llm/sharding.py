"""Store documents in shards of given sizes, and reshard them with minimal data movement.

A shard is a list of blocks, and a block is an immutable Parquet directory. A manifest maps blocks to shards.
Resharding plans from the manifest alone, rewrites only the blocks with rows to move, and commits a new manifest;
earlier generations remain readable.

A row's size is the UTF-8 byte length of its `text` (0 for null) plus one. Rows with identical text are co-located in
one shard, unless their combined size exceeds both the largest row and 1/65,536 of the total size. A split point
deviates from its target by at most half of that threshold.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.llm.frames import count_partitions, pack_row
from granary.llm.transfers import solve_min_cost_flow, allocate_proportionally
from granary.paths import SharedPath
from granary.scratch import measure, scratch_scope

_ADDED_COLUMNS = ("size", "shard", "slot")
# These limits bound the manifest and broadcast sizes. Once _MAX_BLOCKS is reached, the block size grows instead.
_MAX_BLOCKS = 262_144
_MAX_SPLIT_GROUPS = 65_536
_MAX_SHARDS = 4096
_MIN_BLOCKS_PER_SHARD = 8


@dataclass(frozen=True)
class Block:
    """Manifest entry for a block. Row `index`es are contiguous from `first_index`, byte `start`s from `first_byte`."""

    shard: int
    write: str
    block: int
    n_rows: int
    bytes: int
    first_index: int
    first_byte: int


@dataclass(frozen=True)
class ReshardResult:
    planned_bytes: int
    rewritten_blocks: int
    kept_blocks: int


class ShardedCorpus:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = SharedPath(spark, path)

    def create(
        self, docs: DataFrame, n_shards: int, block_bytes: int = 128 * 1024 * 1024
    ) -> None:
        """Write the first generation, hash-partitioning rows by text into `n_shards`. All columns are preserved.

        Only rows with the same `doc_id` and `text` are guaranteed to share a block.
        """
        if self._generations():
            raise FileExistsError(f"{self._root} already holds shards")
        _validate_shard_count(n_shards)
        size = (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size")
        rows = docs.select(
            pack_row(docs, _ADDED_COLUMNS), size, F.xxhash64("text").alias("unit")
        )
        with scratch_scope(self._spark):
            by_text = rows.groupBy("unit").agg(
                F.sum("size").alias("bytes"), F.max("size").alias("largest")
            )
            groups = measure(
                by_text,
                total=F.zeroifnull(F.sum("bytes")),
                largest=F.zeroifnull(F.max("largest")),
            )
            skew_threshold = max(
                groups.metrics["largest"], groups.metrics["total"] // _MAX_SPLIT_GROUPS
            )
            skewed_keys = groups.rows.filter(F.col("bytes") > skew_threshold).select(
                "unit", F.lit(True).alias("is_split")
            )
            blocks_per_shard = max(
                count_partitions(groups.metrics["total"], n_shards * block_bytes),
                _MIN_BLOCKS_PER_SHARD,
            )
            n_blocks = n_shards * min(blocks_per_shard, _MAX_BLOCKS // n_shards)
            salted_key = F.when(
                F.col("is_split"), F.xxhash64("unit", "row.doc_id")
            ).otherwise(F.col("unit"))
            salted = rows.join(F.broadcast(skewed_keys), "unit", "left").withColumn(
                "unit", salted_key
            )
            salted = salted.withColumn(
                "block", F.pmod("unit", F.lit(n_blocks)).cast("int")
            )
            positioned = _with_block_positions(
                salted.repartitionById(n_blocks, "block")
            )
            blocks = self._write(positioned, lambda block: block % n_shards)
        self._commit(0, n_shards, positioned.drop("block").schema, blocks)

    def reshard(
        self, capacities: Sequence[float], cost: Callable[[int, int], int] | None = None
    ) -> ReshardResult:
        """Rebalance at minimum cost into one shard per capacity, with byte sizes proportional to the capacities.

        `cost(old, new)` is the integer cost of moving one byte. By default, staying in place is free and all moves cost
        the same, which minimizes the bytes moved.
        """
        _validate_shard_count(len(capacities))
        generation, n_shards, schema, blocks = self._manifest()
        sizes = np.zeros(n_shards, np.int64)
        for block in blocks:
            sizes[block.shard] += block.bytes
        cost_fn = cost or (lambda old, new: old != new)
        costs = np.array(
            [
                [cost_fn(old, new) for new in range(len(capacities))]
                for old in range(n_shards)
            ],
            np.int64,
        )
        flow = solve_min_cost_flow(
            sizes, allocate_proportionally(int(sizes.sum()), capacities), costs
        )

        unchanged = []
        affected = []
        splits = []
        part_to_shard = []
        for block, parts in _assign_block_parts(blocks, flow):
            if [shard for shard, _ in parts] == [block.shard]:
                unchanged.append(block)
            else:
                affected.append(block)
                splits.append(
                    {
                        "first_part": len(part_to_shard),
                        "cuts": [start for _, start in parts],
                    }
                )
                part_to_shard += [shard for shard, _ in parts]
        written = []
        if affected:
            part = (
                F.col("first_part")
                + F.size(F.filter("cuts", lambda offset: offset <= F.col("middle")))
                - 1
            )
            reassigned = self._read(schema, affected, splits).select(
                *schema.names, part.cast("int").alias("block")
            )
            written = self._write(reassigned, part_to_shard.__getitem__)
        self._commit(generation + 1, len(capacities), schema, unchanged + written)
        return ReshardResult(
            int(flow.sum() - flow.trace()), len(affected), len(unchanged)
        )

    def read(self, generation: int | None = None) -> DataFrame:
        """Read a generation (default: latest), adding `size`, `shard` and `slot`, a contiguous index per shard."""
        *_, schema, blocks = self._manifest(generation)
        block_metadata = []
        for shard, shard_blocks in groupby(blocks, attrgetter("shard")):
            row_offset = 0
            for block in shard_blocks:
                block_metadata.append(
                    {"shard": shard, "shift": row_offset - block.first_index}
                )
                row_offset += block.n_rows
        if blocks:
            rows = self._read(schema, blocks, block_metadata)
        else:
            rows = self._spark.createDataFrame([], schema).withColumns(
                {"shard": F.lit(0), "shift": F.lit(0)}
            )
        return rows.select(
            "row.*",
            "size",
            F.col("shard").cast("int"),
            (F.col("index") + F.col("shift")).alias("slot"),
        )

    def blocks(self) -> list[Block]:
        """Return the blocks of the latest generation, in order."""
        return self._manifest()[-1]

    def _read(
        self, schema: StructType, blocks: list[Block], block_metadata: list[dict]
    ) -> DataFrame:
        """Read the given blocks and join each row with its block's metadata."""
        paths = [
            f"{self._root}/blocks/write={block.write}/block={block.block}"
            for block in blocks
        ]
        reader = self._spark.read.option("basePath", f"{self._root}/blocks")
        rows = reader.schema(
            StructType(list(schema)).add("write", "string").add("block", "integer")
        ).parquet(*paths)
        lookup = [
            metadata | {"write": block.write, "block": block.block}
            for block, metadata in zip(blocks, block_metadata)
        ]
        return rows.join(
            F.broadcast(self._spark.createDataFrame(pa.Table.from_pylist(lookup))),
            ["write", "block"],
        )

    def _write(
        self, rows: DataFrame, block_to_shard: Callable[[int], int]
    ) -> list[Block]:
        write_id = uuid.uuid4().hex
        path = f"{self._root}/blocks/write={write_id}"
        rows.write.partitionBy("block").parquet(path, compression="zstd")
        aggregates = F.count("*"), F.sum("size"), F.min("index"), F.min("start")
        block_stats = (
            self._spark.read.schema(rows.schema)
            .parquet(path)
            .groupBy("block")
            .agg(*aggregates)
        )
        return [
            Block(block_to_shard(row.block), write_id, *row)
            for row in sorted(block_stats.collect())
        ]

    def _generations(self) -> list[int]:
        names = (self._root / "manifests").names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _manifest(
        self, generation: int | None = None
    ) -> tuple[int, int, StructType, list[Block]]:
        if not (generations := self._generations()):
            raise FileNotFoundError(f"{self._root} holds no shards")
        generation = generations[-1] if generation is None else generation
        manifest = json.loads(
            (self._root / f"manifests/{generation:06}.json").read_text()
        )
        blocks = [Block(**block) for block in manifest["blocks"]]
        return (
            generation,
            manifest["n_shards"],
            StructType.fromJson(manifest["schema"]),
            blocks,
        )

    def _commit(
        self, generation: int, n_shards: int, schema: StructType, blocks: list[Block]
    ) -> None:
        sorted_blocks = [
            asdict(block) for block in sorted(blocks, key=attrgetter("shard"))
        ]
        manifest = json.dumps(
            {
                "n_shards": n_shards,
                "schema": schema.jsonValue(),
                "blocks": sorted_blocks,
            }
        )
        (self._root / f"manifests/{generation:06}.json").publish_text(manifest)


def _validate_shard_count(n_shards: int) -> None:
    if not 1 <= n_shards <= _MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {_MAX_SHARDS}")


def _with_block_positions(rows: DataFrame) -> DataFrame:
    """Add each row's `index` and byte `start` in its block, and the midpoint (`middle`) of its co-located group."""
    running_window = (
        Window.partitionBy("block")
        .orderBy("unit", "row.doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = Window.partitionBy("block", "unit")
    start = F.sum("size").over(running_window) - F.col("size")
    positioned = rows.withColumns(
        {"index": F.count("*").over(running_window) - 1, "start": start}
    )
    row_midpoint = F.col("start") + F.shiftright("size", 1)
    group_midpoint = F.min("start").over(group_window) + F.shiftright(
        F.sum("size").over(group_window), 1
    )
    midpoint = (
        F.when(F.col("is_split"), row_midpoint)
        .otherwise(group_midpoint)
        .alias("middle")
    )
    return positioned.select("row", "size", "index", "start", midpoint, "block")


def _assign_block_parts(
    blocks: list[Block], flow: np.ndarray
) -> Iterator[tuple[Block, list[tuple[int, int]]]]:
    """Yield each block with the destination shard and starting byte offset of each of its parts.

    A shard retains its leading bytes and sends one contiguous range to each destination, so few blocks are split.
    """
    for shard, shard_blocks in groupby(blocks, attrgetter("shard")):
        destinations = sorted(
            np.flatnonzero(flow[shard]).tolist(), key=lambda dest: dest != shard
        )
        boundaries = list(accumulate(flow[shard, destinations].tolist(), initial=0))
        position = 0
        for block in shard_blocks:
            ranges = zip(destinations, boundaries, boundaries[1:])
            stop = position + block.bytes
            overlapping = [
                (dest, start)
                for dest, start, end in ranges
                if start < stop and end > position
            ]
            yield block, [
                (dest, block.first_byte + max(start - position, 0))
                for dest, start in overlapping
            ]
            position += block.bytes
