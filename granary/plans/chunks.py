"""Group each folder's files into size-bounded chunks in `fname` order. Unknown file sizes are treated as zero."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from granary.operators.lookup import lookup
from granary.operators.running import with_exclusive_prefix_sum
from granary.scratch import materialize, measure
from granary.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_CHUNK_LIMIT = 1_000_000_000
# Target size of a read task, in bytes or in files.
BYTES_PER_PARTITION = 50_000
FILES_PER_PARTITION = 10

# Approximate number of file offsets per task. A task holds two chunks' worth if that is larger.
_OFFSETS_PER_TASK = 10_000
_MAX_FAN_IN = 1024


def plan_by_offset(files: DataFrame, limit: int = DEFAULT_CHUNK_LIMIT) -> DataFrame:
    """Add each file's `start_offset` in its folder and the `chunk` of `limit` bytes in which it starts."""
    with_offsets = with_exclusive_prefix_sum(
        files.fillna({"size": 0}), "start_offset", F.col("size"), "folder", ["fname"]
    )
    return with_offsets.withColumn(
        "chunk", _integer_divide(F.col("start_offset"), limit)
    )


def plan_greedy(
    files: DataFrame,
    limit: int = DEFAULT_CHUNK_LIMIT,
    offsets_per_task: int = _OFFSETS_PER_TASK,
) -> DataFrame:
    """Assign each file's `chunk` greedily, starting a new, empty chunk once the current one exceeds `limit`.

    Each boundary depends on the previous one, but no task scans a whole large folder; see `_find_chunk_boundaries`.
    """
    if limit < 0:
        raise ValueError("the chunk limit must not be negative")
    sized_files = files.fillna({"size": 0})
    bucket_width = limit + 1
    # Sizes can be capped because any file over the limit closes its chunk.
    capped_size = F.least(F.greatest("size", F.lit(0)), F.lit(bucket_width))
    totals = sized_files.groupBy("folder").agg(
        F.sum(capped_size).alias("total"), F.count_if(capped_size > 0).alias("n_files")
    )
    # Safe to collect: at most one row per folder, i.e. per document type.
    large_folders = totals.filter(F.col("total") > limit).collect()
    is_large = F.col("folder").isin([row.folder for row in large_folders])
    single_chunk_files = sized_files.filter(~is_large).withColumn(
        "chunk", F.lit(0).cast("bigint")
    )
    if not large_folders:
        return single_chunk_files

    with_offsets = materialize(
        with_exclusive_prefix_sum(
            sized_files.filter(is_large), "offset", capped_size, "folder", ["fname"]
        )
    )
    end = F.col("offset") + capped_size
    candidate_files = with_offsets.filter((capped_size > 0) & (end > limit))
    candidates = candidate_files.select(
        "folder", end.alias("end"), end.alias("resume"), F.lit(1).alias("closed")
    )
    files_per_chunk = max(
        bucket_width * row.n_files / row.total for row in large_folders
    )
    fan_in = int(np.clip(offsets_per_task / files_per_chunk, 2, _MAX_FAN_IN))
    boundaries = _find_chunk_boundaries(
        candidates,
        limit,
        bucket_width * fan_in,
        fan_in,
        extent=max(row.total for row in large_folders),
    )

    # A chunk's files start within `limit` bytes of its boundary, so their offsets span at most two buckets.
    bucket = _integer_divide(F.col("end"), bucket_width)
    bucketed_boundaries = boundaries.select(
        "folder", F.explode(F.array(bucket, bucket + 1)).alias("cell"), "end", "before"
    )
    last_boundaries = bucketed_boundaries.groupBy("folder", "cell").agg(
        F.max("end").alias("end"), F.max("before").alias("before")
    )
    bucketed_files = with_offsets.withColumn(
        "cell", _integer_divide(F.col("offset"), bucket_width)
    )
    joined = lookup(bucketed_files, measure(last_boundaries), "folder", "cell")
    chunk = F.zeroifnull(
        F.col("before") + (F.col("offset") >= F.col("end")).cast("bigint")
    )
    return joined.select(*files.columns, chunk.alias("chunk")).unionByName(
        single_chunk_files
    )


def chunk_statistics(plan: DataFrame, limit: int = DEFAULT_CHUNK_LIMIT) -> DataFrame:
    """Return file size statistics and the target read task count (`n_partitions`) per chunk of a greedy plan."""
    chunks = plan.groupBy("folder", "chunk").agg(
        F.count("*").alias("n_files"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.min("size").alias("min_bytes"),
    )
    by_bytes = 1 + _integer_divide(F.col("total_bytes"), BYTES_PER_PARTITION)
    by_files = 1 + _integer_divide(F.col("n_files"), FILES_PER_PARTITION)
    # A folder exceeds the limit if and only if its first chunk does.
    is_large_folder = (F.col("chunk") > 0) | (F.col("total_bytes") > limit)
    return chunks.withColumns(
        {
            "mean_bytes": _integer_divide(F.col("total_bytes"), F.col("n_files")),
            "n_partitions": F.when(
                is_large_folder, F.greatest(by_bytes, by_files)
            ).otherwise(F.least(by_bytes, by_files)),
        }
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _find_chunk_boundaries(
    candidates: DataFrame, limit: int, span: int, fan_in: int, extent: int
) -> DataFrame:
    """Return the candidate boundaries selected by the greedy scan, each with the number of chunks closed `before` it.

    From a boundary, the scan jumps to the first candidate whose `end` is more than `limit` bytes ahead. That closes
    `closed` chunks and continues from offset `resume`; a single-file candidate closes one chunk at its own end.

    Each folder is split into segments of `span` bytes. The scan can only enter a segment near its start, so segments
    are reduced in parallel to a few entry points and their exits. This gives the same problem, `fan_in` times smaller.
    Solving it recursively yields each segment's actual entry point, so the segments can then be scanned in parallel.
    """
    boundary_schema = "folder string, end bigint, before bigint"

    def group_by_segment(df: DataFrame) -> GroupedData:
        return df.withColumn(
            "segment", _integer_divide(F.col("end") - 1, span)
        ).groupBy("folder", "segment")

    if span >= extent:
        return group_by_segment(candidates).applyInArrow(
            lambda folder: _walk_segment(folder, limit, first_end=limit + 1, before=0),
            boundary_schema,
        )

    def walk_from_entry(segment: pa.Table, entry: pa.Table) -> pa.Table:
        if not entry.num_rows:
            return entry.select(["folder", "end", "before"])
        return _walk_segment(
            segment, limit, entry["end"][0].as_py(), entry["before"][0].as_py()
        )

    jump_schema = "folder string, end bigint, resume bigint, closed bigint"
    jumps = materialize(
        group_by_segment(candidates).applyInArrow(
            lambda segment: _compute_segment_jumps(segment, limit, span), jump_schema
        )
    )
    entry_points = _find_chunk_boundaries(
        jumps, limit, min(span * fan_in, extent), fan_in, extent
    )
    return (
        group_by_segment(candidates)
        .cogroup(group_by_segment(entry_points))
        .applyInArrow(walk_from_entry, boundary_schema)
    )


def _sort_and_link_boundaries(segment: pa.Table, limit: int) -> tuple[np.ndarray, ...]:
    """Return the `end`, `resume` and `closed` arrays sorted by `end`, plus the index of each candidate's successor."""
    ordered = segment.select(["end", "resume", "closed"]).sort_by("end")
    end, resume, closed = (
        column.to_numpy().astype(np.int64) for column in ordered.columns
    )
    return end, resume, closed, np.searchsorted(end, resume + limit, side="right")


def _compute_segment_jumps(segment: pa.Table, limit: int, span: int) -> pa.Table:
    end, resume, closed, next_index = _sort_and_link_boundaries(segment, limit)
    last_entry = np.searchsorted(
        end, segment["segment"][0].as_py() * span + limit, side="right"
    )
    entries = np.arange(min(last_entry + 1, len(end)))
    indices = entries.copy()
    total_closed = closed[entries]
    while (has_next := next_index[indices] < len(end)).any():
        indices[has_next] = next_index[indices[has_next]]
        total_closed[has_next] += closed[indices[has_next]]
    folder = segment["folder"][: len(entries)]
    return pa.table(
        {
            "folder": folder,
            "end": end[entries],
            "resume": resume[indices],
            "closed": total_closed,
        }
    )


def _walk_segment(
    segment: pa.Table, limit: int, first_end: int, before: int
) -> pa.Table:
    end, _, closed, next_index = _sort_and_link_boundaries(segment, limit)
    visited = []
    index = np.searchsorted(end, first_end)
    while index < len(end):
        visited.append(index)
        index = next_index[index]
    closed_before = before + np.cumsum(closed[visited]) - closed[visited]
    return pa.table(
        {
            "folder": segment["folder"][: len(visited)],
            "end": end[visited],
            "before": closed_before,
        }
    )
