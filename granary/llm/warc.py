"""Write web pages to WARC archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of input partitioning or task
retries. Each file is written under a temporary name and renamed once complete. The manifest commits the archive,
and only the files it lists are part of it.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from granary.llm.frames import count_partitions, compute_range_bounds, find_range_index
from granary.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from granary.operators.lookup import lookup
from granary.paths import SharedPath
from granary.scratch import measure, scratch_scope

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "n_pages": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)
_HEADER_BYTES = 512
_MAX_SHARDS = 65_536
_BATCH_ROWS = 256
_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size, deduplication and compression settings for an archive.

    A shard is a range of page ids with about `shard_bytes` of payload, written by a single task. Files roll over
    before their compressed size would exceed `file_bytes`; only a single-page file can be larger. Payloads smaller
    than `min_revisit_bytes` are not deduplicated.
    """

    file_bytes: int = 64 * 1024 * 1024
    shard_bytes: int = 256 * 1024 * 1024
    min_shards: int = 16
    min_revisit_bytes: int = 0
    compression_level: int = 6


def write_archive(
    pages: DataFrame, path: str, date: datetime, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`), ordered by id, and return the manifest.

    The payload is the UTF-8 encoded html, or empty if it is null. Identical payloads are deduplicated: the page with
    the largest id is written as the response and the others as revisits. Duplicate rows each get a record, and null
    ids sort first. A null or empty url becomes `urn:page:<id>`, and characters not allowed in a header are
    percent-encoded. Other columns are ignored.

    Raises FileExistsError if `path` already contains an archive. A failed run is safe to retry.
    """
    spark = pages.sparkSession
    archive_dir = SharedPath(spark, path)
    if (archive_dir / "manifest").exists():
        raise FileExistsError(f"{path} already holds an archive")
    archive_dir.make_directory()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    writer = _ShardWriter(
        archive_dir.uri(), f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}", layout
    )
    staging_dir = archive_dir / f"manifest-{uuid.uuid4().hex}.tmp"

    with scratch_scope(spark):
        record_bytes = F.col("bytes") + _HEADER_BYTES
        sizes = rows.withColumn("bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
        index = measure(sizes, weight=F.sum(record_bytes))
        total_bytes = index.metrics["weight"]
        n_shards = min(
            max(count_partitions(total_bytes, layout.shard_bytes), layout.min_shards),
            _MAX_SHARDS,
        )
        bounds = compute_range_bounds(
            index.rows, "page_id", record_bytes, count_partitions(total_bytes, n_shards)
        )
        # Each revisit marker sorts directly before its page, so payloads are shuffled once and never joined.
        with_markers = rows.unionByName(
            _find_revisits(index.rows, layout.min_revisit_bytes),
            allowMissingColumns=True,
        )
        shards = with_markers.withColumn(
            "shard", find_range_index(F.col("page_id"), bounds)
        ).repartitionById(max(len(bounds), 1), "shard")
        sorted_shards = shards.sortWithinPartitions(
            "page_id", "content", F.col("original").isNull(), "url"
        )
        sorted_shards.mapInArrow(
            writer.write_shards, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.parquet(str(staging_dir))
    staging_dir.move_to(archive_dir / "manifest")
    return read_manifest(spark, path)


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id` and `content` hash of each revisit, with the `original` it refers to."""
    candidates = index.where(F.col("bytes") >= min_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups = candidates.groupBy("content").agg(original, F.count("*").alias("n"))
    joined = lookup(
        candidates.select("page_id", "content"),
        measure(groups.where("n > 1").drop("n")),
        "content",
    )
    return joined.where(
        F.col("original").isNotNull()
        & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    )


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    date: str
    layout: ArchiveLayout

    def write_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        for shard, rows in groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in chunks),
            itemgetter("shard"),
        ):
            records = self._records(rows)
            pending = next(records, None)
            file_numbers = count()
            while pending:
                entry, pending = self._write_file(
                    f"pages-{shard:05}-{next(file_numbers):05}.warc.gz",
                    pending,
                    records,
                )
                yield pa.RecordBatch.from_pylist(
                    [entry | {"shard": shard}], _MANIFEST_SCHEMA
                )

    def _records(self, rows: Iterator[dict]) -> Iterator[tuple[int | None, bytes]]:
        for (page_id, _), group in groupby(rows, itemgetter("page_id", "content")):
            original, occurrences = None, count()
            for row in group:
                original = original or row["original"]
                if row["payload"] is not None:
                    level = self.layout.compression_level
                    yield page_id, build_page_record(
                        row, original, next(occurrences), self.date, level
                    )

    def _write_file(
        self, name: str, record: tuple, remaining: Iterator[tuple]
    ) -> tuple[dict, tuple | None]:
        """Write one file and return its manifest entry and the first record that did not fit, if any."""
        fs, archive_dir = FileSystem.from_uri(self.uri)
        temp_path = f"{archive_dir}/{name}.{uuid.uuid4().hex}.tmp"
        warcinfo = build_warcinfo_record(name, self.date, self.layout.compression_level)
        checksum = hashlib.sha256(warcinfo)
        entry = {
            "file": name,
            "n_pages": 0,
            "bytes": len(warcinfo),
            "first_page_id": record[0],
        }
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while record and (
                not entry["n_pages"]
                or entry["bytes"] + len(record[1]) <= self.layout.file_bytes
            ):
                page_id, member = record
                stream.write(member)
                checksum.update(member)
                entry.update(
                    n_pages=entry["n_pages"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                record = next(remaining, None)
        fs.move(temp_path, f"{archive_dir}/{name}")
        return entry | {"sha256": checksum.hexdigest()}, record


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archive `file`, with its shard, page count, size, checksum and id range."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        str(SharedPath(spark, path) / "manifest")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page. Revisits have a null `payload` but carry the original's size and digest.

    Tasks stream the files and fail on a digest mismatch or a page count that differs from the manifest.
    """
    uri = SharedPath(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(uri, entry["file"], entry["n_pages"])

    files = read_manifest(spark, path).select("file", "n_pages")
    return files.repartition(min(files.count() or 1, _MAX_SHARDS)).mapInArrow(
        read_partition, from_arrow_schema(_PAGE_SCHEMA)
    )


def _read_file(uri: str, name: str, n_expected: int) -> Iterator[pa.RecordBatch]:
    fs, archive_dir = FileSystem.from_uri(uri)
    buffer, n_bytes, n_pages = [], 0, 0
    with fs.open_input_stream(f"{archive_dir}/{name}", compression=None) as stream:
        for n_pages, page in enumerate(read_pages(stream), 1):
            buffer.append(page | {"file": name})
            n_bytes += len(page["payload"] or b"") + _HEADER_BYTES
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
                buffer, n_bytes = [], 0
    if n_pages != n_expected:
        raise ValueError(
            f"{name} holds {n_pages} pages, but the manifest lists {n_expected}"
        )
    yield pa.RecordBatch.from_pylist(buffer, _PAGE_SCHEMA)
