"""Caching and materialization of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from granary.paths import SharedPath
from granary.session import is_local

BROADCAST_LIMIT_SETTING = "spark.granary.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below `spark.checkpoint.dir`."""
    return f"{_scope.get() or _scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate results on exit. DataFrames backed by them can no longer be read."""
    with SharedPath(spark, _scratch_root(spark)).temporary_directory() as scratch_dir:
        token = _scope.set(str(scratch_dir))
        try:
            yield
        finally:
            _scope.reset(token)


def _scratch_root(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/granary"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="granary-"))
    return sc.getCheckpointDir()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    The result is written to Parquet so downstream reads can prune columns and the optimizer sees its actual size.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        limit_bytes = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return self.size <= int(limit_bytes)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its size is within the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def measure(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize `rows` and collect the row count, estimated uncompressed bytes and any additional `metrics`."""
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in rows.columns])
    agg_exprs = {
        **metrics,
        "_count": F.count("*"),
        "_size": F.sum(F.octet_length(row_text)),
    }
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )
    observed_metrics = dict(observation.get)
    row_count = observed_metrics.pop("_count")
    size_bytes = (observed_metrics.pop("_size") or 0) + row_count * len(
        rows.columns
    ) * _BYTES_PER_FIELD
    return MaterializedFrame(materialized_df, row_count, size_bytes, observed_metrics)
