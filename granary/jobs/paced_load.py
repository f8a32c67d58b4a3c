"""Run the bulk load in waves of chunks, estimating the remaining time after each wave."""

import logging
import time
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.jobs.bulk_load import load_documents
from granary.jobs.runs import Run, create_report_df
from granary.operators.lookup import lookup
from granary.operators.running import with_exclusive_prefix_sum
from granary.plans.chunks import DEFAULT_CHUNK_LIMIT
from granary.scratch import materialize, measure
from granary.sources.stores import ObjectStore
from granary.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = (
    "wave int, n_chunks bigint, n_files bigint, listed_bytes bigint, seconds double, chunks_left bigint, "
    "files_left bigint, estimated_seconds_left double, measured_seconds_left double"
)


@dataclass(frozen=True)
class Wave:
    """A batch of chunks that are read in parallel."""

    wave: int
    n_chunks: int
    n_files: int
    listed_bytes: int


def estimate_remaining_seconds(
    waves: Sequence[Wave], durations: Sequence[float]
) -> float:
    """Estimate the time remaining after the first `len(durations)` waves.

    Files are small, so a wave's duration scales with its file count. Uses the lower median of the time per file,
    because a cold start or a lost executor can only make a wave slower.
    """
    seconds_per_file = [
        seconds / wave.n_files for wave, seconds in zip(waves, durations)
    ]
    return float(np.quantile(seconds_per_file, 0.5, method="lower")) * sum(
        wave.n_files for wave in waves[len(durations) :]
    )


def load_in_waves(
    store: ObjectStore,
    warehouse: Warehouse,
    manifest_df: DataFrame,
    run_time: datetime,
    folders: Sequence[str] | None = None,
    chunk_limit: int = DEFAULT_CHUNK_LIMIT,
    n_waves: int = 20,
) -> tuple[Run, DataFrame]:
    """Run the bulk load, logging the estimated remaining read time after each wave.

    Returns the run result and one progress row per wave, with the estimated and actual time remaining after it.
    """
    progress: list[dict] = []

    def iter_timed_waves(planned_df: DataFrame) -> Iterator[DataFrame]:
        progress.clear()
        files_df = _assign_waves(materialize(planned_df), n_waves)
        durations = []
        totals_df = files_df.groupBy("wave").agg(
            F.count_distinct("folder", "chunk"), F.count("*"), F.sum("size")
        )
        waves = [Wave(*row) for row in sorted(totals_df.collect())]
        if not waves:
            yield planned_df
        for n_completed, wave in enumerate(waves, start=1):
            start_time = time.monotonic()
            yield files_df.filter(F.col("wave") == wave.wave)
            durations.append(time.monotonic() - start_time)
            estimate = estimate_remaining_seconds(waves, durations)
            log.info(
                "wave %d of %d took %.1f s, about %.1f s left",
                n_completed,
                len(waves),
                durations[-1],
                estimate,
            )
            progress.append(
                {
                    **asdict(wave),
                    "seconds": durations[-1],
                    "chunks_left": sum(
                        pending_wave.n_chunks for pending_wave in waves[n_completed:]
                    ),
                    "files_left": sum(
                        pending_wave.n_files for pending_wave in waves[n_completed:]
                    ),
                    "estimated_seconds_left": estimate,
                }
            )

    run = load_documents(
        store,
        warehouse,
        manifest_df,
        run_time,
        folders,
        chunk_limit,
        waves=iter_timed_waves,
    )
    for n_completed, row in enumerate(progress, start=1):
        row["measured_seconds_left"] = float(
            sum(later_row["seconds"] for later_row in progress[n_completed:])
        )
    return run, create_report_df(warehouse.spark, progress, _PROGRESS_SCHEMA)


def _assign_waves(planned_df: DataFrame, n_waves: int) -> DataFrame:
    """Add a `wave` column that groups whole chunks into contiguous key ranges with roughly equal file counts."""
    chunks_df = planned_df.groupBy(F.lit(0).alias("load"), "folder", "chunk").count()
    offsets_df = with_exclusive_prefix_sum(
        chunks_df, "before", F.col("count"), "load", ["folder", "chunk"]
    )
    wave = (
        F.expr(f"before * {n_waves} div {planned_df.count() or 1}")
        .cast("int")
        .alias("wave")
    )
    return materialize(
        lookup(
            planned_df,
            measure(offsets_df.select("folder", "chunk", wave)),
            "folder",
            "chunk",
        )
    )
