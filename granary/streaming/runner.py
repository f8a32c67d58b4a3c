"""Run streaming queries.

Without a trigger interval (`every`), a query processes all available data in bounded batches and then stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from granary.functions.json import allow_duplicate_keys
from granary.scratch import scratch_scope
from granary.sinks.table import MicroBatch


def run(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run a query from its checkpoint until it terminates. Errors propagate; the next run replays the failed batch."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    return query


def for_each_batch(
    df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Run a stream through `process_batch`, which should pass the `MicroBatch` to its tables for idempotent writes."""
    # Micro-batches run in a cloned session, so this must be configured before the query starts.
    allow_duplicate_keys(df.sparkSession)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable for the lifetime of the checkpoint, and therefore of the batch ID sequence.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, MicroBatch(query_id or checkpoint, batch_id))

    run(df.writeStream.outputMode(mode).foreachBatch(run_batch), checkpoint, every)
