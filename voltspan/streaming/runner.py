"""Helpers for starting streaming queries and locating the per-vehicle state in their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from voltspan.sinks.keyed import BatchContext
from voltspan.workspace import scratch_scope

TRIGGER_INTERVAL_S = 5

# Pass as ``trigger_s`` to process all available input and then stop.
TRIGGER_AVAILABLE_NOW = None

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_s: int | None
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint`` and triggers every ``trigger_s`` seconds."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_s is TRIGGER_AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_s} seconds").start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchContext], None],
    checkpoint: str,
    trigger_s: int | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, context)`` for each micro-batch.

    The context's write ID is stable across replays of a micro-batch and differs between checkpoints.
    """

    def process_with_context(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        if query_id is None:
            raise RuntimeError(
                "The streaming query's id is unknown, so replays cannot be told apart"
            )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, BatchContext(batch_id, f"{query_id}-{batch_id}"))

    return start(
        stream_df.writeStream.foreachBatch(process_with_context), checkpoint, trigger_s
    )


def state_path(checkpoint: str) -> str:
    """Return the path of a query's state table.

    A table is used because Spark's built-in keyed state would pass all of a vehicle's new rows
    through a single Python call.
    """
    return f"{checkpoint}/vehicles"
