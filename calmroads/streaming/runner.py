"""Helpers for starting streaming queries that write micro-batches to stored tables.

Spark replays unfinished micro-batches. Every job upserts by key, so replays are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from calmroads.plans.workspace import Workspace


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    on_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query from its workspace checkpoint. Without an ``interval``, process available data and stop."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", workspace.path(f"checkpoints/{checkpoint_name}")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(on_batch).start()


def utc_window_start(timestamp_expr: str, window_seconds: int) -> str:
    """Return SQL for the start of the UTC tumbling window containing a timestamp, regardless of session time zone."""
    micros = f"unix_micros({timestamp_expr})"
    return f"timestamp_micros({micros} - pmod({micros}, {window_seconds * 1_000_000}L))"
