"""The store of parsed events kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from campusflow.sources.event_store import add_batch


def run_event_store(env: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query that adds each micro-batch of messages to the store at ``path``.

    Every batch makes folders of its own, so the trigger should be minutes rather than seconds."""
    def add(batch: DataFrame, batch_id: int) -> None:
        # Not cached: a task would read back its whole split unpacked, many times its size on disk.
        add_batch(batch, path, batch_id)

    return (env.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"})).start())
