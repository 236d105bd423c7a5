"""Streaming presence with keyed state per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.operators import parse, relay
from campusflow.operators.presence import latest_presence
from campusflow.streaming.sinks import write_batch_partition


def presence_updates(env: DataFrame) -> DataFrame:
    """Each user's latest login or logout, kept as aggregation state.  In update mode a
    micro-batch gives the users that appear in it."""
    return latest_presence(parse.parse_lms_stream(relay.clean_messages(env)))


def run_presence_stream(env: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the presence query; each batch's changed users go to its batch partition."""
    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    return (presence_updates(env).writeStream.outputMode("update").foreachBatch(deliver)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def current_presence(updates: DataFrame) -> DataFrame:
    """Online users from the stream of changes: each user's change of the latest batch."""
    last = F.max_by(F.col("is_login"), F.col("batch_id"))
    return updates.groupBy("user_id").agg(last.alias("is_login")).filter("is_login").select("user_id")
