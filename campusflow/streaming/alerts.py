"""Sliding-window alert streams: watermark, windowed counts, threshold, outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.time import LOCAL_TZ
from campusflow.operators import parse, relay, timelines
from campusflow.operators.alerts import alert_lines, alert_message_text
from campusflow.streaming.sinks import publish_alerts, write_batch_partition

WATERMARK_DELAY = "2 minutes"
ALERT_TRIGGER = "10 seconds"


def feed_events(env: DataFrame, feed: str) -> tuple[DataFrame, str]:
    """Narrow events of one feed with their event-time column."""
    cleaned = relay.clean_messages(env)
    if feed == "lms":
        return parse.parse_lms_stream(cleaned), "timecreated"
    return parse.parse_payment_stream(cleaned), "created"


def drop_late_events(events: DataFrame, time_col: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Event-time watermark: windows ending at or before (max time seen - delay) are final,
    and rows that would only update them are dropped."""
    return events.withWatermark(time_col, delay)


def breaching_windows(events: DataFrame, time_col: str,
                      threshold: int = timelines.ALERT_THRESHOLD) -> DataFrame:
    """Windowed counts above the threshold (re-emitted whenever a window's count grows)."""
    counts = timelines.sliding_event_counts(events, time_col)
    return timelines.threshold_alerts(counts, threshold)


def run_alert_stream(env: DataFrame, feed: str, out: str, checkpoint: str,
                     trigger: dict | None = None, tz: str = LOCAL_TZ,
                     threshold: int = timelines.ALERT_THRESHOLD) -> StreamingQuery:
    """Start the alert query of one feed.

    Each micro-batch with a breach writes its updated windows to ``out/alerts`` and one
    message (title and bullet lines) to ``out/outbox``, both in the partition of the batch
    id, so a replayed batch overwrites its own output.
    """
    events, time_col = feed_events(env, feed)
    alerts = breaching_windows(drop_late_events(events, time_col), time_col, threshold)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.isEmpty():
                return
            write_batch_partition(batch, f"{out}/alerts", batch_id)
            publish_alerts(alert_message_text(alert_lines(batch, feed, tz)), f"{out}/outbox", batch_id)
        finally:
            batch.unpersist()

    writer = (alerts.writeStream.outputMode("update").foreachBatch(deliver)
              .option("checkpointLocation", checkpoint)
              .queryName(f"{feed}_alerts"))
    writer = writer.trigger(**(trigger or {"processingTime": ALERT_TRIGGER}))
    return writer.start()


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """Per window, the last alerted count (from the latest batch that updated it)."""
    last = F.max_by(F.struct("window_end", "events"), F.col("batch_id"))
    return (alerts.groupBy("window_start").agg(last.alias("l"))
            .select("window_start", "l.window_end", "l.events"))
