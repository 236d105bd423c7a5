"""Alert text for sliding-window breaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import LOCAL_TZ

# Title line of each feed's alert message.
ALERT_TITLES = {"lms": "[Sliding Moodle Alert]", "payment": "[Sliding Stripe Alert]"}


def local_iso(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """``yyyy-MM-dd HH:mm:ss+HH:MM`` of ``ts`` in zone ``tz`` (session clock UTC)."""
    local = F.from_utc_timestamp(ts, tz)
    offset = F.unix_seconds(local) - F.unix_seconds(ts)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset)
    return F.format_string("%s%s%02d:%02d", F.date_format(local, "yyyy-MM-dd HH:mm:ss"), sign,
                           (mag / 3600).cast("int"), ((mag % 3600) / 60).cast("int"))


def alert_lines(alerts: DataFrame, feed: str, tz: str = LOCAL_TZ) -> DataFrame:
    """One bullet line per breaching window: ``• N events from S to E``."""
    line = F.format_string("• %d events from %s to %s", F.col("events"),
                           local_iso(F.col("window_start"), tz), local_iso(F.col("window_end"), tz))
    return alerts.select(F.lit(feed).alias("feed"), "window_start",
                         F.lit(ALERT_TITLES[feed]).alias("title"), line.alias("line"))


def alert_message_text(lines: DataFrame) -> DataFrame:
    """Per feed (and batch, when present): the title, then its lines, joined by newlines.

    Lines are gathered per micro-batch only, whose window count is bounded by the batch's
    event-time span.
    """
    keys = [c for c in ("batch_id", "feed") if c in lines.columns]
    return (lines.groupBy(*keys)
            .agg(F.first("title").alias("title"),
                 F.array_sort(F.collect_list(F.struct("window_start", "line"))).alias("_l"))
            .select(*keys, F.concat_ws("\n", F.col("title"),
                                       F.array_join(F.col("_l.line"), "\n")).alias("message")))
