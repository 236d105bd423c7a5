"""Streaming jobs over a data root, run to completion on the feed as it stands.

Each function starts its query with an ``availableNow`` trigger (the production jobs use
processing-time triggers), waits for it to drain the feed, and returns what its sink
holds.  Outputs and checkpoints go to a fresh folder under the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators import minutes
from campusflow.operators.enrich import lookup_courses
from campusflow.operators.relay import COURSE_VIEWED, ENVELOPE_COLUMNS
from campusflow.operators.timelines import IDLE_TTL_SECONDS
from campusflow.session import new_work_dir, use_utc
from campusflow.sources.event_store import open_store
from campusflow.sources.tables import (
    COURSES, DISCUSSIONS, ENROL_METHODS, INBOUND, USERS, read_table, table_path)
from campusflow.sources.tables_io import read_if_exists
from campusflow.sources.topics import stream_topic
from campusflow.streaming import alerts, delivery, live_metrics, presence_stream, relay_stream
from campusflow.streaming.event_stream import run_event_store

DRAIN = {"availableNow": True}


def inbound_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The inbound table, one file or a folder of files, read as a stream."""
    # As a pattern, since a stream's plain path must be a folder.
    path = table_path(root, INBOUND).replace(".parquet", "[.]parquet")
    return stream_topic(spark, path, max_files_per_trigger=max_files_per_trigger)


def _alert_stream(spark, root, feed):
    use_utc(spark)
    work = new_work_dir(spark, f"{feed}-alerts")
    query = alerts.run_alert_stream(inbound_stream(spark, root), feed, work,
                                    f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    found = read_if_exists(spark, f"{work}/alerts")
    if found is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, events bigint")
    return alerts.latest_alerts(found)


def lms_alert_stream(spark, root):
    """LMS sliding-window alerts, the feed read as a stream."""
    return _alert_stream(spark, root, "lms")


def payment_alert_stream(spark, root):
    """Payment sliding-window alerts, the feed read as a stream."""
    return _alert_stream(spark, root, "payment")


def relay_events_stream(spark, root):
    """The relay run as a stream into one folder per route."""
    use_utc(spark)
    work = new_work_dir(spark, "relay")
    query = relay_stream.run_relay_stream(inbound_stream(spark, root), f"{work}/routes",
                                          f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    return (spark.read.parquet(f"{work}/routes")
            .select("partition", "offset", F.col("route").cast("string").alias("route"),
                    "reason", "body", "original"))


def online_users_stream(spark, root):
    """Presence followed with keyed state as the feed streams in."""
    use_utc(spark)
    work = new_work_dir(spark, "presence")
    query = presence_stream.run_presence_stream(inbound_stream(spark, root), f"{work}/updates",
                                                f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    updates = read_if_exists(spark, f"{work}/updates")
    if updates is None:
        return spark.createDataFrame([], "user_id bigint")
    return presence_stream.current_presence(updates)


def _lms_lookups(spark, root):
    return lambda: {"users": read_table(spark, root, USERS),
                    "courses": read_table(spark, root, COURSES),
                    "discussions": read_table(spark, root, DISCUSSIONS)}


def _payment_lookups(spark, root):
    return lambda: {"enrol": read_table(spark, root, ENROL_METHODS),
                    "courses": read_table(spark, root, COURSES)}


def live_activity_metrics(spark, root):
    """Served LMS metrics after the feed has streamed through the live job."""
    use_utc(spark)
    work = new_work_dir(spark, "live-activity")
    query = live_metrics.run_live_activity_metrics(
        inbound_stream(spark, root), _lms_lookups(spark, root), work, f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    return live_metrics.served_metrics(spark, work).select("metric", "member", "value")


def live_payment_metrics(spark, root):
    """Served payment metrics after the feed has streamed through the live job."""
    use_utc(spark)
    work = new_work_dir(spark, "live-payments")
    query = live_metrics.run_live_payment_metrics(
        inbound_stream(spark, root), _payment_lookups(spark, root), work, f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    return live_metrics.served_metrics(spark, work).select("metric", "member", "value")


def course_view_runs(spark, root, ttl_seconds=IDLE_TTL_SECONDS, max_files_per_trigger=None):
    """Every live run of each course's views, kept up to date as the feed streams in."""
    use_utc(spark)
    work = new_work_dir(spark, "view-runs")
    query = run_event_store(inbound_stream(spark, root, max_files_per_trigger), f"{work}/store",
                            f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    return minutes.view_runs(open_store(spark, f"{work}/store").minutes(), COURSE_VIEWED,
                             lookup_courses(read_table(spark, root, COURSES)), ttl_seconds)


def deliver_once(spark, root, max_files_per_trigger=None):
    """The first delivery of every event, later ones dropped as the feed streams in."""
    use_utc(spark)
    work = new_work_dir(spark, "delivery")
    query = delivery.run_delivery(inbound_stream(spark, root, max_files_per_trigger), work,
                                  f"{work}/_checkpoint", DRAIN)
    query.awaitTermination()
    found = delivery.delivered(spark, work)
    return found if found is not None else read_table(spark, root, INBOUND).select(*ENVELOPE_COLUMNS)
