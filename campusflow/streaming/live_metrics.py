"""Live-metric jobs: every few seconds, refresh the served metrics from the new events.

Each non-empty micro-batch:

1. adds its events to the state that the batch before has left;
2. reloads the lookups, so renamed courses and new users show at once;
3. computes the metrics of the trailing horizon and publishes them with ``as_of`` and
   ``expires_at``;
4. records the batch in a commit log; readers use the latest committed batch.

The activity job keeps its events in spans of ten minutes and their views counted by minute.  A
batch rewrites only the spans that its own events fall in and recounts those, so its cost follows
the batch and the number of minutes, not the events of the window.  Presence is kept whole, since
it outlives the horizon.  Payments are few; their job keeps those of the window as rows.

Every table holds a fixed number of slots, each written anew in place of the oldest, so neither
storage nor the cost of a batch grows with the age of the job.  What a committed batch has written
is left alone until the next one is committed.  Restarting from the checkpoint replays at most the
last uncommitted batch, from the state before it, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campusflow.functions.time import DEFAULT_HORIZON_SECONDS, second_of
from campusflow.operators import minutes, parse, relay
from campusflow.operators.dashboard import activity_metric_rows, payment_metric_rows
from campusflow.operators.presence import latest_presence
from campusflow.streaming.sinks import (
    latest_commit, publish_metrics, read_generation, record_commit, write_generation)

METRICS_TRIGGER = "5 seconds"
# Batches kept.  A reader must finish before this many newer ones are complete.
SLOTS = 8
# Events are kept in spans of this length.
SPAN_SECONDS = 600

LMS_EVENTS_DDL = ("partition int, offset bigint, eventname string, action string, userid bigint, "
                  "courseid bigint, objectid bigint, timecreated timestamp")
PAYMENT_EVENTS_DDL = ("partition int, offset bigint, id string, eventname string, created timestamp, "
                      "amount double, currency string, userid string, itemid string")
PRESENCE_DDL = "user_id bigint, ts timestamp, partition int, offset bigint, is_login boolean"
METRICS_DDL = "metric string, member string, value double, as_of timestamp, expires_at timestamp"


def _latest_logins(batch: DataFrame, out: str, last, batch_id: int, slot: int) -> DataFrame:
    """Each user's latest login or logout up to this batch, stored as the new presence."""
    spark, fresh = batch.sparkSession, latest_presence(batch)
    if last:
        old = read_generation(spark, f"{out}/presence", PRESENCE_DDL, last.batch_id, last.slot)
        fresh = (old.unionByName(fresh).groupBy("user_id")
                 .agg(F.max(F.struct("ts", "partition", "offset", "is_login")).alias("l"))
                 .select("user_id", "l.*"))
    write_generation(fresh, f"{out}/presence", batch_id, slot)
    return read_generation(spark, f"{out}/presence", PRESENCE_DDL, batch_id, slot)


def _read_spans(spark: SparkSession, out: str, versions: dict, spans, ring: int) -> DataFrame:
    """Events of the given spans, as far as there are any."""
    paths = [f"{out}/events/place={s % ring}/version={versions[s]}" for s in sorted(set(spans)) if s in versions]
    return spark.read.schema(LMS_EVENTS_DDL).parquet(*paths) if paths else spark.createDataFrame([], LMS_EVENTS_DDL)


def _trailing_views(batch: DataFrame, out: str, last, batch_id: int, slot: int, as_of: int,
                    horizon_seconds: int) -> tuple[DataFrame, dict]:
    """Views of the window that ends at ``as_of`` (microseconds), and the version of each span.

    Two versions of a span take turns, so that the last committed one stays until this batch is
    committed.  Spans that have left the window give their place to new ones."""
    spark, start = batch.sparkSession, as_of - horizon_seconds * minutes.MICROS
    span_micros, ring = SPAN_SECONDS * minutes.MICROS, horizon_seconds // SPAN_SECONDS + 2
    first = start // span_micros
    versions = {s: v for s, v in (last.versions.items() if last else ()) if s >= first}
    span = F.floor(second_of(F.col("timecreated")) / SPAN_SECONDS)
    recent = batch.filter(F.col("timecreated") > F.timestamp_micros(F.lit(start)))
    touched = {r[0]: 1 - versions.get(r[0], 1) for r in recent.select(span).distinct().collect()}

    if touched:
        version = F.create_map(*(F.lit(x).cast("bigint") for pair in touched.items() for x in pair))[span]
        merged = _read_spans(spark, out, versions, touched, ring).unionByName(recent)
        (merged.withColumns({"place": F.pmod(span, F.lit(ring)), "version": version})
         .repartition("place").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("place", "version").parquet(f"{out}/events"))
    versions |= touched
    counts = minutes.minute_counts(_read_spans(spark, out, versions, touched, ring))
    if last:
        old = read_generation(spark, f"{out}/minutes", minutes.MINUTES_DDL, last.batch_id, last.slot)
        of = F.floor(F.col("minute") * minutes.MINUTE / SPAN_SECONDS)
        counts = old.filter((of >= first) & ~of.isin(list(touched))).unionByName(counts)
    write_generation(counts.coalesce(1), f"{out}/minutes", batch_id, slot)
    counts = read_generation(spark, f"{out}/minutes", minutes.MINUTES_DDL, batch_id, slot)
    ends = _read_spans(spark, out, versions, (first, as_of // span_micros), ring)
    return minutes.window_counts(counts, ends, as_of, horizon_seconds), versions


def _start(events: DataFrame, name: str, time_col: str, out: str, checkpoint: str, trigger: dict | None,
           refresh: Callable) -> StreamingQuery:
    """Start a job that calls ``refresh(batch, batch_id, slot, last, as_of)`` for each batch with
    rows.  ``as_of`` is the latest event time so far, in microseconds."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # parsed once for all uses
        try:
            rows, latest = batch.agg(F.count("*"), F.unix_micros(F.max(time_col))).first()
            if rows:
                last = latest_commit(batch.sparkSession, f"{out}/_commits", before=batch_id)
                slot = (last.slot + 1) % SLOTS if last else 0
                refresh(batch, batch_id, slot, last, max(latest or 0, last.as_of_micros if last else 0))
        finally:
            batch.unpersist()

    return (events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**(trigger or {"processingTime": METRICS_TRIGGER})).start())


def run_live_activity_metrics(env: DataFrame, load_lookups: Callable[[], dict], out: str,
                              checkpoint: str, trigger: dict | None = None,
                              horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> StreamingQuery:
    """Start the LMS live-metrics job.  ``load_lookups()`` returns fresh ``users``,
    ``courses`` and ``discussions`` DataFrames and is called once per batch."""
    def refresh(batch: DataFrame, batch_id: int, slot: int, last, as_of: int) -> None:
        with ThreadPoolExecutor(1) as pool:  # presence and views don't depend on each other
            logins = pool.submit(inheritable_thread_target(batch.sparkSession)(_latest_logins),
                                 batch, out, last, batch_id, slot)
            views, versions = _trailing_views(batch, out, last, batch_id, slot, as_of, horizon_seconds)
            online = logins.result().filter("is_login").select("user_id")
        lookups, end = load_lookups(), F.timestamp_micros(F.lit(as_of))
        views.persist()  # small, and read by every metric
        try:
            found = activity_metric_rows(views, online, lookups["users"], lookups["courses"], lookups["discussions"])
            publish_metrics(found, f"{out}/metrics", batch_id, slot, end, horizon_seconds)
        finally:
            views.unpersist()
        spans = F.create_map(*(F.lit(x).cast("bigint") for pair in versions.items() for x in pair))
        record_commit(batch.sparkSession, f"{out}/_commits", batch_id, slot, end,
                      as_of_micros=F.lit(as_of), versions=spans.cast("map<bigint,bigint>"))

    return _start(parse.parse_lms_stream(relay.clean_messages(env)), "live_activity_metrics",
                  "timecreated", out, checkpoint, trigger, refresh)


def run_live_payment_metrics(env: DataFrame, load_lookups: Callable[[], dict], out: str,
                             checkpoint: str, trigger: dict | None = None,
                             horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> StreamingQuery:
    """Start the payment live-metrics job.  ``load_lookups()`` returns fresh ``enrol`` and
    ``courses`` DataFrames and is called once per batch."""
    def refresh(batch: DataFrame, batch_id: int, slot: int, last, as_of: int) -> None:
        spark, end, window = batch.sparkSession, F.timestamp_micros(F.lit(as_of)), batch
        if last:
            window = read_generation(spark, f"{out}/events", PAYMENT_EVENTS_DDL, last.batch_id,
                                     last.slot).unionByName(batch)
        start = F.timestamp_micros(F.lit(as_of - horizon_seconds * minutes.MICROS))
        write_generation(window.filter(F.col("created") > start), f"{out}/events", batch_id, slot)
        window = read_generation(spark, f"{out}/events", PAYMENT_EVENTS_DDL, batch_id, slot)
        lookups = load_lookups()
        found = payment_metric_rows(window, lookups["enrol"], lookups["courses"], end, horizon_seconds)
        publish_metrics(found, f"{out}/metrics", batch_id, slot, end, horizon_seconds)
        record_commit(spark, f"{out}/_commits", batch_id, slot, end, as_of_micros=F.lit(as_of))

    return _start(parse.parse_payment_stream(relay.clean_messages(env)), "live_payment_metrics",
                  "created", out, checkpoint, trigger, refresh)


def served_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The metric values of the latest committed batch."""
    last = latest_commit(spark, f"{out}/_commits")
    if last is None:
        return spark.createDataFrame([], METRICS_DDL)
    return read_generation(spark, f"{out}/metrics", METRICS_DDL, last.batch_id, last.slot)
