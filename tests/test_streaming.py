"""Streams fed one file per micro-batch: late data, restarts and equality with batch."""

import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from campusflow.operators import relay
from campusflow.plans import live
from campusflow.sources.topics import stream_topic
from campusflow.streaming import alerts, presence_stream, relay_stream
from tests.conftest import LOGIN, T0, envelope, lms

DRAIN = {"availableNow": True}


def _write_batches(env, n, folder):
    """Split an envelope table into ``n`` files by offset order, one micro-batch each."""
    env = env.withColumn("_b", F.ntile(n).over(Window.orderBy("offset", "partition")))
    for b in range(1, n + 1):
        env.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part-{b:03d}")
    return folder


def _stream(spark, folder):
    return stream_topic(spark, f"{folder}/*", max_files_per_trigger=1)


def _stop_after_one_batch(query):
    """Stop a query with a distant next trigger once its first batch is complete."""
    until = time.time() + 120
    while not query.recentProgress and query.isActive and time.time() < until:
        time.sleep(0.2)
    query.stop()
    assert [p.batchId for p in query.recentProgress] == [0]


ONE_BATCH = {"processingTime": "1 hour"}


def test_relay_stream_equals_batch_across_restarts(spark, data_dir):
    env = spark.read.parquet(f"{data_dir}/sf0.001/inbound_messages.parquet")
    work = tempfile.mkdtemp(prefix="relay-")
    src = _write_batches(env, 4, f"{work}/src")
    out, cp = f"{work}/out", f"{work}/cp"
    # The first run stops with three batches unread; the restart resumes from the checkpoint.
    _stop_after_one_batch(relay_stream.run_relay_stream(_stream(spark, src), out, cp, ONE_BATCH))
    assert 0 < spark.read.parquet(out).count() < env.count()
    q = relay_stream.run_relay_stream(_stream(spark, src), out, cp, DRAIN)
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = relay.relay_events(env)
    assert streamed.count() == batch.count()
    key = ["partition", "offset", "route", "reason", "body", "original"]
    assert streamed.select(*key).exceptAll(batch.select(*key)).count() == 0


def test_presence_stream_equals_batch(spark, data_dir):
    env = spark.read.parquet(f"{data_dir}/odd/inbound_messages.parquet")
    work = tempfile.mkdtemp(prefix="presence-")
    src = _write_batches(env, 3, f"{work}/src")
    q = presence_stream.run_presence_stream(_stream(spark, src), f"{work}/out", f"{work}/cp", DRAIN)
    q.awaitTermination()
    got = {r[0] for r in presence_stream.current_presence(spark.read.parquet(f"{work}/out")).collect()}
    want = {r[0] for r in live.online_users(spark, f"{data_dir}/odd").collect()}
    assert got == want


def test_watermark_drops_late_rows_per_window(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    base = T0  # whole hour, so mm:ss offsets below are minutes past it
    first = envelope(spark, [(0, 0, lms(LOGIN, 1, base), base), (0, 1, lms(LOGIN, 1, base + 600), base)])
    second = envelope(spark, [(0, 2, lms(LOGIN, 1, base + 330), base), (0, 3, lms(LOGIN, 1, base + 60), base),
                              (0, 4, lms(LOGIN, 1, None), base)])
    first.coalesce(1).write.parquet(f"{work}/src/part-001")
    q = alerts.run_alert_stream(_stream(spark, f"{work}/src"), "lms", f"{work}/out", f"{work}/cp",
                                DRAIN, threshold=0)
    q.awaitTermination()
    second.coalesce(1).write.parquet(f"{work}/src/part-002")
    q = alerts.run_alert_stream(_stream(spark, f"{work}/src"), "lms", f"{work}/out", f"{work}/cp",
                                DRAIN, threshold=0)
    q.awaitTermination()
    rows = spark.read.parquet(f"{work}/out/alerts").collect()
    last_batch = max(r["batch_id"] for r in rows)
    updated = sorted(int(r["window_start"].timestamp()) - base for r in rows if r["batch_id"] == last_batch)
    assert updated == [240, 300]
    outbox = spark.read.parquet(f"{work}/out/outbox").collect()
    assert all(m["message"].startswith("[Sliding Moodle Alert]\n• ") for m in outbox)


def test_live_activity_metrics_stream_equals_batch(spark, data_dir, monkeypatch):
    from campusflow.operators import enrich, metrics, presence
    from campusflow.plans import live as live_plans
    from campusflow.streaming import live_metrics

    root = f"{data_dir}/sf0.001"
    env = spark.read.parquet(f"{root}/inbound_messages.parquet")
    work = tempfile.mkdtemp(prefix="live-")
    monkeypatch.setattr(live_metrics, "SLOTS", 2)  # fewer than batches, so that slots are used again
    src = _write_batches(env, 4, f"{work}/src")
    tables = {n: spark.read.parquet(f"{root}/{t}.parquet") for n, t in
              (("users", "lms_users"), ("courses", "courses"), ("discussions", "forum_discussions"))}
    out, cp = f"{work}/out", f"{work}/cp"
    # Stop after the first batch, then resume from the checkpoint.
    _stop_after_one_batch(live_metrics.run_live_activity_metrics(
        _stream(spark, src), lambda: tables, out, cp, ONE_BATCH))
    q = live_metrics.run_live_activity_metrics(_stream(spark, src), lambda: tables, out, cp, DRAIN)
    q.awaitTermination()
    served = live_metrics.served_metrics(spark, out).select("metric", "member", "value")
    events = live_plans.lms_events(spark, root)
    views = live_plans.classified_events(spark, root)
    course, titles = enrich.lookup_courses(tables["courses"]), enrich.lookup_discussions(tables["discussions"])
    cv, dv = metrics.course_views(views), metrics.discussion_views(views)
    online = presence.online_users(events)
    want = spark.createDataFrame([], "metric string, member string, value double")
    for metric, member, value, rows in (
            ("online_user", "user_id", "1", online), ("course_views", "course_id", "views", cv),
            ("online_name", "fullname", "1", presence.online_user_names(online, tables["users"])),
            ("discussion_views", "discussion_id", "views", dv),
            ("total_course_views", "NULL", "views", metrics.total_course_views(views)),
            ("total_lms_events", "NULL", "events", metrics.total_lms_events(events)),
            ("top_course_views", "course_id", "rank", metrics.top_courses_by_views(cv, course)),
            ("top_discussion_views", "discussion_id", "rank", metrics.top_discussions_by_views(dv, titles))):
        want = want.union(rows.selectExpr(f"'{metric}'", f"CAST({member} AS STRING)", f"CAST({value} AS DOUBLE)"))
    assert served.count() == want.count() > 20
    assert served.exceptAll(want).count() == 0
    assert spark.read.parquet(f"{out}/_commits").count() == 2
    kept = spark.read.parquet(f"{out}/minutes").groupBy("slot").agg(F.max("batch_id")).count()
    held = spark.read.parquet(f"{out}/events")
    assert kept == 2 and held.select("place").distinct().count() <= 146
    assert held.count() < events.count() / 4  # at most two versions of a day, of a month
