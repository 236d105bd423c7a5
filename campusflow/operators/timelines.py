"""Event-time series: sliding counts, view timelines, hourly trends, idle-expiry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import LOCAL_TZ, local_format, second_of, to_ts
from campusflow.operators.enrich import (
    COURSE_VIEW, DISCUSSION_VIEW, lookup_courses, lookup_discussions, lookup_users)

ALERT_WINDOW = "5 minutes"
ALERT_SLIDE = "1 minute"
ALERT_THRESHOLD = 1
IDLE_TTL_SECONDS = 86400


def sliding_event_counts(events: DataFrame, time_col: str, size: str = ALERT_WINDOW,
                         slide: str = ALERT_SLIDE) -> DataFrame:
    """Events per half-open sliding window; rows without a time are dropped.

    Each event falls in ``size / slide`` windows; the count combines partially before the
    shuffle, so a busy minute does not overload one task.
    """
    rows = events.filter(F.col(time_col).isNotNull())
    return (rows.groupBy(F.window(F.col(time_col), size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events"))


def threshold_alerts(counts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Windows whose count is strictly above ``threshold``."""
    return counts.filter(F.col("events") > threshold)


def _in_range(col, start, end):
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= to_ts(start))
    if end is not None:
        cond = cond & (F.col(col) <= to_ts(end))
    return cond


def course_view_timeline(classified: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (course, second) of course views with time in ``[start, end]``."""
    rows = classified.filter((F.col("kind") == COURSE_VIEW) & _in_range("timecreated", start, end))
    return rows.select(F.col("courseid").alias("course_id"),
                       F.timestamp_seconds(second_of(F.col("timecreated"))).alias("viewed_at")).distinct()


def discussion_view_timeline(classified: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct (discussion, second) of discussion views with time in ``[start, end]``."""
    rows = classified.filter((F.col("kind") == DISCUSSION_VIEW) & _in_range("timecreated", start, end))
    return rows.select(F.col("objectid").alias("discussion_id"),
                       F.timestamp_seconds(second_of(F.col("timecreated"))).alias("viewed_at")).distinct()


def hourly_course_trend(classified: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Course views per course and local clock hour (``yyyy-MM-dd-HH``), not de-duplicated.
    Views without a time count under a null hour."""
    rows = classified.filter(F.col("kind") == COURSE_VIEW)
    return (rows.groupBy(F.col("courseid").alias("course_id"),
                         local_format(F.col("timecreated"), "yyyy-MM-dd-HH", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("views")))


def name_directory(users: DataFrame, courses: DataFrame, discussions: DataFrame) -> DataFrame:
    """``kind, id, name`` for users, topics-format courses and discussions."""
    u = lookup_users(users).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                   F.col("fullname").alias("name"))
    c = lookup_courses(courses).select(F.lit("course").alias("kind"), F.col("course_id").alias("id"),
                                       F.col("course_name").alias("name"))
    d = lookup_discussions(discussions).select(F.lit("discussion").alias("kind"),
                                               F.col("discussion_id").alias("id"),
                                               F.col("discussion_title").alias("name"))
    return u.unionByName(c).unionByName(d)


def idle_ttl_distinct(views: DataFrame, key: str, as_of=None,
                      ttl_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Distinct (user, second) per key in its current live run.

    A key's run breaks where the gap between consecutive view times exceeds ``ttl``; the
    last run is alive while ``as_of`` is within ``ttl`` of its last view.  Gaps longer than
    ``ttl`` can only fall between time buckets no longer than ``ttl``, so run starts are
    found from one (min, max) row per (key, bucket), then views are filtered and counted.
    """
    rows = views.filter(F.col("timecreated").isNotNull())
    if as_of is not None:
        cutoff = to_ts(as_of)
        rows = rows.filter(F.col("timecreated") <= cutoff)
    else:
        cutoff = rows.agg(F.max("timecreated")).scalar()
    bucket_seconds = max(1, min(int(ttl_seconds), 3600))
    sec = second_of(F.col("timecreated"))
    keyed = rows.select(F.col(key).alias("_key"), "userid", sec.alias("_sec"))
    buckets = (keyed.groupBy("_key", F.floor(F.col("_sec") / bucket_seconds).alias("_b"))
               .agg(F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi")))
    prev_hi = F.lag("_hi").over(Window.partitionBy("_key").orderBy("_b"))
    runs = (buckets.withColumn("_gap_start", F.when(
                prev_hi.isNull() | (F.col("_lo") - prev_hi > ttl_seconds), F.col("_lo")))
            .groupBy("_key")
            .agg(F.max("_gap_start").alias("_run_start"), F.max("_hi").alias("_last"))
            .filter(second_of(cutoff) - F.col("_last") <= ttl_seconds))
    # One row per key: adaptive execution broadcasts it when its runtime size is small.
    alive = keyed.join(runs, "_key").filter(F.col("_sec") >= F.col("_run_start"))
    return (alive.groupBy(F.col("_key").alias(key))
            .agg(F.count_distinct(F.struct("userid", "_sec")).alias("views")))


def course_views_idle_expiry(classified: DataFrame, as_of=None,
                             ttl_seconds: int = IDLE_TTL_SECONDS) -> DataFrame:
    """Per course, distinct views in the course's current live run (idle expiry)."""
    if as_of is None:
        as_of = classified.agg(F.max("timecreated")).scalar()
    views = classified.filter(F.col("kind") == COURSE_VIEW)
    out = idle_ttl_distinct(views, "courseid", as_of, ttl_seconds)
    return out.withColumnRenamed("courseid", "course_id")
