"""Live view counts kept by minute.

A view is a distinct user and second, so the counts of different minutes add up exactly.  A
trailing window is then the sum of its whole minutes, from a small table, and a recount of the
events in the two minutes that it cuts.

A row of the table counts the views of one minute that have the same event name and the same
``refs``, the courses or discussions that the user viewed in that second.  Nearly always that is
one, but a total over courses must not count a second twice that shows two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import second_of
from campusflow.operators.relay import COURSE_VIEWED, DISCUSSION_VIEWED

MINUTE = 60
MICROS = 1_000_000
MINUTES_DDL = "minute bigint, eventname string, refs array<bigint>, views bigint, earliest timestamp, latest timestamp"


def minute_of(time_col: str = "timecreated"):
    """Minutes since the epoch."""
    return F.floor(second_of(F.col(time_col)) / MINUTE)


def minute_counts(events: DataFrame) -> DataFrame:
    """``minute, eventname, refs, views, earliest, latest`` of LMS events; those without a time are
    left out.  The last two are the times of the first and last event counted."""
    ref = (F.when(F.col("eventname") == COURSE_VIEWED, F.col("courseid"))
           .when(F.col("eventname") == DISCUSSION_VIEWED, F.col("objectid")))
    second = second_of(F.col("timecreated")).alias("second")
    views = (events.filter(F.col("timecreated").isNotNull()).groupBy("eventname", "userid", second)
             .agg(F.array_sort(F.collect_set(ref)).alias("refs"), F.min("timecreated").alias("earliest"),
                  F.max("timecreated").alias("latest")))
    return (views.groupBy(F.floor(F.col("second") / MINUTE).alias("minute"), "eventname", "refs")
            .agg(F.count("*").alias("views"), F.min("earliest").alias("earliest"), F.max("latest").alias("latest")))


def window_counts(minutes: DataFrame, events: DataFrame, as_of: int, horizon_seconds: int) -> DataFrame:
    """Views of ``(as_of - horizon, as_of]`` as ``eventname, refs, views``.

    ``as_of`` is in microseconds since the epoch.  Of ``events``, only those in the first and
    last minute of the window are read."""
    start = as_of - horizon_seconds * MICROS
    first, end = start // (MINUTE * MICROS) + 1, as_of // (MINUTE * MICROS)
    time, at = F.col("timecreated"), lambda micros: F.timestamp_micros(F.lit(micros))
    inside = (time > at(start)) & (time <= at(as_of))
    cut = (time < at(first * MINUTE * MICROS)) | (time >= at(end * MINUTE * MICROS))
    whole = minutes.filter((F.col("minute") >= first) & (F.col("minute") < end))
    return (whole.select("eventname", "refs", "views")
            .unionByName(minute_counts(events.filter(inside & cut)).select("eventname", "refs", "views"))
            .groupBy("eventname", "refs").agg(F.sum("views").alias("views")))


def with_names(counts: DataFrame, named: DataFrame) -> DataFrame:
    """One row for each course or discussion that a row of ``counts`` shows and that has a name:
    ``eventname, refs, views, id``.  ``named`` is a result of ``named_ids``."""
    return (counts.select("eventname", "refs", "views", F.explode("refs").alias("id"))
            .join(named, ["eventname", "id"], "left_semi"))


def named_ids(eventname: str, names: DataFrame) -> DataFrame:
    """The ids of a lookup (id and name) whose views count: ``eventname, id``."""
    ids, name = names.columns
    return names.filter((F.col(ids) != 0) & (F.length(name) > 0)).select(
        F.lit(eventname).alias("eventname"), F.col(ids).alias("id"))


def views_by_id(counts: DataFrame, eventname: str, names: DataFrame) -> DataFrame:
    """Views of each course or discussion with a name, under the id column of ``names``."""
    return (with_names(counts, named_ids(eventname, names)).groupBy(F.col("id").alias(names.columns[0]))
            .agg(F.sum("views").alias("views")))


def total_views(counts: DataFrame, eventname: str, names: DataFrame) -> DataFrame:
    """Distinct views over all courses or discussions with a name: one row, 0 when none."""
    once = with_names(counts, named_ids(eventname, names)).groupBy("refs").agg(F.max("views").alias("views"))
    return once.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("views"))


def total_events(counts: DataFrame) -> DataFrame:
    """Distinct (event name, user, second) over all events: one row."""
    return counts.agg(F.coalesce(F.sum("views"), F.lit(0)).alias("events"))


def view_runs(minutes: DataFrame, eventname: str, names: DataFrame, ttl_seconds: int) -> DataFrame:
    """The live runs of each course or discussion with a name: ``<id>, started_at, last_view_at,
    views``.  A run ends where nothing is viewed for longer than ``ttl_seconds``.

    With a ``ttl_seconds`` of a minute or more, runs can only end between minutes, so they follow
    from one row for each id and minute with views."""
    if ttl_seconds < MINUTE:
        raise ValueError("ttl_seconds must be at least a minute")
    key = names.columns[0]
    named = named_ids(eventname, names)
    rows = (minutes.select("eventname", "minute", "views", "earliest", "latest", F.explode("refs").alias("id"))
            .join(named, ["eventname", "id"], "left_semi").groupBy("id", "minute")
            .agg(F.sum("views").alias("views"), F.min("earliest").alias("earliest"), F.max("latest").alias("latest")))
    in_order = Window.partitionBy("id").orderBy("minute")
    gap = F.unix_micros("earliest") - F.unix_micros(F.lag("latest").over(in_order))
    return (rows.withColumn("gap", gap).withColumn("run", F.sum(F.when(
                F.col("gap") > ttl_seconds * MICROS, 1).otherwise(0)).over(in_order))
            .groupBy(F.col("id").alias(key), "run")
            .agg(F.min("earliest").alias("started_at"), F.max("latest").alias("last_view_at"),
                 F.sum("views").alias("views")).drop("run"))
