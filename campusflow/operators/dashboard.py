"""Every live metric of both feeds as rows ``metric, member, value``.

``member`` is an id as decimal text, a display name, or null for totals; ``value`` is a
double.  The same rows feed the served metrics table of the streaming jobs and the batch
dashboard snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import DEFAULT_HORIZON_SECONDS
from campusflow.operators import enrich, metrics, minutes, presence
from campusflow.operators.ranking import rank_by_count
from campusflow.operators.relay import COURSE_VIEWED, DISCUSSION_VIEWED


def _rows(df: DataFrame, metric: str, member: Column | None, value: Column) -> DataFrame:
    m = member.cast("string") if member is not None else F.lit(None).cast("string")
    return df.select(F.lit(metric).alias("metric"), m.alias("member"),
                     value.cast("double").alias("value"))


def activity_metric_rows(counts: DataFrame, online: DataFrame, users: DataFrame, courses: DataFrame,
                         discussions: DataFrame) -> DataFrame:
    """Presence, views, totals and boards of the LMS feed.

    ``counts`` are the views of the trailing window (``minutes.window_counts``) and ``online``
    the ids of the users online."""
    course_names = enrich.lookup_courses(courses)
    named = minutes.named_ids(COURSE_VIEWED, course_names).unionByName(
        minutes.named_ids(DISCUSSION_VIEWED, enrich.lookup_discussions(discussions)))
    views = minutes.with_names(counts, named).groupBy("eventname", "id").agg(F.sum("views").alias("views"))
    # Both boards are ranked at once; each row gives the views of its id and its place.
    ranked = rank_by_count(views, "views", "id", within=("eventname",))
    kind = F.when(F.col("eventname") == COURSE_VIEWED, F.lit("course_views")).otherwise(F.lit("discussion_views"))
    place = F.when(F.col("eventname") == COURSE_VIEWED, F.lit("top_course_views")).otherwise(F.lit("top_discussion_views"))
    shown = ranked.select("id", F.inline(F.array(F.struct(kind.alias("metric"), F.col("views").alias("value")),
                                                 F.struct(place.alias("metric"), F.col("rank").alias("value")))))
    parts = [
        shown.select("metric", F.col("id").cast("string").alias("member"), F.col("value").cast("double").alias("value")),
        _rows(online, "online_user", F.col("user_id"), F.lit(1)),
        _rows(presence.online_user_names(online, users), "online_name", F.col("fullname"), F.lit(1)),
        _rows(minutes.total_views(counts, COURSE_VIEWED, course_names), "total_course_views", None, F.col("views")),
        _rows(minutes.total_events(counts), "total_lms_events", None, F.col("events")),
    ]
    return reduce(DataFrame.unionByName, parts)


def payment_metric_rows(payments: DataFrame, enrol: DataFrame, courses: DataFrame, as_of,
                        horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Trailing revenue, purchases per course and the purchase board at ``as_of``."""
    enriched = enrich.enrich_payments(payments, enrich.enrol_course_lookup(enrol, courses))
    revenue = metrics.revenue_total(payments, as_of, horizon_seconds)
    purchases = metrics.course_purchases(enriched, as_of, horizon_seconds)
    board = metrics.top_courses_by_purchases(purchases, enrich.lookup_courses(courses))
    return (_rows(revenue, "revenue_total", None, F.col("revenue"))
            .unionByName(_rows(purchases, "course_purchases", F.col("course_id"), F.col("purchases")))
            .unionByName(_rows(board, "top_course_purchases", F.col("course_id"), F.col("rank"))))
