"""Live metrics as exact, distributed aggregates over a trailing event-time window.

Every metric takes ``as_of`` (default: the latest event time of its input) and counts
events with time in ``(as_of - horizon, as_of]``.  A "view" or "purchase" is a distinct
``(user, second)`` pair; distinct counts run as two-level aggregations, so a course that
draws a large share of all views still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import (
    DEFAULT_HORIZON_SECONDS, in_trailing_window, second_of, to_ts)
from campusflow.operators.enrich import COURSE_VIEW, DISCUSSION_VIEW
from campusflow.operators.ranking import leaderboard


def resolve_as_of(events: DataFrame, time_col: str, as_of=None) -> Column:
    """``as_of`` as a column; by default the latest ``time_col`` as a scalar subquery."""
    if as_of is None:
        return events.agg(F.max(time_col)).scalar()
    return to_ts(as_of)


def trailing(events: DataFrame, time_col: str, as_of=None,
             horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Rows whose ``time_col`` falls in ``(as_of - horizon, as_of]``."""
    cutoff = resolve_as_of(events, time_col, as_of)
    return events.filter(in_trailing_window(F.col(time_col), cutoff, horizon_seconds))


def _viewer_second(user_col: str, time_col: str) -> Column:
    # A struct is never null, so a null user counts as one value of its own.
    return F.struct(F.col(user_col).alias("u"), second_of(F.col(time_col)).alias("s"))


def _views_by(classified: DataFrame, kind: str, key: str, out_key: str, as_of,
              horizon_seconds: int) -> DataFrame:
    views = trailing(classified, "timecreated", as_of, horizon_seconds).filter(F.col("kind") == kind)
    return (views.groupBy(F.col(key).alias(out_key))
            .agg(F.count_distinct(_viewer_second("userid", "timecreated")).alias("views")))


def course_views(classified: DataFrame, as_of=None,
                 horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Per course: distinct (user, second) course views in the trailing window."""
    return _views_by(classified, COURSE_VIEW, "courseid", "course_id", as_of, horizon_seconds)


def discussion_views(classified: DataFrame, as_of=None,
                     horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Per discussion: distinct (user, second) discussion views in the trailing window."""
    return _views_by(classified, DISCUSSION_VIEW, "objectid", "discussion_id", as_of,
                     horizon_seconds)


def total_course_views(classified: DataFrame, as_of=None,
                       horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Distinct (user, second) course views over all courses: one row, 0 when none."""
    views = trailing(classified, "timecreated", as_of, horizon_seconds).filter(
        F.col("kind") == COURSE_VIEW)
    return views.agg(F.count_distinct(_viewer_second("userid", "timecreated")).alias("views"))


def total_lms_events(events: DataFrame, as_of=None,
                     horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Distinct (event name, user, second) over every LMS event: one row."""
    rows = trailing(events, "timecreated", as_of, horizon_seconds)
    key = F.struct(F.col("eventname"), F.col("userid"), second_of(F.col("timecreated")))
    return rows.agg(F.count_distinct(key).alias("events"))


def _unique_payments(payments: DataFrame, as_of, horizon_seconds: int) -> DataFrame:
    # One row per payment id; among re-sent copies the earliest position wins.
    rows = trailing(payments, "created", as_of, horizon_seconds)
    first = F.min_by(F.struct("amount", "currency"), F.struct("partition", "offset"))
    return rows.groupBy("id").agg(first.alias("p")).select("id", "p.amount", "p.currency")


def _money_sum(col: str) -> Column:
    # Decimal addition is exact and order-independent; the result is reported as double.
    return F.coalesce(F.sum(F.col(col).cast("decimal(38,6)")), F.lit(0)).cast("double")


def revenue_total(payments: DataFrame, as_of=None,
                  horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Trailing revenue in major units, each payment id once; all currencies together."""
    return _unique_payments(payments, as_of, horizon_seconds).agg(_money_sum("amount").alias("revenue"))


def revenue_by_currency(payments: DataFrame, as_of=None,
                        horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Trailing revenue per currency as sent, each payment id once."""
    return (_unique_payments(payments, as_of, horizon_seconds)
            .groupBy("currency").agg(_money_sum("amount").alias("revenue")))


def course_purchases(enriched: DataFrame, as_of=None,
                     horizon_seconds: int = DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Per course: distinct (buyer text, second) purchases in the trailing window."""
    rows = trailing(enriched, "created", as_of, horizon_seconds).filter(
        F.col("course_id").isNotNull() & (F.col("course_id") != 0)
        & (F.length("course_name") > 0) & (F.length("userid") > 0))
    return (rows.groupBy("course_id")
            .agg(F.count_distinct(_viewer_second("userid", "created")).alias("purchases")))


def top_courses_by_views(views: DataFrame, course_names: DataFrame, k: int | None = None) -> DataFrame:
    return leaderboard(views, course_names, "course_id", "course_name", "views", "views", k)


def top_discussions_by_views(views: DataFrame, titles: DataFrame, k: int | None = None) -> DataFrame:
    return leaderboard(views, titles, "discussion_id", "discussion_title", "views", "views", k)


def top_courses_by_purchases(purchases: DataFrame, course_names: DataFrame,
                             k: int | None = None) -> DataFrame:
    return leaderboard(purchases, course_names, "course_id", "course_name", "purchases",
                       "purchases", k)
