"""Lookups from the LMS reference tables and enrichment of live events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.relay import (
    COURSE_VIEWED, DISCUSSION_VIEWED, USER_LOGGEDIN, USER_LOGGEDOUT)

TOPICS_FORMAT = "topics"

LOGIN = "login"
LOGOUT = "logout"
COURSE_VIEW = "course_view"
DISCUSSION_VIEW = "discussion_view"
OTHER = "other"


def lookup_users(users: DataFrame) -> DataFrame:
    """``user_id, fullname``: first name, one space, last name (null if either is null)."""
    return users.select(F.col("id").alias("user_id"),
                        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")).alias("fullname"))


def lookup_courses(courses: DataFrame) -> DataFrame:
    """``course_id, course_name`` of courses in the ``topics`` format."""
    return (courses.filter(F.col("format") == TOPICS_FORMAT)
            .select(F.col("id").alias("course_id"), F.col("fullname").alias("course_name")))


def lookup_discussions(discussions: DataFrame) -> DataFrame:
    """``discussion_id, discussion_title``."""
    return discussions.select(F.col("id").alias("discussion_id"),
                              F.col("name").alias("discussion_title"))


def enrol_course_lookup(enrol: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrolment method (the item a payment buys) -> ``course_id, course_name``.

    ``course_name`` is null when the course is missing or not in the topics format.
    """
    names = lookup_courses(courses)
    return (enrol.select(F.col("id").alias("enrol_id"), F.col("courseid").alias("course_id"))
            .join(names, "course_id", "left")
            .select("enrol_id", "course_id", "course_name"))


def add_titles(events: DataFrame, courses: DataFrame, discussions: DataFrame) -> DataFrame:
    """Add ``course_name`` and ``discussion_title`` by left joins.

    The discussion title is looked up on ``objectid`` whatever the event kind;
    ``classify_lms_events`` decides where a title counts.
    """
    c = lookup_courses(courses).withColumnRenamed("course_id", "_cid")
    d = lookup_discussions(discussions).withColumnRenamed("discussion_id", "_did")
    return (events.join(c, F.col("courseid") == c["_cid"], "left")
            .join(d, F.col("objectid") == d["_did"], "left").drop("_cid", "_did"))


def enrich_lms_events(events: DataFrame, users: DataFrame, courses: DataFrame,
                      discussions: DataFrame) -> DataFrame:
    """Add ``fullname``, ``course_name`` and ``discussion_title`` by left joins."""
    u = lookup_users(users).withColumnRenamed("user_id", "_uid")
    named = events.join(u, events["userid"] == u["_uid"], "left").drop("_uid")
    return add_titles(named, courses, discussions)


def event_kind(eventname, courseid, course_name, objectid, discussion_title):
    """Live kind of an LMS event: login, logout, course_view, discussion_view or other.

    A view counts only with a non-zero id and a non-empty looked-up name.
    """
    return (
        F.when(eventname == USER_LOGGEDIN, F.lit(LOGIN))
        .when(eventname == USER_LOGGEDOUT, F.lit(LOGOUT))
        .when((eventname == COURSE_VIEWED) & (courseid != 0) & (F.length(course_name) > 0),
              F.lit(COURSE_VIEW))
        .when((eventname == DISCUSSION_VIEWED) & (objectid != 0)
              & (F.length(discussion_title) > 0), F.lit(DISCUSSION_VIEW))
        .otherwise(F.lit(OTHER))
    )


def classify_lms_events(enriched: DataFrame) -> DataFrame:
    """Add ``kind`` to enriched LMS events."""
    return enriched.withColumn("kind", event_kind(
        F.col("eventname"), F.col("courseid"), F.col("course_name"),
        F.col("objectid"), F.col("discussion_title")))


def enrich_payments(payments: DataFrame, enrol_courses: DataFrame) -> DataFrame:
    """Add ``course_id`` and ``course_name`` through the enrolment item.

    ``itemid`` is text; only optionally signed digits match an enrolment id.
    """
    lookup = enrol_courses.select("enrol_id", "course_id", "course_name")
    item = F.when(F.col("itemid").rlike(r"^[+-]?[0-9]+\z"), F.col("itemid").try_cast("bigint"))
    return (payments.withColumn("_item", item)
            .join(lookup, F.col("_item") == lookup["enrol_id"], "left")
            .drop("_item", "enrol_id"))
