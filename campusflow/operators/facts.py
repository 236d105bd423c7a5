"""Fact tables of the two star schemas and their incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.time import utc_date

FORUM_DISCUSSIONS = "forum_discussions"

FACT_LMS_COLUMNS = ("moodle_event_id", "date_key", "user_id", "course_id", "discussion_id",
                    "category_id", "eventname", "created_at")
FACT_PAYMENT_COLUMNS = ("stripe_event_id", "date_key", "user_id", "course_id", "category_id",
                        "amount", "amount_captured", "amount_refunded", "currency",
                        "billing_country", "billing_email", "billing_name", "billing_phone",
                        "card_brand", "card_last4", "card_country", "card_funding",
                        "receipt_url", "created_at")


def _key_part(c: Column) -> Column:
    # Length-prefixed text, "-" for null: distinct values never collide.
    text = c.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_fingerprint(cols: list[Column]) -> Column:
    """MD5 of the values of ``cols``, with nulls marked."""
    return F.md5(F.concat_ws("|", *[_key_part(c) for c in cols]))


def digits_to_long(c: Column) -> Column:
    """Text of optionally signed digits as a 64-bit integer; anything else is null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def fact_lms_events(stg_events: DataFrame, stg_course: DataFrame, stg_category: DataFrame) -> DataFrame:
    """One row per staged LMS event, keyed to date, user, course, discussion and category.

    ``moodle_event_id`` is the fingerprint of the six staged values plus an occurrence
    number, so a rebuild gives the same ids and equal rows keep distinct ids.  Equal rows
    are collapsed with a count before the joins and expanded after them.
    """
    staged = ("eventname", "objecttable", "objectid", "userid", "courseid", "timecreated")
    groups = stg_events.groupBy(*staged).agg(F.count(F.lit(1)).alias("_n"))
    course = stg_course.select(F.col("id").alias("_cid"),
                                                  F.col("category").alias("_cat"))
    category = stg_category.select(F.col("id").alias("category_id"))
    joined = (groups.join(course, F.col("courseid") == F.col("_cid"), "left")
              .join(category, F.col("_cat") == F.col("category_id"), "left"))
    fingerprint = row_fingerprint(
        [F.col(c) if c != "timecreated" else F.unix_micros(F.col(c)) for c in staged])
    expanded = joined.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return expanded.select(
        F.concat(fingerprint, F.lit("-"), F.col("_k").cast("string")).alias("moodle_event_id"),
        utc_date(F.col("timecreated")).alias("date_key"),
        F.col("userid").alias("user_id"),
        F.col("courseid").alias("course_id"),
        F.when(F.col("objecttable") == FORUM_DISCUSSIONS, F.col("objectid")).alias("discussion_id"),
        F.col("category_id"),
        F.col("eventname"),
        F.col("timecreated").alias("created_at"),
    )


def fact_payments(stg_payments: DataFrame, stg_enrol: DataFrame, stg_course: DataFrame) -> DataFrame:
    """One row per paid payment event id, keyed to date, user, course and category.

    Amounts stay in minor units.  The course comes through the enrolment item; the
    category is the course row's own value, kept even if no such category exists.
    """
    value_cols = [c for c in stg_payments.columns if c != "id"]
    paid = stg_payments.filter(F.col("paid") == F.lit(True))
    # One row per id; copies re-sent under one id keep a deterministic representative.
    unique = (paid.groupBy("id").agg(F.max(F.struct(*value_cols)).alias("p"))
              .select("id", "p.*"))
    enrol = stg_enrol.select(F.col("id").alias("_eid"),
                                                F.col("courseid").alias("course_id"))
    course = stg_course.select(F.col("id").alias("_cid"),
                                                  F.col("category").alias("category_id"))
    joined = (unique.withColumn("_item", digits_to_long(F.col("metadata_itemid")))
              .join(enrol, F.col("_item") == F.col("_eid"), "left")
              .join(course, F.col("course_id") == F.col("_cid"), "left"))
    return joined.select(
        F.col("id").alias("stripe_event_id"),
        utc_date(F.col("created")).alias("date_key"),
        digits_to_long(F.col("metadata_userid")).alias("user_id"),
        "course_id", "category_id", "amount", "amount_captured", "amount_refunded", "currency",
        "billing_country", "billing_email", "billing_name", "billing_phone",
        "card_brand", "card_last4", "card_country", "card_funding", "receipt_url",
        F.col("created").alias("created_at"),
    )


def high_water_mark(target: DataFrame | None, target_ts: str = "created_at") -> Column | None:
    """Latest ``target_ts`` of the target as a scalar subquery (null for an empty target)."""
    if target is None:
        return None
    return target.agg(F.max(target_ts)).scalar()


def rows_after_high_water(src: DataFrame, target: DataFrame | None, src_ts: str = "created_at",
                          target_ts: str = "created_at", lookback_seconds: int = 0) -> DataFrame:
    """Rows strictly newer than the target's latest time less ``lookback_seconds``; all rows
    for a missing or empty target.  A look-back picks up events that arrived late; rows that
    are known already must then be merged by key.  Rows with a null time qualify only when everything is loaded."""
    mark = high_water_mark(target, target_ts)
    if mark is None:
        return src
    return src.filter(F.when(mark.isNull(), F.lit(True)).otherwise(F.col(src_ts) > mark - F.expr(f"INTERVAL {int(lookback_seconds)} SECONDS")))


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace target rows with the same key, new keys are added.

    Updates repeating a key collapse to one row.
    """
    cols = [c for c in updates.columns if c != key]
    unique = (updates.groupBy(key).agg(F.max(F.struct(*cols)).alias("u"))
              .select(key, "u.*"))
    kept = target.join(unique.select(key), key, "left_anti")
    return kept.unionByName(unique)
