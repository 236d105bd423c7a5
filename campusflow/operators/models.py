"""Staging models and dimensions of the warehouse (rebuilt in full on every run)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from campusflow.functions.json_values import MAX_EPOCH_SECONDS
from campusflow.functions.time import utc_date
from campusflow.operators.enrich import TOPICS_FORMAT

DIM_DATE_START = dt.date(2025, 1, 1)
DIM_DATE_END = dt.date(2026, 1, 1)


def epoch_ts(col: str) -> Column:
    """Epoch seconds as a UTC timestamp: 0 is 1970-01-01 00:00:00, null stays null."""
    c = F.col(col)
    return F.when(F.abs(c) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(c)).alias(col)


def flag(df: DataFrame, col: str) -> Column:
    """A 0/1 database flag as boolean (non-zero true, null null)."""
    if isinstance(df.schema[col].dataType, BooleanType):
        return F.col(col)
    return (F.col(col) != 0).alias(col)


def stg_course(courses: DataFrame) -> DataFrame:
    return courses.select("id", "category", "shortname", "fullname", "format",
                          flag(courses, "visible"), epoch_ts("startdate"), epoch_ts("enddate"),
                          epoch_ts("timecreated"), epoch_ts("timemodified"))


def stg_category(categories: DataFrame) -> DataFrame:
    return categories.select("id", "name", "parent", "coursecount", flag(categories, "visible"),
                             epoch_ts("timemodified"))


def stg_enrol(enrol: DataFrame) -> DataFrame:
    """Enrolment methods; enrolment start and end stay epoch integers, the key is dropped."""
    return enrol.select("id", "enrol", "status", "courseid", "name", "enrolperiod",
                        "enrolstartdate", "enrolenddate", "cost", "currency",
                        epoch_ts("timecreated"), epoch_ts("timemodified"))


def stg_discussion(discussions: DataFrame) -> DataFrame:
    return discussions.select("id", "course", "name", "userid", "usermodified",
                              epoch_ts("timemodified"))


def stg_user(users: DataFrame) -> DataFrame:
    """Profile columns with flags as booleans and times as timestamps; no credentials."""
    return users.select("id", "auth", flag(users, "deleted"), "username", "firstname", "lastname",
                        "email", flag(users, "emailstop"), "phone1", "phone2", "institution",
                        "city", "country", epoch_ts("firstaccess"), epoch_ts("lastlogin"),
                        epoch_ts("timecreated"), epoch_ts("timemodified"))


def stg_lms_events(raw_events: DataFrame) -> DataFrame:
    """The six columns the activity fact needs; no de-duplication."""
    return raw_events.select("eventname", "objecttable", "objectid", "userid", "courseid",
                             "timecreated")


def stg_payment_events(raw_payments: DataFrame) -> DataFrame:
    """Payment events flattened to the 24 columns the payment fact needs."""
    charge = "data.object"
    card = f"{charge}.payment_method_details.card"
    meta = f"{charge}.metadata"
    bill = f"{charge}.billing_details"
    return raw_payments.select(
        F.col("id"), F.col("created"),
        F.col(f"{charge}.amount").alias("amount"),
        F.col(f"{charge}.amount_captured").alias("amount_captured"),
        F.col(f"{charge}.amount_refunded").alias("amount_refunded"),
        F.col(f"{bill}.address.country").alias("billing_country"),
        F.col(f"{bill}.email").alias("billing_email"),
        F.col(f"{bill}.name").alias("billing_name"),
        F.col(f"{bill}.phone").alias("billing_phone"),
        F.col(f"{charge}.currency").alias("currency"),
        F.col(f"{charge}.paid").alias("paid"),
        F.col(f"{charge}.customer").alias("customer_id"),
        *[F.col(f"{meta}.{k}").alias(f"metadata_{k}") for k in
          ("itemid", "userid", "username", "firstname", "lastname", "component", "paymentarea")],
        *[F.col(f"{card}.{k}").alias(f"card_{k}") for k in ("brand", "last4", "country", "funding")],
        F.col(f"{charge}.receipt_url").alias("receipt_url"),
    )


def dim_course(stg: DataFrame) -> DataFrame:
    """Courses in the topics format; no category column."""
    return (stg.filter(F.col("format") == TOPICS_FORMAT)
            .select(F.col("id").alias("course_id"), "shortname", "fullname", "format",
                    "startdate", "enddate", "visible"))


def dim_category(stg: DataFrame) -> DataFrame:
    """Categories; the parent hierarchy stays a plain column."""
    return stg.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"),
                      "parent", "coursecount", "visible")


def dim_discussion(stg: DataFrame) -> DataFrame:
    return stg.select(F.col("id").alias("discussion_id"), F.col("course").alias("course_id"),
                      F.col("name").alias("discussion_name"),
                      F.col("userid").alias("creator_user_id"),
                      F.col("usermodified").alias("last_modified_by"),
                      F.col("timemodified").alias("last_modified_at"))


def dim_user(stg: DataFrame) -> DataFrame:
    """Accounts not deleted (a null flag is left out), with the UTC date of the last login."""
    return (stg.filter(F.col("deleted") == F.lit(False))
            .select(F.col("id").alias("user_id"), "username", "firstname", "lastname", "email",
                    "phone1", "institution", "city", "country", "firstaccess", "lastlogin",
                    "timecreated", "timemodified", utc_date(F.col("lastlogin")).alias("lastlogin_date")))


def dim_date(spark: SparkSession, start: dt.date = DIM_DATE_START, end: dt.date = DIM_DATE_END,
             messages: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included), widened to cover every UTC
    day on which ``messages`` arrived.  Calendar names are English."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    if messages is not None:
        span = messages.agg(F.min(utc_date(F.col("timestamp"))).alias("a"),
                            F.max(utc_date(F.col("timestamp"))).alias("b"))
        bounds = span.select(F.least(lo, F.coalesce("a", lo)).alias("lo"),
                             F.greatest(hi, F.coalesce("b", hi)).alias("hi"))
    else:
        bounds = spark.range(1).select(lo.alias("lo"), hi.alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    d = F.col("d")
    return days.select(
        d.alias("date_key"),
        F.date_format(d, "yyyy-MM-dd").alias("full_date"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_of_week_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "MMMM").alias("month"),
        F.date_format(d, "yyyy").alias("year"),
        F.year(d).cast("bigint").alias("year_number"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
        .alias("is_weekday_or_weekend"),
    )


def conform_raw_table(df: DataFrame, ddl: str, drop: tuple = ()) -> DataFrame:
    """Give ``df`` exactly the declared columns: present ones are cast (``try_cast``, flags
    via ``!= 0``), absent ones become typed nulls, undeclared ones are dropped."""
    from pyspark.sql.types import StructType
    declared = StructType.fromDDL(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        if f.name in drop:
            continue
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, BooleanType) and not isinstance(have[f.name], BooleanType):
            cols.append((F.col(f.name).try_cast("bigint") != 0).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)
