"""Historical reports over the two star schemas and feed-health reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.json_values import json_epoch_seconds, json_number, json_text
from campusflow.functions.time import utc_date
from campusflow.operators.parse import field
from campusflow.operators.relay import COURSE_VIEWED, ERROR_ROUTE, LMS_ROUTE, UNROUTED, USER_LOGGEDIN


def activity_star_report(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Events and distinct users per (day, category name, event name)."""
    names = dim_category.select("category_id", "category_name")
    return (fact.join(names, "category_id", "left")
            .groupBy("date_key", "category_name", "eventname")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def payment_star_report(fact: DataFrame) -> DataFrame:
    """Payments, amount and refunds (minor units) per (month, currency, category)."""
    return (fact.groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"), "currency",
                         "category_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
                 F.coalesce(F.sum("amount_refunded"), F.lit(0)).cast("bigint").alias("refunded")))


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct active users, events and logins per day."""
    return (fact.filter(F.col("date_key").isNotNull()).groupBy("date_key")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("eventname") == USER_LOGGEDIN, 1)).alias("logins")))


def course_activity_daily(fact: DataFrame) -> DataFrame:
    """Per (course, day): course views, discussion views and distinct active users."""
    rows = fact.filter(F.col("course_id").isNotNull() & (F.col("course_id") != 0)
                       & F.col("date_key").isNotNull())
    return (rows.groupBy("course_id", "date_key")
            .agg(F.count(F.when(F.col("eventname") == COURSE_VIEWED, 1)).alias("course_views"),
                 F.count("discussion_id").alias("discussion_views"),
                 F.count_distinct("user_id").alias("users")))


def course_conversion(lms_fact: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Per course: distinct viewers, distinct buyers and the share of viewers who paid.

    Viewer and buyer sets are reduced to distinct (course, user) pairs first, then
    aligned with one full outer join on (course, user) and counted per course.
    """
    viewers = (lms_fact.filter((F.col("eventname") == COURSE_VIEWED)
                               & F.col("course_id").isNotNull() & F.col("user_id").isNotNull())
               .select("course_id", "user_id").distinct().withColumn("_v", F.lit(1)))
    buyers = (payment_fact.filter(F.col("course_id").isNotNull() & F.col("user_id").isNotNull())
              .select("course_id", "user_id").distinct().withColumn("_b", F.lit(1)))
    present = (lms_fact.filter((F.col("eventname") == COURSE_VIEWED) & F.col("course_id").isNotNull())
               .select("course_id")
               .unionByName(payment_fact.filter(F.col("course_id").isNotNull()).select("course_id"))
               .distinct())
    pairs = viewers.join(buyers, ["course_id", "user_id"], "full_outer")
    counts = pairs.groupBy("course_id").agg(
        F.count("_v").alias("viewers"), F.count("_b").alias("buyers"),
        F.count(F.when(F.col("_v").isNotNull() & F.col("_b").isNotNull(), 1)).alias("_both"))
    out = present.join(counts, "course_id", "left")
    viewers_n = F.coalesce(F.col("viewers"), F.lit(0))
    return out.select(
        "course_id", viewers_n.alias("viewers"),
        F.coalesce(F.col("buyers"), F.lit(0)).alias("buyers"),
        F.when(viewers_n > 0, F.coalesce(F.col("_both"), F.lit(0)) / viewers_n).alias("conversion"))


def user_spend(payment_fact: DataFrame) -> DataFrame:
    """Per (user, currency): purchases, amount (minor units), first and last purchase."""
    return (payment_fact.groupBy("user_id", "currency")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def dead_letter_report(routed: DataFrame) -> DataFrame:
    """Error-route messages per (UTC day, reason) with their share of that day's messages.

    ``routed`` holds one row per inbound message with its envelope ``timestamp``,
    ``route`` and ``reason``.  Both counts come from one aggregation per day.
    """
    day = utc_date(F.col("timestamp")).alias("day")
    per = (routed.groupBy(day, F.col("reason"), (F.col("route") == ERROR_ROUTE).alias("_err"))
           .agg(F.count(F.lit(1)).alias("messages")))
    totals = per.groupBy("day").agg(F.sum("messages").alias("_all"))
    errors = per.filter("_err").drop("_err")
    return (errors.join(totals, "day")
            .select("day", "reason", "messages", (F.col("messages") / F.col("_all")).alias("share")))


def course_funnel(lms_fact: DataFrame, payment_fact: DataFrame) -> DataFrame:
    """Per (course, day): distinct viewers, discussion viewers and buyers, counted apart."""
    def people(fact: DataFrame, step: str) -> DataFrame:
        return fact.select("course_id", "date_key", "user_id", F.lit(step).alias("step"))

    steps = (people(lms_fact.filter(F.col("eventname") == COURSE_VIEWED), "viewers")
             .union(people(lms_fact.filter(F.col("discussion_id").isNotNull()), "discussion_viewers"))
             .union(people(payment_fact, "buyers"))
             .filter("course_id <> 0 and date_key is not null and user_id is not null").distinct())
    return steps.groupBy("course_id", "date_key").agg(
        *(F.count(F.when(F.col("step") == x, 1)).alias(x)
          for x in ("viewers", "discussion_viewers", "buyers")))


def payment_failures(cleaned: DataFrame) -> DataFrame:
    """Failed and refunded charges per (UTC day, card brand, currency), with their amounts in
    minor units.  ``cleaned`` is the relay's output; these events have no route there.  Each
    event id counts once, by its earliest copy; events without an id count each."""
    body = F.col("cleaned")
    charge = F.try_element_at(body, F.lit("data"))

    def value(path: str):
        return F.try_variant_get(charge, f"$.object.{path}", "variant")

    events = (cleaned.filter(F.col("reason") == UNROUTED)
              .withColumn("kind", F.coalesce("eventname", json_text(F.try_element_at(body, F.lit("type")))))
              .filter(F.col("kind").isin("charge.failed", "charge.refunded"))
              .select("kind", "partition", "offset", json_text(F.try_element_at(body, F.lit("id"))).alias("id"),
                      utc_date(json_epoch_seconds(F.try_element_at(body, F.lit("created")))).alias("day"),
                      json_text(value("payment_method_details.card.brand")).alias("card_brand"),
                      json_text(value("currency")).alias("currency"),
                      json_number(value("amount")).cast("bigint").alias("amount"),
                      json_number(value("amount_refunded")).cast("bigint").alias("amount_refunded")))
    place = F.struct("partition", "offset")
    once = (events.groupBy("id", F.when(F.col("id").isNull(), place).alias("_own"))
            .agg(F.min_by(F.struct(*events.columns), place).alias("e")).select("e.*"))
    failed = F.col("kind") == "charge.failed"
    return once.groupBy("day", "card_brand", "currency").agg(
        F.count(F.when(failed, 1)).alias("failed"), F.count(F.when(~failed, 1)).alias("refunded"),
        F.coalesce(F.sum(F.when(failed, F.col("amount"))), F.lit(0)).alias("failed_amount"),
        F.coalesce(F.sum(F.when(~failed, F.col("amount_refunded"))), F.lit(0)).alias("refunded_amount"))


def star_report(lms_fact: DataFrame, payment_fact: DataFrame, dimensions: dict[str, DataFrame],
                by: tuple[str, ...]) -> DataFrame:
    """Events, distinct users and money of both stars by any columns of the dimensions.

    ``dimensions`` maps the key column that facts and dimension share to the dimension; a
    column of ``by`` comes from the first dimension that has it.  Currencies stay apart.
    """
    keys = ["date_key", "user_id", "course_id", "category_id"]
    activity = lms_fact.select(F.lit("activity").alias("star"), *keys, F.lit(None).cast("string").alias("currency"),
                               F.lit(None).cast("bigint").alias("amount"))
    rows = activity.union(payment_fact.select(F.lit("payment"), *keys, "currency", "amount"))
    left = list(by)
    for key, dimension in dimensions.items():
        own = [x for x in left if x in dimension.columns]
        left = [x for x in left if x not in own]
        if own:
            chosen = dimension.select(F.col(key).alias("_key"), *(F.col(x).alias(f"by_{x}") for x in own))
            rows = rows.join(chosen, F.col(key) == F.col("_key"), "left").drop("_key")
    if left:
        raise ValueError(f"no dimension has {left}")
    return (rows.groupBy("star", *(F.col(f"by_{x}").alias(x) for x in by), "currency")
            .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))


def check_references(references: list[tuple[str, DataFrame, dict[str, tuple[DataFrame, str]]]]) -> DataFrame:
    """Rows of each key column that lack a value or point to no dimension row.

    ``references`` lists (table name, table, {key column: (dimension, its key)}).  Values are
    counted before they meet the dimensions, so a frequent key is one row of the join.
    """
    def check(name: str, table: DataFrame, column: str, dimension: DataFrame, key: str) -> DataFrame:
        found = table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        known = dimension.select(F.col(key).alias("known")).distinct()
        is_id = dict(table.dtypes)[column] != "date"
        missing = F.col("value").isNull() | ((F.col("value") == 0) if is_id else F.lit(False))
        orphan = ~missing & F.col("known").isNull()
        return found.join(known, F.col("value") == F.col("known"), "left").agg(
            *(F.coalesce(F.sum(F.when(x, F.col("n"))), F.lit(0)).alias(y) for x, y in (
                (F.lit(True), "rows"), (missing, "missing"), (orphan, "orphans"))),
            F.count(F.when(orphan, 1)).alias("orphan_keys")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, [
        check(name, table, column, *target) for name, table, targets in references
        for column, target in targets.items()])


def arrival_delays(cleaned: DataFrame, watermark_seconds: int = 120) -> DataFrame:
    """How late events arrive, by feed and UTC day of the event: median, 99th percentile and
    greatest delay in seconds, deliveries past the watermark, and those of a later day."""
    time = json_epoch_seconds(F.when(F.col("route") == LMS_ROUTE, field("timecreated")).otherwise(field("created")))
    rows = (cleaned.filter(F.col("route") != ERROR_ROUTE)
            .select(F.col("route").alias("feed"), F.col("timestamp").alias("arrived"), time.alias("t"))
            .filter(F.col("t").isNotNull()))
    delay = F.floor((F.unix_micros("arrived") - F.unix_micros("t")) / 1_000_000)
    rows = rows.select("feed", utc_date(F.col("t")).alias("day"), delay.alias("delay"),
                       (utc_date(F.col("arrived")) > utc_date(F.col("t"))).alias("later"))
    at_least = "CAST(percentile_disc({}) WITHIN GROUP (ORDER BY delay) AS BIGINT)"
    return rows.groupBy("feed", "day").agg(
        F.count("*").alias("events"), F.expr(at_least.format(0.5)).alias("median_delay"),
        F.expr(at_least.format(0.99)).alias("p99_delay"), F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > watermark_seconds).alias("past_watermark"), F.count_if("later").alias("next_day"))
