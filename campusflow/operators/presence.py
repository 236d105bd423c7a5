"""Presence, login history and sessions per user.

All per-user state is computed with aggregations that combine partially before the
shuffle (``max_by``, ``min``/``max`` of structs), so a user who produces a large share of
all events does not pin the work to one task.  Ordering inside a user is needed only for
sessions; there it is done inside (user, time bucket) groups whose size is bounded by the
bucket length, and buckets are stitched together from one summary row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.functions.time import second_of, to_ts
from campusflow.operators.enrich import lookup_users
from campusflow.operators.relay import USER_LOGGEDIN, USER_LOGGEDOUT

SESSION_BUCKET_SECONDS = 3600


def login_logout_events(events: DataFrame) -> DataFrame:
    """Logins and logouts with a user and a time: ``userid, ts, partition, offset, is_login``."""
    return (events
            .filter(F.col("eventname").isin(USER_LOGGEDIN, USER_LOGGEDOUT)
                    & F.col("userid").isNotNull() & F.col("timecreated").isNotNull())
            .select("userid", F.col("timecreated").alias("ts"), "partition", "offset",
                    (F.col("eventname") == USER_LOGGEDIN).alias("is_login")))


def latest_presence(events: DataFrame, as_of=None) -> DataFrame:
    """Per user, the latest login or logout by (time, partition, offset):
    ``user_id, ts, partition, offset, is_login``."""
    rows = login_logout_events(events)
    if as_of is not None:
        rows = rows.filter(F.col("ts") <= to_ts(as_of))
    last = F.max(F.struct("ts", "partition", "offset", "is_login"))
    return (rows.groupBy(F.col("userid").alias("user_id")).agg(last.alias("l"))
            .select("user_id", "l.ts", "l.partition", "l.offset", "l.is_login"))


def online_users(events: DataFrame, as_of=None) -> DataFrame:
    """Users whose latest login or logout at or before ``as_of`` is a login."""
    return latest_presence(events, as_of).filter("is_login").select("user_id")


def online_user_names(online: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct display names of online users; unknown users and null names drop out."""
    names = lookup_users(users)
    return (online.join(names, "user_id").filter(F.col("fullname").isNotNull())
            .select("fullname").distinct())


def last_login(events: DataFrame) -> DataFrame:
    """Latest login time per user over the whole feed."""
    rows = events.filter((F.col("eventname") == USER_LOGGEDIN) & F.col("userid").isNotNull()
                         & F.col("timecreated").isNotNull())
    return rows.groupBy(F.col("userid").alias("user_id")).agg(
        F.max("timecreated").alias("last_login"))


def user_sessions(events: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Closed sessions: a login directly followed, in the user's event order, by a logout.

    Order is (time, partition, offset) over logins and logouts only.  Successors are
    found inside (user, bucket) groups; the successor of a bucket's last event is the
    first event of the user's next non-empty bucket, read from one summary row per bucket.
    """
    rows = login_logout_events(events).withColumn(
        "bucket", F.floor(second_of(F.col("ts")) / bucket_seconds))
    ev = F.struct("ts", "partition", "offset", "is_login")

    inside = Window.partitionBy("userid", "bucket").orderBy("ts", "partition", "offset")
    within = (rows.withColumn("nxt", F.lead(ev).over(inside))
              .filter(F.col("is_login") & F.col("nxt").isNotNull() & ~F.col("nxt.is_login"))
              .select("userid", F.col("ts").alias("login_at"), F.col("nxt.ts").alias("logout_at")))

    summary = rows.groupBy("userid", "bucket").agg(F.min(ev).alias("first"), F.max(ev).alias("last"))
    following = Window.partitionBy("userid").orderBy("bucket")
    across = (summary.withColumn("next_first", F.lead("first").over(following))
              .filter(F.col("last.is_login") & F.col("next_first").isNotNull()
                      & ~F.col("next_first.is_login"))
              .select("userid", F.col("last.ts").alias("login_at"),
                      F.col("next_first.ts").alias("logout_at")))

    return (within.unionByName(across)
            .select(F.col("userid").alias("user_id"), "login_at", "logout_at",
                    (second_of(F.col("logout_at")) - second_of(F.col("login_at"))).alias("seconds")))


def user_active_seconds(sessions: DataFrame) -> DataFrame:
    """Total session seconds per user with at least one closed session."""
    return sessions.groupBy("user_id").agg(F.sum("seconds").cast("bigint").alias("active_seconds"))


def user_session_count(sessions: DataFrame) -> DataFrame:
    """Closed sessions per user."""
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
