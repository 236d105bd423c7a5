"""Live-metric jobs over the whole feed: lookups, enrichment, views, revenue, boards,
presence, sessions and timelines.  ``as_of`` defaults to the latest event time.

All of them read a store of parsed events, which each session keeps for a feed and adds new
messages to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import DEFAULT_HORIZON_SECONDS, LOCAL_TZ, to_ts
from campusflow.operators import enrich, metrics, minutes, presence, timelines
from campusflow.operators.relay import COURSE_VIEWED, DISCUSSION_VIEWED, ENVELOPE_COLUMNS
from campusflow.plans.feed import _EPOCH_SQL, _ROUTABLE_BODIES_SQL
from campusflow.session import new_work_dir, use_utc
from campusflow.sources.event_store import EventStore, add_messages, open_store
from campusflow.sources.tables import (
    COURSES, DISCUSSIONS, ENROL_METHODS, INBOUND, USERS, read_table, table_files)

# Stores of this session: (application, data root) -> (store path, state of the feed's files).
_STORES: dict[tuple[str, str], tuple[str, tuple]] = {}


def event_store(spark: SparkSession, root: str) -> EventStore:
    """The session's store of parsed events for the feed of ``root``, with all its messages.

    A feed with more files than before has its new messages added.  If earlier files were
    changed or removed, the store is built anew."""
    use_utc(spark)
    key = spark.sparkContext.applicationId, root.rstrip("/")
    path, known = _STORES.get(key, (None, None))
    files = table_files(spark, root, INBOUND)
    state = tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())
    if state == known:
        return open_store(spark, path)
    if path is None or not spark.read.parquet(f"{path}/files").subtract(files).isEmpty():
        path = new_work_dir(spark, "events")
    store = add_messages(read_table(spark, root, INBOUND).select(*ENVELOPE_COLUMNS), path)
    files.write.mode("overwrite").parquet(f"{path}/files")
    _STORES[key] = path, state
    return store


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    return enrich.lookup_users(read_table(spark, root, USERS))


def lookup_courses(spark: SparkSession, root: str) -> DataFrame:
    return enrich.lookup_courses(read_table(spark, root, COURSES))


def lookup_discussions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.lookup_discussions(read_table(spark, root, DISCUSSIONS))


def enrol_course_lookup(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrol_course_lookup(read_table(spark, root, ENROL_METHODS),
                                      read_table(spark, root, COURSES))


def lms_events(spark: SparkSession, root: str) -> DataFrame:
    """Narrow LMS events of the feed (replays included)."""
    return event_store(spark, root).lms_events()


def payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Narrow payment events of the feed (replays included)."""
    return event_store(spark, root).payment_events()


def enrich_lms_events(spark: SparkSession, root: str) -> DataFrame:
    events = lms_events(spark, root).drop("action")
    return enrich.enrich_lms_events(events, read_table(spark, root, USERS),
                                    read_table(spark, root, COURSES),
                                    read_table(spark, root, DISCUSSIONS))


def classified_events(spark: SparkSession, root: str) -> DataFrame:
    """LMS events with course, discussion and their live ``kind``."""
    return enrich.classify_lms_events(enrich.add_titles(
        lms_events(spark, root), read_table(spark, root, COURSES), read_table(spark, root, DISCUSSIONS)))


def classify_lms_events(spark: SparkSession, root: str) -> DataFrame:
    return classified_events(spark, root).select("partition", "offset", "kind")


def enrich_payments(spark: SparkSession, root: str) -> DataFrame:
    return (enrich.enrich_payments(payment_events(spark, root), enrol_course_lookup(spark, root))
            .select("partition", "offset", "id", "created", "amount", "userid", "itemid",
                    "course_id", "course_name"))


def _micros(spark, as_of, latest) -> int:
    """``as_of`` in microseconds since the epoch, by default that of ``latest()``."""
    found = latest() if as_of is None else spark.range(1).select(F.unix_micros(to_ts(as_of))).first()[0]
    return found or 0


def trailing_counts(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS) -> DataFrame:
    """Views of the trailing window, added up from minutes."""
    store = event_store(spark, root)
    by_minute = store.minutes()
    as_of = _micros(spark, as_of, lambda: by_minute.agg(F.unix_micros(F.max("latest"))).first()[0])
    events = store.lms_events(as_of - horizon_seconds * minutes.MICROS, as_of)
    return minutes.window_counts(by_minute, events, as_of, horizon_seconds)


def trailing_payments(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    """Payments of the days that the trailing window touches, and its end."""
    store = event_store(spark, root)
    as_of = _micros(spark, as_of, lambda: store.payment_events().agg(F.unix_micros(F.max("created"))).first()[0])
    return (store.payment_events(as_of - horizon_seconds * minutes.MICROS, as_of),
            F.timestamp_micros(F.lit(as_of)))


def course_views(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    return minutes.views_by_id(trailing_counts(spark, root, as_of, horizon_seconds), COURSE_VIEWED,
                               lookup_courses(spark, root))


def total_course_views(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    return minutes.total_views(trailing_counts(spark, root, as_of, horizon_seconds), COURSE_VIEWED,
                               lookup_courses(spark, root))


def discussion_views(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    return minutes.views_by_id(trailing_counts(spark, root, as_of, horizon_seconds), DISCUSSION_VIEWED,
                               lookup_discussions(spark, root))


def total_lms_events(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    return minutes.total_events(trailing_counts(spark, root, as_of, horizon_seconds))


def revenue_total(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    payments, end = trailing_payments(spark, root, as_of, horizon_seconds)
    return metrics.revenue_total(payments, end, horizon_seconds)


def revenue_by_currency(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    payments, end = trailing_payments(spark, root, as_of, horizon_seconds)
    return metrics.revenue_by_currency(payments, end, horizon_seconds)


def course_purchases(spark, root, as_of=None, horizon_seconds=DEFAULT_HORIZON_SECONDS):
    payments, end = trailing_payments(spark, root, as_of, horizon_seconds)
    return metrics.course_purchases(enrich.enrich_payments(payments, enrol_course_lookup(spark, root)),
                                    end, horizon_seconds)


def top_courses_by_views(spark, root, k=None, as_of=None):
    return metrics.top_courses_by_views(course_views(spark, root, as_of),
                                        lookup_courses(spark, root), k)


def top_discussions_by_views(spark, root, k=None, as_of=None):
    return metrics.top_discussions_by_views(discussion_views(spark, root, as_of),
                                            lookup_discussions(spark, root), k)


def top_courses_by_purchases(spark, root, k=None, as_of=None):
    return metrics.top_courses_by_purchases(course_purchases(spark, root, as_of),
                                            lookup_courses(spark, root), k)


def online_users(spark, root, as_of=None):
    return presence.online_users(lms_events(spark, root), as_of)


def online_user_names(spark, root, as_of=None):
    return presence.online_user_names(online_users(spark, root, as_of),
                                      read_table(spark, root, USERS))


def course_views_idle_expiry(spark, root, as_of=None, ttl_seconds=timelines.IDLE_TTL_SECONDS):
    return timelines.course_views_idle_expiry(classified_events(spark, root), as_of, ttl_seconds)


def last_login(spark, root):
    return presence.last_login(lms_events(spark, root))


def user_sessions(spark, root):
    return presence.user_sessions(lms_events(spark, root))


def user_active_seconds(spark, root):
    return presence.user_active_seconds(user_sessions(spark, root))


def user_session_count(spark, root):
    return presence.user_session_count(user_sessions(spark, root))


def course_view_timeline(spark, root, start=None, end=None):
    return timelines.course_view_timeline(classified_events(spark, root), start, end)


def discussion_view_timeline(spark, root, start=None, end=None):
    return timelines.discussion_view_timeline(classified_events(spark, root), start, end)


def hourly_course_trend(spark, root, tz=LOCAL_TZ):
    return timelines.hourly_course_trend(classified_events(spark, root), tz)


def name_directory(spark, root):
    use_utc(spark)
    return timelines.name_directory(read_table(spark, root, USERS), read_table(spark, root, COURSES),
                                    read_table(spark, root, DISCUSSIONS))


def live_dashboard(spark, root):
    """Every live metric of both feeds at their latest event times, as one snapshot."""
    from campusflow.operators.dashboard import activity_metric_rows, payment_metric_rows
    counts = trailing_counts(spark, root)
    # Small, and read by every board below.
    path = f"{new_work_dir(spark, 'dashboard')}/counts"
    counts.write.parquet(path)
    act = activity_metric_rows(spark.read.parquet(path), online_users(spark, root), read_table(spark, root, USERS),
                               read_table(spark, root, COURSES), read_table(spark, root, DISCUSSIONS))
    payments, end = trailing_payments(spark, root)
    money = payment_metric_rows(payments, read_table(spark, root, ENROL_METHODS), read_table(spark, root, COURSES), end)
    return (act.withColumn("feed", F.lit("lms"))
            .unionByName(money.withColumn("feed", F.lit("payment")))
            .select("feed", "metric", "member", "value"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# lookup queries return; the tests compare the DataFrame results with it.
LOOKUP_USERS_SQL = """
SELECT id AS user_id, firstname || ' ' || lastname AS fullname FROM lms_users
"""

LOOKUP_COURSES_SQL = """
SELECT id AS course_id, fullname AS course_name FROM courses WHERE format = 'topics'
"""

LOOKUP_DISCUSSIONS_SQL = """
SELECT id AS discussion_id, name AS discussion_title FROM forum_discussions
"""

ENROL_COURSE_LOOKUP_SQL = """
SELECT e.id AS enrol_id, e.courseid AS course_id, c.fullname AS course_name
FROM enrol_methods e LEFT JOIN courses c ON c.id = e.courseid AND c.format = 'topics'
"""

NAME_DIRECTORY_SQL = """
SELECT 'user' AS kind, id, firstname || ' ' || lastname AS name FROM lms_users
UNION ALL
SELECT 'course' AS kind, id, fullname AS name FROM courses WHERE format = 'topics'
UNION ALL
SELECT 'discussion' AS kind, id, name FROM forum_discussions
"""

# The relay's reading of an id: numbers truncate, booleans give 1/0, digit strings parse.
_USERID_SQL = """CASE json_type(j, '$.userid')
  WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.userid') AS BIGINT)
  WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(j, '$.userid') AS BIGINT)
  WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(j, '$.userid') AS DOUBLE)) AS BIGINT)
  WHEN 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.userid') AS BOOLEAN) THEN 1 ELSE 0 END
  WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.userid'), '[+-]?[0-9]+')
                           THEN TRY_CAST(json_extract_string(j, '$.userid') AS BIGINT) END
END"""

ONLINE_USERS_SQL = (_ROUTABLE_BODIES_SQL + """
, presence AS (
  SELECT """ + _USERID_SQL + """ AS user_id, name, """ + _EPOCH_SQL.format(field="timecreated") + """ AS t, p, o
  FROM named WHERE name IN ('\\core\\event\\user_loggedin', '\\core\\event\\user_loggedout')
)
SELECT user_id FROM presence
WHERE user_id IS NOT NULL AND t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, p DESC, o DESC) = 1
    AND name = '\\core\\event\\user_loggedin'
""")

_COURSEID_SQL = _USERID_SQL.replace("$.userid", "$.courseid")

TOTAL_LMS_EVENTS_SQL = (_ROUTABLE_BODIES_SQL + """
, ev AS (
  SELECT name, """ + _USERID_SQL + """ AS userid, """ + _EPOCH_SQL.format(field="timecreated") + """ AS t
  FROM named WHERE name IN ('\\core\\event\\user_loggedin', '\\core\\event\\user_loggedout',
                            '\\core\\event\\course_viewed', '\\mod_forum\\event\\discussion_viewed')
), bound AS (SELECT max(t) AS a FROM ev)
SELECT count(DISTINCT struct_pack(n := name, u := userid, s := floor(epoch(t)))) AS events
FROM ev, bound WHERE t > a - INTERVAL 24 HOUR AND t <= a
""")

COURSE_VIEWS_SQL = (_ROUTABLE_BODIES_SQL + """
, ev AS (
  SELECT name, """ + _USERID_SQL + """ AS userid, """ + _COURSEID_SQL + """ AS courseid,
         """ + _EPOCH_SQL.format(field="timecreated") + """ AS t
  FROM named WHERE name IN ('\\core\\event\\user_loggedin', '\\core\\event\\user_loggedout',
                            '\\core\\event\\course_viewed', '\\mod_forum\\event\\discussion_viewed')
), bound AS (SELECT max(t) AS a FROM ev)
SELECT ev.courseid AS course_id, count(DISTINCT struct_pack(u := userid, s := floor(epoch(t)))) AS views
FROM ev, bound, courses c
WHERE ev.name = '\\core\\event\\course_viewed' AND ev.courseid <> 0 AND c.id = ev.courseid
  AND c.format = 'topics' AND length(c.fullname) > 0
  AND t > a - INTERVAL 24 HOUR AND t <= a
GROUP BY ev.courseid
""")
