"""Feed jobs: relay, token filter, parsers, sliding counts, alerts and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.time import LOCAL_TZ
from campusflow.operators import parse, relay, reports, timelines
from campusflow.operators.alerts import alert_lines
from campusflow.session import new_work_dir, use_utc
from campusflow.sources.tables import read_inbound
from campusflow.streaming.relay_stream import replay_published


def cleaned_feed(spark: SparkSession, root: str) -> DataFrame:
    """Inbound messages with the relay's working columns (route, reason, cleaned body)."""
    use_utc(spark)
    return relay.clean_messages(read_inbound(spark, root))


def relay_events(spark: SparkSession, root: str) -> DataFrame:
    """Every inbound message routed to lms, payment or error, with cleaned body."""
    use_utc(spark)
    return relay.relay_events(read_inbound(spark, root))


def replay_dead_letters(spark: SparkSession, root: str, added_routes: dict | None = None) -> DataFrame:
    """Publish the error route, then relay it again with ``added_routes`` (by default failed and
    refunded charges go to the payment route)."""
    use_utc(spark)
    work = new_work_dir(spark, "replay")
    errors = relay_events(spark, root).where(F.col("route") == relay.ERROR_ROUTE)
    errors.write.parquet(f"{work}/errors")
    added = relay.FAILED_CHARGE_ROUTES if added_routes is None else added_routes
    return replay_published(spark, f"{work}/errors", f"{work}/replayed", relay.DEFAULT_ROUTES | added)


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """How long events take to arrive, to choose watermarks and look-backs."""
    return reports.arrival_delays(cleaned_feed(spark, root))


def filter_by_token(spark: SparkSession, root: str, token: str = relay.DEFAULT_TOKEN) -> DataFrame:
    """Inbound messages admitted by the webhook secret check."""
    use_utc(spark)
    return relay.filter_by_token(read_inbound(spark, root), token)


def parse_lms_events(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_lms_events(cleaned_feed(spark, root))


def parse_payment_events(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_payment_events(cleaned_feed(spark, root))


def parse_lms_stream(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_lms_stream(cleaned_feed(spark, root))


def parse_payment_stream(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_payment_stream(cleaned_feed(spark, root))


def lms_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """LMS events per 5-minute window sliding by 1 minute."""
    return timelines.sliding_event_counts(parse_lms_stream(spark, root), "timecreated")


def payment_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payment events per 5-minute window sliding by 1 minute."""
    return timelines.sliding_event_counts(parse_payment_stream(spark, root), "created")


def alert_messages(spark: SparkSession, root: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Alert lines of both feeds when the whole feed arrives as one micro-batch."""
    lms = timelines.threshold_alerts(lms_sliding_counts(spark, root))
    pay = timelines.threshold_alerts(payment_sliding_counts(spark, root))
    return alert_lines(lms, "lms", tz).unionByName(alert_lines(pay, "payment", tz))


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Error-route messages per day and reason, with their share of the day's messages."""
    return reports.dead_letter_report(cleaned_feed(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names) for the sliding
# counts: an independent statement of the relay's routing rules (UTF-8 JSON object, no
# repeated key, the effective event name) and of the 5-minute windows sliding by 1 minute.
_ROUTABLE_BODIES_SQL = """
WITH bodies AS (
  SELECT "partition" AS p, "offset" AS o, try(decode(value)) AS j FROM inbound_messages
), objects AS (
  SELECT p, o, j, json_keys(j) AS k FROM bodies
  WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
), named AS (
  SELECT p, o, j,
         CASE WHEN list_contains(k, 'eventname') THEN json_extract_string(j, '$.eventname')
              WHEN list_contains(k, 'type') THEN json_extract_string(j, '$.type') END AS name
  FROM objects WHERE len(k) = len(list_distinct(k))
)
"""

_EPOCH_SQL = """CASE WHEN json_type(j, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  THEN make_timestamp(CAST(floor(CAST(json_extract(j, '$.{field}') AS DOUBLE) * 1000000) AS BIGINT)) END"""

_WINDOWS_SQL = """
, windows AS (
  SELECT date_trunc('minute', t) - to_minutes(CAST(r.k AS BIGINT)) AS window_start
  FROM timed, range(5) r(k) WHERE t IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS events
FROM windows GROUP BY window_start
"""

LMS_SLIDING_COUNTS_SQL = (_ROUTABLE_BODIES_SQL + """
, timed AS (
  SELECT """ + _EPOCH_SQL.format(field="timecreated") + """ AS t FROM named
  WHERE name IN ('\\core\\event\\user_loggedin', '\\core\\event\\user_loggedout',
                 '\\core\\event\\course_viewed', '\\mod_forum\\event\\discussion_viewed')
)""" + _WINDOWS_SQL)

PAYMENT_SLIDING_COUNTS_SQL = (_ROUTABLE_BODIES_SQL + """
, timed AS (
  SELECT """ + _EPOCH_SQL.format(field="created") + """ AS t FROM named
  WHERE name = 'charge.succeeded'
)""" + _WINDOWS_SQL)
