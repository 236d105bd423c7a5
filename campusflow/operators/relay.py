"""Cleaning and routing of the mixed inbound feed.

Every inbound message lands on exactly one route:

* ``lms`` -- the four routed LMS activity events;
* ``payment`` -- ``charge.succeeded`` card-payment events;
* ``error`` -- everything else: dead letters (bodies that are not UTF-8, not JSON, not a
  JSON object, or an object repeating a key) and well-formed events with no route.

Cleaning keeps every key and value of a usable body except the webhook ``token``, renames
a payment's ``type`` to ``eventname`` when no ``eventname`` key exists, and reads the LMS
id fields as integers.  The whole relay is one projection: no shuffle, so it scales with
the number of input partitions and runs unchanged on a stream.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.json_values import json_integer, json_string
from campusflow.functions.plan import evaluate_once

# Event names of the four LMS events the live jobs consume (as sent by the LMS).
USER_LOGGEDIN = "\\core\\event\\user_loggedin"
USER_LOGGEDOUT = "\\core\\event\\user_loggedout"
COURSE_VIEWED = "\\core\\event\\course_viewed"
DISCUSSION_VIEWED = "\\mod_forum\\event\\discussion_viewed"
LMS_EVENT_NAMES = (USER_LOGGEDIN, USER_LOGGEDOUT, COURSE_VIEWED, DISCUSSION_VIEWED)
CHARGE_SUCCEEDED = "charge.succeeded"

LMS_ROUTE = "lms"
PAYMENT_ROUTE = "payment"
ERROR_ROUTE = "error"

# Event name -> route.  Names match exactly (case-sensitive).
DEFAULT_ROUTES = {
    USER_LOGGEDIN: LMS_ROUTE,
    USER_LOGGEDOUT: LMS_ROUTE,
    COURSE_VIEWED: LMS_ROUTE,
    DISCUSSION_VIEWED: LMS_ROUTE,
    CHARGE_SUCCEEDED: PAYMENT_ROUTE,
}

# Payment events that the relay leaves on the error route, for a wider route table.
FAILED_CHARGE_ROUTES = {"charge.failed": PAYMENT_ROUTE, "charge.refunded": PAYMENT_ROUTE}

# LMS keys whose values the relay reads as integers.
INTEGER_KEYS = ("objectid", "edulevel", "contextid", "contextlevel", "contextinstanceid",
                "userid", "courseid", "relateduserid")

# Dead-letter reason codes.
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
DUPLICATE_KEY = "duplicate_key"
UNROUTED = "unrouted"
DEAD_LETTER_REASONS = (INVALID_UTF8, INVALID_JSON, NOT_OBJECT, DUPLICATE_KEY)

DEFAULT_TOKEN = "wh-3f9c2e71d8a04b6e"

ENVELOPE_COLUMNS = ("value", "topic", "partition", "offset", "timestamp")


def _closed(text: Column, quote: str = "") -> Column:
    """The text as first element of an array, closed by a checksum of itself.  Parsers stop at
    the end of a value; here anything after it breaks the array or loses the checksum."""
    return F.concat(F.lit("["), text, F.lit("," + quote), F.xxhash64(text).cast("string"),
                    F.lit(quote + "]"))


def parse_strict(text: Column) -> Column:
    """The text as VARIANT if all of it is one JSON value without repeated keys, else null."""
    parsed = F.try_parse_json(_closed(text))
    last = F.try_variant_get(parsed, "$[1]", "bigint")
    return F.when(last == F.xxhash64(text), F.try_variant_get(parsed, "$[0]", "variant"))


def is_json(text: Column) -> Column:
    """Whether all of the text is one JSON value; objects may repeat keys."""
    parts = F.from_json(_closed(text, '"'), "array<string>",
                        {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    return F.coalesce((F.size(parts) == 2)
                      & (F.get(parts, F.lit(1)) == F.xxhash64(text).cast("string")), F.lit(False))


def parse_bodies(env: DataFrame) -> DataFrame:
    """Add ``parsed`` (the body as VARIANT, null when unusable), ``body_map`` (the body as
    ``map<string,variant>``, null unless a JSON object) and ``reason`` (dead-letter code)."""
    text = F.col("value").cast("string")
    utf8 = F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(True))
    staged = env.withColumn("_utf8", utf8).withColumn(
        "parsed", F.when(F.col("_utf8"), parse_strict(text)))
    reason = (
        F.when(~F.col("_utf8"), F.lit(INVALID_UTF8))
        .when(F.col("parsed").isNull(),
              F.when(~is_json(text), F.lit(INVALID_JSON))
              .when(text.rlike(r"^\s*\{"), F.lit(DUPLICATE_KEY))
              .otherwise(F.lit(NOT_OBJECT)))
        .when(F.col("body_map").isNull(), F.lit(NOT_OBJECT))
    )
    return (staged
            .withColumn("body_map", F.col("parsed").try_cast("map<string,variant>"))
            .withColumn("reason", reason)
            .drop("_utf8"))


def normalize_event_name(body: Column) -> Column:
    """Rename ``type`` to ``eventname`` when the ``eventname`` key is absent."""
    return F.when(
        ~F.map_contains_key(body, "eventname") & F.map_contains_key(body, "type"),
        F.transform_keys(body, lambda k, v: F.when(k == "type", F.lit("eventname")).otherwise(k)),
    ).otherwise(body)


def coerce_int_fields(body: Column, fields=INTEGER_KEYS) -> Column:
    """Read the listed keys as integers (see ``json_integer``); other keys are untouched."""
    names = list(fields)
    return F.transform_values(
        body, lambda k, v: F.when(k.isin(names), json_integer(v).cast("variant")).otherwise(v))


def strip_token(body: Column) -> Column:
    """Drop the webhook ``token`` key; every other key stays."""
    return F.map_filter(body, lambda k, v: k != F.lit("token"))


def clean_body(body: Column, fields=INTEGER_KEYS) -> Column:
    """Relay cleaning of one parsed object: rename, or coerce ids; then strip the token."""
    renames = ~F.map_contains_key(body, "eventname") & F.map_contains_key(body, "type")
    renamed = F.transform_keys(
        body, lambda k, v: F.when(k == "type", F.lit("eventname")).otherwise(k))
    cleaned = F.when(renames, renamed).otherwise(coerce_int_fields(body, fields))
    return strip_token(cleaned)


def route_of(event_name: Column, routes: dict | None = None) -> Column:
    """Route for an event name; null when the name has no route."""
    routes = routes or DEFAULT_ROUTES
    pairs = [F.lit(x) for kv in routes.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), event_name)


def may_take(route: str) -> Column:
    """Whether a message can be on ``route``, told by a search of its text that is far cheaper
    than parsing it.

    A JSON text holds its event name letter by letter, with backslashes doubled, unless it writes
    some of the characters, which are all ASCII, as ``\\u00..``.  Any text can be on the error route.
    """
    if route == ERROR_ROUTE:
        return F.lit(True)
    names = [json.dumps(name)[1:-1] for name, taken in DEFAULT_ROUTES.items() if taken == route]
    found = F.lit(False)
    for part in (*names, "\\u00"):
        found |= F.contains(F.col("value").cast("string"), F.lit(part))
    return found


def clean_messages(env: DataFrame, routes: dict | None = None) -> DataFrame:
    """The relay with its working columns.

    Returns the envelope columns plus ``route``, ``reason``, ``cleaned`` (the cleaned
    object as ``map<string,variant>``, null for dead letters) and ``eventname``.
    """
    staged = parse_bodies(env)
    staged = staged.withColumn(
        "cleaned", F.when(F.col("reason").isNull(), clean_body(F.col("body_map"))))
    staged = staged.withColumn(
        "eventname", F.try_variant_get(F.try_element_at(F.col("cleaned"), F.lit("eventname")),
                                       "$", "string"))
    matched = route_of(F.col("eventname"), routes)
    staged = (staged
              .withColumn("route", F.when(F.col("reason").isNull(),
                                          F.coalesce(matched, F.lit(ERROR_ROUTE)))
                          .otherwise(F.lit(ERROR_ROUTE)))
              .withColumn("reason", F.when(F.col("reason").isNull() & matched.isNull(),
                                           F.lit(UNROUTED)).otherwise(F.col("reason")))
              .drop("parsed", "body_map"))
    return evaluate_once(staged, ["route", "reason", "cleaned", "eventname"])


def relay_events(env: DataFrame, routes: dict | None = None) -> DataFrame:
    """Cleaned, routed feed: ``partition, offset, route, reason, body, original``.

    ``body`` is the cleaned object as JSON text (null for dead letters); ``original`` keeps
    the input bytes of every error-route row.
    """
    return clean_messages(env, routes).select(
        "partition", "offset", "route", "reason",
        F.to_json(F.col("cleaned")).alias("body"),
        F.when(F.col("route") == ERROR_ROUTE, F.col("value")).alias("original"),
    )


def replay_errors(errors: DataFrame, routes: dict) -> DataFrame:
    """Relay published error records again, from their original bytes, with other ``routes``.

    ``errors`` are rows of ``relay_events`` on the error route.  Returns their columns with
    ``old_reason``, the reason they had before.
    """
    env = errors.select("partition", "offset", F.col("reason").alias("old_reason"),
                        F.col("original").alias("value"))
    return clean_messages(env, routes).select(
        "partition", "offset", "old_reason", "route", "reason",
        F.to_json(F.col("cleaned")).alias("body"),
        F.when(F.col("route") == ERROR_ROUTE, F.col("value")).alias("original"))


def filter_by_token(env: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Admit LMS webhook bodies carrying the shared secret; payment bodies pass untouched.

    A body passes when it is a UTF-8 JSON object and either has ``type`` without
    ``eventname`` (a payment, which carries no token) or its ``token`` is a JSON string
    exactly equal to ``token``.  Objects repeating a key are judged on their text.
    """
    text = F.col("value").cast("string")
    whole = is_json(text) & text.rlike(r"^\s*\{")
    keys = F.when(whole, F.json_object_keys(text))
    parsed = parse_strict(text)
    token_value = F.coalesce(
        json_string(F.try_variant_get(parsed, "$.token", "variant")),
        F.when(parsed.isNull(), F.get_json_object(text, "$.token")),
    )
    is_payment = F.array_contains(keys, "type") & ~F.array_contains(keys, "eventname")
    keep = (F.coalesce(F.is_valid_utf8(F.col("value")), F.lit(False))
            & keys.isNotNull()
            & (is_payment | F.coalesce(token_value == F.lit(token), F.lit(False))))
    return env.filter(keep).select(*ENVELOPE_COLUMNS)
