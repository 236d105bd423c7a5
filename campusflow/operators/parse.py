"""Parsing routed events into typed records.

The inputs are rows of ``relay.clean_messages`` (the cleaned body as
``map<string,variant>`` in ``cleaned``), so each body is parsed from text only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow import schemas
from campusflow.functions.json_values import (
    MAX_EPOCH_SECONDS, is_json_object, json_epoch_seconds, json_flag, json_number, json_string, json_text)
from campusflow.functions.plan import in_short_methods
from campusflow.operators.relay import LMS_ROUTE, PAYMENT_ROUTE

_LMS_STRINGS = ("eventname", "component", "action", "target", "objecttable", "crud")
_LMS_INTEGERS = ("objectid", "edulevel", "contextid", "contextlevel", "contextinstanceid",
                 "userid", "courseid", "relateduserid")


def field(name: str) -> Column:
    """A top-level value of the cleaned body (null when the key is absent)."""
    return F.try_element_at(F.col("cleaned"), F.lit(name))


def _cleaned_integer(name: str) -> Column:
    # The relay already turned these keys into integers (or null).
    return F.try_variant_get(field(name), "$", "bigint")


def _other(v: Column) -> Column:
    return F.when(is_json_object(v), F.struct(
        json_string(F.try_variant_get(v, "$.username", "variant")).alias("username"),
        json_string(F.try_variant_get(v, "$.sessionid", "variant")).alias("sessionid"),
    ))


# A message of the feed is known by these.
POSITION = ("partition", "offset")


def lms_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("route") == LMS_ROUTE)


def payment_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("route") == PAYMENT_ROUTE)


def parse_lms_events(cleaned: DataFrame, keys: tuple = POSITION) -> DataFrame:
    """The typed 19-field LMS record after the columns ``keys`` of the feed.

    Strings are kept as sent (a non-string value is null), ids are the relay's integers,
    ``anonymous`` accepts 0/1 and false/true, ``other`` keeps ``username`` and
    ``sessionid``, and ``timecreated`` is a JSON number of epoch seconds.
    """
    cols = [F.col(k) for k in keys]
    for name in ("eventname", "component", "action", "target", "objecttable"):
        cols.append(json_string(field(name)).alias(name))
    cols.append(_cleaned_integer("objectid").alias("objectid"))
    cols.append(json_string(field("crud")).alias("crud"))
    for name in ("edulevel", "contextid", "contextlevel", "contextinstanceid", "userid",
                 "courseid", "relateduserid"):
        cols.append(_cleaned_integer(name).alias(name))
    cols += [
        json_flag(field("anonymous")).alias("anonymous"),
        _other(field("other")).alias("other"),
        in_short_methods(json_epoch_seconds(field("timecreated"))).alias("timecreated"),
        json_string(field("host")).alias("host"),
        json_string(field("extra")).alias("extra"),
    ]
    return lms_rows(cleaned).select(*cols)


def _live_lms_fields() -> list[Column]:
    return [json_string(field("eventname")).alias("eventname"),
            json_string(field("action")).alias("action"),
            _cleaned_integer("userid").alias("userid"),
            _cleaned_integer("courseid").alias("courseid"),
            _cleaned_integer("objectid").alias("objectid"),
            json_epoch_seconds(field("timecreated")).alias("timecreated")]


def parse_lms_stream(cleaned: DataFrame) -> DataFrame:
    """Narrow LMS parse for the live jobs: name, action, ids, time and position."""
    return lms_rows(cleaned).select("partition", "offset", *_live_lms_fields())


def rename_nested_field(struct_col: Column, name: str, new_name: str) -> Column:
    """Rename one field of a struct; the renamed field moves to the end."""
    return struct_col.withField(new_name, struct_col.getField(name)).dropFields(name)


def parse_payment_events(cleaned: DataFrame, keys: tuple = POSITION) -> DataFrame:
    """The full nested payment record after the columns ``keys`` of the feed.

    Parsed with the declared wire schema; the top-level ``created`` becomes a UTC
    timestamp (the charge's own ``created`` stays epoch seconds), ``eventname`` is the
    relay's (the renamed ``type``), and ``data.object.order`` is renamed ``_order``.
    """
    wire = F.from_json(F.col("value").cast("string"), schemas.PAYMENT_WIRE)
    parsed = payment_rows(cleaned).select(
        *keys, "eventname", wire.alias("w"))
    charge = rename_nested_field(F.col("w.data.object"), "order", "_order")
    return parsed.select(
        *keys,
        F.col("w.id").alias("id"),
        F.col("w.object").alias("object"),
        F.col("w.api_version").alias("api_version"),
        F.when(F.abs(F.col("w.created")) <= MAX_EPOCH_SECONDS,
               F.timestamp_seconds(F.col("w.created"))).alias("created"),
        F.struct(charge.alias("object")).alias("data"),
        F.col("w.livemode").alias("livemode"),
        F.col("w.pending_webhooks").alias("pending_webhooks"),
        F.col("w.request").alias("request"),
        F.coalesce(F.col("w.type"), F.col("eventname")).alias("type"),
        F.col("eventname"),
    )


def _live_payment_fields() -> list[Column]:
    data = field("data")
    return [json_string(field("id")).alias("id"),
            F.col("eventname"),
            json_epoch_seconds(field("created")).alias("created"),
            (json_number(F.try_variant_get(data, "$.object.amount", "variant")) / 100).alias("amount"),
            json_text(F.try_variant_get(data, "$.object.currency", "variant")).alias("currency"),
            json_text(F.try_variant_get(data, "$.object.metadata.userid", "variant")).alias("userid"),
            json_text(F.try_variant_get(data, "$.object.metadata.itemid", "variant")).alias("itemid")]


def parse_payment_stream(cleaned: DataFrame) -> DataFrame:
    """Narrow payment parse for the live jobs.

    ``amount`` is the charge amount in major units (minor units / 100), null unless a
    JSON number; buyer ``userid`` and item ``itemid`` stay text exactly as sent.
    """
    return payment_rows(cleaned).select("partition", "offset", *_live_payment_fields())


def parse_live_events(cleaned: DataFrame) -> DataFrame:
    """Both narrow parses in one pass: ``partition, offset, feed`` and the fields of the row's
    own feed in the struct ``lms`` or ``payment``."""
    lms, payment = F.struct(*_live_lms_fields()), F.struct(*_live_payment_fields())
    return cleaned.filter(F.col("route").isin(LMS_ROUTE, PAYMENT_ROUTE)).select(
        "partition", "offset", F.col("route").alias("feed"),
        F.when(F.col("route") == LMS_ROUTE, lms).alias(LMS_ROUTE),
        F.when(F.col("route") == PAYMENT_ROUTE, payment).alias(PAYMENT_ROUTE))
