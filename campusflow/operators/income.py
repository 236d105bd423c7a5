"""Net income: what charges brought in, less what was refunded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.functions.json_values import (
    is_json_number, json_epoch_seconds, json_text, variant_type)
from campusflow.functions.time import utc_date
from campusflow.operators.facts import digits_to_long
from campusflow.operators.relay import CHARGE_SUCCEEDED

CHARGE_REFUNDED = "charge.refunded"


def _minor_units(v: Column) -> Column:
    return F.coalesce(F.when(is_json_number(v), F.try_variant_get(v, "$", "bigint")), F.lit(0))


def paid_charges(cleaned: DataFrame) -> DataFrame:
    """One row per paid charge: ``item_id, year_month, currency, captured, refunded``.

    ``cleaned`` is the relay's output; refunds are read from its error route.  Every event of a
    charge repeats the totals so far, so the greatest ones are final, whatever was re-sent.  What
    the charge was for comes from its first event.  A charge without any id is its event.
    """
    body = F.col("cleaned")
    data = F.try_element_at(body, F.lit("data"))

    def value(path: str) -> Column:
        return F.try_variant_get(data, f"$.object.{path}", "variant")

    kind = F.coalesce("eventname", json_text(F.try_element_at(body, F.lit("type"))))
    paid = (variant_type(value("paid")) == "BOOLEAN") & F.try_variant_get(data, "$.object.paid", "boolean")
    place = F.struct("partition", "offset")
    charge, event = json_text(value("id")), json_text(F.try_element_at(body, F.lit("id")))
    events = cleaned.where(kind.isin(CHARGE_SUCCEEDED, CHARGE_REFUNDED) & paid).select(
        charge.alias("charge"), F.when(charge.isNull(), event).alias("event"),
        F.when(charge.isNull() & event.isNull(), place).alias("own"),
        _minor_units(value("amount_captured")).alias("captured"),
        _minor_units(value("amount_refunded")).alias("refunded"),
        F.struct("partition", "offset",
                 digits_to_long(json_text(value("metadata.itemid"))).alias("item_id"),
                 F.date_format(utc_date(json_epoch_seconds(value("created"))), "yyyy-MM").alias("year_month"),
                 json_text(value("currency")).alias("currency")).alias("first"))
    return (events.groupBy("charge", "event", "own")
            .agg(F.max("captured").alias("captured"), F.max("refunded").alias("refunded"),
                 F.min("first").alias("first"))
            .select("first.item_id", "first.year_month", "first.currency", "captured", "refunded"))


def course_income(charges: DataFrame, enrol: DataFrame) -> DataFrame:
    """Charges and their amounts in minor units per course, month and currency.

    ``enrol`` maps each enrolment method (``id``), the item a charge pays for, to its
    ``courseid``.  Charges are added up by item before they meet it.
    """
    items = charges.groupBy("item_id", "year_month", "currency").agg(
        F.count("*").alias("charges"), F.sum("captured").alias("captured"), F.sum("refunded").alias("refunded"))
    courses = enrol.select(F.col("id").alias("item_id"), F.col("courseid").alias("course_id"))
    return (items.join(courses, "item_id", "left").groupBy("course_id", "year_month", "currency")
            .agg(*(F.sum(x).alias(x) for x in ("charges", "captured", "refunded")))
            .withColumn("net", F.col("captured") - F.col("refunded")))
