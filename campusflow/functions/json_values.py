"""Typed reads of JSON values held as Spark ``VARIANT``.

Message bodies are parsed once with ``try_parse_json``; these helpers read single values
out of the parsed form with the strict typing the feed needs (a string field given a
number is null, an id given ``"5.7"`` is null, ...).  They are plain column expressions,
so they stay inside Spark's JVM execution.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant scalar types that count as a JSON number.
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"
# Largest epoch second that a timestamp holds (microseconds in 64 bits).
MAX_EPOCH_SECONDS = 9223372036854


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return variant_type(v) == F.lit("STRING")


def is_json_number(v: Column) -> Column:
    return variant_type(v).rlike(_NUMBER_TYPES)


def is_json_object(v: Column) -> Column:
    return variant_type(v).startswith("OBJECT")


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null (numbers are not turned into text)."""
    return F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """Any scalar as text (numbers as their digits); objects and arrays as JSON."""
    return F.try_variant_get(v, "$", "string")


def json_integer(v: Column) -> Column:
    """Read an id the way the relay cleans it.

    Numbers truncate toward zero, ``true``/``false`` give 1/0, strings of optionally
    signed digits parse; anything else (``""``, ``"null"``, ``"5.7"``, ``"abc"``, null,
    objects, out-of-range values) gives null.
    """
    text = F.try_variant_get(v, "$", "string")
    from_text = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    return F.when(is_json_string(v), from_text).otherwise(F.try_variant_get(v, "$", "bigint"))


def json_flag(v: Column) -> Column:
    """A 0/1 or false/true flag as boolean; any other value gives null."""
    t = variant_type(v)
    number = F.try_variant_get(v, "$", "double")
    return (
        F.when(t == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
        .when(t.rlike(_NUMBER_TYPES) & (number == 0), F.lit(False))
        .when(t.rlike(_NUMBER_TYPES) & (number == 1), F.lit(True))
    )


def json_epoch_seconds(v: Column) -> Column:
    """A JSON number of epoch seconds as a UTC timestamp; quoted or missing gives null."""
    seconds = F.try_variant_get(v, "$", "decimal(20,6)")
    return F.when(
        is_json_number(v) & (F.abs(seconds) <= MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def json_number(v: Column) -> Column:
    """A JSON number as double; strings, booleans and objects give null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))
