"""Conversions for JSON values stored in variant columns.

A variant distinguishes three states that the jobs treat differently: a missing key is SQL
NULL, an explicit ``null`` is a variant null, and ``""`` is a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import DataType, IntegralType

# JSON representations of the values treated as falsy.
FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Decimal notation only: Spark's casts alone would also accept NaN, Infinity, 1d and 0x1p3.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\s*$"

JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")


def as_text(value: Column) -> Column:
    """Return strings unchanged and other values as JSON text; NULL if missing or null."""
    return value.try_cast("string")


def default_if_missing(value: Column, default: str = "") -> Column:
    """Like ``as_text``, but return ``default`` for a missing key. An explicit null stays NULL."""
    return when(value.isNull(), default).otherwise(as_text(value))


def is_truthy(value: Column) -> Column:
    """Return true unless the value is missing, null, false, zero, ``""``, ``[]`` or ``{}``."""
    return coalesce(~to_json(value).isin(*FALSY), lit(False))


def first_truthy(preferred: Column, fallback: Column) -> Column:
    """Return ``preferred`` if it is truthy, otherwise ``fallback``, cast to a string."""
    return as_text(when(is_truthy(preferred), preferred).otherwise(fallback))


def json_or_null(value: Column) -> Column:
    """Serialize a truthy value to JSON, else NULL. Strings stay quoted even if they contain JSON."""
    return when(is_truthy(value), to_json(value))


def is_lacking(value: Column) -> Column:
    """Return true if missing, ``""`` or an array containing ``""``; false for an explicit null."""
    has_empty_string = array_contains(value.try_cast("array<string>"), "")
    return (
        value.isNull()
        | as_text(value).eqNullSafe("")
        | has_empty_string.eqNullSafe(True)
    )


def json_type(value: Column) -> Column:
    """Return the value's type name from ``JSON_TYPES``, or NULL if it is missing."""
    type_prefix = substring(schema_of_variant(value), 1, 2)
    type_by_prefix = {
        "AR": "array",
        "BO": "boolean",
        "VO": "null",
        "BI": "number",
        "DE": "number",
        "DO": "number",
        "OB": "object",
        "ST": "string",
    }
    return create_map(*(lit(text) for pair in type_by_prefix.items() for text in pair))[
        type_prefix
    ]


def unquoted_number(value: Column) -> Column:
    """Cast a JSON number to a double; NULL for anything else, including quoted numbers."""
    return when(json_type(value) == "number", value.try_cast("double"))


def coerce_numeric(value: Column, data_type: DataType) -> Column:
    """Cast a number or numeric string to ``data_type``, rounding half away from zero.

    Returns NULL if the value is missing, null, non-numeric or out of range. Casting from text
    avoids floating-point error: 1.005 rounds to 1.01, whereas its nearest double rounds to 1.00.
    """
    text = as_text(value)
    number = when(text.rlike(NUMBER_PATTERN), text)
    if isinstance(data_type, IntegralType):
        number = number.try_cast("decimal(20,0)")
    return number.try_cast(data_type)
