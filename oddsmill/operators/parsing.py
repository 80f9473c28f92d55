"""Strict JSON parsing of text columns, once per row.

Spark's parsers stop after the first value, so they accept ``{"a": 1} and then junk``. To detect
trailing content, the text is wrapped in an array that ends with a sentinel marker. It is well
formed only if the marker is parsed as the second and last element. The marker is random, so the
input cannot spoof it.

Values are read as variants or as text. A variant preserves type and precision, and distinguishes
null from missing. Text holds strings unchanged and other values as JSON, and is several times
cheaper to use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    ltrim,
    when,
)

_END_MARKER = f"end_{token_hex(8)}"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_parsed_json(
    rows: DataFrame, name: str, text: Column, cast_to: str = "variant"
) -> DataFrame:
    """Parse ``text`` into column ``name`` and cast it to ``cast_to``; NULL if either step fails."""
    return _parse_json(
        rows,
        name,
        text,
        kind="variant",
        marker=f'"{_END_MARKER}"',
        is_marker=lambda last: last.try_cast("string") == _END_MARKER,
        convert=lambda value: value.try_cast(cast_to),
    )


def with_entries(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``entries``, a map of all top-level keys to variants; NULL for non-object input."""
    return with_parsed_json(rows, "entries", text, cast_to="map<string,variant>")


def with_fields(
    rows: DataFrame,
    text: Column,
    *,
    variants: Iterable[str] = (),
    texts: Iterable[str] = (),
) -> DataFrame:
    """Add ``fields``, a struct of the given top-level keys, matched case-sensitively.

    The struct is NULL unless the text is a well-formed JSON object. Other keys are validated but
    not materialized, so this costs half as much as ``with_entries``. A key listed in both
    ``variants`` and ``texts`` is read as a variant.
    """
    field_types = dict.fromkeys([*texts, _END_MARKER], "string") | dict.fromkeys(
        variants, "variant"
    )
    fields_ddl = ", ".join(f"`{key}` {kind}" for key, kind in field_types.items())
    return _parse_json(
        rows,
        "fields",
        text,
        kind=f"struct<{fields_ddl}>",
        marker=f'{{"{_END_MARKER}": ""}}',
        is_marker=lambda last: last[_END_MARKER].isNotNull(),
    )


def field(key: str) -> Column:
    """Return the value that ``with_fields`` parsed for ``key``."""
    return col(f"fields.`{key}`")


def is_object() -> Column:
    """Return true where ``with_fields`` parsed a well-formed JSON object."""
    return col("fields").isNotNull()


def with_string_array(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the string array ``name``; NULL unless it is a well-formed JSON array."""
    return _parse_json(
        rows,
        name,
        text,
        kind="array<string>",
        marker=f'["{_END_MARKER}"]',
        is_marker=lambda last: get(last, 0) == _END_MARKER,
    )


def with_lenient_string_array(rows: DataFrame, name: str, text: Column) -> DataFrame:
    """Like ``with_string_array``, but accept double-encoded JSON and default to an empty array."""
    is_quoted = ltrim(text, lit(" \t\r\n")).startswith('"')
    unquoted = _parse_json(
        rows,
        name,
        when(is_quoted, text),
        kind="string",
        marker=f'"{_END_MARKER}"',
        is_marker=lambda last: last == _END_MARKER,
    )
    parsed = with_string_array(
        unquoted, name, when(is_quoted, col(name)).otherwise(text)
    )
    return parsed.withColumn(name, coalesce(name, array()))


def _parse_json(
    rows: DataFrame,
    name: str,
    text: Column,
    kind: str,
    marker: str,
    is_marker: Callable[[Column], Column],
    convert: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    wrapped = concat(lit('{"items":['), text, lit(f",{marker}]}}"))
    parsed = from_json(wrapped, f"items array<{kind}>, damaged string", _STRICT_OPTIONS)
    items = col(f"{name}.items")
    ends_in_marker = (array_size(items) == 2) & is_marker(get(items, 1))
    is_well_formed = col(f"{name}.damaged").isNull() & ends_in_marker
    value = when(is_well_formed, convert(get(items, 0)))
    # The explode generator blocks predicate pushdown. Without it, Catalyst would inline the parse
    # into every downstream predicate that references the column.
    return rows.withColumn(name, parsed).withColumn(name, explode(array(value)))
