"""Change detection between incoming documents and the typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from oddsmill.functions.values import json_type
from oddsmill.operators.loading import REFRESHED_COLUMNS, flatten_events
from oddsmill.operators.parsing import is_object, with_parsed_json


def sync_plan(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Return an ``action`` per ``doc_id``, listing the refreshable columns that changed."""
    incoming = flatten_events(docs, *REFRESHED_COLUMNS)
    new = incoming.select(
        "doc_id", _comparison_struct().alias("new"), is_object().alias("readable")
    )
    joined = new.join(
        stored.select("doc_id", _comparison_struct().alias("old")), "doc_id", "full"
    )

    is_equal = {
        name: col("new")[name].eqNullSafe(col("old")[name])
        for name in REFRESHED_COLUMNS
    }
    # Prices are equal if they parse to the same value. Only those whose text differs are parsed.
    needs_parsing = (
        col("readable") & col("old").isNotNull() & ~is_equal["outcome_prices"]
    )
    for side in ("new", "old"):
        text = when(needs_parsing, col(side)["outcome_prices"])
        joined = with_parsed_json(joined, f"{side}_prices", text)
    is_equal["outcome_prices"] = _canonicalize_json("new_prices").eqNullSafe(
        _canonicalize_json("old_prices")
    )

    differing = array_compact(
        array(*(when(~is_equal[name], name) for name in sorted(is_equal)))
    )
    action = (
        when(col("new").isNull(), "stored_only")
        .when(~col("readable"), "unreadable")
        .when(col("old").isNull(), "new")
        .when(size("differing") > 0, "changed")
        .otherwise("unchanged")
    )
    changed_columns = when(col("action") == "changed", col("differing")).otherwise(
        array()
    )
    return (
        joined.withColumn("differing", differing)
        .withColumn("action", action)
        .select("doc_id", "action", changed_columns.alias("changed_columns"))
    )


def _comparison_struct() -> Column:
    """Build a struct of the refreshable columns, hashing descriptions to reduce shuffle size."""
    digest = sha2("description", 256).alias("description")
    return struct(
        digest, *(name for name in REFRESHED_COLUMNS if name != "description")
    )


def _canonicalize_json(variant: str) -> Column:
    """Serialize a variant to canonical JSON, so equal values match regardless of formatting."""

    def serialize_element(element: Column) -> Column:
        as_number = element.try_cast("double").cast("string")
        return when(json_type(element) == "number", as_number).otherwise(
            to_json(element)
        )

    elements = transform(col(variant).try_cast("array<variant>"), serialize_element)
    as_array = concat(lit("["), array_join(elements, ","), lit("]"))
    return coalesce(as_array, nullif(to_json(variant), lit("null")))
