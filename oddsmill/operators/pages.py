"""Classify feed responses and extract their JSON array elements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from oddsmill.functions.ids import origin_id
from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.operators.parsing import with_string_array, with_parsed_json

MIN_HTTP_ERROR_STATUS = 400

# A number with eight digits on either side of the decimal point may exceed double precision.
_LONG_FRACTION_PATTERN = r"\.(\d{8}|(?<=\d{8}\.))"


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``outcome``, its ``elements`` as JSON text and their count, ``published``.

    The outcome is ``no_response``, ``http_error``, ``not_array`` or ``ok``. Only pages that are
    not ``ok`` keep their ``body``.
    """
    is_http_success = col("http_status") < MIN_HTTP_ERROR_STATUS
    is_ok = col("elements").isNotNull()
    return _with_elements(pages, when(is_http_success, col("body"))).withColumns(
        {
            "outcome": when(col("http_status").isNull(), "no_response")
            .when(~is_http_success, "http_error")
            .when(~is_ok, "not_array")
            .otherwise("ok"),
            "published": coalesce(array_size("elements"), lit(0)).cast("bigint"),
            "body": when(~is_ok, col("body")),
        }
    )


def _with_elements(pages: DataFrame, body: Column) -> DataFrame:
    """Parse ``elements`` as strings, using much slower variant parsing where that may be lossy."""
    parsed = with_string_array(pages, "elements", body)
    has_non_objects = exists(
        "elements", lambda text: text.isNull() | ~text.startswith("{")
    )
    # Once unquoted, a string that starts with a brace would be mistaken for an object.
    has_ambiguous_string = body.contains('"{') | body.contains('"\\u007')
    needs_reparse = col("elements").isNotNull() & (
        has_non_objects | has_ambiguous_string | body.rlike(_LONG_FRACTION_PATTERN)
    )
    reparsed = with_parsed_json(
        parsed, "exact", when(needs_reparse, body), cast_to="array<variant>"
    )
    serialized = transform("exact", lambda element: to_json(element))
    return reparsed.withColumn("elements", coalesce(serialized, "elements")).drop(
        "exact"
    )


def page_elements(classified_pages: DataFrame) -> DataFrame:
    """Explode ``ok`` pages into one row per ``element`` (any JSON type) with its ``item_index``."""
    return classified_pages.select(
        "page_id", "fetched_at", posexplode("elements").alias("item_index", "element")
    )


def page_events(classified_pages: DataFrame) -> DataFrame:
    """Return the page elements that are JSON objects."""
    return page_elements(classified_pages).filter(col("element").startswith("{"))


def as_messages(elements: DataFrame) -> DataFrame:
    """Convert elements to keyless UTF-8 messages for ``Topic.publish``."""
    return elements.select(
        "page_id",
        "item_index",
        col("fetched_at").alias("sent_at"),
        col("element").cast("binary").alias("payload"),
    )


def as_documents(events: DataFrame, as_of: datetime) -> DataFrame:
    """Convert events to raw documents, with ids distinct from copies ingested via the topic."""
    return events.select(
        concat(lit("direct:"), origin_id()).alias("doc_id"),
        timestamp_ntz_literal(as_of).alias("landed_at"),
        col("element").alias("doc"),
        "page_id",
        "item_index",
    )


def page_errors(classified_pages: DataFrame, as_of: datetime) -> DataFrame:
    """Build an error record for every page whose outcome is not ``ok``."""
    error_message = (
        when(col("outcome") == "no_response", "the feed did not answer")
        .when(col("outcome") == "not_array", "the body is not a well-formed JSON array")
        .otherwise(format_string("the feed answered with status %d", "http_status"))
    )
    return classified_pages.filter(col("outcome") != "ok").select(
        timestamp_ntz_literal(as_of).alias("logged_at"),
        lit("producer").alias("source_stage"),
        col("outcome").alias("error_type"),
        error_message.alias("error_message"),
        to_json(struct("page_id", "page_limit", "page_offset")).alias("context_json"),
    )
