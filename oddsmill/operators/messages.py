"""Decode topic messages. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    octet_length,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from oddsmill import schemas
from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.functions.values import unquoted_number
from oddsmill.operators.parsing import field, is_object, with_fields, with_parsed_json

REJECT_REASON_MESSAGES = {
    "empty_payload": "the message has no payload",
    "not_an_object": "the payload is JSON, but not an object",
    "malformed_json": "the payload is not well-formed UTF-8 JSON",
}


def payload_text() -> Column:
    """Return the payload as a string, or NULL if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def decode_documents(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Decode messages into raw documents, preserving the original text.

    A message that is not a JSON object has a null ``doc``. It keeps its ``payload`` and gets a
    ``reason``, one of the keys of ``REJECT_REASON_MESSAGES``.
    """
    objects = with_fields(messages, payload_text())
    parsed = with_parsed_json(objects, "other", when(~is_object(), payload_text()))
    reason = (
        when(is_object(), None)
        .when(coalesce(octet_length("payload"), lit(0)) == 0, "empty_payload")
        .when(col("other").isNotNull(), "not_an_object")
        .otherwise("malformed_json")
    )
    decoded_columns = {
        "landed_at": timestamp_ntz_literal(as_of),
        "doc": when(is_object(), col("payload").cast("string")),
        "payload": when(~is_object(), col("payload")),
        "reason": reason,
    }
    return parsed.withColumns(decoded_columns).drop("fields", "other")


def decode_typed(
    messages: DataFrame,
    schema: StructType = schemas.TYPED_STREAM,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Decode each message into a typed row, preceded by the message columns listed in ``keep``.

    Double columns accept only JSON numbers; other columns accept any value as text. The decoded
    columns of an unreadable message are all null.
    """
    double_columns = [
        column.name for column in schema if isinstance(column.dataType, DoubleType)
    ]
    columns = (
        (unquoted_number(field(name)) if name in double_columns else field(name)).alias(
            name
        )
        for name in schema.names
    )
    parsed = with_fields(
        messages, payload_text(), variants=double_columns, texts=schema.names
    )
    return parsed.select(*keep, *columns)


def message_errors(rejected: DataFrame, as_of: datetime) -> DataFrame:
    """Build error records for the messages rejected by ``decode_documents``."""
    reason_map = create_map(
        *(lit(text) for pair in REJECT_REASON_MESSAGES.items() for text in pair)
    )
    size = coalesce(octet_length("payload"), lit(0)).alias("payload_bytes")
    return rejected.select(
        timestamp_ntz_literal(as_of).alias("logged_at"),
        lit("consumer").alias("source_stage"),
        col("reason").alias("error_type"),
        reason_map[col("reason")].alias("error_message"),
        to_json(struct(*schemas.POSITION_COLUMNS, size)).alias("context_json"),
    )
