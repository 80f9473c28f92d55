"""Trace each event through the four stores to find where it stopped and measure its latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    get,
    lit,
    shiftright,
    when,
)

from oddsmill.functions.times import elapsed
from oddsmill.operators.messages import payload_text
from oddsmill.operators.pages import classify_pages, page_events
from oddsmill.operators.parsing import field, with_fields
from oddsmill.reports.offsets import WORD_BITS
from oddsmill.sources.topic import PARTITION_KEY

STORES = ("feed", "topic", "raw", "typed")


def event_flow(
    pages: DataFrame, messages: DataFrame, docs: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each slug's record counts across ``STORES``, furthest store reached and load latency.

    Refetches are counted, but redelivered messages are deduplicated. Malformed records and those
    without a slug are excluded. Latency is measured from an event's earliest upstream record to
    its first typed row. The stores are unioned rather than joined, so map-side aggregation
    prevents skew from events with very many records.
    """
    store_dfs = (
        _extract_slugs(
            page_events(classify_pages(pages)), col("element"), "fetched_at"
        ),
        _deduplicate_messages(messages),
        _extract_slugs(docs, col("doc"), "landed_at"),
        events.select(
            "slug", col("inserted_at").alias("seen_at"), lit(1).alias("records")
        ),
    )
    tagged_dfs = (
        df.withColumn("store", lit(index)) for index, df in enumerate(store_dfs)
    )
    store = col("store")
    is_typed = col("store") == STORES.index("typed")
    store_counts = (
        F.sum(when(store == index, col("records")).otherwise(0)).alias(f"in_{name}")
        for index, name in enumerate(STORES)
    )
    flows = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(col("slug") != "")
        .groupBy("slug")
        .agg(
            *store_counts,
            get(lit(list(STORES)), F.max(store)).alias("reached"),
            F.min(when(~is_typed, col("seen_at"))).alias("first_seen_at"),
            F.min(when(is_typed, col("seen_at"))).alias("first_loaded_at"),
        )
    )
    delay = elapsed(col("first_seen_at"), col("first_loaded_at"))
    return flows.withColumn("delay_seconds", delay)


def _extract_slugs(
    df: DataFrame, json_text: Column, timestamp_column: str, *extra_columns: str
) -> DataFrame:
    slug = field("slug").alias("slug")
    seen_at = col(timestamp_column).alias("seen_at")
    parsed = with_fields(df, json_text, texts=["slug"])
    return parsed.select(slug, seen_at, lit(1).alias("records"), *extra_columns)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Count distinct messages with offset bitmaps, which also pack a hot key into fewer rows."""
    deliveries = _extract_slugs(
        messages, payload_text(), "sent_at", *PARTITION_KEY, "msg_offset"
    )
    word_index = shiftright("msg_offset", WORD_BITS)
    bit_mask = expr(f"shiftleft(1L, int(msg_offset & {2**WORD_BITS - 1}))")
    bitmap_counts = deliveries.groupBy("slug", *PARTITION_KEY, word_index).agg(
        F.min("seen_at").alias("seen_at"), bit_count(bit_or(bit_mask)).alias("records")
    )
    return bitmap_counts.select("slug", "seen_at", "records")
