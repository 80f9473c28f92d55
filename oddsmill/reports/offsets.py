"""Topic offset reports: consumer lag, missing offsets and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
)

from oddsmill.operators.ordered import get_block_id, with_running_aggregate
from oddsmill.operators.ranking import latest_per_key
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage
from oddsmill.sources.topic import PARTITION_KEY

# Offsets are packed into 64-bit bitmap words, one bit per offset.
WORD_BITS = 6


def latest_logged_offsets(offset_log: DataFrame) -> DataFrame:
    """Return each group's latest offset per partition, which may not be its highest after a rewind."""
    offsets = offset_log.dropna(
        subset=["consumer_group", "partition_id", "msg_offset"]
    ).withColumns({"saved_offset": col("msg_offset"), "saved_at": col("logged_at")})
    keys = ["consumer_group", *PARTITION_KEY]
    return latest_per_key(
        offsets, keys, ["logged_at", "metric_id"], ["saved_offset", "saved_at"]
    )


def consumer_lag(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the offset lag and pending message count per consumer group and partition.

    Joining every group to its pending messages would multiply the topic by the number of groups.
    Instead, offsets are packed into bitmap words, which deduplicates them and shrinks the
    shuffle 64-fold. All groups then share a single running count over the words.
    """
    saved_offsets = stage(
        latest_logged_offsets(offset_log).withColumn("word", _word("saved_offset"))
    )
    bitmap_lookup = Lookup(
        _logged_offset_bitmaps(saved_offsets, messages), *PARTITION_KEY, "word"
    )
    pending_bits = col("bits").bitwiseAND(_shift_to_offset(-2, "saved_offset"))
    lag = col("head_offset") - least("head_offset", "saved_offset")
    return bitmap_lookup.attach(saved_offsets, spread_by="consumer_group").select(
        "consumer_group",
        *PARTITION_KEY,
        "saved_offset",
        "saved_at",
        "head_offset",
        lag.alias("offset_lag"),
        (col("in_later_words") + bit_count(pending_bits)).alias("pending_messages"),
    )


def _logged_offset_bitmaps(saved_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the bitmap words of saved offsets, with later words' message count and the head offset."""
    message_bits = messages.select(
        *PARTITION_KEY,
        _word("msg_offset").alias("word"),
        _shift_to_offset(1, "msg_offset").alias("bits"),
        lit(False).alias("is_noted"),
    )
    markers = saved_offsets.select(
        *PARTITION_KEY, "word", lit(0).alias("bits"), lit(True).alias("is_noted")
    )
    bitmaps = (
        message_bits.unionByName(markers)
        .groupBy(*PARTITION_KEY, "word")
        .agg(bit_or("bits").alias("bits"), bool_or("is_noted").alias("is_noted"))
        .withColumn("block", get_block_id("word"))
    )
    running_counts = with_running_aggregate(
        bitmaps, PARTITION_KEY, ["word"], bit_count("bits").cast("bigint")
    )
    remaining_count = (col("overall") - col("running")).alias("in_later_words")
    head_offsets = messages.groupBy(*PARTITION_KEY).agg(
        F.max("msg_offset").alias("head_offset")
    )
    return (
        running_counts.filter("is_noted")
        .select(*PARTITION_KEY, "word", "bits", remaining_count)
        .join(head_offsets, list(PARTITION_KEY), "left")
    )


def _word(offset_col: str) -> Column:
    return shiftright(offset_col, WORD_BITS)


def _shift_to_offset(mask: int, offset_col: str) -> Column:
    """Shift a 64-bit mask left to the offset's bit position within its word."""
    bit_index = col(offset_col).bitwiseAND((1 << WORD_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(mask).cast("bigint"), bit_index)


def offset_audit(messages: DataFrame) -> DataFrame:
    """Count redeliveries, offset gaps and out-of-order messages per partition.

    A skewed partition can hold most of the topic, so adjacent offsets are compared within blocks.
    Block boundaries are then checked the same way, treating each block as one offset range.
    """
    deduplicated = messages.groupBy(*PARTITION_KEY, "msg_offset").agg(
        count("*").alias("deliveries"), F.min("sent_at").alias("sent_at")
    )
    ranges = deduplicated.select(
        *PARTITION_KEY,
        get_block_id("msg_offset").alias("block"),
        "deliveries",
        lit(1).alias("messages"),
        *(col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("sent_at").alias(name) for name in ("first_sent_at", "last_sent_at")),
        *(lit(0).alias(name) for name in ("gaps", "longest_gap", "out_of_order")),
    )
    partition_stats = _merge_offset_ranges(
        _merge_offset_ranges(ranges, *PARTITION_KEY, "block"), *PARTITION_KEY
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return partition_stats.select(
        *PARTITION_KEY,
        "deliveries",
        "messages",
        (col("deliveries") - col("messages")).alias("redeliveries"),
        "first_offset",
        "last_offset",
        "gaps",
        (expected_count - col("messages")).alias("missing_offsets"),
        "longest_gap",
        "out_of_order",
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's offset ranges, checking boundaries for gaps and out-of-order messages."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundaries = ranges.withColumns(
        {
            "skipped": col("first_offset")
            - F.lag("last_offset").over(offset_window)
            - 1,
            "goes_back": col("first_sent_at")
            < F.lag("last_sent_at").over(offset_window),
        }
    )
    return boundaries.groupBy(*keys).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("messages").alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_sent_at", "first_offset").alias("first_sent_at"),
        max_by("last_sent_at", "last_offset").alias("last_sent_at"),
        (F.sum("gaps") + count_if(col("skipped") > 0)).alias("gaps"),
        greatest(F.max("longest_gap"), F.max("skipped")).alias("longest_gap"),
        (F.sum("out_of_order") + count_if("goes_back")).alias("out_of_order"),
    )
