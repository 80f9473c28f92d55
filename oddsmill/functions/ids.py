"""Identifiers for messages, documents and rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    spark_partition_id,
    xxhash64,
)

ROW_ID_STRIDE = 1 << 22

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33

_ORIGIN_ID_PATTERN = r"^page:(-?\d+):(\d+)$"


def origin_id() -> Column:
    """Build a feed item id from ``page_id`` and ``item_index``; NULL if either is NULL."""
    return concat(lit("page:"), col("page_id"), lit(":"), col("item_index"))


def parse_origin_id(id_col: str) -> list[Column]:
    """Extract ``page_id`` and ``item_index`` from an id built by ``origin_id``."""
    return [
        regexp_extract(id_col, _ORIGIN_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_id"),
        regexp_extract(id_col, _ORIGIN_ID_PATTERN, 2)
        .try_cast("int")
        .alias("item_index"),
    ]


def message_id() -> Column:
    """Build the id shared by a message and its document, at most 50 characters long.

    Uses the feed item id if the producer supplied one, otherwise the offset, partition and topic.
    A resent or redelivered message therefore keeps its id, while a refetch gets a new one.
    """
    offset_id = concat_ws(
        "-", F.hex("msg_offset"), F.hex("partition_id"), F.hex(xxhash64("topic"))
    )
    return coalesce(origin_id(), lower(offset_id))


def split_monotonic_id(monotonic_id: Column) -> tuple[Column, Column]:
    """Split a ``monotonically_increasing_id`` into its partition id and per-partition row number."""
    return shiftright(monotonic_id, _ROW_NUMBER_BITS), monotonic_id.bitwiseAND(
        (1 << _ROW_NUMBER_BITS) - 1
    )


def generate_row_id(after: int = 0) -> Column:
    """Generate a unique row id greater than ``after``, without a sort or a shuffle.

    Ids are interleaved across up to ``ROW_ID_STRIDE`` partitions, so the id range a load consumes
    depends on its largest partition rather than its partition count. Use it in the last step
    before a write.
    """
    _, row_number = split_monotonic_id(monotonically_increasing_id())
    return row_number * ROW_ID_STRIDE + spark_partition_id() + lit(after) + 1
