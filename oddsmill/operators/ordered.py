"""Ordered window calculations for groups too large to sort in one task.

A window partitioned by five stage names would use five tasks regardless of the log's size. These
functions split the ordered rows into blocks instead. Each block is aggregated, the few partial
aggregates are accumulated, and each block is then processed in its own task, starting from the
accumulated value of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    first,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from oddsmill.sources.scratch import stage

BLOCK_BITS = 16


def get_block_id(number: str | Column) -> Column:
    """Map integers that are distinct per group to blocks of at most 65,536 values."""
    return shiftright(number, BLOCK_BITS)


def sort_into_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """Sort globally by ``order`` and add a monotonically increasing ``place`` and its ``block``.

    End ``order`` with a unique column so that tied timestamps can be split across tasks. Partition
    boundaries are sampled, so the result is staged to keep it consistent across reads.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = stage(ordered.withColumn("place", monotonically_increasing_id()))
    return indexed.withColumn("block", get_block_id("place"))


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the cumulative (``running``) and whole-group (``overall``) aggregates of ``value``.

    ``rows`` needs a ``block`` column that is non-decreasing in ``order`` within each ``keys``
    group. ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``.
    """
    with_value = rows.withColumns({"_value": value, "_is_row": lit(True)})
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        with_value.groupBy(*keys, "block")
        .agg(agg_func("_value").alias("_own"))
        .select(
            *keys,
            "block",
            agg_func("_own").over(preceding_blocks).alias("_value"),
            agg_func("_own").over(all_blocks).alias("overall"),
            lit(False).alias("_is_row"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_value.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "running": agg_func("_value").over(running_window),
                "overall": first("overall").over(running_window),
            }
        )
        .filter("_is_row")
        .drop("_value", "_is_row")
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the lag of ``value`` within each ``keys`` group (NULL for the first row).

    ``rows`` must come from ``sort_into_blocks``, with ``keys`` as the leading sort columns.
    """
    with_value = rows.withColumn("_value", value)
    last_values = with_value.groupBy(*keys, "block").agg(
        max_by("_value", "place").alias("_last")
    )
    previous_block_value = lag("_last").over(Window.partitionBy(*keys).orderBy("block"))
    seed_rows = last_values.select(*keys, "block", previous_block_value.alias("_value"))
    block_window = Window.partitionBy(*keys, "block").orderBy(asc_nulls_first("place"))
    return (
        with_value.unionByName(
            seed_rows.filter(col("_value").isNotNull()), allowMissingColumns=True
        )
        .withColumn("previous", lag("_value").over(block_window))
        .filter(col("place").isNotNull())
        .drop("_value")
    )


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Sort by ``order`` and prepend a 1-based row number, ``rank``."""
    ranked = with_running_aggregate(
        sort_into_blocks(rows, *order), [], ["place"], lit(1)
    )
    return ranked.select(
        col("running").cast("int").alias("rank"), *rows.columns
    ).orderBy(*order)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its timestamp.

    Each order names a timestamp column and a unique id column. Ties between right rows resolve to
    the highest id. The right row is added as the struct ``match``, which is NULL if none exists.
    """

    def sort_columns(order: tuple[str, str], side: int) -> dict[str, Column]:
        return {"_time": col(order[0]), "_side": lit(side), "_id": col(order[1])}

    value_columns = [
        name for name in right.columns if name not in (*keys, *right_order)
    ]
    candidates = right.withColumns(sort_columns(right_order, 0)).select(
        *keys,
        "_time",
        "_side",
        "_id",
        struct(*right_order, *value_columns).alias("_candidate"),
    )
    probes = left.withColumns(sort_columns(left_order, 1))
    merged = probes.unionByName(candidates, allowMissingColumns=True)
    timeline = sort_into_blocks(merged, *keys, "_time", "_side", "_id")
    filled = with_running_aggregate(timeline, keys, ["place"], col("_candidate"), F.max)
    return filled.filter(col("_side") == 1).select(
        *left.columns, col("running").alias("match")
    )


def order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the exact values of an integer column at the given 1-based ranks in each group.

    ``ranks`` maps an output column to a function of the group's size; a fractional rank rounds
    up. Spark's own ``percentile`` would hold a group's distinct values in one task's memory.
    """
    histogram = (
        rows.groupBy(*keys, value).count().withColumn("block", get_block_id(value))
    )
    cumulative = with_running_aggregate(histogram, keys, [value], col("count"))
    return cumulative.groupBy(*keys).agg(
        *(
            F.min(when(col("running") >= rank(col("overall")), col(value))).alias(name)
            for name, rank in ranks.items()
        )
    )
