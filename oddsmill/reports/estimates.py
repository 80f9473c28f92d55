"""Approximate metrics from mergeable sketches, which keep shuffles small at any input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
)

from oddsmill.functions.metrics import presence_flag
from oddsmill.operators.identity import with_event_id
from oddsmill.operators.messages import payload_text

# Each task builds a sketch per grouping key. Sketches are merged in two stages, first in groups of
# this many tasks, so that no single task has to merge all the sketches of a large table.
TASKS_PER_SQUAD = 256

# With 2**14 retained hashes, counts are exact up to 16,384 events and within about 0.8% above that.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# KLL sketch size that keeps the normalized rank error within about 0.1%.
QUANTILE_SKETCH_SIZE = 4_000

# Below this, a volume with four decimal places round-trips through a double without precision loss.
EXACT_AS_DOUBLE = 10**11

# Tracking this many IDs keeps the error of each count within 0.04% of total deliveries.
TRACKED_IDS = 10_000


def _with_sketch_group(rows: DataFrame, *columns: str) -> DataFrame:
    sketch_group = floor(spark_partition_id() / TASKS_PER_SQUAD)
    return rows.select(*columns, sketch_group.alias("squad"))


def distinct_events(events: DataFrame, days: int = 7) -> DataFrame:
    """Count rows and estimate daily and rolling distinct slug counts per insertion date.

    A theta sketch depends only on the set of slugs, so refetches and row order do not affect it.
    The rolling count merges the daily sketches instead of rescanning the rows.
    """
    valid_events = events.filter(presence_flag("slug") & col("inserted_at").isNotNull())
    daily_sketches = (
        _with_sketch_group(valid_events, "slug", "inserted_at")
        .groupBy(to_date("inserted_at").alias("day"), "squad")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("slug", SKETCH_BITS).alias("sketch"),
        )
    )
    day_offset = explode(sequence(lit(0), lit(days - 1))).alias("age")
    is_same_day = col("age") == 0

    def estimate_distinct_count(sketch: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS))

    return (
        daily_sketches.select("*", day_offset)
        .groupBy(date_add("day", "age").alias("insert_date"))
        .agg(
            F.sum(when(is_same_day, col("rows"))).alias("records"),
            estimate_distinct_count(when(is_same_day, col("sketch"))).alias(
                "events_day"
            ),
            estimate_distinct_count(col("sketch")).alias(f"events_{days}d"),
        )
        .filter(col("records").isNotNull())
    )


def volume_quantiles(events: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate ``QUANTILES`` of volume per category.

    Every estimate is an observed volume. The sketch stores doubles, so the rare estimates that
    exceed double precision are joined back to the equally rare source volumes of that magnitude.
    """
    volume = col("volume_num")
    with_volume = events.filter(volume.isNotNull()).withColumn(
        "nearest", volume.cast("double")
    )
    by_sketch_group = _with_sketch_group(
        with_volume, "category", "volume_num", "nearest"
    ).groupBy("category", "squad")
    partial_sketches = by_sketch_group.agg(
        count("*").alias("n"),
        F.min(volume).alias("min_volume"),
        F.max(volume).alias("max_volume"),
        kll_sketch_agg_double("nearest", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    category_stats = partial_sketches.groupBy("category").agg(
        F.sum("n").alias("n"),
        F.min("min_volume").alias("min_volume"),
        F.max("max_volume").alias("max_volume"),
        kll_sketch_get_quantile_double(
            merged_sketch, lit(list(QUANTILES.values()))
        ).alias("all"),
    )
    estimates = category_stats.select(
        "*", posexplode("all").alias("position", "nearest")
    )
    join_key = struct("category", "nearest")
    large_volumes = (
        with_volume.filter((volume >= EXACT_AS_DOUBLE) | (volume <= -EXACT_AS_DOUBLE))
        .groupBy(join_key.alias("identity"))
        .agg(F.min(volume).alias("exact"))
    )
    quantile_value = coalesce("exact", col("nearest").try_cast("decimal(20,4)"))
    quantile_columns = (
        F.max(when(col("position") == position, quantile_value)).alias(name)
        for position, name in enumerate(QUANTILES)
    )
    return (
        estimates.join(large_volumes, join_key == col("identity"), "left")
        .groupBy("category", "n", "min_volume", "max_volume")
        .agg(*quantile_columns)
        .select("category", "n", "min_volume", *QUANTILES, "max_volume")
    )


def most_refetched(messages: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters: events that account for at least ``share`` of all deliveries.

    Counts are approximate, but events below half of ``share`` are never returned.
    """
    deliveries = with_event_id(messages, payload_text()).filter(
        presence_flag("event_id")
    )
    k = round(2 / share)
    max_items_tracked = lit(max(TRACKED_IDS, 25 * k))
    sketch = call_function(
        "approx_top_k_accumulate", col("event_id"), max_items_tracked
    )
    by_sketch_group = _with_sketch_group(deliveries, "event_id").groupBy("squad")
    partial_sketches = by_sketch_group.agg(
        sketch.alias("sketch"), count("*").alias("rows")
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_deliveries"),
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    estimates = merged_sketch.select(
        frequent_items.alias("frequent"), "total_deliveries"
    )
    exploded_items = inline("frequent").alias("event_id", "deliveries")
    counts = estimates.select(exploded_items, "total_deliveries")
    # The threshold is midway between share / 2 and share to tolerate error in either direction.
    return counts.filter(col("deliveries") >= col("total_deliveries") * share * 0.75)
