"""Reports that treat the refetches of a slug as the history of one event.

Each report first uses map-side aggregation to reduce an event to one row, or one row per day.
Downstream windows therefore process at most one row per event and day, regardless of fetch count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    to_date,
)

from oddsmill.functions.metrics import presence_flag
from oddsmill.operators.ranking import latest_per_key

FETCH_ORDER = ("inserted_at", "doc_id")

MIN_TREND_POINTS = 3


def latest_rows(
    events: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` from the latest inserted row per slug, excluding rows without a slug."""
    with_slug = events.filter(presence_flag("slug"))
    return latest_per_key(with_slug, ["slug"], FETCH_ORDER, columns, *aggregates)


def daily_closes(events: DataFrame) -> DataFrame:
    """Return the latest non-null volume and that row's category per slug and ``trade_date``."""
    valid_events = events.filter(presence_flag("slug")).dropna(
        subset=["inserted_at", "volume_num"]
    )
    with_trade_date = valid_events.withColumn("trade_date", to_date("inserted_at"))
    return latest_per_key(
        with_trade_date, ["slug", "trade_date"], FETCH_ORDER, ["category", "volume_num"]
    )


def refetch_inflation(events: DataFrame) -> DataFrame:
    """Compare row count and volume per category before and after deduplicating events."""
    per_event = latest_rows(
        events,
        ["category", "volume_num"],
        count("*").alias("rows"),
        F.sum("volume_num").alias("all_volume"),
    )
    return per_event.groupBy("category").agg(
        count("*").alias("events"),
        F.sum("rows").alias("stored_rows"),
        avg("rows").alias("rows_per_event"),
        F.sum("all_volume").cast("decimal(30,4)").alias("stored_volume"),
        F.sum("volume_num").alias("current_volume"),
    )


def volume_growth(events: DataFrame) -> DataFrame:
    """Compute daily traded volume per category from changes in each event's cumulative volume."""
    event_window = Window.partitionBy("slug").orderBy("trade_date")
    growth = col("volume_num") - lag("volume_num").over(event_window)
    return (
        daily_closes(events)
        .withColumn("growth", growth)
        .groupBy("trade_date", "category")
        .agg(
            count("*").alias("events"),
            count("growth").alias("compared_events"),
            count_if(col("growth") < 0).alias("fallen_events"),
            F.sum("growth").cast("decimal(30,4)").alias("volume_growth"),
        )
    )


def series_leaders(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` series by current volume per category, each with its top event."""
    latest_events = latest_rows(events, ["category", "series_slug", "volume_num"])
    series_events = latest_events.filter(presence_flag("series_slug")).dropna(
        subset=["category", "volume_num"]
    )
    totals = series_events.groupBy("category", "series_slug").agg(
        count("*").alias("events"),
        F.sum("volume_num").alias("total_volume"),
        min_by("slug", struct(-col("volume_num"), "slug")).alias("top_slug"),
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole category.
    rank_window = Window.partitionBy("category").orderBy(
        desc("total_volume"), "series_slug"
    )
    ranked = totals.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= n
    )
    return ranked.select(
        "category", "series_slug", "rank", "events", "total_volume", "top_slug"
    )


def volume_trend(
    events: DataFrame, origin_date: date, forecast_date: date
) -> DataFrame:
    """Forecast daily volume per category by linear regression on days since ``origin_date``."""
    daily_volumes = (
        daily_closes(events.filter(col("category").isNotNull()))
        .groupBy("category", datediff("trade_date", lit(origin_date)).alias("x"))
        .agg(F.sum("volume_num").cast("double").alias("y"))
    )
    regressions = daily_volumes.groupBy("category").agg(
        count("*").alias("days"),
        regr_slope("y", "x").alias("slope"),
        regr_intercept("y", "x").alias("intercept"),
    )
    forecast = col("intercept") + col("slope") * (forecast_date - origin_date).days
    return regressions.filter(col("days") >= MIN_TREND_POINTS).withColumn(
        "forecast", forecast
    )
