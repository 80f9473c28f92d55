"""Outcome prices parsed from the JSON arrays stored in the typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    to_date,
    transform,
)

from oddsmill.functions.metrics import presence_flag
from oddsmill.functions.values import coerce_numeric
from oddsmill.operators.parsing import with_lenient_string_array
from oddsmill.reports.history import FETCH_ORDER
from oddsmill.schemas import DOUBLE


def _parse_price(element: Column) -> Column:
    return coerce_numeric(element, DOUBLE)


def outcome_prices(events: DataFrame) -> DataFrame:
    """Explode each row into outcome-price pairs, padding the shorter array with nulls."""
    with_outcomes = with_lenient_string_array(events, "outcome", col("outcomes"))
    with_prices = with_lenient_string_array(
        with_outcomes, "price", col("outcome_prices")
    ).withColumn("price", transform("price", _parse_price))
    pairs = with_prices.withColumn("highest", array_max("price")).select(
        "doc_id",
        "highest",
        posexplode(arrays_zip("outcome", "price")).alias("outcome_index", "pair"),
    )
    is_favourite = coalesce(col("pair.price") == col("highest"), lit(False))
    return pairs.select(
        "doc_id", "outcome_index", "pair.*", is_favourite.alias("is_favourite")
    )


def get_price_observations(events: DataFrame) -> DataFrame:
    """Return rows that have a slug, an insert timestamp and a ``price`` for the first outcome."""
    valid_events = events.filter(presence_flag("slug") & col("inserted_at").isNotNull())
    parsed = with_lenient_string_array(valid_events, "prices", col("outcome_prices"))
    observations = parsed.withColumn("price", _parse_price(get("prices", 0))).drop(
        "prices"
    )
    return observations.filter(col("price").isNotNull())


def compute_daily_ohlc(events: DataFrame) -> DataFrame:
    """Compute the daily open, high, low, close and previous close of each event's first outcome."""
    fetch_order = struct(*FETCH_ORDER)
    daily_bars = (
        get_price_observations(events)
        .groupBy("slug", to_date("inserted_at").alias("price_date"))
        .agg(
            min_by("price", fetch_order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", fetch_order).alias("close_price"),
            count("*").alias("observations"),
        )
    )
    date_window = Window.partitionBy("slug").orderBy("price_date")
    return daily_bars.withColumn("previous_close", lag("close_price").over(date_window))
