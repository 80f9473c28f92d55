"""Listings and counts over the typed events table. Refetched events are not deduplicated."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    lower,
)

from oddsmill.functions.metrics import event_status, presence_flag, round_amount
from oddsmill.functions.times import (
    in_lookback_window,
    timestamp_ntz_literal,
    time_bucket,
)
from oddsmill.operators.ranking import series_summary, share_of_total, top


def preview(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by ``row_id``."""
    columns = (
        "row_id",
        "doc_id",
        "slug",
        "title",
        "category",
        "volume_num",
        "end_date",
    )
    return events.select(*columns, "inserted_at").orderBy("row_id").limit(n)


def active_events(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return events that end after ``as_of``, ordered by end date."""
    columns = (
        "row_id",
        "doc_id",
        "title",
        "category",
        "series_slug",
        "end_date",
        "volume",
    )
    active = events.filter(col("end_date") > timestamp_ntz_literal(as_of))
    return active.select(*columns, "outcomes", "outcome_prices").orderBy(
        "end_date", "doc_id"
    )


def ending_soon(events: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Return events ending between ``as_of`` and ``hours`` later (inclusive), soonest first."""
    is_ending_soon = col("end_date").between(
        timestamp_ntz_literal(as_of),
        timestamp_ntz_literal(as_of + timedelta(hours=hours)),
    )
    columns = ("doc_id", "title", "category", "end_date", "volume")
    return events.filter(is_ending_soon).select(*columns).orderBy("end_date", "doc_id")


def search_outcomes(events: DataFrame, term: str) -> DataFrame:
    """Return rows whose ``outcomes`` string contains ``term`` (case-insensitive, no wildcards)."""
    contains_term = lower("outcomes").contains(lower(lit(term)))
    return events.filter(contains_term).select("doc_id", "title", "outcomes")


def top_volume(events: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` rows by volume, with nulls first."""
    columns = (
        "row_id",
        "doc_id",
        "title",
        "category",
        "series_slug",
        "volume",
        "volume_num",
    )
    projected = events.select(*columns, "end_date", "inserted_at")
    return top(projected, n, desc_nulls_first("volume_num"), "doc_id")


def top_volume_brief(events: DataFrame, n: int = 10) -> DataFrame:
    """Return ``top_volume`` with only its summary columns."""
    return top_volume(events, n).select(
        "rank", "title", "category", "volume_num", "end_date"
    )


def top_events(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows by volume, with nulls last."""
    columns = ("doc_id", "title", "category", "series_slug", "volume_num", "end_date")
    return top(
        events.select(*columns, "inserted_at"),
        n,
        desc_nulls_last("volume_num"),
        "doc_id",
    )


def top_events_detail(events: DataFrame, as_of: datetime, n: int = 30) -> DataFrame:
    """Return the top ``n`` rows by volume rounded to 2 decimals, with status and artwork flags."""
    details = events.select(
        "doc_id",
        "title",
        "category",
        "series_slug",
        round_amount(col("volume_num")).alias("volume_num"),
        event_status("end_date", as_of).alias("status"),
        "end_date",
        presence_flag("image").alias("has_image"),
        presence_flag("icon").alias("has_icon"),
        "inserted_at",
    )
    return top(details, n, desc_nulls_last("volume_num"), "doc_id")


def status_distribution(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the count and share of rows that are active, ended or have no end date."""
    by_status = events.groupBy(event_status("end_date", as_of).alias("status"))
    return share_of_total(by_status.agg(count("*").alias("event_count")), "event_count")


def daily_timeline(events: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Count inserts per day over the last ``days`` days, omitting days with no inserts."""
    return _count_inserts_by_period(events, as_of, timedelta(days=days), "day").orderBy(
        "day_start"
    )


def hourly_timeline(events: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Count inserts per hour over the last ``hours`` hours, in chronological order.

    The result includes summary statistics for the chart legend.
    """
    counts = _count_inserts_by_period(events, as_of, timedelta(hours=hours), "hour")
    return series_summary(counts, "records_inserted", "hour_start").orderBy(
        "hour_start"
    )


def _count_inserts_by_period(
    events: DataFrame, as_of: datetime, lookback: timedelta, unit: str
) -> DataFrame:
    return (
        events.filter(in_lookback_window("inserted_at", as_of, lookback))
        .groupBy(time_bucket("inserted_at", unit).alias(f"{unit}_start"))
        .agg(count("*").alias("records_inserted"))
    )
