"""Event listing and timeline queries over the ``market_events`` table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.times import as_utc
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME, read_market_events
from oddsmill.reports import events
from oddsmill.reports.views import create_view
from oddsmill.sources.dataset import open_dataset

SEARCH_TERM = "quorvane"


def active_events(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the view of events that end after ``as_of``, ordered by end date."""
    return create_view("active_events", open_dataset(spark, data_dir).read, as_of)


ACTIVE_EVENTS_SQL = f"""
SELECT row_id, doc_id, title, category, series_slug, end_date, volume, outcomes, outcome_prices
FROM market_events WHERE end_date > {sql.NOW} ORDER BY end_date, doc_id
"""


def events_ending_soon(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return events that end within the next 24 hours."""
    return events.ending_soon(read_market_events(spark, data_dir), as_of)


EVENTS_ENDING_SOON_SQL = f"""
SELECT doc_id, title, category, end_date, volume
FROM market_events WHERE end_date BETWEEN {sql.NOW} AND {sql.NOW} + INTERVAL 24 HOURS
ORDER BY end_date, doc_id
"""


def search_outcomes(
    spark: SparkSession, data_dir: str, term: str = SEARCH_TERM
) -> DataFrame:
    """Return events whose outcomes contain ``term``, ignoring case."""
    return events.search_outcomes(read_market_events(spark, data_dir), term)


SEARCH_OUTCOMES_SQL = f"""
SELECT doc_id, title, outcomes FROM market_events WHERE outcomes ILIKE '%{SEARCH_TERM}%'
"""


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows as a post-load sanity check."""
    return events.preview(read_market_events(spark, data_dir))


EVENT_PREVIEW_SQL = """
SELECT row_id, doc_id, slug, title, category, volume_num, end_date, inserted_at
FROM market_events ORDER BY row_id LIMIT 10
"""


def top_volume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of the top 100 events by volume, with null volumes sorted first."""
    return create_view(
        "top_volume_events", open_dataset(spark, data_dir).read, EXPORT_TIME
    )


TOP_VOLUME_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY volume_num DESC NULLS FIRST, doc_id)::INT AS rank,
       row_id, doc_id, title, category, series_slug, volume, volume_num, end_date, inserted_at
FROM market_events ORDER BY rank LIMIT 100
"""


def top_volume_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of ``top_volume_events`` with summary columns only."""
    return events.top_volume_brief(read_market_events(spark, data_dir))


TOP_VOLUME_BRIEF_SQL = f"""
SELECT rank, title, category, volume_num, end_date
FROM ({TOP_VOLUME_EVENTS_SQL}) ORDER BY rank LIMIT 10
"""


def top_events_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 events by volume, with null volumes sorted last."""
    return events.top_events(read_market_events(spark, data_dir))


TOP_EVENTS_BY_VOLUME_SQL = """
SELECT row_number() OVER (ORDER BY volume_num DESC NULLS LAST, doc_id)::INT AS rank,
       doc_id, title, category, series_slug, volume_num, end_date, inserted_at
FROM market_events ORDER BY rank LIMIT 20
"""


def top_events_detail(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the top 30 events by volume, with their status and image and icon flags."""
    return events.top_events_detail(read_market_events(spark, data_dir), as_of)


TOP_EVENTS_DETAIL_SQL = f"""
SELECT row_number() OVER (ORDER BY shown DESC NULLS LAST, doc_id)::INT AS rank,
       doc_id, title, category, series_slug, shown AS volume_num, {sql.STATUS} AS status, end_date,
       {sql.is_non_empty("image")} AS has_image, {sql.is_non_empty("icon")} AS has_icon, inserted_at
FROM (SELECT *, round(volume_num, 2)::DECIMAL(20, 2) AS shown FROM market_events)
ORDER BY rank LIMIT 30
"""


def status_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count rows by status: active, ended or missing an end date."""
    return events.status_distribution(read_market_events(spark, data_dir), as_of)


STATUS_DISTRIBUTION_SQL = f"""
SELECT {sql.STATUS} AS status, count(*) AS event_count,
       count(*) * 100 / sum(count(*)) OVER () AS share_pct
FROM market_events GROUP BY status
"""


def _read_recent_events(
    spark: SparkSession, data_dir: str, as_of: datetime, lookback_days: int
) -> DataFrame:
    start_date = (as_utc(as_of) - timedelta(days=lookback_days)).date()
    return open_dataset(spark, data_dir).read_since("market_events", start_date)


def daily_insert_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count rows inserted per day over the last seven days."""
    return events.daily_timeline(
        _read_recent_events(spark, data_dir, as_of, 7), as_of, days=7
    )


DAILY_INSERT_TIMELINE_SQL = f"""
SELECT inserted_at::DATE::TIMESTAMP AS day_start, count(*) AS records_inserted
FROM market_events WHERE inserted_at >= {sql.NOW} - INTERVAL 7 DAYS
GROUP BY day_start ORDER BY day_start
"""


def hourly_insert_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count hourly inserts over the last 24 hours, with sum, mean and last value for the legend."""
    return events.hourly_timeline(
        _read_recent_events(spark, data_dir, as_of, 1), as_of, hours=24
    )


HOURLY_INSERT_TIMELINE_SQL = f"""
SELECT *, (sum(records_inserted) OVER ())::BIGINT AS legend_sum,
       avg(records_inserted) OVER () AS legend_mean,
       arg_max(records_inserted, hour_start) OVER () AS legend_last
FROM (
    SELECT date_trunc('hour', inserted_at) AS hour_start, count(*) AS records_inserted
    FROM market_events WHERE inserted_at >= {sql.NOW} - INTERVAL 24 HOURS GROUP BY hour_start
)
ORDER BY hour_start
"""
