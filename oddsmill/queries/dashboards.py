"""Jobs that each refresh all panels of one dashboard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmill.functions.metrics import round_amount
from oddsmill.plans.dashboards import (
    refresh_analysis,
    refresh_comparison,
    refresh_operations,
)
from oddsmill.plans.maintenance import compact_logs
from oddsmill.queries import categories, events, monitoring
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.sources.dataset import open_dataset


def analysis_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Refresh the six count and volume panels, and return their rows."""
    warehouse = open_dataset(spark, data_dir).working_copy("market_events")
    return refresh_analysis(warehouse, as_of).select("panel", "label", "rank", "value")


ANALYSIS_DASHBOARD_REFRESH_SQL = f"""
SELECT panel, label, rank::INT AS rank, value::DECIMAL(30, 4) AS value
FROM (
    SELECT 'total' AS panel, '' AS label, 1 AS rank, count(*) AS value FROM market_events
    UNION ALL
    SELECT 'top_categories', category, rank, event_count FROM ({categories.TOP_CATEGORIES_SQL})
    UNION ALL
    SELECT 'category_pie', category, rank, event_count FROM ({categories.TOP_CATEGORIES_SHARE_SQL})
    UNION ALL
    SELECT 'top_events', doc_id, rank, volume_num FROM ({events.TOP_EVENTS_BY_VOLUME_SQL})
    UNION ALL
    SELECT 'category_volume', category, rank, total_volume
    FROM ({categories.CATEGORY_VOLUME_LEADERS_SQL})
    UNION ALL
    SELECT 'timeline', strftime(day_start, '%Y-%m-%d'), row_number() OVER (ORDER BY day_start),
           records_inserted
    FROM ({events.DAILY_INSERT_TIMELINE_SQL})
)
"""


def comparison_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Refresh the eight panels that compare raw and cleaned data, and return their rows."""
    warehouse = open_dataset(spark, data_dir).working_copy(
        "market_events", "size_snapshots"
    )
    value = round_amount(col("value"), digits=30).alias("value")
    return refresh_comparison(warehouse, as_of).select("panel", "label", value)


COMPARISON_DASHBOARD_REFRESH_SQL = f"""
WITH largest AS ({categories.CATEGORY_COMPLETENESS_SQL})
SELECT panel, label, value::DECIMAL(30, 2) AS value
FROM (
    SELECT 'cleaned_count' AS panel, '' AS label, count(*) AS value FROM market_events
    UNION ALL
    SELECT 'raw_count', '', raw_count FROM ({monitoring.RECENT_RAW_COUNT_SQL})
    UNION ALL
    SELECT 'quality', '', quality_pct FROM ({sql.quality_figures("cleaned", "market_events")})
    UNION ALL
    SELECT 'categories', category, total_events FROM largest
    UNION ALL
    SELECT 'completeness', category, completeness_pct FROM largest
    UNION ALL
    SELECT 'status', status, event_count FROM ({events.STATUS_DISTRIBUTION_SQL})
    UNION ALL
    SELECT 'top_events', doc_id, volume_num FROM ({events.TOP_EVENTS_DETAIL_SQL})
    UNION ALL
    SELECT 'timeline', strftime(hour_start, '%Y-%m-%d %H'), records_inserted
    FROM ({events.HOURLY_INSERT_TIMELINE_SQL})
)
"""


def operations_dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME, hours: int = 24
) -> DataFrame:
    """Compact the four logs by day, and refresh the hourly panels for the last ``hours`` hours."""
    log_tables = ("stage_runs", "offset_log", "batch_log", "error_log")
    warehouse = open_dataset(spark, data_dir).working_copy(*log_tables)
    compact_logs(warehouse)
    return refresh_operations(warehouse, as_of, timedelta(hours=hours)).drop(
        "refreshed_at"
    )


OPERATIONS_DASHBOARD_REFRESH_SQL = f"""
SELECT panel, label, date_trunc('hour', happened_at) AS hour_start,
       coalesce(sum(amount), 0)::BIGINT AS value
FROM (
    SELECT 'runs', run_type, start_time, 1 FROM stage_runs
    UNION ALL
    SELECT 'failed_runs', run_type, start_time, 1 FROM stage_runs WHERE status = 'failed'
    UNION ALL
    SELECT 'published', topic, logged_at, messages_count
    FROM offset_log WHERE consumer_group IS NULL
    UNION ALL
    SELECT 'consumed', consumer_group, logged_at, messages_count
    FROM offset_log WHERE consumer_group IS NOT NULL
    UNION ALL
    SELECT 'written', collection_name, logged_at, row_count FROM batch_log
    UNION ALL
    SELECT 'errors', source_stage, logged_at, 1 FROM error_log
) AS entries (panel, label, happened_at, amount)
WHERE happened_at >= {sql.NOW} - INTERVAL 24 HOURS GROUP BY ALL
"""
