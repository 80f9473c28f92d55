"""Row count, volume and data quality metrics for the typed table, per category and overall."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from oddsmill.operators.ranking import share_of_total
from oddsmill.plans.dashboards import BAR_CATEGORIES, PIE_CATEGORIES
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME, read_market_events
from oddsmill.reports import categories, quality
from oddsmill.reports.views import create_view
from oddsmill.sources.dataset import open_dataset


def _build_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_profile(read_market_events(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of row count, volume and end date range per category."""
    return create_view(
        "category_stats", open_dataset(spark, data_dir).read, EXPORT_TIME
    )


CATEGORY_STATS_SQL = """
SELECT category, count(*) AS total_events, avg(volume_num) AS avg_volume,
       sum(volume_num)::DECIMAL(30, 4) AS total_volume,
       min(end_date) AS earliest_end_date, max(end_date) AS latest_end_date
FROM market_events WHERE category IS NOT NULL
GROUP BY category ORDER BY total_events DESC, category
"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed table's row count, the first metric on both dashboards."""
    return read_market_events(spark, data_dir).agg(count("*").alias("event_count"))


EVENT_COUNT_SQL = "SELECT count(*) AS event_count FROM market_events"


def top_categories(
    spark: SparkSession, data_dir: str, n: int = BAR_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories by row count, for the bar charts."""
    return categories.top_categories(_build_category_profile(spark, data_dir), n)


TOP_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS rank, category,
       count(*) AS event_count
FROM market_events WHERE category IS NOT NULL GROUP BY category ORDER BY rank LIMIT 10
"""


def top_categories_share(
    spark: SparkSession, data_dir: str, n: int = PIE_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories, each with its share of their combined row count."""
    return share_of_total(
        categories.top_categories(_build_category_profile(spark, data_dir), n),
        "event_count",
    )


TOP_CATEGORIES_SHARE_SQL = f"""
SELECT *, event_count * 100 / sum(event_count) OVER () AS share_pct
FROM ({TOP_CATEGORIES_SQL}) WHERE rank <= 8 ORDER BY rank
"""


def category_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by traded volume."""
    return categories.category_volume(_build_category_profile(spark, data_dir))


CATEGORY_VOLUME_LEADERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(sum(volume_num), 2) DESC, category)::INT AS rank,
       category, count(*) AS total_events,
       {sql.ratio("sum(volume_num)", "count(*)")} AS avg_volume,
       round(sum(volume_num), 2)::DECIMAL(30, 2) AS total_volume
FROM market_events WHERE category IS NOT NULL AND volume_num IS NOT NULL
GROUP BY category ORDER BY rank LIMIT 10
"""


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, mean volume and image coverage per category, including NULL."""
    return categories.category_overview(_build_category_profile(spark, data_dir))


CATEGORY_OVERVIEW_SQL = f"""
SELECT category, count(*) AS total, avg(volume_num) AS avg_volume,
       {sql.count_where(sql.is_non_empty("image"))} AS with_images,
       {sql.percent("with_images", "total")} AS image_percentage
FROM market_events GROUP BY category ORDER BY total DESC, category NULLS FIRST
"""


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct categories, for a dashboard filter."""
    return categories.distinct_categories(_build_category_profile(spark, data_dir))


CATEGORY_LIST_SQL = """
SELECT row_number() OVER (ORDER BY category)::INT AS rank, category
FROM market_events WHERE category IS NOT NULL GROUP BY category ORDER BY rank
"""


def category_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artwork and series completeness, plus volume, for the 15 largest categories."""
    return categories.category_completeness(_build_category_profile(spark, data_dir))


CATEGORY_COMPLETENESS_SQL = sql.completeness("market_events")


def category_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's colour-coded quality band, with an alert below 90%."""
    return categories.category_quality(_build_category_profile(spark, data_dir))


CATEGORY_QUALITY_ALERTS_SQL = f"""
SELECT category, count(*) AS total_events, {sql.count_where(sql.HAS_ARTWORK)} AS complete_events,
       {sql.percent("complete_events", "total_events")} AS quality_pct,
       CASE WHEN quality_pct < 70 THEN 'red' WHEN quality_pct < 90 THEN 'yellow' ELSE 'green' END
           AS band,
       quality_pct < 90 AS alert
FROM market_events GROUP BY category
"""


def quality_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the typed table's quality metrics and the raw collection's recent document count."""
    snapshots = open_dataset(spark, data_dir).read("size_snapshots")
    return quality.quality_comparison(
        _build_category_profile(spark, data_dir), snapshots, as_of
    )


QUALITY_COMPARISON_SQL = f"""
{sql.quality_figures("cleaned", "market_events")}
UNION ALL BY NAME
SELECT 'raw' AS data_source, max(document_count) AS total_records
FROM size_snapshots WHERE collection_name = 'raw' AND taken_at >= {sql.NOW} - INTERVAL 1 HOUR
"""


def weekly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts and quality, by category and overall, with week-over-week change."""
    return quality.build_weekly_report(read_market_events(spark, data_dir))


WEEKLY_CATEGORY_REPORT_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', inserted_at)::DATE AS week_start, is_total,
           if(is_total, NULL, category) AS category, count(*) AS records,
           count(DISTINCT nullif(slug, '')) AS events,
           {sql.percent(sql.count_where(sql.HAS_ARTWORK), "count(*)")} AS quality_pct
    FROM (SELECT *, unnest([false, true]) AS is_total FROM market_events)
    WHERE inserted_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT this.*, this.records - coalesce(prior.records, 0) AS records_change
FROM weeks this
LEFT JOIN weeks prior
    ON prior.week_start = this.week_start - 7 AND prior.is_total = this.is_total
    AND prior.category IS NOT DISTINCT FROM this.category
"""
