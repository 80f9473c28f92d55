"""Price and volume history queries, derived from repeated fetches of each event."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oddsmill.queries import common as sql
from oddsmill.queries.common import read_market_events
from oddsmill.reports import history, prices

TREND_ORIGIN = date(2026, 1, 30)
FORECAST_DAY = date(2026, 3, 16)

# First-outcome prices for rows with an insert timestamp and a non-empty slug.
PRICE_OBSERVATIONS = f"""(
    SELECT * FROM (
        SELECT *, {sql.numeric("first_element", "DOUBLE")} AS price
        FROM (
            SELECT *, {sql.json_list("outcome_prices")}[1] ->> '$' AS first_element
            FROM market_events
        )
    )
    WHERE price IS NOT NULL AND inserted_at IS NOT NULL AND slug <> ''
)"""


def _daily_closes_sql(relation: str) -> str:
    return f"""(
    SELECT *, inserted_at::DATE AS trade_date
    FROM {relation} WHERE slug <> '' AND inserted_at IS NOT NULL AND volume_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY slug, trade_date ORDER BY inserted_at DESC, doc_id DESC
    ) = 1
)"""


def refetch_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated fetches inflate each category's row count and volume."""
    return history.refetch_inflation(read_market_events(spark, data_dir))


REFETCH_INFLATION_SQL = f"""
SELECT category, count(*) AS events, sum(all_rows)::BIGINT AS stored_rows,
       avg(all_rows) AS rows_per_event, sum(all_volume)::DECIMAL(30, 4) AS stored_volume,
       sum(volume_num)::DECIMAL(30, 4) AS current_volume
FROM {sql.LATEST_ROWS} GROUP BY category
"""


def outcome_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outcome with its price and an ``is_favourite`` flag."""
    return prices.outcome_prices(read_market_events(spark, data_dir))


OUTCOME_PRICE_TABLE_SQL = f"""
WITH lists AS (
    SELECT doc_id, {sql.json_list("outcomes")} AS names, {sql.json_list("outcome_prices")} AS prices
    FROM market_events
), pairs AS (
    SELECT doc_id, unnest(range(greatest(len(names), len(prices))))::INT AS outcome_index,
           unnest(names) ->> '$' AS outcome, unnest(prices) ->> '$' AS price_text
    FROM lists
)
SELECT doc_id, outcome_index, outcome, {sql.numeric("price_text", "DOUBLE")} AS price,
       coalesce(price = max(price) OVER (PARTITION BY doc_id), false) AS is_favourite
FROM pairs
"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices for each event's first outcome."""
    return prices.compute_daily_ohlc(read_market_events(spark, data_dir))


DAILY_PRICE_BARS_SQL = f"""
SELECT *, lag(close_price) OVER (PARTITION BY slug ORDER BY price_date) AS previous_close
FROM (
    SELECT slug, inserted_at::DATE AS price_date,
           first(price ORDER BY inserted_at, doc_id) AS open_price,
           max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY inserted_at, doc_id) AS close_price, count(*) AS observations
    FROM {PRICE_OBSERVATIONS} GROUP BY slug, price_date
)
"""


def daily_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traded volume per category from cumulative volumes."""
    return history.volume_growth(read_market_events(spark, data_dir))


DAILY_VOLUME_GROWTH_SQL = f"""
SELECT trade_date, category, count(*) AS events, count(growth) AS compared_events,
       {sql.count_where("growth < 0")} AS fallen_events,
       sum(growth)::DECIMAL(30, 4) AS volume_growth
FROM (
    SELECT *, volume_num - lag(volume_num) OVER (PARTITION BY slug ORDER BY trade_date) AS growth
    FROM {_daily_closes_sql("market_events")}
)
GROUP BY trade_date, category
"""


def series_leaders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three series by volume per category, using each event's latest row."""
    return history.series_leaders(read_market_events(spark, data_dir))


SERIES_LEADERS_PER_CATEGORY_SQL = f"""
SELECT category, series_slug,
       row_number() OVER (PARTITION BY category ORDER BY sum(volume_num) DESC, series_slug)::INT
           AS rank,
       count(*) AS events, sum(volume_num)::DECIMAL(30, 4) AS total_volume,
       first(slug ORDER BY volume_num DESC, slug) AS top_slug
FROM {sql.LATEST_ROWS}
WHERE category IS NOT NULL AND volume_num IS NOT NULL AND series_slug <> ''
GROUP BY category, series_slug QUALIFY rank <= 3
"""


def category_volume_trend(
    spark: SparkSession,
    data_dir: str,
    origin_date: date = TREND_ORIGIN,
    forecast_date: date = FORECAST_DAY,
) -> DataFrame:
    """Fit a linear trend to each category's daily volume and extrapolate to ``forecast_date``."""
    return history.volume_trend(
        read_market_events(spark, data_dir), origin_date, forecast_date
    )


CATEGORY_VOLUME_TREND_SQL = f"""
SELECT category, count(*) AS days, covar_pop(y, x) / var_pop(x) AS slope,
       avg(y) - slope * avg(x) AS intercept, intercept + slope * 45 AS forecast
FROM (
    SELECT category, trade_date - DATE '{TREND_ORIGIN}' AS x, sum(volume_num)::DOUBLE AS y
    FROM {_daily_closes_sql("(FROM market_events WHERE category IS NOT NULL)")} GROUP BY category, x
)
GROUP BY category HAVING count(*) >= 3
"""
