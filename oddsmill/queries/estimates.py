"""Approximate aggregates and model predictions. The reference SQL covers only exact columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddsmill.models.category import predict_categories
from oddsmill.models.outcome import predict_outcomes
from oddsmill.models.volume import predict_volumes
from oddsmill.queries import common as sql
from oddsmill.queries.common import read_market_events
from oddsmill.queries.history import PRICE_OBSERVATIONS
from oddsmill.reports import estimates
from oddsmill.sources.dataset import open_dataset

# The models are trained on data from before these cutoffs.
CATEGORY_CUTOFF = datetime(2026, 3, 8)
SETTLEMENT_CUTOFF = datetime(2026, 3, 1)


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct event count per day and over the trailing week."""
    return estimates.distinct_events(read_market_events(spark, data_dir))


APPROX_DISTINCT_EVENTS_SQL = """
SELECT inserted_at::DATE AS insert_date, count(*) AS records
FROM market_events WHERE inserted_at IS NOT NULL AND slug <> '' GROUP BY insert_date
"""


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail volume quantiles per category, to show skew the mean hides."""
    return estimates.volume_quantiles(read_market_events(spark, data_dir))


APPROX_VOLUME_QUANTILES_SQL = """
SELECT category, count(*) AS n, min(volume_num) AS min_volume, max(volume_num) AS max_volume
FROM market_events WHERE volume_num IS NOT NULL GROUP BY category
"""


def approx_most_refetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: events with at least 0.5% of the topic's deliveries."""
    messages = open_dataset(spark, data_dir).read_for_parsing("topic_messages")
    return estimates.most_refetched(messages)


def category_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CATEGORY_CUTOFF
) -> DataFrame:
    """Predict the category of each unlabelled or recent event, training on earlier events' text."""
    return predict_categories(read_market_events(spark, data_dir), cutoff)


CATEGORY_PREDICTION_SQL = f"""
SELECT slug, nullif(lower(trim(category, ' ')), '') AS label
FROM {sql.LATEST_ROWS} WHERE label IS NULL OR inserted_at >= TIMESTAMP '{CATEGORY_CUTOFF}'
"""


def volume_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = SETTLEMENT_CUTOFF
) -> DataFrame:
    """Predict the log volume of each event that ends on or after ``cutoff``."""
    return predict_volumes(read_market_events(spark, data_dir), cutoff)


VOLUME_PREDICTION_SQL = f"""
SELECT slug, ln(if(volume_num > 0 AND inserted_at > end_date, volume_num, NULL)) AS actual
FROM {sql.LATEST_ROWS} WHERE end_date >= TIMESTAMP '{SETTLEMENT_CUTOFF}'
"""


def outcome_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = SETTLEMENT_CUTOFF
) -> DataFrame:
    """Predict the probability of the first outcome for each event not settled by ``cutoff``."""
    return predict_outcomes(read_market_events(spark, data_dir), cutoff)


OUTCOME_PREDICTION_SQL = f"""
SELECT slug, first_price, won
FROM (
    SELECT slug, max(inserted_at) AS last_seen,
           first(price ORDER BY inserted_at, doc_id) FILTER (price > 0 AND price < 1)
               AS first_price,
           last(price ORDER BY inserted_at, doc_id) AS last_price,
           CASE last_price WHEN 0 THEN 0 WHEN 1 THEN 1 END AS won
    FROM {PRICE_OBSERVATIONS} GROUP BY slug
)
WHERE first_price IS NOT NULL AND (won IS NULL OR last_seen >= TIMESTAMP '{SETTLEMENT_CUTOFF}')
"""
