"""Ingestion pipeline queries, from the feed or topic to the ``market_events`` table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, lit, map_keys

from oddsmill.functions.ids import parse_origin_id
from oddsmill.functions.times import timestamp_ntz_literal
from oddsmill.functions.values import as_text
from oddsmill.operators.identity import with_event_id
from oddsmill.operators.messages import payload_text
from oddsmill.operators.parsing import with_entries
from oddsmill.plans import producer, routes
from oddsmill.plans.scanner import scan_feeds, scan_report
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.reports.categories import category_completeness, category_profile
from oddsmill.sources.dataset import open_dataset
from oddsmill.sources.feed import PAGE_LIMIT
from oddsmill.sources.recorded_feed import RecordedFeed

SECOND_CYCLE_FROM = datetime(2026, 3, 1)


def hourly_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Publish, land, clean and load feed pages; return the rows with page ID and item index."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    pages_df = dataset.read_for_parsing("feed_pages")
    routes.refresh_from_feed(pages_df, warehouse.topic(), warehouse, as_of)
    columns = (
        "condition_id",
        "slug",
        "title",
        "category",
        "series_slug",
        "volume",
        "volume_num",
    )
    events_df = warehouse.market_events.read()
    return events_df.select(*parse_origin_id("doc_id"), "doc_id", *columns, "end_date")


_FEED_DOCUMENTS = f"""(
    SELECT *, concat('page:', page_id, ':', item_index) AS doc_id FROM {sql.ELEMENTS}
)"""

HOURLY_REFRESH_SQL = f"""
SELECT page_id, item_index, doc_id, condition_id, slug, title, category, series_slug, volume,
       volume_num, end_date
FROM {sql.loaded(_FEED_DOCUMENTS, "page_id, item_index")}
"""


def feed_ingest_cycle(
    spark: SparkSession, data_dir: str, second_cycle_from: datetime = SECOND_CYCLE_FROM
) -> DataFrame:
    """Ingest pages in two cycles split at ``second_cycle_from`` and reconcile counts per page."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    pages_df = dataset.read_for_parsing("feed_pages")
    for fetched_pages_df in (
        pages_df.filter(col("fetched_at") < timestamp_ntz_literal(second_cycle_from)),
        pages_df,
    ):
        routes.ingest_cycle(fetched_pages_df, warehouse.topic(), warehouse)
    return routes.reconcile_pages(warehouse)


FEED_INGEST_CYCLE_SQL = f"""
SELECT page_id, if(fetched_at < TIMESTAMP '{SECOND_CYCLE_FROM}', 1, 2) AS cycle, outcome,
       count(item_index) AS published, count(j) AS landed,
       count(item_index) - count(j) AS quarantined
FROM {sql.PAGES} LEFT JOIN {sql.ELEMENTS} USING (page_id)
GROUP BY page_id, fetched_at, outcome
"""


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every element of the valid pages and read the messages back from the topic."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    topic = warehouse.topic()
    producer.publish_pages(dataset.read_for_parsing("feed_pages"), topic, warehouse)
    entries = col("entries")
    return with_entries(topic.read(), payload_text()).select(
        "page_id",
        "item_index",
        col("payload").cast("string").alias("payload"),
        as_text(entries["id"]).alias("event_id"),
        as_text(entries["title"]).alias("title"),
        array_size(map_keys(entries)).alias("key_count"),
    )


FEED_PUBLISH_SQL = f"""
SELECT page_id, item_index, element AS payload, {sql.text("id")} AS event_id,
       {sql.text("title")} AS title, len(json_keys(j))::INT AS key_count
FROM {sql.ELEMENTS}
"""


def feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed events and overwrite ``raw_docs`` with them; count copies per sink and event."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy("raw_docs")
    topic = warehouse.topic()
    producer.fan_out(
        dataset.read_for_parsing("feed_pages"), topic, warehouse, "both", replace=True
    )
    published_df = topic.read().select(
        lit("topic").alias("sink"), payload_text().alias("doc")
    )
    stored_df = warehouse.raw_docs.read().select(lit("collection").alias("sink"), "doc")
    records_df = with_event_id(published_df.unionByName(stored_df), col("doc"))
    return records_df.groupBy("sink", "event_id").agg(count("*").alias("copies"))


FEED_FAN_OUT_SQL = f"""
WITH sent AS (SELECT j FROM {sql.ELEMENTS} WHERE j IS NOT NULL)
SELECT sink, {sql.text("id")} AS event_id, count(*) AS copies
FROM (
    SELECT unnest(['topic', 'collection']) AS sink, j FROM sent
    UNION ALL
    SELECT 'collection', j FROM {sql.DOCUMENTS} WHERE NOT EXISTS (FROM sent)
)
GROUP BY ALL
"""


def topic_to_completeness_report(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Rebuild ``market_events`` from the topic with strict cleaning and report its completeness."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    routes.rebuild_from_topic(dataset.topic(), warehouse, as_of)
    return category_completeness(category_profile(warehouse.market_events.read()))


TOPIC_TO_COMPLETENESS_REPORT_SQL = sql.completeness(
    sql.loaded_messages(sql.PASSES_STRICT_CLEANING)
)


def live_feed_scan(
    spark: SparkSession,
    data_dir: str,
    page_limit: int = PAGE_LIMIT,
    max_attempts: int = 3,
) -> DataFrame:
    """Replay every recorded feed scan page by page and return each request with its outcome."""
    dataset = open_dataset(spark, data_dir)
    responses_df = dataset.read("feed_answers")
    scans_df = responses_df.select("scan_id").dropna().distinct()
    source = RecordedFeed(responses_df, max_attempts)
    return scan_report(scan_feeds(scans_df, dataset.working_copy(), source, page_limit))


LIVE_FEED_SCAN_SQL = f"""
WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY scan_id, page_offset ORDER BY answer_id) AS turn,
           count(*) OVER (PARTITION BY scan_id, page_offset) AS turns
    FROM feed_answers
), pages AS (
    SELECT scan_id, 100 * unnest(range(count(*) + 1)) AS page_offset
    FROM feed_answers GROUP BY scan_id
), responses AS (
    SELECT r.*, if(turn IS NULL, 200, http_status) AS http_status,
           if(turn IS NULL, '[]', body) AS body
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM pages) r
    LEFT JOIN answers a
        ON (a.scan_id, a.page_offset, turn) = (r.scan_id, r.page_offset, least(attempt, turns))
), requests AS (
    SELECT *, json_array_length(if(outcome = 'ok', body, '[]'))::INT AS items,
           if(outcome = 'ok', items < 100, attempt = 3) AS is_end
    FROM (SELECT *, {sql.PAGE_OUTCOME} AS outcome FROM responses)
    QUALIFY attempt <= min(if(outcome = 'ok', attempt, 3)) OVER (PARTITION BY scan_id, page_offset)
), ends AS (
    SELECT scan_id, min(page_offset) AS last_offset,
           if(arg_min(outcome, page_offset) = 'ok', 'success', 'failed') AS scan_status
    FROM requests WHERE is_end GROUP BY scan_id
)
SELECT scan_id, page_offset, attempt, http_status, outcome, strlen(body) AS body_bytes, items,
       scan_status
FROM requests JOIN ends USING (scan_id) WHERE page_offset <= last_offset
"""
