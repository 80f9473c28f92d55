"""Streaming queries that process all available input and return the resulting table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from oddsmill.functions.ids import message_id
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.schemas import POSITION_COLUMNS
from oddsmill.sources.dataset import open_dataset
from oddsmill.streaming import incidents, typed, watch
from oddsmill.streaming.loader import load_topic


def stream_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivery into seven typed columns; malformed payloads yield a row of nulls."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    sink = typed.typed_events(warehouse)
    messages = dataset.topic().stream_for_parsing()
    typed.emit_typed_events(messages, sink, warehouse.progress("typed_events"))
    return sink.read()


STREAM_TYPED_EVENTS_SQL = f"""
SELECT {sql.text("id")} AS id, {sql.text("title")} AS title, {sql.text("category")} AS category,
       {sql.text("active")} AS active, {sql.text("closed")} AS closed,
       {sql.json_number("volume")} AS volume, {sql.json_number("liquidity")} AS liquidity
FROM {sql.DELIVERIES}
"""


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts and volumes per category and return the latest totals."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    sink = typed.get_totals_history(warehouse)
    messages = dataset.topic().stream_for_parsing()
    typed.emit_category_totals(messages, sink, warehouse.progress("category_totals"))
    return typed.get_current_totals(sink.read())


STREAM_CATEGORY_TOTALS_SQL = f"""
SELECT category, count(*) AS event_count, avg(volume) AS avg_volume, sum(volume) AS total_volume
FROM ({STREAM_TYPED_EVENTS_SQL}) GROUP BY category
"""


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message counts and quality per ``sent_at`` hour, flagging quality below 90%."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    watch.watch_quality(dataset.topic(), warehouse)
    return watch.hourly_quality(warehouse).read()


STREAM_HOURLY_QUALITY_SQL = f"""
SELECT *, coalesce(quality_pct < 90, false) AS alert
FROM (
    SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages, count(j) AS documents,
           {sql.count_where(sql.HAS_ARTWORK)} AS complete,
           {sql.percent(sql.count_where(sql.HAS_ARTWORK), "count(j)")} AS quality_pct
    FROM (SELECT *, {sql.text("image")} AS image, {sql.text("icon")} AS icon FROM {sql.MESSAGES})
    GROUP BY hour_start
)
"""


def stream_latest_event_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each event on the topic, taken from its latest message."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    watch.watch_events(dataset.topic(), warehouse)
    states = watch.event_states(warehouse).read()
    return states.select("event_id", "sent_at", "first_sent_at", *watch.STATE_COLUMNS)


STREAM_LATEST_EVENT_STATE_SQL = f"""
SELECT {sql.text("id")} AS event_id, sent_at,
       min(sent_at) OVER (PARTITION BY {sql.text("id")}) AS first_sent_at,
       {sql.text("title")} AS title, {sql.text("category")} AS category,
       {sql.text("closed")} AS closed,
       {sql.json_number("volume")} AS volume, {sql.json_number("liquidity")} AS liquidity
FROM {sql.DELIVERIES} WHERE {sql.text("id")} <> ''
QUALIFY row_number() OVER (
    PARTITION BY {sql.text("id")} ORDER BY (sent_at, topic, partition_id, msg_offset) DESC
) = 1
"""


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the topic into an empty typed table; return rows with source offsets."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    load_topic(dataset.topic(), warehouse)
    positions = (
        dataset.topic().read().select(message_id().alias("doc_id"), *POSITION_COLUMNS)
    )
    load_key = coalesce(
        concat(lit("c:"), col("condition_id")),
        concat_ws(":", lit("m"), *POSITION_COLUMNS),
    )
    loaded = warehouse.market_events.read().join(positions.distinct(), "doc_id")
    return loaded.select(
        load_key.alias("load_key"),
        "condition_id",
        *POSITION_COLUMNS,
        "title",
        "category",
        "volume_num",
    )


# The message retained per condition ID depends on batch boundaries; within a batch, the first wins.
STREAM_INCREMENTAL_LOAD_SQL = f"""
SELECT coalesce('c:' || condition_id, concat_ws(':', 'm', topic, partition_id, msg_offset))
           AS load_key,
       condition_id, topic, partition_id, msg_offset, title, category, volume_num
FROM {sql.loaded_messages("true")}
"""


def stream_run_tracking(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Join in-progress runs to their completion records and flag runs that timed out."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    runs = dataset.stream("stage_runs")
    run_ends = dataset.stream("run_ends")
    incidents.track_runs(runs, run_ends, warehouse)
    states = incidents.run_states(warehouse, clock=lambda: as_of).read()
    return states.select(
        "run_id", "run_type", "start_time", "outcome", "end_time", "records_processed"
    )


STREAM_RUN_TRACKING_SQL = f"""
SELECT s.run_id, run_type, start_time,
       coalesce(e.status, if(start_time < {sql.NOW} - INTERVAL 600 SECONDS, 'timed_out', 'running'))
           AS outcome,
       e.end_time, e.records_processed
FROM stage_runs s
LEFT JOIN run_ends e
    ON e.run_id = s.run_id AND e.end_time BETWEEN start_time AND start_time + INTERVAL 600 SECONDS
WHERE s.status = 'running'
QUALIFY row_number() OVER (PARTITION BY s.run_id ORDER BY e.end_time DESC, end_id DESC) = 1
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more errors per stage and type, with no gap over five minutes."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    incidents.track_error_bursts(dataset.stream("error_log"), warehouse)
    return incidents.get_burst_alerts(incidents.error_bursts(warehouse).read())


STREAM_ERROR_BURSTS_SQL = """
WITH marked AS (
    SELECT *, logged_at - lag(logged_at) OVER kind > INTERVAL 300 SECONDS AS begins
    FROM error_log WINDOW kind AS (PARTITION BY source_stage, error_type ORDER BY logged_at)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER kind AS burst
    FROM marked WINDOW kind AS (PARTITION BY source_stage, error_type ORDER BY logged_at)
)
SELECT source_stage, error_type, min(logged_at) AS first_at, max(logged_at) AS last_at,
       count(*) AS errors
FROM numbered GROUP BY source_stage, error_type, burst HAVING count(*) >= 3
"""
