"""Pipeline health queries over the log and snapshot tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddsmill.functions.times import lookback_start_date
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.reports import flow, offsets, runs, snapshots
from oddsmill.reports.views import create_view
from oddsmill.schemas import DATASET_TABLES
from oddsmill.sources.dataset import open_dataset

_DURATION = sql.seconds_between("start_time", "end_time")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table to help locate where the pipeline stalled."""
    dataset = open_dataset(spark, data_dir)
    return snapshots.table_counts({name: dataset.read(name) for name in DATASET_TABLES})


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in DATASET_TABLES
)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of totals and mean duration of finished runs, per stage and status."""
    return create_view("run_summary", open_dataset(spark, data_dir).read, EXPORT_TIME)


RUN_SUMMARY_SQL = f"""
SELECT run_type, status, count(*) AS total_runs, sum(records_processed)::BIGINT AS total_records,
       avg({_DURATION}) AS avg_duration_seconds, max(start_time) AS last_run
FROM stage_runs WHERE end_time IS NOT NULL GROUP BY ALL ORDER BY run_type, status
"""


def recent_run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Summarize the runs started in the last 24 hours, including unfinished runs."""
    dataset = open_dataset(spark, data_dir)
    start_date = lookback_start_date(as_of, timedelta(hours=24))
    return runs.recent_run_summary(dataset.read_since("stage_runs", start_date), as_of)


RECENT_RUN_SUMMARY_SQL = f"""
SELECT run_type, status, count(*) AS run_count,
       coalesce(sum(records_processed), 0)::BIGINT AS total_records,
       avg({_DURATION}) * 1000 AS avg_duration_ms
FROM stage_runs WHERE start_time >= {sql.NOW} - INTERVAL 24 HOURS GROUP BY ALL
"""


def latest_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest entries from each of the run, offset, error and snapshot logs."""
    dataset = open_dataset(spark, data_dir)
    return runs.get_latest_log_entries(
        {name: dataset.read(name) for name in runs.LOG_ENTRY_COLUMNS}
    )


LATEST_LOG_ENTRIES_SQL = """
SELECT log_name,
       row_number() OVER (PARTITION BY log_name ORDER BY entry_time DESC, entry_id DESC)::INT
           AS rank,
       entry_id, entry_time, subject, amount, message
FROM (
    SELECT 'stage_runs', run_id, start_time, run_type, records_processed, error_message
    FROM stage_runs
    UNION ALL
    SELECT 'offset_log', metric_id, logged_at, topic, messages_count, NULL FROM offset_log
    UNION ALL
    SELECT 'error_log', error_id, logged_at, source_stage, NULL, error_message FROM error_log
    UNION ALL
    SELECT 'size_snapshots', snapshot_id, taken_at, collection_name, document_count, NULL
    FROM size_snapshots
) AS entries (log_name, entry_id, entry_time, subject, amount, message)
QUALIFY rank <= 10
"""


def daily_stage_health(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Count runs, failures, stuck runs and logged errors per day and stage."""
    dataset = open_dataset(spark, data_dir)
    return runs.compute_stage_health(
        dataset.read("stage_runs"), dataset.read("error_log"), as_of
    )


DAILY_STAGE_HEALTH_SQL = f"""
WITH started AS (
    SELECT start_time::DATE AS log_date, run_type AS stage, count(*) AS runs,
           {sql.count_where("status = 'success'")} AS succeeded,
           {sql.count_where("status = 'failed'")} AS failed,
           count(*) FILTER (status = 'running' AND start_time < {sql.NOW} - INTERVAL 600 SECONDS)
               AS stuck
    FROM stage_runs GROUP BY ALL
), logged AS (
    SELECT logged_at::DATE AS log_date, source_stage AS stage, count(*) AS errors
    FROM error_log GROUP BY ALL
)
SELECT log_date, stage, coalesce(runs, 0) AS runs, coalesce(succeeded, 0) AS succeeded,
       coalesce(failed, 0) AS failed, coalesce(stuck, 0) AS stuck,
       {sql.percent("succeeded", "succeeded + failed")} AS success_pct,
       coalesce(errors, 0) AS errors
FROM started FULL JOIN logged USING (log_date, stage)
"""


def errors_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged error to the run of its stage that was in progress at the time."""
    dataset = open_dataset(spark, data_dir)
    return runs.errors_by_run(dataset.read("error_log"), dataset.read("stage_runs"))


ERRORS_BY_RUN_SQL = f"""
WITH candidates AS (
    FROM stage_runs QUALIFY run_id = max(run_id) OVER (PARTITION BY run_type, start_time)
), matched AS (
    SELECT *, coalesce(end_time >= logged_at, true) AS belongs
    FROM error_log ASOF LEFT JOIN candidates ON source_stage = run_type AND logged_at >= start_time
)
SELECT error_id, logged_at, source_stage, error_type, if(belongs, run_id, NULL) AS run_id,
       if(belongs, status, NULL) AS run_status,
       if(belongs, {sql.seconds_between("start_time", "logged_at")}, NULL) AS seconds_into_run
FROM matched
"""


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed runs per stage."""
    return runs.find_failure_streaks(open_dataset(spark, data_dir).read("stage_runs"))


RUN_FAILURE_STREAKS_SQL = """
WITH finished AS (
    SELECT *, lead(start_time) OVER stage AS next_start,
           row_number() OVER stage AS position,
           position - row_number() OVER (PARTITION BY run_type, status ORDER BY start_time, run_id)
               AS island
    FROM stage_runs WHERE status IN ('success', 'failed')
    WINDOW stage AS (PARTITION BY run_type ORDER BY start_time, run_id)
)
SELECT run_type, arg_min(run_id, position) AS first_run_id, count(*) AS failures,
       min(start_time) AS first_failed_at, max(start_time) AS last_failed_at,
       arg_max_null(next_start, position) AS recovered_at
FROM finished WHERE status = 'failed' GROUP BY run_type, island HAVING count(*) >= 3
"""


def run_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that were unusually slow or fast for their stage."""
    return runs.find_duration_anomalies(
        open_dataset(spark, data_dir).read("stage_runs")
    )


RUN_DURATION_ANOMALIES_SQL = """
WITH timed AS (
    SELECT run_id, run_type, epoch_us(end_time) - epoch_us(start_time) AS micros,
           median(micros) OVER (PARTITION BY run_type) AS centre
    FROM stage_runs WHERE status = 'success' AND end_time IS NOT NULL
), spread AS (
    SELECT *, median(abs(micros - centre)) OVER (PARTITION BY run_type) AS mad FROM timed
)
SELECT run_id, run_type, micros / 1000 AS duration_ms, centre / 1000 AS median_ms,
       mad / 1000 AS mad_ms, if(micros > centre, 'slow', 'fast') AS direction
FROM spread WHERE abs(micros - centre) > 5 * mad
"""


def batch_write_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute write throughput and batch latency per day and collection."""
    return runs.compute_write_throughput(
        open_dataset(spark, data_dir).read("batch_log")
    )


BATCH_WRITE_THROUGHPUT_SQL = """
SELECT logged_at::DATE AS log_date, collection_name, count(*) AS batches,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(timed_ms) AS timed_batches,
       1000 * sum(row_count) FILTER (timed_ms IS NOT NULL) / sum(timed_ms) AS rows_per_second,
       list_sort(list(timed_ms))[(count(timed_ms) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(timed_ms))[(count(timed_ms) * 95 + 99) // 100] AS p95_ms
FROM (
    SELECT *, if(duration_ms > 0 AND row_count IS NOT NULL, duration_ms, NULL) AS timed_ms
    FROM batch_log
)
GROUP BY log_date, collection_name
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag, in offsets and in pending messages."""
    dataset = open_dataset(spark, data_dir)
    return offsets.consumer_lag(
        dataset.read("offset_log"), dataset.read("topic_messages")
    )


CONSUMER_LAG_SQL = """
WITH saved AS (
    SELECT consumer_group, topic, partition_id,
           arg_max(msg_offset, (logged_at, metric_id)) AS saved_offset, max(logged_at) AS saved_at
    FROM offset_log
    WHERE consumer_group IS NOT NULL AND partition_id IS NOT NULL AND msg_offset IS NOT NULL
    GROUP BY ALL
)
SELECT consumer_group, topic, partition_id, saved_offset, saved_at, max(msg_offset) AS head_offset,
       if(head_offset < saved_offset, 0, head_offset - saved_offset) AS offset_lag,
       count(DISTINCT msg_offset) FILTER (msg_offset > saved_offset) AS pending_messages
FROM saved LEFT JOIN topic_messages USING (topic, partition_id)
GROUP BY consumer_group, topic, partition_id, saved_offset, saved_at
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, redelivered and out-of-order messages per topic partition."""
    return offsets.offset_audit(open_dataset(spark, data_dir).read("topic_messages"))


TOPIC_OFFSET_AUDIT_SQL = """
WITH neighbours AS (
    SELECT topic, partition_id, msg_offset, count(*) AS copies,
           coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS skipped,
           sent_at < lag(sent_at) OVER in_order AS goes_back
    FROM topic_messages GROUP BY topic, partition_id, msg_offset, sent_at
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       deliveries - messages AS redeliveries,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, sum(skipped)::BIGINT AS missing_offsets,
       max(skipped) AS longest_gap, count(*) FILTER (goes_back) AS out_of_order
FROM neighbours GROUP BY topic, partition_id
"""


def recent_raw_count(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the raw collection's maximum document count in the past hour."""
    dataset = open_dataset(spark, data_dir)
    start_date = lookback_start_date(as_of, snapshots.SNAPSHOT_VALIDITY)
    return snapshots.recent_raw_count(
        dataset.read_since("size_snapshots", start_date), as_of
    )


RECENT_RAW_COUNT_SQL = f"""
SELECT coalesce(max(document_count), 0) AS raw_count
FROM size_snapshots WHERE collection_name = 'raw' AND taken_at >= {sql.NOW} - INTERVAL 1 HOUR
"""


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the snapshot count, time range and peak size of each collection."""
    return snapshots.summarize_snapshot_history(
        open_dataset(spark, data_dir).read("size_snapshots")
    )


SNAPSHOT_HISTORY_SQL = """
SELECT collection_name, count(*) AS entries, max(document_count) AS max_documents,
       min(taken_at) AS first_entry, max(taken_at) AS last_entry
FROM size_snapshots GROUP BY collection_name
"""


def snapshot_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the view of snapshot freshness per collection, based on today's snapshots."""
    return create_view("snapshot_freshness", open_dataset(spark, data_dir).read, as_of)


SNAPSHOT_FRESHNESS_SQL = f"""
SELECT collection_name, max(taken_at) AS last_update,
       {sql.seconds_between("last_update", sql.NOW)} / 60 AS minutes_since_last_update,
       count(*) AS total_entries_today
FROM size_snapshots WHERE taken_at >= {sql.NOW}::DATE GROUP BY collection_name
"""


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest snapshots, with the size in bytes parsed from their metadata."""
    return snapshots.get_latest_snapshots(
        open_dataset(spark, data_dir).read("size_snapshots")
    )


LATEST_SNAPSHOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY taken_at DESC, snapshot_id DESC)::INT AS rank,
       snapshot_id, taken_at, collection_name, document_count,
       {sql.text("size_bytes")} AS size_bytes
FROM (SELECT *, {sql.json_object("metadata")} AS j FROM size_snapshots)
ORDER BY rank LIMIT 10
"""


def cleaned_to_raw_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaned document count as a percentage of the raw count over time."""
    return snapshots.compute_cleaned_to_raw_ratio(
        open_dataset(spark, data_dir).read("size_snapshots")
    )


CLEANED_TO_RAW_RATIO_SQL = """
WITH counted AS (FROM size_snapshots WHERE document_count IS NOT NULL)
SELECT c.snapshot_id, c.taken_at, c.document_count AS cleaned_count,
       r.snapshot_id AS raw_snapshot_id, r.document_count AS raw_count,
       c.document_count * 100 / nullif(r.document_count, 0) AS kept_pct
FROM counted c
LEFT JOIN (FROM counted WHERE collection_name = 'raw') r
    ON r.taken_at BETWEEN c.taken_at - INTERVAL 1 HOUR AND c.taken_at
WHERE c.collection_name = 'cleaned'
QUALIFY row_number() OVER (
    PARTITION BY c.snapshot_id ORDER BY r.taken_at DESC, r.snapshot_id DESC
) = 1
"""


def event_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event's record count per store, furthest store reached and load latency."""
    dataset = open_dataset(spark, data_dir)
    source_dfs = map(
        dataset.read_for_parsing, ("feed_pages", "topic_messages", "raw_docs")
    )
    return flow.event_flow(*source_dfs, dataset.read("market_events"))


EVENT_FLOW_AUDIT_SQL = f"""
SELECT slug, {sql.count_where("store = 1")} AS in_feed, {sql.count_where("store = 2")} AS in_topic,
       {sql.count_where("store = 3")} AS in_raw, {sql.count_where("store = 4")} AS in_typed,
       ['feed', 'topic', 'raw', 'typed'][max(store)] AS reached,
       min(seen_at) FILTER (store < 4) AS first_seen_at,
       min(seen_at) FILTER (store = 4) AS first_loaded_at,
       {sql.seconds_between("first_seen_at", "first_loaded_at")} AS delay_seconds
FROM (
    SELECT 1, {sql.text("slug")}, fetched_at FROM {sql.ELEMENTS} JOIN feed_pages USING (page_id)
    UNION ALL SELECT 2, {sql.text("slug")}, sent_at FROM {sql.MESSAGES}
    UNION ALL SELECT 3, {sql.text("slug")}, landed_at FROM {sql.DOCUMENTS}
    UNION ALL SELECT 4, slug, inserted_at FROM market_events
) AS records (store, slug, seen_at)
WHERE slug <> '' GROUP BY slug
"""
