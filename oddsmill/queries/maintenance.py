"""Maintenance queries that run each job on a working copy and read back its output."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json

from oddsmill.functions.times import elapsed
from oddsmill.operators.cleaning import entries_without_keys
from oddsmill.operators.parsing import with_entries
from oddsmill.operators.upkeep import RETENTION_DAYS
from oddsmill.plans import maintenance
from oddsmill.plans.layout import DailyEvents, day_summary
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.sources.dataset import open_dataset

RELOADED_DAY = date(2026, 3, 14)


def collect_size_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Append size snapshots of the raw and cleaned collections to the snapshot log.

    Datasets do not include a cleaned collection, so its size is computed by dropping the
    unwanted keys from the raw documents and serializing them as compact JSON.
    """
    dataset = open_dataset(spark, data_dir)
    parsed_df = with_entries(dataset.read_for_parsing("raw_docs"), col("doc"))
    json_objects_df = parsed_df.filter(col("entries").isNotNull())
    cleaned_df = json_objects_df.select(to_json(entries_without_keys()).alias("doc"))
    warehouse = dataset.working_copy(
        "size_snapshots", raw_docs=dataset.read("raw_docs"), cleaned_docs=cleaned_df
    )
    sizes = from_json("metadata", "size_bytes bigint, avg_doc_size bigint")
    snapshots_df = maintenance.collect_snapshots(warehouse, as_of).withColumn(
        "sizes", sizes
    )
    snapshot_columns = ("collection_name", "taken_at", "document_count", "sizes.*")
    return snapshots_df.select(*snapshot_columns, "insert_count", "insert_duration_ms")


COLLECT_SIZE_SNAPSHOTS_SQL = f"""
SELECT unnest(['raw', 'cleaned']) AS collection_name, {sql.NOW} AS taken_at,
       unnest([count(*), count(j)]) AS document_count,
       NULL::INT AS insert_count, NULL::INT AS insert_duration_ms
FROM {sql.DOCUMENTS}
"""


def run_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge run completion records into the run log and return every run with its duration."""
    warehouse = open_dataset(spark, data_dir).working_copy("stage_runs", "run_ends")
    runs_df = maintenance.merge_run_log(warehouse)
    duration = elapsed(col("start_time"), col("end_time"))
    return runs_df.drop("metadata").withColumn("duration_seconds", duration)


RUN_LOG_MERGE_SQL = f"""
SELECT *, {sql.seconds_between("start_time", "end_time")} AS duration_seconds
FROM (
    SELECT run_id, run_type, start_time, end_time, status, records_processed, error_message,
           false AS applied
    FROM stage_runs ANTI JOIN run_ends USING (run_id)
    UNION ALL
    SELECT run_id, run_type, start_time, e.end_time, e.status, e.records_processed,
           e.error_message, true
    FROM stage_runs JOIN run_ends e USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY e.end_time DESC, end_id DESC) = 1
)
"""


def expire_ended_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete events that ended more than ``retention_days`` ago and return the remaining rows."""
    warehouse = open_dataset(spark, data_dir).working_copy("market_events")
    maintenance.expire_events(warehouse, as_of, retention_days)
    columns = (
        "doc_id",
        "row_id",
        "slug",
        "title",
        "category",
        "volume_num",
        "end_date",
    )
    return warehouse.market_events.read().select(*columns, "inserted_at", "updated_at")


EXPIRE_ENDED_EVENTS_SQL = f"""
SELECT doc_id, row_id, slug, title, category, volume_num, end_date, inserted_at, updated_at
FROM market_events WHERE (end_date < {sql.NOW} - INTERVAL 30 DAYS) IS NOT TRUE
"""


def expire_old_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXPORT_TIME,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Delete size snapshots older than ``retention_days`` and return the remaining rows."""
    warehouse = open_dataset(spark, data_dir).working_copy("size_snapshots")
    maintenance.expire_snapshots(warehouse, as_of, retention_days)
    return warehouse.size_snapshots.read()


EXPIRE_OLD_SNAPSHOTS_SQL = f"""
SELECT * FROM size_snapshots WHERE taken_at >= {sql.NOW} - INTERVAL 30 DAYS
"""


def events_by_date_layout(
    spark: SparkSession, data_dir: str, reload_date: date = RELOADED_DAY
) -> DataFrame:
    """Write events partitioned by insert date, reload one partition and summarize each date."""
    dataset = open_dataset(spark, data_dir)
    events_df = dataset.read("market_events")
    partitioned_table = DailyEvents(dataset.working_copy().folder / "events_by_day")
    partitioned_table.write(events_df)
    partitioned_table.reload_day(events_df, reload_date)
    return day_summary(partitioned_table.read())


EVENTS_BY_DATE_LAYOUT_SQL = """
SELECT inserted_at::DATE AS insert_date, count(*) AS records,
       sum(volume_num)::DECIMAL(30, 4) AS total_volume,
       min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM market_events GROUP BY ALL
"""
