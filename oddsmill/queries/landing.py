"""Queries covering the topic consumer's start modes, metrics and error log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    json_object_keys,
    octet_length,
)

from oddsmill.operators.identity import with_event_id
from oddsmill.operators.messages import REJECT_REASON_MESSAGES
from oddsmill.plans.maintenance import log_unreadable_messages
from oddsmill.queries import common as sql
from oddsmill.queries.common import EXPORT_TIME
from oddsmill.schemas import POSITION_COLUMNS
from oddsmill.sources.dataset import open_dataset
from oddsmill.sources.topic import PARTITION_KEY
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import batching, consumer

TAIL_FROM = datetime(2026, 3, 14)


def _read_consumed_messages(warehouse: Warehouse) -> DataFrame:
    """Return all consumed messages, both landed and quarantined."""
    landed_df = warehouse.raw_docs.read()
    quarantined_df = warehouse.bad_messages.read()
    return landed_df.unionByName(quarantined_df, allowMissingColumns=True)


def topic_land_stream(
    spark: SparkSession, data_dir: str, batch_size: int = 100_000
) -> DataFrame:
    """Land the topic in an empty raw collection and return the stored documents.

    Each partition is written in batches of ``batch_size`` messages.
    """
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    consumer.land_topic(dataset.topic(batch_size), warehouse)
    key_count = array_size(array_distinct(json_object_keys("doc"))).alias("key_count")
    landed_df = with_event_id(warehouse.raw_docs.read(), col("doc"))
    return landed_df.select(
        *POSITION_COLUMNS, "doc_id", "sent_at", "doc", "event_id", key_count
    )


TOPIC_LAND_STREAM_SQL = f"""
SELECT topic, partition_id, msg_offset, sent_at, j AS doc, {sql.text("id")} AS event_id,
       len(json_keys(j))::INT AS key_count
FROM {sql.MESSAGES} WHERE j IS NOT NULL
"""


def topic_backlog_catch_up(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Land the backlog in fixed-size batches; return each batch with the remaining consumer lag."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    consumer.land_topic(dataset.topic(batch_size), warehouse)
    return batching.landed_batches(warehouse).read().drop("consumer_group", "write_ms")


TOPIC_BACKLOG_CATCH_UP_SQL = f"""
SELECT topic, partition_id, (place - 1) // 100 + 1 AS batch_number,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*)::INT AS messages,
       count(j)::INT AS landed, (count(*) - count(j))::INT AS quarantined,
       min(total - place) AS remaining
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS place,
           count(*) OVER (PARTITION BY topic, partition_id) AS total
    FROM {sql.MESSAGES}
)
GROUP BY topic, partition_id, batch_number
"""


def topic_drain_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the whole topic to the existing raw collection and count documents per event."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy("raw_docs")
    consumer.land_topic(dataset.topic(), warehouse)
    stored_df = with_event_id(warehouse.raw_docs.read(), col("doc"))
    return stored_df.groupBy("event_id").agg(
        count_if(col("topic").isNull()).alias("docs_before"),
        count("topic").alias("docs_added"),
        count("*").alias("docs_after"),
    )


TOPIC_DRAIN_APPEND_SQL = f"""
SELECT {sql.text("id")} AS event_id, {sql.count_where("NOT added")} AS docs_before,
       {sql.count_where("added")} AS docs_added, count(*) AS docs_after
FROM (
    SELECT j, false AS added FROM {sql.DOCUMENTS}
    UNION ALL
    SELECT j, true FROM {sql.MESSAGES} WHERE j IS NOT NULL
)
GROUP BY ALL
"""


def topic_tail_new_messages(
    spark: SparkSession, data_dir: str, start_time: datetime = TAIL_FROM
) -> DataFrame:
    """Consume and return each partition's messages from the first at or after ``start_time``."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    consumer.ingest_from_tail(dataset.topic(), warehouse, start_time)
    payload_bytes = coalesce(octet_length("doc"), octet_length("payload")).alias(
        "payload_bytes"
    )
    return _read_consumed_messages(warehouse).select(
        *POSITION_COLUMNS, "sent_at", payload_bytes
    )


TOPIC_TAIL_NEW_MESSAGES_SQL = f"""
SELECT DISTINCT topic, partition_id, msg_offset, sent_at,
       octet_length(payload)::INT AS payload_bytes
FROM topic_messages
QUALIFY msg_offset >= min(msg_offset) FILTER (sent_at >= TIMESTAMP '{TAIL_FROM}')
                      OVER (PARTITION BY topic, partition_id)
"""


def topic_resume_from_offsets(
    spark: SparkSession, data_dir: str, consumer_group: str = consumer.DEFAULT_GROUP
) -> DataFrame:
    """Resume ``consumer_group`` after its last logged offsets and return the consumed messages."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy("offset_log")
    consumer.ingest_after_logged_offsets(dataset.topic(), warehouse, consumer_group)
    consumed_df = with_event_id(_read_consumed_messages(warehouse), col("doc"))
    is_landed = col("reason").isNull().alias("landed")
    with_offsets_df = consumed_df.join(
        consumer.get_resume_offsets(warehouse, consumer_group),
        list(PARTITION_KEY),
        "left",
    )
    return with_offsets_df.select(
        *POSITION_COLUMNS, "resumed_after", is_landed, "event_id"
    )


TOPIC_RESUME_FROM_OFFSETS_SQL = f"""
WITH saved AS (
    SELECT topic, partition_id, arg_max(msg_offset, (logged_at, metric_id)) AS resumed_after
    FROM offset_log
    WHERE consumer_group = '{consumer.DEFAULT_GROUP}' AND msg_offset IS NOT NULL
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, resumed_after, j IS NOT NULL AS landed,
       {sql.text("id")} AS event_id
FROM {sql.MESSAGES} LEFT JOIN saved USING (topic, partition_id)
WHERE resumed_after IS NULL OR msg_offset > resumed_after
"""


def stream_offset_metrics(
    spark: SparkSession, data_dir: str, consumer_group: str = consumer.DEFAULT_GROUP
) -> DataFrame:
    """Log the offsets of each batch ``consumer_group`` reads and aggregate them per partition."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    consumer.log_offsets(dataset.topic(), warehouse, consumer_group)
    return (
        warehouse.offset_log.read()
        .groupBy(*PARTITION_KEY, "consumer_group")
        .agg(
            F.sum("messages_count").alias("messages_count"),
            F.max("msg_offset").alias("highest_offset"),
            count("*").alias("records"),
        )
    )


STREAM_OFFSET_METRICS_SQL = f"""
SELECT topic, partition_id, '{consumer.DEFAULT_GROUP}' AS consumer_group,
       count(*) AS messages_count, max(msg_offset) AS highest_offset
FROM topic_messages GROUP BY ALL
"""


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic and aggregate the logged row counts and write durations per collection."""
    dataset = open_dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    consumer.land_topic(dataset.topic(), warehouse)
    return (
        warehouse.batch_log.read()
        .groupBy("collection_name")
        .agg(
            F.sum("row_count").alias("total_rows"),
            count("*").alias("batches"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )


STREAM_BATCH_METRICS_SQL = f"""
SELECT if(j IS NULL, 'quarantine', 'raw') AS collection_name, count(*) AS total_rows
FROM {sql.MESSAGES} GROUP BY ALL
"""


def rejected_messages_log(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Log an error per unparseable message; return the errors with topic, partition and offset."""
    dataset = open_dataset(spark, data_dir)
    messages_df = dataset.read_for_parsing("topic_messages")
    errors_df = log_unreadable_messages(messages_df, dataset.working_copy(), as_of)
    context_schema = (
        "topic string, partition_id bigint, msg_offset bigint, payload_bytes int"
    )
    return errors_df.withColumn(
        "context", from_json("context_json", context_schema)
    ).select(
        *(f"context.{name}" for name in POSITION_COLUMNS),
        "logged_at",
        "source_stage",
        "error_type",
        "context.payload_bytes",
        "error_message",
        "context_json",
    )


REJECTED_MESSAGES_LOG_SQL = f"""
SELECT topic, partition_id, msg_offset, {sql.NOW} AS logged_at, 'consumer' AS source_stage,
       error_type, payload_bytes, (MAP {REJECT_REASON_MESSAGES})[error_type] AS error_message,
       json_object('topic', topic, 'partition_id', partition_id, 'msg_offset', msg_offset,
                   'payload_bytes', payload_bytes)::VARCHAR AS context_json
FROM (
    SELECT *, coalesce(octet_length(payload), 0)::INT AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'empty_payload'
                WHEN json_valid(content) THEN 'not_an_object'
                ELSE 'malformed_json' END AS error_type
    FROM {sql.MESSAGES} WHERE j IS NULL
)
"""
