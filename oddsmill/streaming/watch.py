"""Streaming tables that track the topic's hourly data quality and each event's latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmill import schemas
from oddsmill.functions.metrics import presence_flag, quality_alert, safe_percent
from oddsmill.functions.times import time_bucket
from oddsmill.operators.messages import decode_typed, payload_text
from oddsmill.operators.parsing import field, is_object, with_fields
from oddsmill.operators.ranking import latest_per_key
from oddsmill.sources.scratch import stage
from oddsmill.sources.topic import Topic
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.runner import MicroBatch, TriggerConfig, run_batches
from oddsmill.streaming.state import MergeOnReadTable, SeenMessages

HOURLY_COUNTS = schemas.schema(
    hour_start=schemas.TIMESTAMP_NTZ,
    messages=schemas.LONG,
    documents=schemas.LONG,
    complete=schemas.LONG,
)

STATE_COLUMNS = ("title", "category", "closed", "volume", "liquidity")
SEND_ORDER_COLUMNS = ("sent_at", *schemas.POSITION_COLUMNS)
EVENT_STATES = schemas.schema(
    *(schemas.TYPED_STREAM[name] for name in STATE_COLUMNS),
    *(schemas.MESSAGES[name] for name in SEND_ORDER_COLUMNS),
    event_id=schemas.STRING,
    first_sent_at=schemas.TIMESTAMP_NTZ,
)


def hourly_quality(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of data quality metrics by hour of ``sent_at``.

    It counts messages, parseable documents, and documents with both an image and an icon.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in ("messages", "documents", "complete"))
        )

    def score_quality(totals: DataFrame) -> DataFrame:
        scored = totals.withColumn(
            "quality_pct", safe_percent(col("complete"), col("documents"))
        )
        return scored.withColumn("alert", quality_alert(col("quality_pct")))

    return MergeOnReadTable(
        warehouse, "hourly_quality", HOURLY_COUNTS, sum_counts, score_quality
    )


def watch_quality(
    topic: Topic, warehouse: Warehouse, pace: TriggerConfig | None = None
) -> None:
    """Update ``hourly_quality``, counting each message once by send time, even if it is late."""
    quality_table = hourly_quality(warehouse)
    seen_messages = SeenMessages(warehouse, "hourly_quality")
    is_complete = presence_flag(field("image")) & presence_flag(field("icon"))
    parsed = with_fields(
        topic.stream_for_parsing(), payload_text(), texts=["image", "icon"]
    )
    counts = parsed.select(
        *schemas.POSITION_COLUMNS,
        *schemas.LINEAGE_COLUMNS,
        time_bucket("sent_at", "hour").alias("hour_start"),
        lit(1).alias("messages"),
        is_object().cast("int").alias("documents"),
        is_complete.cast("int").alias("complete"),
    )

    def update_counts(batch: MicroBatch) -> None:
        # Parse first so that deduplication operates on flags instead of full payloads.
        with seen_messages.first_deliveries(stage(batch.rows), batch.key) as new_counts:
            quality_table.add(new_counts, batch.key)

    run_batches(counts, update_counts, warehouse.progress("hourly_quality"), pace)
    quality_table.compact()


def event_states(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of each event's latest values and earliest send time."""

    def get_latest_states(states: DataFrame) -> DataFrame:
        first_sent_at = F.min("first_sent_at").alias("first_sent_at")
        columns = (*SEND_ORDER_COLUMNS, *STATE_COLUMNS)
        return latest_per_key(
            states, ["event_id"], SEND_ORDER_COLUMNS, columns, first_sent_at
        )

    return MergeOnReadTable(warehouse, "event_states", EVENT_STATES, get_latest_states)


def watch_events(
    topic: Topic, warehouse: Warehouse, pace: TriggerConfig | None = None
) -> None:
    """Update ``event_states``. Duplicate and late messages never overwrite newer state."""
    state_table = event_states(warehouse)
    updates = (
        decode_typed(topic.stream_for_parsing(), keep=SEND_ORDER_COLUMNS)
        .filter(presence_flag("id"))
        .withColumns({"event_id": col("id"), "first_sent_at": col("sent_at")})
        .select(*EVENT_STATES.names)
    )
    progress_dir = warehouse.progress("event_states")
    run_batches(
        updates,
        lambda batch: state_table.add(batch.rows, batch.key),
        progress_dir,
        pace,
    )
    state_table.compact()
