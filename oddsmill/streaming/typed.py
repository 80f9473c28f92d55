"""Typed events and running totals from a topic. Messages are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from oddsmill import schemas
from oddsmill.operators.messages import decode_typed
from oddsmill.operators.ranking import latest_per_key
from oddsmill.sources.files import Location
from oddsmill.sources.sinks import Sink
from oddsmill.sources.table import Table
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.runner import MicroBatch, TriggerConfig, run_batches

CATEGORY_TOTALS = schemas.schema(
    batch_id=schemas.LONG,
    category=schemas.STRING,
    event_count=schemas.LONG,
    avg_volume=schemas.DOUBLE,
    total_volume=schemas.DOUBLE,
)


def typed_events(warehouse: Warehouse) -> Table:
    """Return the sink table for typed events."""
    return warehouse.table("typed_events", schemas.TYPED_STREAM)


def get_totals_history(warehouse: Warehouse) -> Table:
    """Return the sink table for category totals."""
    return warehouse.table("category_totals", CATEGORY_TOTALS)


def emit_typed_events(
    messages: DataFrame,
    sink: Sink,
    progress_dir: Location,
    pace: TriggerConfig | None = None,
) -> None:
    """Write each message in a stream to ``sink`` as a ``schemas.TYPED_STREAM`` row."""
    run_batches(
        decode_typed(messages),
        lambda batch: sink.append(batch.rows, batch.key),
        progress_dir,
        pace,
    )


def category_totals(messages: DataFrame) -> DataFrame:
    """Aggregate message count and volume by category. Malformed messages have a null category."""
    read_schema = schemas.schema(
        schemas.TYPED_STREAM["category"], schemas.TYPED_STREAM["volume"]
    )
    return (
        decode_typed(messages, read_schema)
        .groupBy("category")
        .agg(
            count("*").alias("event_count"),
            avg("volume").alias("avg_volume"),
            F.sum("volume").alias("total_volume"),
        )
    )


def emit_category_totals(
    messages: DataFrame,
    sink: Sink,
    progress_dir: Location,
    pace: TriggerConfig | None = None,
) -> None:
    """Append the totals updated by each batch to ``sink``, tagged with the batch id."""

    def append_totals(batch: MicroBatch) -> None:
        sink.append(
            batch.rows.withColumn("batch_id", lit(batch.number).cast("long")), batch.key
        )

    run_batches(
        category_totals(messages),
        append_totals,
        progress_dir,
        pace,
        output_mode="update",
    )


def get_current_totals(history: DataFrame) -> DataFrame:
    """Return the latest totals for each category."""
    metric_columns = ["event_count", "avg_volume", "total_volume"]
    return latest_per_key(history, ["category"], ["batch_id"], metric_columns)
