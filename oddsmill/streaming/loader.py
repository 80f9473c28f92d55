"""Incremental load from the topic directly into the typed table, without truncating it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from oddsmill.functions.times import timestamp_ntz_literal, utc_now
from oddsmill.operators.messages import payload_text
from oddsmill.plans.upsert import Upsert
from oddsmill.sources.spread import repartition_for_parsing
from oddsmill.sources.topic import Topic
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.runner import MicroBatch, TriggerConfig, run_batches
from oddsmill.streaming.state import SeenMessages


def load_topic(
    topic: Topic, warehouse: Warehouse, pace: TriggerConfig | None = None
) -> int:
    """Upsert new, valid messages into ``market_events``; write invalid ones to ``rejected_docs``.

    The first row stored with a condition id keeps it, even under concurrent loads. A message
    already loaded through the raw collection updates its existing row. Flattening reads none of
    the keys that cleaning removes, so a single parse covers both cleaning and loading.

    Returns the number of messages loaded.
    """
    seen_messages = SeenMessages(warehouse, "market_events")

    with warehouse.log.run("postgres_load", mode="stream") as run:

        def load_batch(batch: MicroBatch) -> None:
            now = utc_now()
            with seen_messages.first_deliveries(batch.rows, batch.key) as new_messages:
                docs = _as_documents(repartition_for_parsing(new_messages), now)
                result = Upsert(docs, warehouse, now, batch.key).commit()
                row_counts = {"market_events": result.accepted}
                warehouse.log.writes(row_counts, result.rows.duration_ms, batch.key)
                run.records += result.accepted

        run_batches(topic.stream(), load_batch, warehouse.progress("loader"), pace)
    return run.records


def _as_documents(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Decode payloads as text, keeping the bytes of undecodable payloads for quarantine."""
    docs = messages.withColumns(
        {"doc": payload_text(), "landed_at": timestamp_ntz_literal(as_of)}
    )
    return docs.withColumn("payload", when(col("doc").isNull(), col("payload")))
