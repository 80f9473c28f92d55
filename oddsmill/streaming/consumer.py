"""Topic consumer that ingests messages into the raw collection exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from oddsmill.functions.times import utc_now
from oddsmill.operators.messages import decode_documents
from oddsmill.reports.offsets import latest_logged_offsets
from oddsmill.schemas import LINEAGE_COLUMNS, POSITION_COLUMNS
from oddsmill.sources.spread import repartition_for_parsing
from oddsmill.sources.table import Part, Table, write_split
from oddsmill.sources.topic import (
    PARTITION_KEY,
    START_POSITIONS,
    Topic,
    filter_after_offsets,
)
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.batching import Batcher
from oddsmill.streaming.runner import MicroBatch, TriggerConfig, run_batches
from oddsmill.streaming.state import SeenMessages
from oddsmill.streaming.triggers import TriggerLog

DEFAULT_GROUP = "raw-lander"

_ANY_SIZE = 2**31 - 1


def land_topic(
    topic: Topic,
    warehouse: Warehouse,
    group: str = DEFAULT_GROUP,
    pace: TriggerConfig | None = None,
    *,
    flush: bool = True,
    dated_by_sender: bool = False,
    subscribe: Callable[[Topic], DataFrame] = lambda topic: topic.stream(),
) -> int:
    """Append JSON objects to ``raw_docs`` and all other messages to ``bad_messages``.

    Reading resumes from the checkpoint of ``group``, or starts at the earliest offset. Each batch
    logs both writes and its end offsets. If the topic sets ``messages_per_batch``, each partition
    is split into batches of that size. Partial batches are written on shutdown, or left for the
    next run if ``flush`` is false. Without a batch size, each trigger is a single batch.
    ``landed_at`` is the ingestion time, or the send time if ``dated_by_sender`` is set.

    Returns the number of documents appended to ``raw_docs``.
    """
    pace = pace or TriggerConfig()
    store_fn = partial(_store, warehouse=warehouse, dated_by_sender=dated_by_sender)
    progress_dir = warehouse.progress(group)
    seen_messages = SeenMessages(warehouse, "raw_docs")
    is_single_trigger = pace.interval_seconds is None and not topic.has_bounded_triggers

    with warehouse.log.run("consumer", consumer_group=group) as run:
        batcher = Batcher(
            warehouse, group, topic.messages_per_batch or _ANY_SIZE, store_fn
        )

        def preview_backlog(backlog: MicroBatch) -> None:
            run.records += batcher.preview(backlog)

        def ingest_in_batches(batch: MicroBatch) -> None:
            run.records += batcher.land(batch, is_last=flush and is_single_trigger)

        def ingest_single_batch(batch: MicroBatch) -> None:
            with seen_messages.first_deliveries(batch.rows, batch.key) as new_messages:
                run.records += _commit_and_log(
                    *store_fn(new_messages), warehouse, group, batch.key
                )

        if topic.messages_per_batch and topic.has_bounded_triggers:
            offsets = subscribe(topic.unbounded()).select(
                *POSITION_COLUMNS, *LINEAGE_COLUMNS
            )
            run_batches(offsets, preview_backlog, progress_dir / "backlog")
        handler = ingest_in_batches if topic.messages_per_batch else ingest_single_batch
        with TriggerLog(warehouse, group) as trigger_log:
            messages = trigger_log.observe(subscribe(topic))
            run_batches(messages, handler, progress_dir, pace, name=trigger_log.name)
        if flush:
            run.records += batcher.flush()
    return run.records


def ingest_from_tail(
    topic: Topic,
    warehouse: Warehouse,
    start: datetime | None = None,
    group: str = DEFAULT_GROUP,
    pace: TriggerConfig | None = None,
) -> int:
    """Skip the backlog and ingest from the ``start`` timestamp, or only new messages if unset."""

    def subscribe_from_tail(source: Topic) -> DataFrame:
        return source.tail(start, warehouse.progress(group))

    return land_topic(topic, warehouse, group, pace, subscribe=subscribe_from_tail)


def ingest_after_logged_offsets(
    topic: Topic,
    warehouse: Warehouse,
    group: str = DEFAULT_GROUP,
    pace: TriggerConfig | None = None,
) -> int:
    """Resume from the last logged offsets of a consumer that left no checkpoint."""
    offsets = get_resume_offsets(warehouse, group)

    def subscribe_after_offsets(source: Topic) -> DataFrame:
        return filter_after_offsets(source.stream(), offsets).drop("resumed_after")

    return land_topic(topic, warehouse, group, pace, subscribe=subscribe_after_offsets)


def get_resume_offsets(warehouse: Warehouse, group: str) -> DataFrame:
    """Return the group's logged offsets from a snapshot saved on the first call."""
    snapshot = Table(warehouse.progress(group) / "logged_positions", START_POSITIONS)
    if not snapshot.exists():
        group_log = warehouse.offset_log.read().filter(col("consumer_group") == group)
        resumed_after = col("saved_offset").alias("resumed_after")
        snapshot.replace(
            latest_logged_offsets(group_log).select(*PARTITION_KEY, resumed_after)
        )
    return snapshot.read()


def _store(
    messages: DataFrame, warehouse: Warehouse, dated_by_sender: bool
) -> tuple[Part, Part]:
    docs = decode_documents(repartition_for_parsing(messages.drop("serial")), utc_now())
    if dated_by_sender:
        docs = docs.withColumn("landed_at", coalesce("sent_at", "landed_at"))
    return write_split(
        docs, col("reason").isNull(), warehouse.raw_docs, warehouse.bad_messages
    )


def _commit_and_log(
    raw: Part, bad: Part, warehouse: Warehouse, group: str, key: str
) -> int:
    raw, bad = warehouse.raw_docs.commit(raw, key), warehouse.bad_messages.commit(
        bad, key
    )
    warehouse.log.writes(
        {"raw": raw.rows, "quarantine": bad.rows}, raw.duration_ms, key
    )
    raw_offsets, bad_offsets = (
        part.read().select(*POSITION_COLUMNS) for part in (raw, bad)
    )
    warehouse.log.offsets(raw_offsets.union(bad_offsets), group, key)
    return raw.rows


def log_offsets(
    topic: Topic,
    warehouse: Warehouse,
    group: str = DEFAULT_GROUP,
    pace: TriggerConfig | None = None,
) -> None:
    """Log each batch's offsets without ingesting messages. Duplicate deliveries are counted."""
    offsets = topic.stream().select(*PARTITION_KEY, "msg_offset")
    run_batches(
        offsets,
        lambda batch: warehouse.log.offsets(batch.rows, group, batch.key),
        warehouse.progress(f"{group}-offsets"),
        pace,
    )
