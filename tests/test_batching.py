"""Test that fixed-size batches are independent of file boundaries, triggers and restarts."""

from __future__ import annotations

import random
from dataclasses import astuple
from datetime import timedelta

import pytest

from oddsmill import KafkaTopic, schemas
from oddsmill.plans.routes import sync_cycle
from oddsmill.streaming import batching, consumer
from tests.helpers import NOW, crash_on_commit, write_stream_file, message, values

METRIC_COLUMNS = (
    "partition_id",
    "batch_number",
    "first_offset",
    "last_offset",
    "landed",
    "remaining",
)

# Partition 0 has 300 messages at even offsets (every 50th is malformed); partition 1 has 130.
BACKLOG = [message(2 * n, {} if n % 50 else b"?") for n in range(300)]
BACKLOG += [message(n, {}, partition=1) for n in range(130)]
EXPECTED_LOG = [
    (0, 1, 0, 198, 98, 200),
    (0, 2, 200, 398, 98, 100),
    (0, 3, 400, 598, 98, 0),
    (1, 1, 0, 99, 100, 30),
    (1, 2, 100, 129, 30, 0),
]


def send(topic, messages) -> None:
    write_stream_file(topic.location.path, schemas.MESSAGES, messages)


@pytest.fixture
def write_times(monkeypatch) -> list[int]:
    """Record the duration of each consumer write in milliseconds."""
    durations_ms = []
    original_write = consumer.write_split

    def write_and_record_duration(*args):
        parts = original_write(*args)
        durations_ms.append(parts[0].duration_ms)
        return parts

    monkeypatch.setattr(consumer, "write_split", write_and_record_duration)
    return durations_ms


@pytest.mark.parametrize(
    ("shuffled", "bounds"),
    [(False, {"files_per_batch": 1}), (True, {"bytes_per_trigger": 1}), (True, {})],
)
def test_batch_log_is_independent_of_file_boundaries(
    warehouse, write_times, shuffled, bounds
):
    topic = warehouse.topic(messages_per_batch=100, **bounds)
    messages = (
        random.Random(3).sample(BACKLOG + BACKLOG[::9], 478) if shuffled else BACKLOG
    )
    for start in range(0, len(messages), 160):
        send(topic, messages[start : start + 160])
    assert consumer.land_topic(topic, warehouse) == 424
    assert values(batching.landed_batches(warehouse), *METRIC_COLUMNS) == EXPECTED_LOG
    assert len(set(values(warehouse.raw_docs, "doc_id"))) == 424
    logged_offsets = values(
        warehouse.offset_log, "partition_id", "msg_offset", "reported_lag"
    )
    assert logged_offsets == [(row[0], row[3], row[5]) for row in EXPECTED_LOG]
    assert sum(values(warehouse.batch_log, "row_count")) == 430
    assert sum(values(warehouse.batch_log, "duration_ms")) == sum(write_times)
    assert warehouse.trigger_log.read().count() == (3 if bounds else 1)


@pytest.mark.parametrize(
    ("table", "after"),
    [("partition_heads", False), ("partition_heads", True), ("raw_docs", True)],
)
def test_pending_messages_are_ingested_exactly_once_after_crash(
    warehouse, table, after
):
    topic = warehouse.topic(messages_per_batch=100)
    send(topic, BACKLOG[:150])
    assert consumer.land_topic(topic, warehouse, flush=False) == 98
    assert values(batching.get_pending_messages(warehouse), "msg_offset") == list(
        range(200, 300, 2)
    )
    send(topic, BACKLOG[140:])
    with crash_on_commit(table, after):
        consumer.land_topic(topic, warehouse, flush=False)
    consumer.land_topic(topic, warehouse)
    # When the first batch was written, only 50 more messages had been sent.
    assert values(batching.landed_batches(warehouse), *METRIC_COLUMNS) == [
        (*EXPECTED_LOG[0][:-1], 50),
        *EXPECTED_LOG[1:],
    ]
    assert (
        warehouse.raw_docs.read().count(),
        warehouse.bad_messages.read().count(),
    ) == (424, 6)
    assert batching.get_pending_messages(warehouse).isEmpty()


def test_previewed_backlog_completes_partial_batch_from_previous_run(warehouse):
    topic = warehouse.topic(files_per_batch=1, messages_per_batch=100)
    send(topic, BACKLOG[:40])
    assert consumer.land_topic(topic.unbounded(), warehouse, flush=False) == 0
    send(topic, BACKLOG[40::2])
    send(topic, BACKLOG[41::2])
    with crash_on_commit("seen_ids_raw_docs"):
        consumer.land_topic(topic, warehouse)
    consumer.land_topic(topic, warehouse)
    assert values(batching.landed_batches(warehouse), *METRIC_COLUMNS) == EXPECTED_LOG
    assert warehouse.raw_docs.read().count() == 424


def test_output_files_are_sized_by_bytes_without_shuffling_payloads(
    warehouse, monkeypatch, capsys
):
    topic = warehouse.topic(messages_per_batch=7)
    original_write = consumer.write_split

    def explain_and_write(df, *args):
        df.explain()
        return original_write(df, *args)

    monkeypatch.setattr(consumer, "write_split", explain_and_write)
    send(topic, BACKLOG)
    consumer.land_topic(topic, warehouse, flush=False)
    assert batching.landed_batches(warehouse).read().count() == 300 // 7 + 130 // 7
    assert len(warehouse.raw_docs.read().inputFiles()) == 1
    plan = capsys.readouterr().out
    assert "payload" in plan and "Exchange hashpartitioning" not in plan

    # A consumer without a batch size still ingests the previous consumer's pending messages.
    assert consumer.land_topic(warehouse.topic(), warehouse) == 300 % 7 + 130 % 7


def test_total_write_duration_is_logged_and_within_trigger_duration(
    warehouse, write_times
):
    earlier = NOW - timedelta(days=2)
    send(warehouse.topic(), [*BACKLOG, message(999, b"12345", sent_at=earlier)])
    consumer.land_topic(warehouse.topic(), warehouse)
    (trigger,) = warehouse.trigger_log.read().collect()
    logged_ms = sum(values(warehouse.batch_log, "duration_ms"))
    assert (
        0 < logged_ms == sum(write_times) <= trigger.handling_ms <= trigger.trigger_ms
    )
    assert tuple(trigger)[-3:] == (earlier, NOW, 5)


def test_kafka_byte_limit_is_converted_to_max_offsets_per_trigger(spark, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "_load", lambda topic, reader, options: options)
    topic = KafkaTopic(
        spark, "broker.example:9092", messages_per_batch=9, bytes_per_trigger=2**20
    )
    assert topic.stream()["maxOffsetsPerTrigger"] == "512"
    assert topic.unbounded().stream() == {"startingOffsets": "earliest"}


def test_sync_cycle_recovers_after_failed_load(warehouse):
    topic = warehouse.topic(messages_per_batch=2)
    old_timestamp = NOW - timedelta(days=99)
    payload = b'{"conditionId":1}'
    send(topic, [message(5, payload), message(6, b"?"), message(7, {})])
    with crash_on_commit("market_events"):
        sync_cycle(topic, warehouse, NOW)
    send(
        topic,
        [message(1, payload, sent_at=old_timestamp), message(7, {}), message(8, {})],
    )
    assert astuple(sync_cycle(topic, warehouse, NOW)) == (1, 2, 0, 2, 1, 1, 2, 36)
    assert astuple(sync_cycle(topic, warehouse, NOW, flush=True)) == (
        1,
        1,
        0,
        1,
        0,
        0,
        3,
        38,
    )
    assert values(warehouse.cleaned_docs, "msg_offset") == [1, 5, 7, 8]
    assert values(warehouse.rejected_docs, "msg_offset", "landed_at") == [
        (1, old_timestamp)
    ]
