from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from oddsmill import FolderTopic, schemas
from oddsmill.plans import key_index
from oddsmill.plans.loader import full_load
from oddsmill.reports.offsets import latest_logged_offsets
from oddsmill.sources.table import Snapshot
from oddsmill.streaming import batching, consumer, state
from oddsmill.streaming.loader import load_topic
from oddsmill.streaming.runner import TriggerConfig
from tests.helpers import (
    NOW,
    crash_on_commit,
    write_stream_file,
    documents,
    message,
    values,
)

EARLIER = NOW - timedelta(days=9)


@pytest.fixture
def topic(warehouse):
    return warehouse.topic(files_per_batch=1)


def send(topic, *messages):
    write_stream_file(topic.location.path, schemas.MESSAGES, messages)


def test_restart_ingests_late_messages_and_skips_duplicates(topic, warehouse):
    send(topic, message(5, {"id": 1}), message(5, {"id": 1}), message(6, b"oops"))
    assert consumer.land_topic(topic, warehouse) == 1
    send(
        topic,
        message(2, {"id": 1}, sent_at=EARLIER),
        message(5, {"id": 1}),
        message(6, b"oops"),
    )
    send(topic, message(5, {"id": 1}, partition=1))
    assert consumer.land_topic(topic, warehouse) == 2
    assert consumer.land_topic(topic, warehouse) == 0

    assert values(warehouse.raw_docs, "partition_id", "msg_offset") == [
        (0, 2),
        (0, 5),
        (1, 5),
    ]
    assert values(warehouse.bad_messages, "payload", "reason") == [
        (b"oops", "malformed_json")
    ]
    assert values(warehouse.batch_log, "collection_name", "row_count") == [
        ("quarantine", 1),
        *[("raw", 1)] * 3,
    ]
    assert values(warehouse.run_ends, "status", "records_processed") == [
        ("success", count) for count in (0, 1, 2)
    ]


@pytest.mark.parametrize(
    "table", ["raw_docs", "batch_log", "offset_log", "seen_ids_raw_docs"]
)
def test_batch_replayed_after_crash_is_stored_and_logged_once(topic, warehouse, table):
    send(topic, message(1, {}), message(2, None))
    with crash_on_commit(table, after=True):
        consumer.land_topic(topic, warehouse)
    send(topic, message(1, {}))
    consumer.land_topic(topic, warehouse)

    assert values(warehouse.raw_docs, "msg_offset") == [1]
    assert values(warehouse.bad_messages, "msg_offset") == [2]
    writes = values(warehouse.batch_log, "collection_name", "row_count")
    assert writes == [("quarantine", 1), ("raw", 1)]
    assert values(warehouse.offset_log, "msg_offset", "messages_count") == [(2, 2)]
    assert values(warehouse.run_ends, "status") == ["failed", "success"]


def test_topic_path_can_contain_glob_characters(spark, warehouse, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "events, [all]"))
    send(topic, message(1, {}))
    assert consumer.land_topic(topic, warehouse) == 1


def test_consumer_without_checkpoint_appends_only_new_messages(topic, warehouse):
    send(topic, message(1, {}))
    consumer.land_topic(topic, warehouse, group="first")
    send(topic, message(2, {}))
    consumer.land_topic(topic, warehouse, group="second")
    assert values(warehouse.raw_docs, "msg_offset") == [1, 2]


def test_page_item_is_deduplicated_across_partitions_and_offsets(topic, warehouse):
    send(topic, message(1, {}, page_id=4, item_index=0))
    send(topic, message(9, {}, partition=2, page_id=4, item_index=0))
    assert consumer.land_topic(topic, warehouse) == 1


def test_batch_reads_stay_bounded_as_history_grows(topic, warehouse, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_AFTER", 4)
    monkeypatch.setattr(key_index, "MOST_PIECES", 2)
    folders_read, original_read = {}, Snapshot.read

    def spy_read(snapshot):
        folders_read.setdefault(snapshot.table.folder.name, []).append(
            len(snapshot.folders)
        )
        return original_read(snapshot)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    for i in range(7):
        send(topic, message(i << state.STRETCH_BITS, {"conditionId": f"c{i}"}))
    send(topic, message(0, {}), message(1, {"conditionId": "c0"}))
    assert load_topic(topic, warehouse) == 7
    # Each read covers the previous batch (to index it) or the file with a conflicting condition ID.
    assert max(folders_read["market_events"]) == 1
    assert max(folders_read["seen_ids_market_events"]) == 1
    assert max(folders_read["event_keys"]) <= 2
    assert len(set(values(warehouse.market_events, "row_id"))) == 7


def test_streaming_load_detects_table_changes_from_another_job(spark, topic, warehouse):
    send(topic, message(1, {"conditionId": "old"}))
    load_topic(topic, warehouse)
    full_load(documents(spark, a={"conditionId": "new"}), warehouse, NOW)
    send(topic, message(2, {"conditionId": "old"}), message(3, {"conditionId": "new"}))
    assert load_topic(topic, warehouse) == 1
    assert values(warehouse.market_events, "condition_id") == ["new", "old"]


@pytest.mark.parametrize("table", ["raw_docs", "offset_log", "seen_ids_raw_docs"])
def test_single_file_is_split_into_batches_each_logged_once(warehouse, table):
    topic = warehouse.topic(messages_per_batch=100)
    send(
        topic,
        *(message(2 * n, {}) for n in range(250)),
        message(0, {}),
        message(5, b"", 1),
    )
    with crash_on_commit(table, after=True):
        consumer.land_topic(topic, warehouse)
    send(topic, message(900, {}))
    consumer.land_topic(topic, warehouse)

    columns = (
        "partition_id",
        "batch_number",
        "last_offset",
        "landed",
        "quarantined",
        "remaining",
    )
    assert values(batching.landed_batches(warehouse), *columns) == [
        (0, 1, 198, 100, 0, 150),
        (0, 2, 398, 100, 0, 50),
        (0, 3, 498, 50, 0, 0),
        (0, 4, 900, 1, 0, 0),
        (1, 1, 5, 0, 1, 0),
    ]
    writes = values(warehouse.batch_log, "collection_name", "row_count")
    assert writes == [
        ("quarantine", 1),
        *(("raw", count) for count in (1, 50, 100, 100)),
    ]
    assert values(
        latest_logged_offsets(warehouse.offset_log.read()), "saved_offset"
    ) == [5, 900]
    assert warehouse.raw_docs.read().count() == 251


def test_tail_preserves_starting_offsets_across_restarts(topic, warehouse):
    backlog = [
        message(1, {}, sent_at=EARLIER),
        message(1, {}, partition=1, sent_at=EARLIER),
    ]
    send(topic, *backlog, message(2, {}), message(3, {}, sent_at=EARLIER))
    consumer.ingest_from_tail(topic, warehouse, start=NOW)
    assert values(warehouse.raw_docs, "partition_id", "msg_offset") == [(0, 2), (0, 3)]

    send(topic, *backlog, message(2, {}, partition=1), message(0, {}, partition=2))
    assert consumer.ingest_from_tail(topic, warehouse, start=EARLIER) == 2


def test_tail_without_start_time_ingests_only_new_messages(topic, warehouse):
    send(topic, message(1, {}))
    assert consumer.ingest_from_tail(topic, warehouse) == 0
    send(topic, message(2, {}))
    assert consumer.ingest_from_tail(topic, warehouse) == 1


def test_resume_respects_offset_rewind_and_logs_new_offset(topic, warehouse):
    base = {
        "topic": "events",
        "partition_id": 0,
        "consumer_group": "raw-lander",
        "logged_at": NOW,
    }
    warehouse.offset_log.append_records(
        [
            {**base, "metric_id": 1, "msg_offset": 3},
            {**base, "metric_id": 2, "msg_offset": 1},
        ]
    )
    send(topic, *(message(offset, {}) for offset in range(5)))
    consumer.ingest_after_logged_offsets(topic, warehouse)
    assert values(warehouse.raw_docs, "msg_offset") == [2, 3, 4]
    assert values(warehouse.offset_log, "msg_offset") == [1, 3, 4]
    assert values(
        consumer.get_resume_offsets(warehouse, "raw-lander"), "resumed_after"
    ) == [1]


def test_offset_log_counts_all_deliveries_but_not_batch_replays(topic, warehouse):
    send(topic, message(1, {}), message(1, {}), message(4, None))
    with crash_on_commit("offset_log", after=True):
        consumer.log_offsets(topic, warehouse)
    send(topic, message(2, {}))
    consumer.log_offsets(topic, warehouse)
    assert values(warehouse.offset_log, "msg_offset", "messages_count") == [
        (2, 1),
        (4, 3),
    ]


def test_running_consumer_ingests_new_messages_and_stops_on_request(topic, warehouse):
    trigger = TriggerConfig(interval_seconds=0.2, stop=threading.Event())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(consumer.land_topic, topic, warehouse, pace=trigger)
        try:
            send(topic, message(1, {}))
            deadline = time.monotonic() + 60
            while not warehouse.raw_docs.exists() and time.monotonic() < deadline:
                time.sleep(0.1)
        finally:
            trigger.stop.set()
        assert future.result(timeout=60) == 1
    assert values(warehouse.offset_log, "msg_offset") == [1]
    assert values(warehouse.run_ends, "status") == ["success"]
    assert not warehouse.spark.streams.active


def test_streaming_load_enforces_constraints_across_batches_and_after_crash(
    topic, warehouse
):
    first = message(7, {"conditionId": "c"})
    send(
        topic,
        first,
        message(8, {}),
        message(9, b"\xff"),
        message(10, {"conditionId": "c"}),
    )
    with crash_on_commit("market_events", after=True):
        load_topic(topic, warehouse)
    lower_offset_duplicate = message(1, {"conditionId": "c"})
    send(
        topic,
        first,
        lower_offset_duplicate,
        message(2, {"title": None}),
        message(3, {}),
    )
    load_topic(topic, warehouse)

    assert values(warehouse.market_events, "condition_id") == [None, None, "c"]
    assert len(set(values(warehouse.market_events, "row_id"))) == 3
    assert values(warehouse.rejected_docs, "msg_offset", "reason", "payload") == [
        (1, "repeated_condition_id", None),
        (2, "null_title", None),
        (9, "not_an_object", b"\xff"),
        (10, "repeated_condition_id", None),
    ]
