"""Streams must match their reference SQL given out-of-order batches and a restart after each."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pytest

from oddsmill import schemas
from oddsmill.queries import streams
from oddsmill.sources import spread
from oddsmill.sources.sinks import ConsoleSink, JdbcTable
from oddsmill.streaming import incidents, state, typed, watch
from oddsmill.streaming.runner import TriggerConfig
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.helpers import (
    NOW,
    crash_on_commit,
    write_stream_file,
    create_df,
    message,
    settings,
    values,
)

TABLES = awkward.tables()
NUM_BATCHES = 3


@pytest.fixture
def arrivals(warehouse, monkeypatch):
    """Return a function that writes one batch per named table; ``.stream(name)`` reads them."""
    monkeypatch.setattr(state, "COMPACT_AFTER", 1)

    def write_batch(batch_idx: int, *names: str):
        for name in names:
            path = (
                warehouse.topic().location.path
                if name == "topic_messages"
                else get_path(name)
            )
            write_stream_file(
                path, schemas.DATASET_TABLES[name], TABLES[name][batch_idx::NUM_BATCHES]
            )

    def get_path(name: str) -> str:
        return (warehouse.folder / "arrivals" / name).path

    def read_stream(name: str):
        return warehouse.spark.readStream.schema(schemas.DATASET_TABLES[name]).parquet(
            get_path(name)
        )

    write_batch.stream = read_stream
    return write_batch


def test_hourly_quality(warehouse, arrivals, awkward_dir):
    arrivals(0, "topic_messages")
    with crash_on_commit("hourly_quality_journal", after=True):
        watch.watch_quality(warehouse.topic(), warehouse)
    for batch_idx in range(1, NUM_BATCHES):
        arrivals(batch_idx, "topic_messages")
        watch.watch_quality(warehouse.topic(), warehouse)
    actual_df = watch.hourly_quality(warehouse).read()
    assert_matches_sql(actual_df, streams.STREAM_HOURLY_QUALITY_SQL, awkward_dir)


def test_latest_event_state(warehouse, arrivals, awkward_dir):
    for batch_idx in range(NUM_BATCHES):
        arrivals(batch_idx, "topic_messages")
        watch.watch_events(warehouse.topic(), warehouse)
    actual_df = watch.event_states(warehouse).read()
    assert_matches_sql(actual_df, streams.STREAM_LATEST_EVENT_STATE_SQL, awkward_dir)


def test_typed_events(warehouse, arrivals, awkward_dir):
    sink = typed.typed_events(warehouse)
    for batch_idx in range(NUM_BATCHES):
        arrivals(batch_idx, "topic_messages")
        typed.emit_typed_events(
            warehouse.topic().stream(), sink, warehouse.progress("typed")
        )
    assert_matches_sql(sink.read(), streams.STREAM_TYPED_EVENTS_SQL, awkward_dir)


def test_category_totals(warehouse, arrivals, awkward_dir):
    sink = typed.get_totals_history(warehouse)

    def run_stream():
        typed.emit_category_totals(
            warehouse.topic().stream(), sink, warehouse.progress("totals")
        )

    arrivals(0, "topic_messages")
    with crash_on_commit("category_totals", after=True):
        run_stream()
    for batch_idx in range(1, NUM_BATCHES):
        arrivals(batch_idx, "topic_messages")
        run_stream()
    row_keys = values(sink, "batch_id", "category")
    assert len(row_keys) == len(set(row_keys))
    totals_df = typed.get_current_totals(sink.read())
    assert_matches_sql(totals_df, streams.STREAM_CATEGORY_TOTALS_SQL, awkward_dir)


def test_totals_survive_restart_that_enables_repartitioning(warehouse):
    topic = warehouse.topic()
    sink = typed.get_totals_history(warehouse)
    for offset in range(2):
        write_stream_file(
            topic.location.path, schemas.MESSAGES, [message(offset, {"category": "a"})]
        )
        with settings(warehouse.spark, {spread.PARSING_TASKS_CONF: str(3 * offset)}):
            messages = topic.stream_for_parsing()
            typed.emit_category_totals(messages, sink, warehouse.progress("totals"))
    assert values(sink, "batch_id", "event_count") == [(0, 1), (1, 2)]


def test_run_tracking(warehouse, arrivals, awkward_dir):
    for batch_idx in range(NUM_BATCHES):
        arrivals(batch_idx, "stage_runs", "run_ends")
        starts_df = arrivals.stream("stage_runs")
        ends_df = arrivals.stream("run_ends")
        incidents.track_runs(starts_df, ends_df, warehouse)
    actual_df = incidents.run_states(warehouse, clock=lambda: NOW).read()
    assert_matches_sql(actual_df, streams.STREAM_RUN_TRACKING_SQL, awkward_dir)


def test_error_bursts(warehouse, arrivals, awkward_dir):
    for batch_idx in range(NUM_BATCHES):
        arrivals(batch_idx, "error_log")
        incidents.track_error_bursts(arrivals.stream("error_log"), warehouse)
    alerts_df = incidents.get_burst_alerts(incidents.error_bursts(warehouse).read())
    assert_matches_sql(alerts_df, streams.STREAM_ERROR_BURSTS_SQL, awkward_dir)


def test_run_tracking_handles_out_of_order_events_and_timeouts(warehouse):
    timeout = incidents.RUN_TIMEOUT

    def track_outcomes(now):
        starts_df = warehouse.stage_runs.stream()
        ends_df = warehouse.run_ends.stream()
        incidents.track_runs(starts_df, ends_df, warehouse)
        return values(
            incidents.run_states(warehouse, lambda: now).read(), "run_id", "outcome"
        )

    end = {"end_id": 1, "run_id": 1, "end_time": NOW + timeout, "status": "failed"}
    warehouse.run_ends.append_records([end])
    assert track_outcomes(NOW) == []
    start = {"run_type": "consumer", "start_time": NOW, "status": "running"}
    warehouse.stage_runs.append_records(
        [{**start, "run_id": 1}, {**start, "run_id": 2}]
    )
    assert track_outcomes(NOW + timeout) == [(1, "failed"), (2, "running")]
    assert track_outcomes(NOW + timeout * 2) == [(1, "failed"), (2, "timed_out")]


def test_run_tracking_matches_across_midnight_and_prunes_other_partitions(warehouse):
    midnight = datetime(2026, 3, 10)
    minute = timedelta(minutes=1)

    def track_outcomes():
        incidents.track_runs(
            warehouse.stage_runs.stream(), warehouse.run_ends.stream(), warehouse
        )
        return values(
            incidents.run_states(warehouse, lambda: NOW).read(), "run_id", "outcome"
        )

    start_times = {1: datetime(2026, 3, 1), 2: midnight - minute}
    starts = (
        {"run_id": i, "start_time": ts, "status": "running"}
        for i, ts in start_times.items()
    )
    warehouse.stage_runs.append_records(starts)
    warehouse.run_ends.append_records(
        [{"end_id": 1, "run_id": 1, "end_time": datetime.max}]
    )
    assert track_outcomes() == [(1, "timed_out"), (2, "timed_out")]

    # Corrupt the old partition's file so that the batch fails if it is read.
    (old_file,) = Path(warehouse.folder.path).glob(
        "run_signals/parts/*/*=2026-03-01/*.parquet"
    )
    old_file.write_bytes(b"not parquet")
    end = {"end_id": 2, "run_id": 2, "end_time": midnight + minute, "status": "success"}
    warehouse.run_ends.append_records([end])
    assert track_outcomes() == [(1, "timed_out"), (2, "success")]


def test_run_states_stay_current_while_tracker_is_running(warehouse, monkeypatch):
    monkeypatch.setattr(state.MergeOnReadTable, "compact", lambda table: None)
    now = [NOW]
    trigger = TriggerConfig(interval_seconds=0.2)
    states = incidents.run_states(warehouse, clock=lambda: now[0])

    def await_states(expected):
        deadline = time.monotonic() + 90
        while values(states.read(), "run_id", "outcome") != expected:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    start = {"run_type": "consumer", "start_time": NOW, "status": "running"}
    warehouse.stage_runs.append_records(
        [{**start, "run_id": 1}, {**start, "run_id": 2}]
    )
    input_streams = warehouse.stage_runs.stream(), warehouse.run_ends.stream()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(incidents.track_runs, *input_streams, warehouse, trigger)
        try:
            await_states([(1, "running"), (2, "running")])
            end = {"end_id": 1, "run_id": 1, "end_time": NOW, "status": "success"}
            warehouse.run_ends.append_records([end])
            await_states([(1, "success"), (2, "running")])
            now[0] += 2 * incidents.RUN_TIMEOUT
            await_states([(1, "success"), (2, "timed_out")])
            assert not future.done()
        finally:
            trigger.stop.set()


def test_hourly_quality_aggregates_uncompacted_batches(warehouse):
    quality_table = watch.hourly_quality(warehouse)
    for key, complete, documents in (("first", 0, 1), ("second", 19, 19)):
        counts = {"hour_start": NOW, "documents": documents, "complete": complete}
        quality_table.add(
            create_df(warehouse.spark, watch.HOURLY_COUNTS, [counts]), key
        )
    assert values(quality_table.read(), "quality_pct", "alert") == [(95, False)]


def test_late_error_merges_bursts_and_log_compaction_adds_no_duplicates(warehouse):
    def ingest_errors(*seconds):
        errors = [
            {"source_stage": "a", "logged_at": NOW + timedelta(seconds=s)}
            for s in seconds
        ]
        warehouse.error_log.append_records(errors)
        warehouse.error_log.compact()
        incidents.track_error_bursts(warehouse.error_log.stream(), warehouse)
        return values(incidents.error_bursts(warehouse).read(), "errors")

    assert ingest_errors(0, 0, 600) == [1, 2]
    assert ingest_errors(300) == [4]


def test_console_sink_prints_all_rows_without_truncation(warehouse, capsys):
    title = "a long title " * 40
    messages = [message(offset, {"title": title}) for offset in range(30)]
    write_stream_file(warehouse.topic().location.path, schemas.MESSAGES, messages)
    typed.emit_typed_events(
        warehouse.topic().stream(), ConsoleSink(), warehouse.progress("eye")
    )
    expected_row = dict.fromkeys(schemas.TYPED_STREAM.names) | {"title": title}
    assert (
        list(map(json.loads, capsys.readouterr().out.splitlines()))
        == [expected_row] * 30
    )


def test_console_sink_prints_backlog_once_in_bounded_batches_and_chunks(
    warehouse, capsys
):
    topic = warehouse.topic(bytes_per_trigger=1)
    batch_sizes = []
    for start in (0, 300):
        messages = (message(n, {"id": n}) for n in range(start, min(start + 300, 500)))
        write_stream_file(topic.location.path, schemas.MESSAGES, messages)

    class SpySink(ConsoleSink):
        def append(self, df, key):
            batch_sizes.append(df.count())
            super().append(df, key)

    for _ in range(2):
        typed.emit_typed_events(
            topic.stream(), SpySink(10_000), warehouse.progress("eye")
        )
    printed_ids = [
        int(json.loads(line)["id"]) for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(printed_ids) == list(range(500)) and sorted(batch_sizes) == [200, 300]


@pytest.fixture
def database_table(spark) -> JdbcTable:
    """A JDBC table in an embedded, in-memory Derby database."""
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return JdbcTable(spark, url, "totals", identified_by=["category"])


def test_totals_are_written_to_jdbc_sink(warehouse, database_table):
    for offset, volume in enumerate([1, 2]):
        write_stream_file(
            warehouse.topic().location.path,
            schemas.MESSAGES,
            [message(offset, {"category": "a", "volume": volume})],
        )
        stream = warehouse.topic().stream()
        typed.emit_category_totals(stream, database_table, warehouse.progress("totals"))
    assert values(database_table.read(), "batch_id", "event_count", "total_volume") == [
        (0, 1, 1.0),
        (1, 2, 3.0),
    ]


def test_replay_completes_partially_written_jdbc_batch(spark, database_table):
    rows = [{"category": None, "n": 1}, {"category": "a", "n": 2}]
    for key, batch in [
        ("first", rows[:1]),
        ("first", rows),
        ("first", rows),
        ("next", rows[1:]),
    ]:
        database_table.append(create_df(spark, "category string, n int", batch), key)
    actual_rows = values(database_table.read(), "batch_key", "n")
    assert actual_rows == [("first", 1), ("first", 2), ("next", 2)]
