from __future__ import annotations

import json
import threading
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddsmill import open_dataset, schemas
from oddsmill.operators.cleaning import DROPPED_KEYS
from oddsmill.plans import dashboards, maintenance
from oddsmill.plans.layout import DailyEvents
from oddsmill.queries.maintenance import collect_size_snapshots
from oddsmill.reports.views import VIEWS, create_all_views
from tests.helpers import NOW, crash_on_commit, documents, create_df, values


@pytest.fixture
def awkward_data(spark, awkward_dir):
    return open_dataset(spark, str(awkward_dir))


@pytest.mark.parametrize(
    ("name", "expire"),
    [
        ("market_events", maintenance.expire_events),
        ("size_snapshots", maintenance.expire_snapshots),
    ],
)
def test_retention_is_atomic_and_idempotent(awkward_data, name, expire):
    warehouse = awkward_data.working_copy(name)
    table = getattr(warehouse, name)
    initial_count = table.read().count()
    with crash_on_commit(name):
        expire(warehouse, NOW, days=3)
    assert table.read().count() == initial_count

    expire(warehouse, NOW, days=3)
    retained_df = table.read()
    assert 0 < retained_df.count() < initial_count
    assert retained_df.exceptAll(awkward_data.read(name)).isEmpty()
    expire(warehouse, NOW, days=3)
    assert table.read().count() == retained_df.count()


def test_merge_run_log_preserves_metadata_and_is_idempotent(warehouse):
    with warehouse.log.run("cleaning", strict=True) as run:
        run.records = 3
    for _ in range(2):
        maintenance.merge_run_log(warehouse)
        assert values(
            warehouse.stage_runs, "status", "records_processed", "metadata"
        ) == [("success", 3, '{"strict": true}')]


def test_failed_stage_is_logged_with_stack_trace(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.log.run("producer"):
        raise ZeroDivisionError("no pages")
    assert values(warehouse.run_ends, "status", "error_message") == [
        ("failed", "no pages")
    ]
    error = warehouse.error_log.read().first()
    assert (error.source_stage, error.error_type) == ("producer", "ZeroDivisionError")
    assert "test_maintenance.py" in error.stack_trace


def test_snapshot_sizes_are_utf8_bytes(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = pq.read_table(data_dir / "raw_docs.parquet")["doc"].to_pylist()
    cleaned_bytes = 0
    for text in texts:
        try:
            cleaned = {
                k: v for k, v in json.loads(text).items() if k not in DROPPED_KEYS
            }
        except (ValueError, AttributeError):
            continue
        cleaned_bytes += len(
            json.dumps(cleaned, separators=(",", ":"), ensure_ascii=False).encode()
        )
    snapshots = collect_size_snapshots(spark, str(data_dir)).collect()
    by_name = {row.collection_name: row for row in snapshots}
    assert by_name["raw"].size_bytes == sum(len(text.encode()) for text in texts)
    assert by_name["cleaned"].size_bytes == pytest.approx(cleaned_bytes, rel=0.01)
    assert all(
        row.avg_doc_size == row.size_bytes // row.document_count
        for row in by_name.values()
    )


def test_snapshot_collector_runs_until_stopped_and_assigns_unique_ids(
    spark, awkward_data
):
    warehouse = awkward_data.working_copy(
        "size_snapshots", raw_docs=documents(spark, a='"é"')
    )
    existing_ids = values(warehouse.size_snapshots, "snapshot_id")
    stop = threading.Event()
    times = [NOW, NOW + timedelta(minutes=5)]

    def fake_clock():
        if len(times) == 1:
            stop.set()
        return times.pop(0)

    maintenance.collect_snapshots_until(
        stop, warehouse, interval_seconds=0, clock=fake_clock
    )
    assert (
        len(set(values(warehouse.size_snapshots, "snapshot_id")))
        == len(existing_ids) + 4
    )
    added_df = warehouse.size_snapshots.read().filter(
        f"snapshot_id > {max(existing_ids)}"
    )
    assert set(values(added_df, "collection_name", "metadata")) == {
        ("raw", '{"size_bytes":4,"avg_doc_size":4}'),
        ("cleaned", '{"size_bytes":0,"avg_doc_size":0}'),
    }


def test_daily_reload_and_read_touch_only_matching_partitions(spark, warehouse):
    def make_events(title):
        times = [None, NOW, NOW - timedelta(days=1), NOW - timedelta(days=2)]
        rows = [{"title": title, "inserted_at": time} for time in times]
        return create_df(spark, schemas.MARKET_EVENTS, rows)

    daily_events = DailyEvents(warehouse.folder / "by_day")
    daily_events.write(make_events("old"))
    original_files = set(daily_events.read().inputFiles())
    daily_events.reload_day(make_events("new"), date(2026, 3, 14))
    changed_files = original_files ^ set(daily_events.read().inputFiles())
    assert {Path(file).parent.name for file in changed_files} == {
        "insert_date=2026-03-14"
    }
    assert values(daily_events.read(), "title") == ["new", "old", "old", "old"]

    recent_df = daily_events.read_days(date(2026, 3, 14), date(2026, 3, 20))
    assert len(recent_df.inputFiles()) == 2
    assert values(recent_df, "insert_date") == [date(2026, 3, 14), date(2026, 3, 15)]


def test_dashboard_refresh_overwrites_panels_and_preserves_row_details(awkward_data):
    warehouse = awkward_data.working_copy("market_events", "size_snapshots")
    dashboards.refresh_comparison(warehouse, NOW - timedelta(days=1))
    dashboards.refresh_comparison(warehouse, NOW)
    panels_df = warehouse.table("comparison_dashboard", dashboards.PANEL_ENTRIES).read()
    assert set(values(panels_df, "refreshed_at")) == {NOW}
    details = dict(values(panels_df.filter("rank = 1"), "panel", "details"))
    assert len(details) == 8
    assert {"title", "status", "has_icon"} <= json.loads(details["top_events"]).keys()


def test_tables_and_views_are_queryable_with_sql(spark, awkward_data):
    create_all_views(awkward_data.read, NOW)
    for name in (*VIEWS, *schemas.DATASET_TABLES):
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] > 0


def test_tidy_compacts_logs_without_deleting_data(warehouse):
    for _ in range(2):
        warehouse.log.sent("events", 5)
    unreferenced_dirs = maintenance.tidy(warehouse)
    assert values(warehouse.offset_log, "messages_count") == [5, 5]
    assert len(warehouse.offset_log.read().inputFiles()) == 1
    assert len(unreferenced_dirs) == 2
    assert all(Path(directory).exists() for directory in unreferenced_dirs)
