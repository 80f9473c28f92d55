"""Rewrite jobs modify only the affected partitions and preserve concurrent appends."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from oddsmill import schemas
from oddsmill.plans import loader, maintenance, routes
from oddsmill.queries.events import daily_insert_timeline, hourly_insert_timeline
from oddsmill.sources.table import Table
from tests.helpers import NOW, crash_on_commit, documents, create_df, values

DAY = timedelta(days=1)


def group_files_by_day(df) -> dict[str, set[str]]:
    files_by_day = {}
    for file in df.inputFiles():
        files_by_day.setdefault(file.split("section=")[1].split("/")[0], set()).add(
            file
        )
    return files_by_day


def find_changed_days(before_df, after_df) -> list[str]:
    old_files = group_files_by_day(before_df)
    new_files = group_files_by_day(after_df)
    return sorted(
        day for day in old_files | new_files if old_files.get(day) != new_files.get(day)
    )


@pytest.fixture
def events(spark, warehouse) -> Table:
    """Events a, b, c (inserted 1, 2, 40 days ago) and d (null inserted_at). Only b has ended."""
    insert_times = {"a": NOW - DAY, "b": NOW - 2 * DAY, "c": NOW - 40 * DAY, "d": None}
    rows = [
        {"row_id": row_id, "doc_id": doc_id, "title": "old", "inserted_at": inserted_at}
        for row_id, (doc_id, inserted_at) in enumerate(insert_times.items())
    ]
    rows[1]["end_date"] = NOW - 31 * DAY
    with warehouse.log.run("import"):
        warehouse.market_events.append(create_df(spark, schemas.MARKET_EVENTS, rows))
    return warehouse.market_events


def test_merge_rewrites_only_affected_partitions(spark, warehouse, events):
    before_df = events.read()
    result = loader.merge_load(
        documents(spark, a={"title": "new"}, e={}), warehouse, NOW
    )
    assert find_changed_days(before_df, events.read()) == ["2026-03-14", "2026-03-15"]
    assert (result.updated, result.inserted, result.stored) == (1, 1, 5)
    assert values(result.rows, "action") == [
        "inserted",
        "kept",
        "kept",
        "kept",
        "updated",
    ]
    assert values(events, "title") == ["", "new", "old", "old", "old"]


def test_retention_rewrites_only_affected_partitions_and_is_idempotent(
    warehouse, events
):
    before_df = events.read()
    maintenance.expire_events(warehouse, NOW)
    assert find_changed_days(before_df, events.read()) == ["2026-03-13"]
    version = events.version
    maintenance.expire_events(warehouse, NOW)
    assert events.version == version and values(events, "doc_id") == ["a", "c", "d"]


def test_old_snapshots_expire_by_daily_partition(spark, warehouse):
    cutoff = NOW - 30 * DAY
    snapshots = warehouse.size_snapshots
    times = [cutoff - DAY, cutoff - timedelta(microseconds=1), cutoff, NOW]
    snapshots.append(
        create_df(spark, schemas.SIZE_SNAPSHOTS, [{"taken_at": ts} for ts in times])
    )
    before_df = snapshots.read()
    maintenance.expire_snapshots(warehouse, NOW)
    assert find_changed_days(before_df, snapshots.read()) == [
        "2026-02-12",
        "2026-02-13",
    ]
    assert values(snapshots, "taken_at") == [cutoff, NOW]
    assert all(
        Path(file.removeprefix("file://")).exists() for file in before_df.inputFiles()
    )


def test_timelines_prune_partitions_outside_their_window(spark, warehouse, events):
    daily_df = daily_insert_timeline(spark, warehouse.folder.path, NOW)
    hourly_df = hourly_insert_timeline(spark, warehouse.folder.path, NOW)
    assert sorted(group_files_by_day(daily_df)) == ["2026-03-13", "2026-03-14"]
    assert sorted(group_files_by_day(hourly_df)) == ["2026-03-14"]
    assert values(daily_df, "records_inserted") == [1, 1]


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("stage_runs", maintenance.merge_run_log),
        (
            "size_snapshots",
            lambda warehouse: maintenance.expire_snapshots(warehouse, NOW),
        ),
        ("stage_runs", maintenance.tidy),
    ],
)
def test_maintenance_job_preserves_concurrent_append(warehouse, monkeypatch, name, job):
    table = getattr(warehouse, name)
    original_commit = Table.commit
    id_column = table.schema.names[0]
    for row_id in (1, 2):
        table.append_records([{id_column: row_id}])

    def append_then_commit(self, part, *args, **kwargs):
        if self is table and part.folder.name.startswith("all-"):
            table.append_records([{id_column: 3}])
        return original_commit(self, part, *args, **kwargs)

    monkeypatch.setattr(Table, "commit", append_then_commit)
    job(warehouse)
    assert values(table, id_column).count(3) == 1


@pytest.mark.parametrize("table", ["cleaned_docs", "rejected_docs", "market_events"])
def test_incremental_refresh_resumes_without_duplicates(
    spark, warehouse, events, table
):
    warehouse.raw_docs.append(
        documents(spark, a={"title": "new"}, e={}, f={"title": None}, g="?")
    )
    with crash_on_commit(table, after=table != "market_events"):
        routes.refresh_incrementally(warehouse, NOW)
    later_doc = {"doc_id": "h", "landed_at": NOW + DAY, "doc": "{}"}
    warehouse.raw_docs.append(create_df(spark, schemas.RAW_DOCS, [later_doc]))
    runs = [routes.refresh_incrementally(warehouse, NOW + DAY) for _ in range(3)]
    assert [(run.inserted, run.updated) for run in runs] == [(1, 1), (1, 0), (0, 0)]
    assert values(events, "doc_id") == [*"abcdeh"]
    assert values(warehouse.cleaned_docs, "doc_id") == [*"aefh"]
    assert values(warehouse.rejected_docs, "doc_id") == ["f"]
    assert values(warehouse.unreadable_docs, "doc_id") == ["g"]


@pytest.mark.parametrize("load", [loader.full_load, loader.merge_load])
def test_load_deduplicates_by_doc_id(spark, warehouse, load):
    old = '{"conditionId": "c", "title": "old"}'
    new = '{"conditionId": "c", "title": "new"}'
    docs = [("a", NOW - DAY, old), ("a", NOW, new), ("b", NOW, "{}"), ("b", NOW, "{}")]
    rows = [
        dict(zip(schemas.RAW_DOCS.names, doc)) for doc in [*docs, (None, NOW, "{}")]
    ]
    load(create_df(spark, schemas.RAW_DOCS, rows), warehouse, NOW)
    assert values(warehouse.market_events, "doc_id", "title") == [
        ("a", "new"),
        ("b", ""),
    ]
    assert values(warehouse.rejected_docs, "doc_id", "reason", "doc") == [
        (None, "null_doc_id", "{}"),
        ("a", "repeated_doc_id", old),
        ("b", "repeated_doc_id", "{}"),
    ]
