"""Check that concurrent loads keep keys and IDs unique and cause no lost updates."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from oddsmill import schemas
from oddsmill.plans import maintenance, upsert
from oddsmill.plans.loader import full_load, merge_load, prepared_merge
from oddsmill.sources.id_ranges import id_ranges, reserve_ids
from oddsmill.sources.scratch import scratch_scope
from oddsmill.sources.table import Table
from oddsmill.streaming.loader import load_topic
from tests.helpers import (
    NOW,
    crash_on_commit,
    write_stream_file,
    documents,
    message,
    values,
)


def stream(warehouse, *payloads: dict) -> None:
    topic = warehouse.topic()
    write_stream_file(
        topic.location.path,
        schemas.MESSAGES,
        map(message, range(len(payloads)), payloads),
    )
    load_topic(topic, warehouse)


def store(warehouse, **row) -> None:
    """Append a row to market_events, simulating a write by another job."""
    warehouse.market_events.append_records([{"title": "stored", **row}])


def assert_unique(warehouse) -> None:
    keys = values(warehouse.market_events, "row_id", "doc_id", "condition_id")
    for column in zip(*keys):
        non_null_values = [value for value in column if value is not None]
        assert len(non_null_values) == len(set(non_null_values))


def drafts(warehouse) -> list[int]:
    return values(warehouse.run_counts.read().filter("name = 'drafts'"), "value")


def test_merge_rejects_condition_id_committed_by_concurrent_stream(spark, warehouse):
    store(warehouse, row_id=1, doc_id="a")
    conflicting_doc = '{"conditionId": "X"}'
    docs = documents(
        spark, a={"title": "new"}, b=conflicting_doc, c={"conditionId": "Y"}
    )
    with prepared_merge(docs, warehouse, NOW) as commit:
        stream(warehouse, {"conditionId": "X", "title": "sent"}, {"title": None})
        assert values(warehouse.market_events, "title") == ["sent", "stored"]
        result = commit()
    assert (result.inserted, result.updated, result.rejected, result.stored) == (
        1,
        1,
        1,
        3,
    )
    assert_unique(warehouse)
    rows = values(warehouse.market_events, "condition_id", "title", "doc_id")
    assert [row[:2] for row in rows] == [(None, "new"), ("X", "sent"), ("Y", "")]
    assert values(warehouse.rejected_docs, "reason", "doc", "kept_doc_id") == [
        ("null_title", '{"title": null}', None),
        ("repeated_condition_id", conflicting_doc, rows[1][2]),
    ]
    run_ends = values(warehouse.run_ends, "status", "records_processed")
    assert run_ends == [("success", 1), ("success", 2)] and drafts(warehouse) == [2]


def test_stream_rejects_condition_id_committed_by_concurrent_merge(
    spark, warehouse, monkeypatch
):
    store(warehouse, row_id=1, doc_id="a")
    original_commit = upsert.Upsert.commit

    def merge_then_commit(batch):
        monkeypatch.undo()
        merge_load(
            documents(spark, a={"title": "new"}, b={"conditionId": "X"}), warehouse, NOW
        )
        return original_commit(batch)

    monkeypatch.setattr(upsert.Upsert, "commit", merge_then_commit)
    stream(warehouse, {"conditionId": "X"}, {"title": "sent"})
    assert_unique(warehouse)
    assert values(warehouse.market_events, "title") == ["", "new", "sent"]
    assert values(warehouse.rejected_docs, "msg_offset", "kept_doc_id") == [(0, "b")]


def test_non_conflicting_append_does_not_trigger_retry(spark, warehouse):
    store(warehouse, row_id=1, doc_id="a")
    with prepared_merge(
        documents(spark, a={}, b={"conditionId": "X"}), warehouse, NOW
    ) as commit:
        store(warehouse, row_id=-1, doc_id="z", condition_id="Z")
        assert values(commit().rows, "action") == ["inserted", "kept", "updated"]
    assert drafts(warehouse) == [1]


@pytest.mark.parametrize("new_titles", [[], ["free"]])
def test_retry_reuses_staged_files_for_existing_rows(spark, warehouse, new_titles):
    events = warehouse.market_events
    insert_times = {"a": NOW, "b": NOW - timedelta(days=1), "c": None}
    events.append_records(
        {
            "row_id": row_id,
            "doc_id": doc_id,
            "title": "stored",
            "inserted_at": inserted_at,
        }
        for row_id, (doc_id, inserted_at) in enumerate(insert_times.items(), 1)
    )
    new_docs = {title: {"title": title} for title in new_titles}
    docs = documents(spark, a={"title": "new"}, rival={"conditionId": "X"}, **new_docs)
    with prepared_merge(docs, warehouse, NOW) as commit:
        files = Path(events.parts.path).glob("all-*/*/action=*/*.parquet")
        staged_files = {
            file.name for file in files if file.parent.name != "action=inserted"
        }
        store(warehouse, row_id=-1, doc_id="z", condition_id="X")
        result = commit()
    assert drafts(warehouse) == [2] and result.rejected == 1
    assert staged_files and staged_files <= {
        Path(file).name for file in events.read().inputFiles()
    }
    assert values(result.rows, "doc_id", "action", "title") == [
        ("a", "updated", "new"),
        ("b", "kept", "stored"),
        ("c", "kept", "stored"),
        *((title, "inserted", title) for title in new_titles),
        ("z", "kept", "stored"),
    ]
    assert values(events, "doc_id") == ["a", "b", "c", *new_titles, "z"]


def test_later_merge_updates_rows_inserted_by_concurrent_merge(spark, warehouse):
    store(warehouse, row_id=1, doc_id="a")
    slow_df, fast_df = (
        documents(spark, a={"title": t}, b={"title": t}) for t in ("slow", "fast")
    )
    with prepared_merge(slow_df, warehouse, NOW) as commit:
        assert merge_load(fast_df, warehouse, NOW).inserted == 1
        assert commit().updated == 2
    assert values(warehouse.market_events, "doc_id", "title") == [
        ("a", "slow"),
        ("b", "slow"),
    ]


def test_merge_does_not_restore_concurrently_expired_rows(spark, warehouse):
    expired_row = {"row_id": 2, "doc_id": "old", "end_date": NOW - timedelta(days=99)}
    warehouse.market_events.append_records([{"row_id": 1, "doc_id": "a"}, expired_row])
    with prepared_merge(documents(spark, a={"title": "new"}), warehouse, NOW) as commit:
        maintenance.expire_events(warehouse, NOW)
        commit()
    assert values(warehouse.market_events, "doc_id", "title") == [("a", "new")]


@pytest.mark.parametrize("rival", ["merge", "compaction"])
def test_retention_retries_after_concurrent_rewrite(
    spark, warehouse, monkeypatch, rival
):
    store(warehouse, row_id=1, doc_id="a")
    store(warehouse, row_id=2, doc_id="old", end_date=NOW - timedelta(days=99))

    def inject_concurrent_rewrite(retained_df):
        if warehouse.market_events.version == 2 and rival == "merge":
            merge_load(documents(spark, a={"title": "stored"}, old={}), warehouse, NOW)
        elif warehouse.market_events.version == 2:
            warehouse.market_events.compact()
        return retained_df

    monkeypatch.setattr(maintenance, "in_expiry_order", inject_concurrent_rewrite)
    maintenance.expire_events(warehouse, NOW)
    assert values(warehouse.market_events, "doc_id") == ["a"]
    assert warehouse.market_events.version == 4


def test_full_load_during_merge_keeps_ids_unique(spark, warehouse):
    with prepared_merge(
        documents(spark, a={}, b={"conditionId": "X"}), warehouse, NOW
    ) as commit:
        full_load(documents(spark, c={"conditionId": "X"}, d={}), warehouse, NOW)
        commit()
    assert_unique(warehouse)
    assert values(warehouse.market_events, "doc_id") == ["a", "c", "d"]


def test_upsert_blocks_other_writers_after_repeated_conflicts(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upsert, "OPTIMISTIC_TRIES", 1)
    docs = documents(spark, **{f"d{n}": {"conditionId": f"c{n}"} for n in range(9)})
    original_draft = upsert.Upsert._draft
    write_futures = []

    def draft_and_inject_conflict(load):
        original_draft(load)
        conflicting_row = {
            "doc_id": f"rival{load.drafts}",
            "condition_id": f"c{load.drafts}",
        }
        write_futures.append(
            pool.submit(store, warehouse, row_id=-load.drafts, **conflicting_row)
        )
        if load.drafts < 3:
            write_futures[-1].result()

    monkeypatch.setattr(upsert.Upsert, "_draft", draft_and_inject_conflict)
    with ThreadPoolExecutor(1) as pool, scratch_scope(spark):
        load = upsert.Upsert(docs, warehouse, NOW)
        assert (load.commit().accepted, load.drafts) == (7, 3)


def test_concurrent_merges_store_one_row_per_key(spark, warehouse):
    def run_merge(name: str):
        conflicts = {f"{name}{n}": {"conditionId": f"c{n}"} for n in range(4)}
        return merge_load(
            documents(spark, shared={}, **conflicts), warehouse, NOW, key=name
        )

    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(run_merge, "xyz"))
    assert_unique(warehouse)
    outcomes = sorted(
        (result.inserted, result.updated, result.rejected) for result in results
    )
    assert outcomes == [(0, 1, 4), (0, 1, 4), (5, 0, 0)]
    assert warehouse.rejected_docs.read().count() == 8


def test_retry_after_crash_recovers_original_rejects(spark, warehouse):
    docs = documents(spark, a={"conditionId": "X"}, b={"conditionId": "X"})
    with crash_on_commit("rejected_docs"):
        merge_load(docs, warehouse, NOW, key="once")
    result = merge_load(docs, warehouse, NOW, key="once")
    assert (result.inserted, result.updated, result.rejected, result.stored) == (
        1,
        0,
        1,
        1,
    )
    assert values(warehouse.rejected_docs, "doc_id") == ["b"] and drafts(warehouse) == [
        0
    ]


def test_reserved_id_ranges_are_contiguous_and_start_after_existing_ids(warehouse):
    events = warehouse.market_events
    store(warehouse, row_id=100, doc_id="a")
    with ThreadPoolExecutor(6) as pool:
        start_ids = pool.map(lambda _: reserve_ids(events, "row_id", 10), range(6))
    assert sorted(start_ids) == list(range(101, 161, 10))
    store(warehouse, row_id=900, doc_id="b")
    assert reserve_ids(events, "row_id", 1) == 901
    assert values(id_ranges(events), "last_id") == [*range(110, 170, 10), 901]


def test_write_waits_for_crashed_job_lease_to_expire(warehouse):
    expires_at = round(time.time()) + 3
    (
        warehouse.market_events.folder / "turns" / f"{expires_at}-dead-flag"
    ).create_folder()
    store(warehouse, row_id=1, doc_id="a")
    assert time.time() >= expires_at
