"""Test that incremental jobs scale with the amount of changed data rather than table size."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmill import schemas
from oddsmill.functions.times import timestamp_ntz_literal, utc_now
from oddsmill.operators import loading, skew
from oddsmill.operators.loading import apply_updates, plan_merge, stage_checked
from oddsmill.plans import dashboards, key_index, loader, maintenance, routes, subtotals
from oddsmill.queries.monitoring import recent_run_summary
from oddsmill.sources import changes
from oddsmill.sources.arrivals import IncrementalReader
from oddsmill.sources.id_ranges import reserve_ids
from oddsmill.sources.log import append_with_timestamp
from oddsmill.sources.table import conform_to_schema
from tests.helpers import (
    NOW,
    Crash,
    documents,
    count_scanned_rows,
    count_shuffled_rows,
    settings,
    corrupt_files,
    values,
)

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def land(warehouse, replace: bool = False, **timestamps) -> None:
    docs = [
        {"doc_id": doc_id, "landed_at": ts, "doc": "{}"}
        for doc_id, ts in timestamps.items()
    ]
    warehouse.raw_docs.append_records(docs, replace=replace)


def take(reader: IncrementalReader, landed_before=None) -> str:
    with reader.take(landed_before) as batch:
        return "".join(values(batch.docs, "doc_id"))


def test_late_and_same_timestamp_documents_load_once_without_rereading_old_files(
    warehouse,
):
    land(warehouse, a=NOW)
    assert routes.refresh_incrementally(warehouse, NOW).inserted == 1
    corrupt_files(warehouse.raw_docs.read())
    land(
        warehouse,
        b=NOW - 4 * SECOND,
        c=NOW,
        d=NOW + 4 * SECOND,
        e=NOW.replace(year=1800),
        f=None,
    )
    results = [routes.refresh_incrementally(warehouse, NOW) for _ in range(2)]
    assert [(r.inserted, r.updated, r.stored) for r in results] == [
        (5, 0, 6),
        (0, 0, 6),
    ]
    assert values(warehouse.cleaned_docs, "doc_id") == [*"abcdef"]


def test_cutoff_defers_newer_documents_but_not_late_arrivals(warehouse):
    reader = warehouse.unrefreshed_docs
    land(warehouse, a=NOW - DAY, b=NOW, c=NOW + DAY, d=None)
    assert take(reader, NOW) == "ad"
    land(warehouse, e=NOW - 2 * DAY, f=NOW + DAY)
    assert take(reader, NOW - 9 * DAY) == "e"
    assert [take(reader, NOW + SECOND), take(reader), take(reader)] == ["b", "cf", ""]


def test_failed_batch_is_replayed_unchanged_and_readers_are_independent(warehouse):
    reader = warehouse.unrefreshed_docs
    land(warehouse, a=NOW)
    with pytest.raises(Crash), reader.take():
        raise Crash
    land(warehouse, b=NOW)
    assert reader.is_interrupted() and [take(reader), take(reader)] == ["a", "b"]
    assert take(IncrementalReader(warehouse.raw_docs, "archiver")) == "ab"


def test_compaction_preserves_reader_progress_and_overwrite_resets_it(warehouse):
    reader = warehouse.unrefreshed_docs
    land(warehouse, a=NOW)
    take(reader)
    consumed_folders = warehouse.raw_docs.snapshot().folders
    land(warehouse, b=NOW)
    unused = (
        folder for folder in maintenance.tidy(warehouse) if "/raw_docs/" in folder
    )
    assert tuple(Path(folder).name for folder in unused) == consumed_folders
    assert len(warehouse.raw_docs.read().inputFiles()) == 1 and take(reader) == "b"
    land(warehouse, c=NOW)
    land(warehouse, replace=True, d=NOW)
    land(warehouse, e=NOW)
    assert [take(reader), take(reader)] == ["de", ""]


def test_small_merge_reads_stay_bounded_as_table_grows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_index, "KEYS_PER_PAGE", 100)
    events = warehouse.market_events
    index = key_index.KeyIndex(warehouse)

    def append_events(start: int, stop: int, num_files: int) -> None:
        exprs = "id AS row_id", "'d' || id AS doc_id", "'c' || id AS condition_id"
        df = spark.range(start, stop, numPartitions=num_files).selectExpr(*exprs)
        events.append(df.withColumn("inserted_at", timestamp_ntz_literal(NOW - DAY)))

    append_events(0, 1000, num_files=2)
    updates = {f"d{n}": {"title": "new"} for n in range(98)}
    docs = documents(
        spark, **updates, fresh={"conditionId": "c-1"}, late={"conditionId": "c900"}
    )
    keys = docs.selectExpr(
        "doc_id", "get_json_object(doc, '$.conditionId') AS condition_id"
    )
    initial = index.candidates(index.catch_up(), keys, 100)
    append_events(1000, 400_000, num_files=8)
    snapshot = index.catch_up()
    assert (
        len(initial.folders) == 2
        and index.candidates(snapshot, keys, 100).folders == initial.folders
    )
    # Of 800,000 index entries, scan at most one page per key in each of the two segments.
    assert count_scanned_rows(index.look_up(keys, 100)) <= 102 * 100 * 2

    subtotals.measure(events)
    reserve_ids(events, "row_id", 1)
    non_candidate_df = changes.split_by_files(snapshot, initial.folders)[1].read()
    corrupt_files(non_candidate_df)
    result = loader.merge_load(docs, warehouse, NOW)
    assert (result.updated, result.inserted, result.rejected, result.stored) == (
        98,
        1,
        1,
        400_001,
    )
    assert len(set(snapshot.read().inputFiles()) - set(events.read().inputFiles())) == 1


def test_small_and_large_batches_find_same_files_after_index_compaction(
    warehouse, monkeypatch
):
    monkeypatch.setattr(key_index, "MOST_PIECES", 3)
    index = key_index.KeyIndex(warehouse)
    for i in range(6):
        warehouse.market_events.append_records([{"doc_id": f"d{i}"}], replace=i == 1)
        snapshot = index.catch_up()
    keys = warehouse.spark.range(3).selectExpr(
        "'d' || id AS doc_id", "'d5' AS condition_id"
    )
    for batch_size in (3, 10**6):
        assert values(
            index.candidates(snapshot, keys, batch_size).read(), "doc_id"
        ) == ["d1", "d2"]
    assert index.look_up(keys, 3).count() == 2


def test_large_batch_lookup_reads_only_matching_buckets(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 100)
    monkeypatch.setattr(key_index, "POINT_LOOKUPS", 1)
    df = spark.range(1000).selectExpr(
        "'d' || id AS doc_id", "string(NULL) AS condition_id"
    )
    warehouse.market_events.append(df)
    index = key_index.KeyIndex(warehouse)
    index.catch_up()
    matched_df = index.look_up(df.filter("doc_id IN ('d1', 'd500', 'd999')"), 3)
    assert matched_df.count() == 3 and len(matched_df.inputFiles()) <= 3
    assert (
        len(list(Path(warehouse.folder.path).glob("event_keys/parts/*/section=*")))
        == 32
    )


def test_reserve_ids_does_not_scan_loaded_files(spark, warehouse):
    loader.full_load(documents(spark, a={}, b={}), warehouse, NOW)
    max_row_id = max(values(warehouse.market_events, "row_id"))
    corrupt_files(warehouse.market_events.read())
    assert reserve_ids(warehouse.market_events, "row_id", 1) > max_row_id


def test_snapshot_stats_read_only_new_files_and_match_full_count(
    warehouse, monkeypatch
):
    monkeypatch.setattr(subtotals, "MOST_PIECES", 2)

    def get_raw_stats() -> tuple[int, int]:
        raw = (
            maintenance.collect_snapshots(warehouse, NOW)
            .filter("collection_name = 'raw'")
            .first()
        )
        return raw.document_count, json.loads(raw.metadata)["size_bytes"]

    land(warehouse, a=NOW, b=NOW)
    land(warehouse, c=NOW)
    assert get_raw_stats() == (3, 6)
    changes.delete_rows(warehouse.raw_docs, col("doc_id") == "a")
    assert get_raw_stats() == (2, 4)
    corrupt_files(warehouse.raw_docs.read())
    warehouse.raw_docs.append_records([{"doc": '"é"'}, {"doc": None}])
    assert get_raw_stats() == get_raw_stats() == (4, 8)
    land(warehouse, replace=True, d=NOW)
    assert get_raw_stats() == (1, 2)


def test_retention_does_not_rewrite_files_without_expired_rows(spark, warehouse):
    docs = {
        f"d{n * 37 % 80}": {"endDate": f"{NOW - n * DAY:%Y-%m-%d}"} for n in range(80)
    }
    events = warehouse.market_events
    with settings(spark, NO_COALESCE_CONF):
        loader.full_load(documents(spark, **docs, open={}), warehouse, NOW)
    by_file = changes.with_file_name(events.snapshot()).groupBy("file")
    date_ranges = values(
        by_file.agg(F.min("end_date"), F.max("end_date")).toDF(*"fab"), *"abf"
    )
    assert len(date_ranges) == 8 and all(
        prev[1] < curr[0] for prev, curr in pairwise(date_ranges)
    )

    maintenance.expire_events(warehouse, NOW)
    files = changes.collect_file_names(changes.with_file_name(events.snapshot()))
    retained = {
        file for min_end_date, _, file in date_ranges if min_end_date >= NOW - 30 * DAY
    }
    assert len(retained) >= 2 and retained <= files and len(files - retained) == 1
    assert events.read().count() == 31 and len(events.unused_folders()) == 8 - len(
        retained
    )
    assert events.read_since(NOW.date()).count() == 31


def test_date_partition_with_many_loads_is_compacted(warehouse, monkeypatch):
    monkeypatch.setattr(maintenance, "MOST_LOADS_PER_DAY", 2)
    for row_id, ts in enumerate([NOW, NOW, NOW, NOW - DAY, NOW - DAY]):
        append_with_timestamp(
            warehouse.market_events, "inserted_at", [{"row_id": row_id}], at=ts
        )
    assert len(maintenance.tidy(warehouse)) == 3
    assert len(warehouse.market_events.read().inputFiles()) == 3
    assert values(warehouse.market_events, "row_id") == list(range(5))


def test_recent_reports_prune_old_log_partitions(spark, warehouse):
    for log in warehouse.log.tables:
        if column := schemas.DATE_PARTITION_COLUMNS.get(log.folder.name):
            append_with_timestamp(log, column, [{}], at=utc_now() - 4 * DAY)
            corrupt_files(log.read())
    with pytest.raises(Crash), warehouse.log.run("producer"):
        warehouse.log.sent("events", 5)
        warehouse.log.writes({"raw": 7}, duration_ms=1)
        raise Crash
    summary = recent_run_summary(spark, warehouse.folder.path, utc_now())
    assert values(summary, "run_type", "status", "run_count") == [
        ("producer", "failed", 1)
    ]
    for _ in range(2):
        dashboards.refresh_operations(warehouse, utc_now())
    dashboard_table = warehouse.table("operations_dashboard", dashboards.HOURLY_ENTRIES)
    assert values(dashboard_table, "panel", "label", "value") == [
        ("errors", "producer", 1),
        ("failed_runs", "producer", 1),
        ("published", "events", 5),
        ("runs", "producer", 1),
        ("written", "raw", 7),
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_only_large_updates_shuffle_target_rows(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    base_df = spark.range(1000).selectExpr(
        "id AS row_id", "string(id) AS doc_id", "'old' AS title"
    )
    target_df = conform_to_schema(base_df, schemas.MARKET_EVENTS)
    doc = lit('{"title": "new"}').alias("doc")
    docs = spark.range(995, 1005).select(col("id").cast("string").alias("doc_id"), doc)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge = plan_merge(target_df, stage_checked(docs))
        df = apply_updates(target_df, merge.updates, NOW)
        df.explain()
        assert ("hashpartitioning" in capsys.readouterr().out) == (broadcast_bytes == 0)
        action_counts = values(
            df.groupBy("action", "title").count(), "action", "title", "count"
        )
    assert action_counts == [("kept", "old", 995), ("updated", "new", 5)]
    assert merge.admitted.count() == 5


def test_large_updates_do_not_shuffle_unmatched_target_rows(spark, as_if_large):
    exprs = "id AS row_id", "nullif(string(id), '0') AS doc_id", "'old' AS title"
    target_df = conform_to_schema(
        spark.range(1000).selectExpr(*exprs), schemas.MARKET_EVENTS
    )
    docs = documents(spark, **{str(i): {"title": "new"} for i in range(995, 1005)})
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df = apply_updates(
            target_df, plan_merge(target_df, stage_checked(docs)).updates, NOW
        )
        assert count_shuffled_rows(df) == 5 + 5
    assert values(df, "row_id", "action", "title") == [
        (row_id, "updated", "new") if row_id >= 995 else (row_id, "kept", "old")
        for row_id in range(1000)
    ]


def test_large_merge_restages_only_matched_documents(spark, as_if_large, monkeypatch):
    target_df = conform_to_schema(
        spark.range(5).selectExpr("string(id) AS doc_id"), schemas.MARKET_EVENTS
    )
    validated = stage_checked(documents(spark, **{str(i): {} for i in range(200)}))
    original_stage, staged_dfs = loading.stage, []

    def spy_stage(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(loading, "stage", spy_stage)
    merge = plan_merge(target_df, validated)
    assert [values(df, "doc_id") for df in staged_dfs] == [[*"01234"]]
    assert (
        values(merge.updates.rows, "doc_id") == [*"01234"] and merge.rejected.isEmpty()
    )
    assert values(merge.admitted, "doc_id") == sorted(map(str, range(5, 200)))
