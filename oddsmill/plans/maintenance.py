"""Maintenance jobs: retention, the run log, size snapshots and the error log."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddsmill.functions.times import utc_now
from oddsmill.operators import upkeep
from oddsmill.operators.loading import in_expiry_order
from oddsmill.operators.messages import decode_documents, message_errors
from oddsmill.plans.subtotals import measure
from oddsmill.reports.snapshots import build_size_snapshots
from oddsmill.session import run_concurrently
from oddsmill.sources.changes import delete_rows, has_input, part_of
from oddsmill.sources.id_ranges import reserve_ids
from oddsmill.sources.table import Table
from oddsmill.sources.warehouse import Warehouse

SNAPSHOT_INTERVAL_SECONDS = 300

# A date partition of the typed table is re-sorted once it has files from more loads than this.
MOST_LOADS_PER_DAY = 8

# Collection parts smaller than this are compacted.
SMALL_PART_BYTES = 32 << 20


def expire_events(
    warehouse: Warehouse, as_of: datetime, days: int = upkeep.RETENTION_DAYS
) -> None:
    """Delete the events that ended more than ``days`` before ``as_of``.

    Loads sort each partition by end date, and only files containing expired events are rewritten.
    """
    delete_rows(
        warehouse.market_events, upkeep.is_event_expired(as_of, days), in_expiry_order
    )


def expire_snapshots(
    warehouse: Warehouse, as_of: datetime, days: int = upkeep.RETENTION_DAYS
) -> None:
    """Delete the size snapshots taken more than ``days`` before ``as_of``.

    Fully expired partitions are dropped, and only the cutoff date's partition is rewritten.
    """
    delete_rows(warehouse.size_snapshots, upkeep.is_snapshot_expired(as_of, days))


def merge_run_log(warehouse: Warehouse) -> DataFrame:
    """Merge the run end reports into ``stage_runs`` and return it with an ``applied`` flag."""
    runs = warehouse.stage_runs
    snapshot = runs.snapshot()
    merged_df = upkeep.merge_run_end_reports(snapshot.read(), warehouse.run_ends.read())
    # Partition values are strings, so write the flag as a string and cast it back on read.
    flagged_df = merged_df.withColumn("applied", col("applied").cast("string"))
    part = runs.write(runs.clustered(flagged_df), replace=True, folders_by=["applied"])
    committed_df = runs.commit(part, keeping=snapshot.emptied()).read()
    return committed_df.withColumn("applied", col("applied").cast("boolean"))


def collect_snapshots(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Append and return size snapshots of the raw and cleaned collections.

    Sizes are computed incrementally, so previously measured documents are not read again.
    """
    log = warehouse.size_snapshots
    raw_stats_df, cleaned_stats_df, first_id = run_concurrently(
        warehouse.spark,
        partial(measure, warehouse.raw_docs),
        partial(measure, warehouse.cleaned_docs),
        partial(reserve_ids, log, "snapshot_id", 2),
    )
    return log.append(
        build_size_snapshots(
            {"raw": raw_stats_df, "cleaned": cleaned_stats_df}, as_of, first_id
        )
    ).read()


def collect_snapshots_until(
    stop: threading.Event,
    warehouse: Warehouse,
    interval_seconds: float = SNAPSHOT_INTERVAL_SECONDS,
    clock: Callable[[], datetime] = utc_now,
) -> None:
    """Collect snapshots immediately, then once per interval until ``stop`` is set."""
    collect_snapshots(warehouse, clock())
    while not stop.wait(interval_seconds):
        collect_snapshots(warehouse, clock())


def compact_logs(warehouse: Warehouse) -> None:
    """Compact each log's date partitions. Logs imported from an export get partitioned by date."""
    logs = warehouse.page_log, warehouse.trigger_log, warehouse.size_snapshots
    run_concurrently(
        warehouse.spark, *(log.compact for log in (*logs, *warehouse.log.tables))
    )


def sort_events(warehouse: Warehouse) -> None:
    """Re-sort typed table partitions fragmented by many loads, and any rows from an export."""
    snapshot = warehouse.market_events.snapshot()
    loads_per_day = Counter(
        day
        for day, _ in {(day, part_of(name)) for name, day in snapshot.sections.items()}
    )
    fragmented, retained = snapshot.split(
        {day for day, count in loads_per_day.items() if count > MOST_LOADS_PER_DAY}
    )
    if has_input(fragmented):
        warehouse.market_events.replace(in_expiry_order(fragmented.read()), retained)


def tidy(warehouse: Warehouse) -> list[str]:
    """Compact the tables that accumulate small files and return the unreferenced folders.

    Deleting those folders is left to the operator, who knows when no readers are using them.
    """
    compact_logs(warehouse)
    sort_events(warehouse)
    quarantine_tables = warehouse.bad_messages, warehouse.unreadable_docs
    for collection in (warehouse.raw_docs, warehouse.cleaned_docs, *quarantine_tables):
        _compact_small_parts(collection)
    protected_prefixes = tuple(warehouse.unrefreshed_docs.needed_folders())
    return [
        folder
        for folder in warehouse.unused_folders()
        if not folder.startswith(protected_prefixes)
    ]


def _compact_small_parts(collection: Table) -> None:
    snapshot = collection.snapshot()
    small_parts = {
        name
        for name in snapshot.folders
        if (collection.parts / name).size()[1] < SMALL_PART_BYTES
    }
    if len(small_parts) > 1:
        docs_df = collection.clustered(
            replace(snapshot, folders=tuple(small_parts)).read()
        )
        retained = replace(
            snapshot,
            folders=tuple(name for name in snapshot.folders if name not in small_parts),
        )
        collection.replace(docs_df, retained)


def log_unreadable_messages(
    messages: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Append one error record per unreadable message to ``error_log``, and return the records."""
    unreadable_df = decode_documents(messages, as_of).filter(col("reason").isNotNull())
    # Deduplicate last, so that only a few small records are shuffled.
    return warehouse.log.errors(message_errors(unreadable_df, as_of).distinct()).read()
