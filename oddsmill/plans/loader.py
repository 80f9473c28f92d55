"""Jobs that load documents into the typed table.

Each job follows write-audit-publish: it writes its output, reconciles the written row counts with
the source, and only then commits. If a job fails, readers still see the previous table version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from oddsmill import schemas
from oddsmill.functions.ids import generate_row_id
from oddsmill.operators.identity import with_event_id
from oddsmill.operators.loading import (
    enforce_constraints,
    in_expiry_order,
    reject_duplicates,
    split_valid_and_rejected,
    stage_checked,
    stamp_rows,
)
from oddsmill.operators.skew import Lookup
from oddsmill.plans.subtotals import measure
from oddsmill.plans.upsert import Upsert, count_by, check_counts_reconcile
from oddsmill.session import run_concurrently
from oddsmill.sources.changes import has_input, part_of
from oddsmill.sources.id_ranges import (
    number_staged_rows,
    reserve_ids,
    mark_ids_reserved,
)
from oddsmill.sources.scratch import scratch_scope, stage
from oddsmill.sources.warehouse import Warehouse

REPEATS = ("repeated_doc_id", "repeated_condition_id")

LOAD_OUTCOMES = schemas.schema(
    source_id=schemas.STRING,
    event_id=schemas.STRING,
    outcome=schemas.STRING,
    beaten_by=schemas.STRING,
)


@dataclass(frozen=True)
class LoadCounts:
    """Document counts by outcome for a full load, and the table's row count before and after."""

    source_docs: int
    unreadable: int
    invalid: int
    repeated: int
    loaded: int
    rows_before: int
    rows_after: int

    @property
    def balanced(self) -> bool:
        return (
            self.unreadable + self.invalid + self.repeated + self.loaded
            == self.source_docs
        )


@dataclass(frozen=True)
class MergeResult:
    """Row counts for a merge, and the merged table with the ``action`` taken on each row."""

    inserted: int
    updated: int
    rejected: int
    stored: int
    rows: DataFrame = field(repr=False)


def full_load(docs: DataFrame, warehouse: Warehouse, as_of: datetime) -> LoadCounts:
    """Overwrite ``market_events`` with the valid documents and ``rejected_docs`` with the rest.

    If ``docs`` is empty, both tables are left unchanged.
    """
    events = warehouse.market_events
    with warehouse.log.run("postgres_load", mode="full") as run, scratch_scope(
        warehouse.spark
    ):
        checked_df = stage_checked(docs)
        row_offset, id_range_size, source_count = number_staged_rows(checked_df)
        rows_before = events.read().count() if events.exists() else 0
        if not source_count:
            return LoadCounts(0, 0, 0, 0, 0, rows_before, rows_before)
        valid_df, rejected_df = split_valid_and_rejected(reject_duplicates(checked_df))
        events_df = stamp_rows(
            valid_df, as_of, row_offset + reserve_ids(events, "row_id", id_range_size)
        )
        loaded_part, rejected_part = run_concurrently(
            warehouse.spark,
            lambda: events.write(in_expiry_order(events_df), replace=True),
            lambda: warehouse.rejected_docs.write(rejected_df, replace=True),
        )
        reason_counts = count_by(rejected_part, "reason")
        check_counts_reconcile(source_count, loaded_part.rows, reason_counts.total())
        mark_ids_reserved(loaded_part)
        with events.turn():
            warehouse.rejected_docs.commit(rejected_part)
            events.commit(loaded_part)
        warehouse.log.batch("market_events", loaded_part)
        run.records = loaded_part.rows
        unreadable_count = reason_counts["not_an_object"]
        duplicate_count = sum(reason_counts[reason] for reason in REPEATS)
        counts = LoadCounts(
            source_docs=source_count,
            unreadable=unreadable_count,
            invalid=reason_counts.total() - unreadable_count - duplicate_count,
            repeated=duplicate_count,
            loaded=loaded_part.rows,
            rows_before=rows_before,
            rows_after=events.read().count(),
        )
        warehouse.log.counts(run, **asdict(counts))
    return counts


def merge_load(
    docs: DataFrame, warehouse: Warehouse, as_of: datetime, key: str = ""
) -> MergeResult:
    """Upsert documents into ``market_events``.

    Only files containing a matching key are read, and only those with an updated row are
    rewritten. Other loads may run concurrently. See ``Upsert`` for ``key``.
    """
    with prepared_merge(docs, warehouse, as_of, key) as commit:
        return commit()


@contextmanager
def prepared_merge(
    docs: DataFrame, warehouse: Warehouse, as_of: datetime, key: str = ""
) -> Iterator[Callable[[], MergeResult]]:
    """Run ``merge_load`` in two steps: prepare the upsert, then yield a function to commit it."""
    events = warehouse.market_events
    with warehouse.log.run("postgres_load", mode="merge") as run, scratch_scope(
        warehouse.spark
    ):
        upsert = Upsert(docs, warehouse, as_of, key)

        def commit() -> MergeResult:
            change = upsert.commit()
            snapshot = events.snapshot()
            other_folders = (
                name
                for name in snapshot.folders
                if part_of(name) != change.rows.folder.name
            )
            unchanged = replace(snapshot, folders=tuple(other_folders))
            total_rows = (
                measure(events).first().rows
                if has_input(unchanged)
                else change.actions.total()
            )
            run.records = change.accepted
            counts = {
                "inserted": change.actions["inserted"],
                "updated": change.actions["updated"],
                "rejected": change.refused.rows,
                "stored": total_rows,
            }
            warehouse.log.counts(run, **counts, drafts=upsert.drafts)
            unchanged_df = unchanged.read().withColumn("action", lit("kept"))
            return MergeResult(
                **counts, rows=change.rows.read().unionByName(unchanged_df)
            )

        yield commit


def load_current(docs: DataFrame, warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Overwrite ``current_events`` with one typed row per event, using its feed id as ``doc_id``.

    The latest valid document for each event is loaded, and the rest go to ``superseded_docs``.
    The result, also written to ``load_outcomes``, gives each document's outcome and, for a
    duplicate, the document that superseded it.
    """
    events = warehouse.table("current_events", schemas.MARKET_EVENTS)
    quarantine = warehouse.table("superseded_docs", schemas.QUARANTINE)
    with warehouse.log.run("postgres_load", mode="current") as run, scratch_scope(
        warehouse.spark
    ):
        keyed_df = with_event_id(docs, col("doc")).select(
            nullif("event_id", lit("")).alias("doc_id"),
            col("doc_id").alias("source_id"),
            *("event_id", "landed_at", "doc"),
        )
        checked_df = reject_duplicates(stage_checked(stage(keyed_df)))
        valid_df, rejected_df = split_valid_and_rejected(checked_df)
        loaded_part = events.write(
            stamp_rows(valid_df, as_of, generate_row_id()), replace=True
        )
        rejected_part = quarantine.write(
            rejected_df.withColumn("doc_id", col("source_id")), replace=True
        )
        check_counts_reconcile(docs.count(), loaded_part.rows, rejected_part.rows)
        outcomes_table = warehouse.table("load_outcomes", LOAD_OUTCOMES)
        outcomes_part = outcomes_table.write(
            _resolve_load_outcomes(checked_df), replace=True
        )
        quarantine.commit(rejected_part)
        events.commit(loaded_part)
        check_counts_reconcile(
            count_by(outcomes_part, "outcome")["loaded"], events.read().count(), 0
        )
        run.records = loaded_part.rows
        return outcomes_table.commit(outcomes_part).read()


def _resolve_load_outcomes(checked_docs: DataFrame) -> DataFrame:
    reason = col("reason")
    latest_df = checked_docs.filter(
        reason.isNull() | (reason == "repeated_condition_id")
    ).select(col("doc_id").alias("kept_doc_id"), col("source_id").alias("beaten_by"))
    outcome = (
        when(reason.isNull(), "loaded")
        .when(reason.isin("not_an_object", *REPEATS), reason)
        .otherwise("invalid")
    )
    outcomes_df = checked_docs.select(
        "source_id", "event_id", outcome.alias("outcome"), "kept_doc_id"
    )
    return Lookup(latest_df, "kept_doc_id").attach(outcomes_df, spread_by="source_id")


def validate_load(docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate ``docs`` without loading; overwrite ``rejected_docs`` and return the rejects."""
    with scratch_scope(warehouse.spark):
        valid_df, rejected_df = enforce_constraints(docs)
        rejected_part = warehouse.rejected_docs.write(rejected_df, replace=True)
        check_counts_reconcile(docs.count(), valid_df.count(), rejected_part.rows)
        return warehouse.rejected_docs.commit(rejected_part).read()
