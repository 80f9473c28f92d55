"""Ingest a topic in fixed-size batches, independent of trigger boundaries.

Each partition is batched in ascending offset order. Assignment uses only partitions and offsets,
so it shuffles no payloads, and all batches completed by a trigger share the same files. Messages
that do not fill a batch are buffered in a table until the next trigger, the next run, or a flush.

When a backlog spans several triggers, its offsets are previewed first to preassign messages to
batches, and each batch is logged once its last message is written. The log is therefore the same
regardless of how messages are split into files or the order in which they arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from oddsmill import schemas
from oddsmill.operators.ordered import get_block_id, with_running_aggregate
from oddsmill.operators.skew import Lookup
from oddsmill.session import run_concurrently
from oddsmill.sources.log import build_offset_log_rows, build_batch_log_rows
from oddsmill.sources.scratch import scratch_scope, stage
from oddsmill.sources.sharing import JointCommit
from oddsmill.sources.table import Part, Table, create_empty_df
from oddsmill.sources.topic import PARTITION_KEY
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.runner import MicroBatch
from oddsmill.streaming.state import (
    BY_STRETCH,
    MESSAGE_IDS,
    SeenMessages,
    DeduplicatedBatch,
    compact_partitions_if_needed,
)

BATCH_COLUMN = "batch_number"

# Writes messages as uncommitted parts of ``raw_docs`` and ``bad_messages``.
BatchWriter = Callable[[DataFrame], tuple[Part, Part]]

_PARTITION_FIELDS = [schemas.MESSAGES[name] for name in PARTITION_KEY]
_BATCH_COUNTS = schemas.schema(
    *_PARTITION_FIELDS,
    batch_number=schemas.LONG,
    first_offset=schemas.LONG,
    last_offset=schemas.LONG,
    messages=schemas.INT,
    landed=schemas.INT,
    quarantined=schemas.INT,
    write_ms=schemas.LONG,
)
LANDED_BATCHES = schemas.schema(
    *_BATCH_COUNTS, remaining=schemas.LONG, consumer_group=schemas.STRING
)

# Per partition: the last batch number and the counts of assigned and known messages.
_PARTITION_PROGRESS = schemas.schema(
    *_PARTITION_FIELDS, last_batch=schemas.LONG, placed=schemas.LONG, known=schemas.LONG
)

# Per message: its batch number, that batch's size, and its 1-based position in the partition.
_BATCH_ASSIGNMENTS = schemas.schema(
    *MESSAGE_IDS, batch_number=schemas.LONG, messages=schemas.INT, place=schemas.LONG
)

# Running totals for partially written batches that still have unread messages.
_BATCH_TOTALS = schemas.schema(*_BATCH_COUNTS, place=schemas.LONG)
_IS_COMPLETE = "landed + quarantined = messages"

# Messages in each partition's incomplete batch. Previewed messages have no payload yet.
_PENDING_MESSAGES = schemas.schema(
    *schemas.MESSAGES,
    doc_id=schemas.STRING,
    serial=schemas.LONG,
    is_read=schemas.BOOLEAN,
)


class _AssignmentResult(NamedTuple):
    """New assignments for pending and unassigned messages (``cut``), plus existing assignments."""

    cut: DataFrame
    earlier_tickets: DataFrame


def landed_batches(warehouse: Warehouse) -> Table:
    """Return the table with one row per batch. ``remaining`` counts its partition's later messages."""
    return warehouse.table("landed_batches", LANDED_BATCHES)


def get_pending_messages(warehouse: Warehouse) -> DataFrame:
    """Return messages that have been read but do not fill a batch yet."""
    return _unfinished(warehouse).read().filter("is_read").drop("is_read")


def _unfinished(warehouse: Warehouse) -> Table:
    return warehouse.table("unfinished_batches", _PENDING_MESSAGES)


class Batcher:
    """Ingests batches into a warehouse. Each step commits its documents, logs and state together.

    Each step returns the number of documents it landed.
    """

    def __init__(
        self, warehouse: Warehouse, group: str, size: int, writer: BatchWriter
    ):
        self._warehouse = warehouse
        self._group = group
        self._size = size
        self._store = writer
        self._spark = warehouse.spark
        self._seen = SeenMessages(warehouse, "raw_docs")
        self._heads = warehouse.table("partition_heads", _PARTITION_PROGRESS)
        self._tickets = warehouse.table("batch_tickets", _BATCH_ASSIGNMENTS, BY_STRETCH)
        self._tallies = warehouse.table("open_batches", _BATCH_TOTALS)
        self._unfinished = _unfinished(warehouse)
        self._landed = landed_batches(warehouse)
        self._all = JointCommit(
            *(
                self._heads,
                self._tickets,
                self._tallies,
                self._unfinished,
                self._seen.table,
            ),
            *(warehouse.raw_docs, warehouse.bad_messages),
            *(self._landed, warehouse.batch_log, warehouse.offset_log),
        )
        if latest := next(self._heads.commits(), None):
            self._all.recover(latest.key)

    def preview(self, backlog: MicroBatch) -> int:
        """Preassign batches to messages that later triggers will read."""
        if self._heads.find(backlog.key):
            return 0
        ids = self._seen.unseen(backlog.rows).withColumn("is_read", lit(False))
        return self._step(backlog.key, ids)

    def land(self, micro_batch: MicroBatch, is_last: bool = False) -> int:
        """Write messages that belong to a full batch, or all messages if ``is_last`` is set."""
        if recovered_parts := self._all.recover(micro_batch.key):
            return recovered_parts[self._warehouse.raw_docs].rows
        deduped = self._seen.sift(micro_batch.rows, micro_batch.key)
        return self._step(
            micro_batch.key,
            deduped.ids.withColumn("is_read", lit(True)),
            deduped,
            is_last,
        )

    def flush(self) -> int:
        """Flush each partition's pending messages as a partial batch."""
        if not self._unfinished.exists() or self._unfinished.read().isEmpty():
            return 0
        ids = create_empty_df(self._spark, MESSAGE_IDS).withColumn("is_read", lit(True))
        with scratch_scope(self._spark):
            return self._step(f"flush-{self._heads.version}", ids, is_last=True)

    def _step(
        self,
        key: str,
        ids: DataFrame,
        deduped: DeduplicatedBatch | None = None,
        is_last: bool = False,
    ) -> int:
        assigned, written_parts, pending = self._place(ids, deduped, is_last)
        assignments = assigned.cut.dropna(subset=BATCH_COLUMN)
        updates = {self._heads: _advance_progress(self._heads.read(), assigned.cut)}
        if self._unfinished.exists() or not is_last:
            updates[self._unfinished] = pending
            if not (unread := assignments.filter("NOT is_read")).isEmpty():
                updates[self._tickets] = unread
        if not written_parts:
            self._all.commit(self._write(updates), key)
            return 0

        all_assignments = assignments.drop("is_read").unionByName(
            assigned.earlier_tickets
        )
        totals = _compute_batch_totals(
            *written_parts, all_assignments, self._tallies.read()
        )
        updates[self._landed] = self._closed(
            totals.filter(_IS_COMPLETE), updates[self._heads]
        )
        # Without preassignments, batches contain only messages already read, so none stay open.
        if self._tickets in updates or self._tickets.exists():
            updates[self._tallies] = totals.filter(f"NOT ({_IS_COMPLETE})")
        parts = self._write(updates) | (
            {self._seen.table: deduped.receipt} if deduped else {}
        )
        parts |= self._log(parts[self._landed].read(), key)
        doc_parts = dict(
            zip((self._warehouse.raw_docs, self._warehouse.bad_messages), written_parts)
        )
        self._all.commit(doc_parts | parts, key)
        for table in (self._seen.table, self._tickets):
            compact_partitions_if_needed(table)
        return written_parts[0].rows

    def _place(
        self, ids: DataFrame, deduped: DeduplicatedBatch | None, is_last: bool
    ) -> tuple[_AssignmentResult, tuple[Part, Part] | None, DataFrame]:
        """Assign batches and write ready messages. Return the assignments, parts and pending rows."""
        available = get_pending_messages(self._warehouse)
        if deduped:
            available = deduped.messages.unionByName(available)
        if is_last:
            # Nothing stays pending, so payloads can be written concurrently with batch assignment.
            jobs = partial(self._assign, ids, is_last), partial(self._store, available)
            return *run_concurrently(self._spark, *jobs), create_empty_df(
                self._spark, _PENDING_MESSAGES
            )
        assigned = self._assign(ids, is_last)
        ready, pending = _split_ready_and_pending(
            available, assigned.cut.filter(col(BATCH_COLUMN).isNull())
        )
        written_parts = (
            self._store(ready) if deduped or self._unfinished.exists() else None
        )
        return assigned, written_parts, pending

    def _assign(self, ids: DataFrame, is_last: bool) -> _AssignmentResult:
        preassigned = create_empty_df(self._spark, _BATCH_ASSIGNMENTS)
        if self._tickets.exists():
            preassigned = (
                self._tickets.snapshot().split(self._tickets.sections_of(ids))[0].read()
            )
            ids = ids.join(preassigned, "doc_id", "left_anti")
        unassigned = ids.unionByName(self._unfinished.read().select(*ids.columns))
        progress = (
            Lookup(self._heads.read(), *PARTITION_KEY) if self._heads.exists() else None
        )
        return _AssignmentResult(
            stage(assign_batches(unassigned, progress, self._size, is_last)),
            preassigned,
        )

    def _closed(self, batches: DataFrame, progress: DataFrame) -> DataFrame:
        extra_columns = {
            "remaining": expr("known - place"),
            "consumer_group": lit(self._group),
        }
        return batches.join(progress, list(PARTITION_KEY)).withColumns(extra_columns)

    def _log(self, batches: DataFrame, key: str) -> dict[Table, Part]:
        logs = {
            self._warehouse.batch_log: build_batch_log_rows(batches, key),
            self._warehouse.offset_log: build_offset_log_rows(batches, key),
        }
        return self._write(logs)

    def _write(self, updates: dict[Table, DataFrame]) -> dict[Table, Part]:
        overwrite_tables = self._heads, self._unfinished, self._tallies
        jobs = (
            partial(table.write, df, table in overwrite_tables)
            for table, df in updates.items()
        )
        return dict(zip(updates, run_concurrently(self._spark, *jobs)))


def assign_batches(
    unassigned: DataFrame, progress: Lookup | None, size: int, is_last: bool
) -> DataFrame:
    """Deduplicate messages and assign batches, continuing from ``progress`` and keeping ``is_read``.

    Trailing offsets that do not fill a batch get a NULL batch number, unless ``is_last`` is set.
    """
    deduped = unassigned.groupBy("doc_id").agg(
        F.min(struct(*schemas.POSITION_COLUMNS, "serial")).alias("first"),
        bool_or("is_read").alias("is_read"),
    )
    positions = deduped.select("doc_id", "is_read", "first.*")
    blocks = positions.withColumn("block", get_block_id("msg_offset"))
    ranked = with_running_aggregate(
        blocks, PARTITION_KEY, ["msg_offset", "doc_id"], lit(1)
    )
    if progress:
        ranked = progress.attach(ranked, spread_by="block").fillna(
            0, ["last_batch", "placed"]
        )
    else:
        ranked = ranked.withColumns({"last_batch": lit(0), "placed": lit(0)})
    batch_index = expr(f"(running - 1) DIV {size}")
    message_count = least(lit(size), col("overall") - batch_index * size)
    batch_number = when(
        lit(is_last) | (message_count == size), col("last_batch") + batch_index + 1
    )
    assignment = {
        BATCH_COLUMN: batch_number,
        "messages": message_count,
        "place": col("placed") + col("running"),
    }
    return ranked.withColumns(assignment).select(*_BATCH_ASSIGNMENTS.names, "is_read")


def _split_ready_and_pending(
    available: DataFrame, unassigned: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those ready to write and those pending in incomplete batches."""
    pending_lookup = Lookup(
        unassigned.filter("is_read").select("doc_id", "is_read"), "doc_id"
    )
    flagged = pending_lookup.attach(available, spread_by="msg_offset")
    previewed = unassigned.filter("NOT is_read").select(*MESSAGE_IDS.names, "is_read")
    pending = flagged.filter("is_read").unionByName(previewed, allowMissingColumns=True)
    return flagged.filter("is_read IS NULL").drop("is_read"), pending


def _advance_progress(progress: DataFrame, assignments: DataFrame) -> DataFrame:
    assigned_position = when(col(BATCH_COLUMN).isNotNull(), col("place"))
    grouped = progress.union(
        assignments.select(*PARTITION_KEY, BATCH_COLUMN, assigned_position, "place")
    ).groupBy(*PARTITION_KEY)
    return grouped.agg(
        *(F.max(name).alias(name) for name in ("last_batch", "placed", "known"))
    )


def _compute_batch_totals(
    raw: Part, quarantined: Part, assignments: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Compute per-batch totals from the written files and merge them with ``previous_totals``."""

    def aggregate_by_batch(df: DataFrame, *extra_metrics: str) -> DataFrame:
        return df.groupBy(*PARTITION_KEY, BATCH_COLUMN, "messages").agg(
            F.min("first_offset").alias("first_offset"),
            *(F.max(name).alias(name) for name in ("last_offset", "place")),
            *(
                F.sum(name).alias(name)
                for name in ("landed", "quarantined", *extra_metrics)
            ),
        )

    landed_ids, quarantined_ids = (
        part.read().select("doc_id", lit(int(part is raw)).alias("landed"))
        for part in (raw, quarantined)
    )
    offset = col("msg_offset")
    row_metrics = {
        "first_offset": offset,
        "last_offset": offset,
        "quarantined": 1 - col("landed"),
    }
    totals = aggregate_by_batch(
        landed_ids.union(quarantined_ids)
        .join(assignments, "doc_id")
        .withColumns(row_metrics)
    )
    return aggregate_by_batch(
        _allocate_write_duration(totals, raw.duration_ms).unionByName(previous_totals),
        "write_ms",
    )


def _allocate_write_duration(batches: DataFrame, duration_ms: int) -> DataFrame:
    """Prorate ``duration_ms`` across batches by row count, in whole milliseconds that sum to it."""
    row_count = col("landed") + col("quarantined")
    blocks = batches.withColumn(
        "block", xxhash64(*PARTITION_KEY, get_block_id(BATCH_COLUMN))
    )
    running_totals = with_running_aggregate(
        blocks, [], [*PARTITION_KEY, BATCH_COLUMN], row_count
    )

    def prorate_duration(count: Column) -> Column:
        return call_function("div", count * duration_ms, col("overall"))

    write_ms = prorate_duration(col("running")) - prorate_duration(
        col("running") - row_count
    )
    return running_totals.select(*batches.columns, write_ms.alias("write_ms"))
