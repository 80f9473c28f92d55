"""Streaming state, persisted in tables between batches so that it scales with the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when
from pyspark.sql.types import StructType

from oddsmill import schemas
from oddsmill.functions.ids import message_id
from oddsmill.operators.skew import Lookup
from oddsmill.sources.scratch import stage
from oddsmill.sources.table import Part, Table
from oddsmill.sources.warehouse import Warehouse

# Compact a state table once it has more than this many commits.
COMPACT_AFTER = 32

# Per-message state is partitioned into ranges of 2**16 offsets or pages.
STRETCH_BITS = 16
BY_STRETCH = f"shiftright(serial, {STRETCH_BITS})"

MESSAGE_IDS = schemas.schema(
    *(schemas.MESSAGES[name] for name in schemas.POSITION_COLUMNS),
    doc_id=schemas.STRING,
    serial=schemas.LONG,
)
_SEEN_IDS = schemas.schema(*MESSAGE_IDS, batch_key=schemas.STRING)


class DeduplicatedBatch(NamedTuple):
    """A batch's new, deduplicated ``messages`` and their ``ids``, with one id row per delivery.

    Committing ``receipt`` marks the messages as seen.
    """

    messages: DataFrame
    ids: DataFrame
    receipt: Part


class MergeOnReadTable:
    """A table with one row per key, where the cost of an append depends only on the batch size.

    ``merge_fn`` reduces rows to one per key, and must give the same result whether it is applied
    to all rows at once or to its own partial results. Each batch is reduced and appended to an
    internal journal. ``read`` merges the journal, so readers always see one row per key.
    ``finalize_fn`` then adds columns that depend on a key's full history or on the current time.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        finalize_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._journal = warehouse.table(f"{name}_journal", schema)
        self._fold, self._finish = merge_fn, finalize_fn

    def add(self, rows: DataFrame, key: str) -> None:
        self._journal.append(self._fold(rows), key)
        if _needs_compaction(self._journal):
            self.compact()

    def read(self) -> DataFrame:
        snapshot = self._journal.snapshot()
        return self._finish(
            self._fold(snapshot.read())
            if len(snapshot.folders) > 1
            else snapshot.read()
        )

    def compact(self) -> None:
        """Rewrite the journal with one row per key, unless it is already compacted."""
        snapshot = self._journal.snapshot()
        if len(snapshot.folders) > 1:
            self._journal.replace(self._fold(snapshot.read()), snapshot.emptied())


class SeenMessages:
    """Deduplication state holding the ids of all messages processed for ``target``, without expiry.

    Ids are partitioned by offset range. A batch reads only the partitions its messages fall in,
    so the cost does not grow with the history, even for late-arriving messages.
    """

    def __init__(self, warehouse: Warehouse, target: str):
        self.table = warehouse.table(f"seen_ids_{target}", _SEEN_IDS, BY_STRETCH)

    @contextmanager
    def first_deliveries(self, messages: DataFrame, key: str) -> Iterator[DataFrame]:
        """Yield the new messages of batch ``key`` and mark them as seen if the block succeeds."""
        deduplicated = self.sift(messages, key)
        yield deduplicated.messages
        self.table.commit(deduplicated.receipt, key)
        compact_partitions_if_needed(self.table)

    def sift(self, messages: DataFrame, key: str) -> DeduplicatedBatch:
        """Drop duplicate and previously seen messages from batch ``key``, and add ``doc_id``.

        Duplicates are detected on ids alone, so only duplicated messages' payloads are shuffled.
        """
        keyed = _with_message_ids(messages)
        id_part = self.table.write(keyed.withColumn("batch_key", lit(key)))
        duplicates = self._repeats(id_part, key)
        ids = id_part.read()
        if not duplicates.rows.isEmpty():
            flagged = duplicates.attach(keyed, spread_by="msg_offset")
            unique = flagged.filter(col("is_old").isNull())
            keyed = unique.union(
                flagged.filter("NOT is_old").dropDuplicates(["doc_id"])
            ).drop("is_old")
            ids = duplicates.attach(ids, spread_by="msg_offset").filter(
                "is_old IS NOT TRUE"
            )
        return DeduplicatedBatch(keyed, ids.select(*MESSAGE_IDS.names), id_part)

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the ids of unprocessed ``messages`` without marking them as seen."""
        ids = stage(_with_message_ids(messages).select(*MESSAGE_IDS.names).distinct())
        seen_ids = self.table.snapshot().split(self.table.sections_of(ids))[0].read()
        return ids.join(seen_ids, "doc_id", "left_anti")

    def _repeats(self, id_part: Part, key: str) -> Lookup:
        """Return a lookup of duplicate ids, flagging those seen in an earlier batch."""
        seen_ids = self.table.snapshot().split(id_part.sections)[0].read()
        ids = id_part.read().unionByName(seen_ids.filter(col("batch_key") != key))
        is_current_batch = col("batch_key") == key
        counts = ids.groupBy("doc_id").agg(
            count_if(is_current_batch).alias("deliveries"),
            bool_or(~is_current_batch).alias("is_old"),
        )
        duplicates = counts.filter("deliveries > 1 OR (deliveries = 1 AND is_old)")
        return Lookup(duplicates.drop("deliveries"), "doc_id")


def _with_message_ids(messages: DataFrame) -> DataFrame:
    is_from_feed = col("page_id").isNotNull() & col("item_index").isNotNull()
    sequence_number = when(is_from_feed, col("page_id")).otherwise(col("msg_offset"))
    return messages.withColumns({"doc_id": message_id(), "serial": sequence_number})


def _needs_compaction(table: Table) -> bool:
    return len(table.snapshot().commits) > COMPACT_AFTER


def compact_partitions_if_needed(table: Table) -> None:
    """Compact fragmented partitions once the table has more than ``COMPACT_AFTER`` commits."""
    if _needs_compaction(table):
        table.compact(most_pieces=COMPACT_AFTER // 4)
