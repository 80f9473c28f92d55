"""An index from document ids and condition ids to the typed table's data files.

The index is a plain table of key hashes and file names, sorted by hash and partitioned into buckets
of bounded size. A load first indexes the files committed since the previous load, whichever job
wrote them. It then reads the buckets for its own keys and scans only the files they reference.
A hash collision causes an extra file read but never a false match, because the load compares the
actual keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from oddsmill import schemas
from oddsmill.sources import changes
from oddsmill.sources.changes import FILE_COLUMN
from oddsmill.sources.table import SECTION, ConcurrentRewriteError, Part, Snapshot
from oddsmill.sources.warehouse import Warehouse

UNIQUE_KEYS = ("doc_id", "condition_id")

KEYS_PER_BUCKET = 1 << 20

# Up to this many documents, the keys are pushed down as a filter so that Parquet can skip the
# other pages in their buckets. Larger batches use a semi join instead.
POINT_LOOKUPS = 256
KEYS_PER_PAGE = 512

MOST_PIECES = 16

# Spark pushes IN lists up to this size to Parquet as equality filters. Only those skip pages.
_PUSHED_VALUES = 10

_ENTRIES = schemas.schema(key=schemas.LONG, file=schemas.STRING)


class KeyIndex:
    """The key index for a warehouse's ``market_events``. Rows from an export are not indexed."""

    def __init__(self, warehouse: Warehouse):
        self._events = warehouse.market_events
        self._entries = warehouse.table("event_keys", _ENTRIES)

    def catch_up(self) -> Snapshot:
        """Index newly committed files and return the table snapshot the index now covers."""
        (indexed_version,) = changes.get_last_progress(self._entries, 0)
        index_snapshot = self._entries.snapshot()
        events_snapshot = self._events.snapshot()
        if len(index_snapshot.folders) >= MOST_PIECES:
            self._unite(index_snapshot, events_snapshot)
        new_files = changes.get_files_since(events_snapshot, indexed_version)
        if new_files.folders:
            new_df = changes.with_file_name(new_files)
            part = self._write(
                _hash_keys(new_df, FILE_COLUMN), len(UNIQUE_KEYS) * new_df.count()
            )
            self._entries.commit(
                part, changes.make_progress_key(events_snapshot.version)
            )
        return events_snapshot

    def candidates(
        self, snapshot: Snapshot, docs: DataFrame, max_docs: int
    ) -> Snapshot:
        """Prune ``snapshot`` to data that may share a key with ``docs`` (<= ``max_docs`` rows)."""
        files = (
            changes.collect_file_names(self.look_up(docs, max_docs))
            if snapshot.folders
            else ()
        )
        return changes.split_by_files(snapshot, files)[0]

    def look_up(self, docs: DataFrame, max_docs: int) -> DataFrame:
        """Return the index entries for the keys in ``docs``. Some may reference replaced files."""
        keys_df, index_snapshot = _hash_keys(docs), self._entries.snapshot()
        bit_widths = {
            int(bucket.partition("_")[0]) for bucket in index_snapshot.sections.values()
        }
        if any(bit_widths):
            buckets_df = keys_df.select(
                explode(array(*map(_bucket_name, bit_widths)))
            ).distinct()
            index_snapshot = index_snapshot.split(
                {row[0] for row in buckets_df.collect()}
            )[0]
        entries_df = index_snapshot.read()
        if max_docs > POINT_LOOKUPS:
            return entries_df.join(keys_df.distinct(), "key", "left_semi")
        return entries_df.filter(
            _build_key_predicate(sorted({row.key for row in keys_df.collect()}))
        )

    def _write(
        self, entries: DataFrame, max_keys: int, overwrite: bool = False
    ) -> Part:
        folder = self._entries.new_part_folder(overwrite)
        bucketed_df = entries.withColumn(
            SECTION, _bucket_name((max_keys // KEYS_PER_BUCKET).bit_length())
        )
        sorted_df = bucketed_df.repartition(SECTION).sortWithinPartitions(
            SECTION, "key"
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", KEYS_PER_PAGE)
        writer.partitionBy(SECTION).parquet(folder.path)
        return Part(folder, _ENTRIES)

    def _unite(self, index_snapshot: Snapshot, events_snapshot: Snapshot) -> None:
        """Compact the small parts, skipping the largest while it exceeds the rest combined."""
        sizes = {
            name: (self._entries.parts / name).size()[1]
            for name in index_snapshot.folders
        }
        small_parts = sorted(sizes, key=sizes.get)
        large_parts = []
        while len(small_parts) > 2 and sizes[small_parts[-1]] > sum(
            map(sizes.get, small_parts[:-1])
        ):
            large_parts.append(small_parts.pop())
        entries_df = changes.filter_to_live_files(
            replace(index_snapshot, folders=tuple(small_parts)).read(), events_snapshot
        )
        # If a concurrent load has already compacted the index, there is nothing left to do.
        with suppress(ConcurrentRewriteError):
            retained = replace(index_snapshot, folders=tuple(large_parts))
            self._entries.commit(
                self._write(entries_df, entries_df.count(), True), keeping=retained
            )


def _hash_keys(rows: DataFrame, *columns: str) -> DataFrame:
    hashes = (
        when(col(key).isNotNull(), xxhash64(lit(key), key)) for key in UNIQUE_KEYS
    )
    return rows.select(explode(array(*hashes)).alias("key"), *columns).dropna(
        subset="key"
    )


def _bucket_name(bits: int) -> Column:
    """Return a key's bucket name in a part bucketed by the leading ``bits`` of the hash."""
    prefix = shiftrightunsigned(shiftrightunsigned("key", 1), 63 - bits)
    return concat(lit(f"{bits}_"), prefix)


def _build_key_predicate(keys: Sequence[int]) -> str:
    """Build a SQL predicate matching ``keys`` as a balanced OR tree of short IN lists."""
    if len(keys) <= _PUSHED_VALUES:
        return f"key IN ({', '.join(f'{key}L' for key in keys)})" if keys else "false"
    mid = len(keys) // 2
    return f"({_build_key_predicate(keys[:mid])} OR {_build_key_predicate(keys[mid:])})"
