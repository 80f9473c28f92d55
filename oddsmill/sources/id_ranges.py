"""Surrogate id allocation for concurrent jobs. Each job reserves its own range before writing."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from oddsmill import schemas
from oddsmill.functions.ids import split_monotonic_id
from oddsmill.functions.times import utc_now
from oddsmill.sources import changes
from oddsmill.sources.changes import NO_VERSION, has_input, get_last_progress
from oddsmill.sources.sharing import SharedTable
from oddsmill.sources.table import Part, Table

ID_RANGES = schemas.schema(
    first_id=schemas.LONG, last_id=schemas.LONG, reserved_at=schemas.TIMESTAMP_NTZ
)

_IDS_RESERVED_MARKER = "_ids_reserved"


class RowNumbering(NamedTuple):
    """A numbering of ``rows`` rows, where ``number`` is unique per row and in ``[0, span)``."""

    number: Column
    span: int
    rows: int


def number_staged_rows(staged_df: DataFrame) -> RowNumbering:
    """Number staged rows by the monotonic id in ``seat``, without a sort or a shuffle.

    Numbers are interleaved across the tasks that wrote the rows. Because ``seat`` is materialized,
    a row's number is deterministic, regardless of when or by which task it is read.
    """
    task_id, offset = split_monotonic_id(col("seat"))
    num_tasks, max_rows, count = staged_df.agg(
        F.max(task_id) + 1, F.max(offset) + 1, F.count("*")
    ).first()
    return RowNumbering(
        offset * (num_tasks or 1) + task_id, (num_tasks or 1) * (max_rows or 1), count
    )


def id_ranges(table: Table) -> Table:
    """Return the sidecar table that records all id ranges reserved for ``table``."""
    return changes.get_sidecar_table(table, "id_ranges", ID_RANGES)


def mark_ids_reserved(part: Part) -> None:
    """Write a marker file indicating that every id in ``part`` was reserved or already stored."""
    (part.folder / _IDS_RESERVED_MARKER).write_bytes(b"")


def reserve_ids(table: SharedTable, column: str, count: int) -> int:
    """Reserve ``count`` consecutive unused ids exclusively for this job and return the first.

    A range is never reused, even if its job fails or its rows are deleted. Rows may also arrive
    with externally assigned ids, so new files are scanned for their maximum id, unless their
    writer called ``mark_ids_reserved``.
    """
    reservations = id_ranges(table)
    checked_version, _ = get_last_progress(reservations, NO_VERSION, 0)
    snapshot = table.snapshot()
    added = changes.get_files_since(snapshot, checked_version)
    parts = set(map(changes.part_of, added.folders))
    unmarked = {
        name
        for name in parts
        if not (table.parts / name / _IDS_RESERVED_MARKER).exists()
    }
    unchecked = replace(
        added, folders=tuple(n for n in added.folders if changes.part_of(n) in unmarked)
    )
    max_id = (
        unchecked.read().agg(F.max(column)).first()[0] if has_input(unchecked) else None
    )
    with table.turn():
        first_id = (
            max(get_last_progress(reservations, NO_VERSION, 0)[1], max_id or 0) + 1
        )
        entry = {
            "first_id": first_id,
            "last_id": first_id + count - 1,
            "reserved_at": utc_now(),
        }
        reservations.append_records(
            [entry], changes.make_progress_key(snapshot.version, entry["last_id"])
        )
    return first_id
