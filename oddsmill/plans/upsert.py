"""Upsert documents into the typed table with optimistic concurrency control.

A load stages a draft change set against the current snapshot without blocking other writers.
Before committing, it reads only the files committed since that snapshot. If none contains a key
it is about to insert, the draft is still valid. Otherwise it restages from the parsed documents:
a conflicting condition id becomes a reject, and a conflicting document id becomes an update.
Existing rows rewritten by the previous draft are reused if the updates affect the same files.
"""

from __future__ import annotations

import time
from collections import Counter
from contextlib import nullcontext, suppress
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from oddsmill import schemas
from oddsmill.operators.loading import (
    apply_updates,
    in_expiry_order,
    plan_merge,
    stage_checked,
    stamp_rows,
)
from oddsmill.plans.key_index import UNIQUE_KEYS, KeyIndex
from oddsmill.session import run_concurrently
from oddsmill.sources import changes
from oddsmill.sources.id_ranges import (
    number_staged_rows,
    reserve_ids,
    mark_ids_reserved,
)
from oddsmill.sources.sharing import TURN_SECONDS, JointCommit
from oddsmill.sources.table import (
    APPENDING,
    SECTION,
    ConcurrentRewriteError,
    Part,
    Snapshot,
)
from oddsmill.sources.warehouse import Warehouse

# After OPTIMISTIC_TRIES failed commit attempts, a load holds the table lock while revalidating.
# The lock timeout is extended by PATIENCE times the duration of its slowest draft.
OPTIMISTIC_TRIES = 3
PATIENCE = 5

_WITH_ACTION = schemas.schema(*schemas.MARKET_EVENTS, action=schemas.STRING)


class UnbalancedLoad(RuntimeError):
    """The accepted and rejected row counts do not add up to the source document count."""


@dataclass(frozen=True)
class ChangeSet:
    """Output files of a merge: ``rows`` tagged with their ``action``, and the rejected rows."""

    rows: Part
    refused: Part

    @cached_property
    def actions(self) -> Counter[str]:
        return count_by(self.rows, "action")

    @property
    def accepted(self) -> int:
        return self.actions["inserted"] + self.actions["updated"]


class Upsert:
    """An upsert of one batch into ``market_events``. Use it inside a ``scratch_scope``.

    The constructor parses the documents, reserves their row ids and stages a draft. Nothing is
    visible to readers until ``commit``. With an idempotency ``key``, rejects are appended to
    ``rejected_docs``, and a second upsert with the same key only completes the first. Without a
    key, the rejects replace those of the previous unkeyed load.
    """

    def __init__(
        self, docs: DataFrame, warehouse: Warehouse, as_of: datetime, key: str = ""
    ):
        self._events = warehouse.market_events
        self._quarantine = warehouse.rejected_docs
        self._both = JointCommit(self._events, self._quarantine)
        self._index = KeyIndex(warehouse)
        self._as_of, self._key = as_of, key
        self.drafts, self._draft_seconds = 0, 0.0
        self._rewritten: set[str] = set()
        if recovered := self._both.recover(key):
            rows = Part(recovered[self._events].folder, _WITH_ACTION)
            self._change = ChangeSet(rows, recovered[self._quarantine])
            return
        parse = partial(stage_checked, docs)
        self._checked, _ = run_concurrently(
            warehouse.spark, parse, self._index.catch_up
        )
        row_offset, id_range_size, self._size = number_staged_rows(self._checked)
        self._row_id = row_offset + reserve_ids(self._events, "row_id", id_range_size)
        self._draft()

    def commit(self) -> ChangeSet:
        """Validate the change set against the latest snapshot and commit, retrying on conflict."""
        if not self.drafts:
            return self._change
        for attempt in count():
            lock_timeout = TURN_SECONDS + PATIENCE * self._draft_seconds
            with (
                self._events.turn(lock_timeout)
                if attempt >= OPTIMISTIC_TRIES
                else nullcontext()
            ):
                self._revalidate()
                with self._events.turn(), suppress(ConcurrentRewriteError):
                    self._show()
                    return self._change

    def _show(self) -> None:
        """Commit the draft, or fail without changes if the table has changed since validation."""
        rows = replace(self._change.rows, follows=self._version)
        retained = {self._events: self._untouched}
        if not self._key:
            snapshot = self._quarantine.snapshot()
            appended = tuple(
                name for name in snapshot.folders if name.startswith(APPENDING)
            )
            retained[self._quarantine] = replace(snapshot, folders=appended)
        parts = {self._events: rows, self._quarantine: self._change.refused}
        self._both.commit(parts, self._key, retained)

    def _draft(self) -> None:
        """Stage a change set against the current snapshot. Append-only if there are no updates."""
        start_time = time.monotonic()
        snapshot = self._index.catch_up()
        candidates = self._index.candidates(snapshot, self._checked, self._size)
        merge = plan_merge(
            changes.with_file_name(candidates),
            self._checked,
            facts=[changes.FILE_COLUMN],
        )
        inserted = stamp_rows(merge.admitted, self._as_of, self._row_id)
        rows, self._untouched = inserted.withColumn("action", lit("inserted")), None
        # Reset first: a failed draft may move rows out of the previous one, making reuse unsafe.
        prev_rewritten, self._rewritten, rewritten = self._rewritten, set(), set()
        if changes.has_input(candidates) and (
            files := changes.collect_file_names(merge.matches)
        ):
            touched, self._untouched = changes.split_by_files(snapshot, files)
            exported = [] if touched.initial is None else [changes.EXPORTED_FILE]
            rewritten = {*touched.folders, *exported}
            if rewritten != prev_rewritten:
                rows = rows.unionByName(
                    apply_updates(touched.read(), merge.updates, self._as_of)
                )
        is_rewrite = self._untouched is not None
        parts = run_concurrently(
            self._events.spark,
            lambda: self._events.write(
                in_expiry_order(rows), is_rewrite, folders_by=["action"]
            ),
            lambda: self._quarantine.write(merge.rejected, replace=not self._key),
        )
        change = ChangeSet(*parts)
        # Data files are immutable, so the same files and documents would produce the same rows.
        if is_rewrite and rewritten == prev_rewritten:
            _move_existing_rows(self._change.rows, change.rows)
        count_tasks = lambda: change.accepted, lambda: change.refused.rows
        check_counts_reconcile(
            self._size, *run_concurrently(self._events.spark, *count_tasks)
        )
        mark_ids_reserved(change.rows)
        self._change, self._version, self._rewritten = (
            change,
            snapshot.version,
            rewritten,
        )
        self.drafts += 1
        self._draft_seconds = max(self._draft_seconds, time.monotonic() - start_time)

    def _revalidate(self) -> None:
        snapshot = self._events.snapshot()
        if snapshot.version != self._version and self._is_overtaken(snapshot):
            self._draft()
        else:
            self._version = snapshot.version

    def _is_overtaken(self, snapshot: Snapshot) -> bool:
        """Return whether newer commits conflict with the draft's new keys or retained files."""
        new_commits = (
            commit for commit in snapshot.commits if commit.sequence > self._version
        )
        if self._untouched is not None and any(
            commit.replaces for commit in new_commits
        ):
            return True
        committed = changes.get_files_since(snapshot, self._version).read()
        inserts = self._change.rows.read().filter(col("action") == "inserted")
        conflicts = (
            inserts.select(key).join(committed, key, "left_semi") for key in UNIQUE_KEYS
        )
        return not reduce(DataFrame.union, conflicts).isEmpty()


def _move_existing_rows(stale_draft: Part, new_draft: Part) -> None:
    """Move all rows except inserts from an uncommitted draft to its replacement."""
    for day in list(stale_draft.folder.child_names(f"{SECTION}=*")):
        for action in set((stale_draft.folder / day).child_names("action=*")) - {
            "action=inserted"
        }:
            (stale_draft.folder / day / action).move_to(new_draft.folder / day / action)


def count_by(part: Part, label: str) -> Counter[str]:
    """Count rows per value of a low-cardinality column."""
    return Counter(dict(part.read().groupBy(label).count().collect()))


def check_counts_reconcile(source: int, accepted: int, rejected: int) -> None:
    if accepted + rejected != source:
        raise UnbalancedLoad(
            f"read {source} documents, accepted {accepted}, rejected {rejected}"
        )
