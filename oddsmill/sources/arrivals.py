"""Incremental reads of the documents added to a collection since the last checkpoint.

Progress is tracked by commit rather than by timestamp, so each document is consumed exactly
once, even if its ``landed_at`` is old or tied. Fully consumed files are never read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from oddsmill import schemas
from oddsmill.functions.times import as_utc, timestamp_ntz_literal
from oddsmill.sources import changes
from oddsmill.sources.changes import EXPORTED_FILE, FILE_COLUMN
from oddsmill.sources.table import REWRITE, Snapshot, Table

_CLAIM_SCHEMA = schemas.schema(
    number=schemas.LONG,
    version=schemas.LONG,
    new=ArrayType(schemas.STRING),
    begun=ArrayType(schemas.STRING),
    begun_before=schemas.TIMESTAMP_NTZ,
    landed_before=schemas.TIMESTAMP_NTZ,
    is_done=schemas.BOOLEAN,
)


class DocumentBatch(NamedTuple):
    """Documents to process. A batch replayed after a failure has the same rows and ``key``."""

    docs: DataFrame
    key: str


class _BatchClaim(NamedTuple):
    """A batch checkpoint: ``new`` files up to ``version``, plus partially consumed ``begun`` files."""

    number: int
    version: int
    new: list[str]
    begun: list[str]
    begun_before: datetime | None
    landed_before: datetime | None
    is_done: bool = False


class IncrementalReader:
    """Read a collection incrementally, with an independent checkpoint per ``reader_name``.

    Only one instance of each reader may run at a time. Compaction and deletes cause no
    redelivery. After an overwrite, the new content is delivered and the replaced content is not.
    """

    def __init__(self, collection: Table, reader_name: str):
        self._collection = collection
        self._reader = reader_name
        self._progress = changes.get_sidecar_table(
            collection, f"read_by_{reader_name}", _CLAIM_SCHEMA
        )

    @contextmanager
    def take(self, landed_before: datetime | None = None) -> Iterator[DocumentBatch]:
        """Yield unconsumed documents and mark them consumed if the block exits without an error.

        Documents that landed at or after ``landed_before`` are deferred; those with a null
        timestamp never are. The cutoff cannot be lowered while deferred documents remain.
        """
        claim = self._last_claim()
        if claim is None or claim.is_done:
            claim = self._next_claim(claim, landed_before and as_utc(landed_before))
            self._save(claim)
        docs = self._on_offer(claim).filter(~_is_deferred(claim)).drop(FILE_COLUMN)
        yield DocumentBatch(docs, f"{self._reader}-{claim.number}")
        self._save(claim._replace(is_done=True))

    def is_interrupted(self) -> bool:
        """Return whether the last batch is unfinished and will be replayed by the next read."""
        claim = self._last_claim()
        return claim is not None and not claim.is_done

    def needed_folders(self) -> list[str]:
        """Return the folders this reader may still read, even if the collection has replaced them."""
        if (claim := self._last_claim()) is None:
            return []
        names = [
            commit.part
            for commit in changes.get_commits_since(self._collection, claim.version)
        ]
        if claim.landed_before or not claim.is_done:
            names += map(changes.part_of, claim.new + claim.begun)
        return [
            (self._collection.parts / name).path
            for name in names
            if name != EXPORTED_FILE
        ]

    def _next_claim(
        self, previous: _BatchClaim | None, cutoff: datetime | None
    ) -> _BatchClaim:
        if previous is None:
            snapshot = self._collection.snapshot()
            exported = [] if snapshot.initial is None else [EXPORTED_FILE]
            return _BatchClaim(
                1, snapshot.version, [*exported, *snapshot.folders], [], None, cutoff
            )

        commits = changes.get_commits_since(self._collection, previous.version)
        new_parts = []
        for commit in commits:
            if not commit.key.startswith(REWRITE):
                new_parts.append(commit.part)
                if commit.replaces:
                    return _BatchClaim(
                        previous.number + 1,
                        commits[0].sequence,
                        new_parts,
                        [],
                        None,
                        cutoff,
                    )
        deferred_docs = (
            self._on_offer(previous).filter(_is_deferred(previous))
            if previous.landed_before
            else None
        )
        deferred_files = (
            []
            if deferred_docs is None
            else sorted(changes.collect_file_names(deferred_docs))
        )
        if deferred_files and cutoff:
            cutoff = max(cutoff, previous.landed_before)
        version = commits[0].sequence if commits else previous.version
        return _BatchClaim(
            previous.number + 1,
            version,
            new_parts,
            deferred_files,
            previous.landed_before,
            cutoff,
        )

    def _on_offer(self, claim: _BatchClaim) -> DataFrame:
        docs = self._read(claim.new)
        if claim.begun:
            is_unconsumed = col("landed_at") >= timestamp_ntz_literal(
                claim.begun_before
            )
            docs = docs.unionByName(self._read(claim.begun).filter(is_unconsumed))
        return docs

    def _read(self, names: list[str]) -> DataFrame:
        exported = self._collection.initial if EXPORTED_FILE in names else None
        folders = tuple(name for name in names if name != EXPORTED_FILE)
        return changes.with_file_name(Snapshot(self._collection, (), folders, exported))

    def _last_claim(self) -> _BatchClaim | None:
        return (
            _BatchClaim(*self._progress.read().first())
            if self._progress.exists()
            else None
        )

    def _save(self, claim: _BatchClaim) -> None:
        self._progress.append_records([claim._asdict()], replace=True)


def _is_deferred(claim: _BatchClaim) -> Column:
    if claim.landed_before is None:
        return lit(False)
    return col("landed_at").isNotNull() & (
        col("landed_at") >= timestamp_ntz_literal(claim.landed_before)
    )
