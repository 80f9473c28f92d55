"""Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and a failed append leaves partial
output behind. Each write therefore goes to its own directory under ``parts/`` and is committed by
an empty marker file under ``commits/``. Nothing is overwritten: a failed job leaves the table
unchanged, and a DataFrame keeps reading the snapshot it was created from.

A table with a ``layout`` is partitioned on a derived ``section`` column, for example by day. A
commit can then rewrite some partitions and retain the others, and readers can prune partitions.

Jobs may append at any time. A job that rewrites rows passes the snapshot it read: appends since
that snapshot are preserved, while a concurrent rewrite makes the job fail.
"""

from __future__ import annotations

import json
import re
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from oddsmill.session import run_concurrently
from oddsmill.sources.files import Location

# Part name prefixes: a part either appends to the table or replaces its contents.
APPENDING, REPLACING = "add-", "all-"

# Commit key prefix for a replacement that only rewrites existing rows.
REWRITE = "rewrite-"

# Markers are grouped into buckets of this size, so finding the latest lists only one bucket.
COMMITS_PER_FOLDER = 256

SECTION = "section"
UNDATED = "undated"

_KEPT = "_kept.json"


class ConcurrentRewriteError(RuntimeError):
    """The table was modified after this job read it. Nothing was committed; retry the job."""


def by_day(column: str) -> str:
    """Return a SQL expression that partitions by calendar day, with a separate NULL partition."""
    return f"coalesce(CAST(to_date({column}) AS STRING), '{UNDATED}')"


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with NULL."""
    existing_columns = set(rows.columns)

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in existing_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return rows.selectExpr(*map(build_cast_expr, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return conform_to_schema(spark.range(1), schema).where(lit(False))


@dataclass(frozen=True)
class Part:
    """The files of one write. If set, ``follows`` is the table version required at commit time."""

    folder: Location
    schema: StructType
    duration_ms: int = 0
    follows: int | None = None

    def read(self) -> DataFrame:
        stored_df = self.folder.spark.read.schema(self.schema).parquet(
            self.folder.pattern
        )
        return stored_df.drop(SECTION)

    @property
    def sections(self) -> set[str]:
        return {
            _parse_partition_value(name)
            for name in self.folder.child_names(f"{SECTION}=*")
        }

    @cached_property
    def rows(self) -> int:
        """The row count, read from the written files so that task retries cannot inflate it."""
        return self.read().count()


class Commit(NamedTuple):
    """A commit log entry. All three fields are encoded in the marker file name."""

    sequence: int
    part: str
    key: str

    @classmethod
    def from_marker(cls, name: str) -> Commit:
        sequence, part, key = name.split(".", 2)
        return cls(int(sequence), part, unquote(key.removeprefix("key=")))

    @property
    def marker(self) -> str:
        return f"{self.sequence:012d}.{self.part}.key={quote(self.key, safe='')}"

    @property
    def replaces(self) -> bool:
        return self.part.startswith(REPLACING)


@dataclass(frozen=True)
class Snapshot:
    """The directories or individual files that make up a table version, or a subset of them.

    ``commits`` lists the active commits, starting with the latest replacement if there is one.
    """

    table: Table
    commits: tuple[Commit, ...]
    folders: tuple[str, ...]
    initial: DataFrame | None = None

    @property
    def version(self) -> int:
        return max((commit.sequence for commit in self.commits), default=0)

    def read(self) -> DataFrame:
        spark = self.table.spark
        schema = self.table.schema
        initial_df = (
            None if self.initial is None else conform_to_schema(self.initial, schema)
        )
        if not self.folders:
            return create_empty_df(spark, schema) if initial_df is None else initial_df
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        stored_df = reader.parquet(
            *((self.table.parts / name).pattern for name in self.folders)
        )
        return stored_df if initial_df is None else initial_df.unionByName(stored_df)

    @cached_property
    def sections(self) -> dict[str, str | None]:
        """The partition value of each directory, or None for unpartitioned data."""
        partitions = {}
        for folder in self.folders:
            if "/" in folder:
                partitions[folder] = _parse_partition_value(folder)
                continue
            names = list((self.table.parts / folder).child_names("[^_.]*"))
            if all(name.startswith(f"{SECTION}=") for name in names):
                partitions |= {
                    f"{folder}/{name}": _parse_partition_value(name) for name in names
                }
            else:
                partitions[folder] = None
        return partitions

    def split(self, partitions: Collection[str]) -> tuple[Snapshot, Snapshot]:
        """Split into the data that may contain rows of ``partitions`` and the remainder."""
        folders_by_match = {True: [], False: []}
        for folder, partition in self.sections.items():
            folders_by_match[partition is None or partition in partitions].append(
                folder
            )
        selected = Snapshot(
            self.table, self.commits, tuple(folders_by_match[True]), self.initial
        )
        return selected, Snapshot(
            self.table, self.commits, tuple(folders_by_match[False])
        )

    def emptied(self) -> Snapshot:
        """Return this snapshot without its data, to pass as ``keeping`` in a full rewrite."""
        return Snapshot(self.table, self.commits, ())


class Table:
    """A table stored in ``folder``. It includes any ``initial`` rows until it is first replaced.

    The files behind ``initial`` are read in place, so bootstrapping from an export copies nothing.
    ``layout`` is a SQL expression for each row's partition value, a plain word or number.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        initial: DataFrame | None = None,
        layout: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.parts = folder / "parts"
        self.initial = initial
        self._layout = layout
        self._markers = folder / "commits"

    @property
    def version(self) -> int:
        """The number of commits so far."""
        latest = next(self.commits(), None)
        return latest.sequence if latest else 0

    def exists(self) -> bool:
        """Return whether the table has initial data or any commit, even if it has no rows."""
        return self.initial is not None or self.version > 0

    def commits(
        self, buckets: Iterable[str] | None = None, pattern: str = "*"
    ) -> Iterator[Commit]:
        """Yield commits from newest to oldest, listing older marker buckets lazily."""
        for bucket in self._markers.child_names() if buckets is None else buckets:
            yield from map(
                Commit.from_marker, (self._markers / bucket).child_names(pattern)
            )

    def find(self, key: str) -> Commit | None:
        """Return the commit made under ``key``, even if it has since been superseded."""
        buckets = self._shelves_of(key).child_names()
        return next(self.commits(buckets, f"*.key={quote(key, safe='')}"), None)

    def snapshot(self) -> Snapshot:
        """Return the current snapshot: the last replacement, its retained data and later appends."""
        replacement = []
        appends = []
        read_version = 0
        retained = []
        for commit in self.commits():
            if commit.sequence <= read_version:
                break
            if not commit.replaces:
                appends.append(commit)
            elif not replacement:
                replacement = [commit]
                read_version, retained = json.loads(
                    (self.parts / commit.part / _KEPT).read_bytes()
                )
        commits = (*replacement, *reversed(appends))
        folders = (*retained, *(commit.part for commit in commits))
        return Snapshot(self, commits, folders, None if replacement else self.initial)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.snapshot().read()

    def read_since(self, start_date: date, through: date = date.max) -> DataFrame:
        """Read the daily partitions in an inclusive date range, plus any unpartitioned data."""
        snapshot = self.snapshot()
        start = start_date.isoformat()
        end = through.isoformat()
        days = set(snapshot.sections.values()) - {None, UNDATED}
        return snapshot.split({day for day in days if start <= day <= end})[0].read()

    def sections_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self._section()).distinct().collect()}

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` to avoid writing many small files per partition."""
        if not self._layout:
            return rows.hint("rebalance")
        return (
            rows.withColumn(SECTION, self._section())
            .hint("rebalance", SECTION)
            .drop(SECTION)
        )

    def stream(self) -> DataFrame:
        """Stream appended rows as they are written, even if uncommitted. Meant for tailing logs."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.parts.pattern}/{APPENDING}*")

    def write(
        self, rows: DataFrame, replace: bool = False, folders_by: Sequence[str] = ()
    ) -> Part:
        """Write ``rows`` as an uncommitted part, so that they can be validated first.

        ``folders_by`` lists extra partition columns, included in the part's schema but not the table's.
        """
        schema = StructType([*self.schema, *(rows.schema[name] for name in folders_by)])
        folder = self.new_part_folder(replace)
        start_time = time.monotonic()
        rows = conform_to_schema(rows, schema)
        if self._layout:
            rows, folders_by = rows.withColumn(SECTION, self._section()), [
                SECTION,
                *folders_by,
            ]
        rows.write.partitionBy(*folders_by).parquet(folder.path)
        return Part(folder, schema, _milliseconds_since(start_time))

    def commit(
        self, part: Part, key: str = "", keeping: Snapshot | None = None
    ) -> Part:
        """Commit a written part, making it visible to readers.

        ``key`` is an idempotency key: if it was already committed, the table is unchanged and the
        existing part is returned. A replacement derived from the table must pass, as ``keeping``,
        the subset of its source snapshot to retain.
        """
        if key and (existing_commit := self.find(key)):
            return Part(
                self.parts / existing_commit.part, part.schema, part.duration_ms
            )
        if keeping:
            self._require_only_appends_since(keeping)
        commit = Commit(self.version + 1, part.folder.name, key)
        if part.follows not in (None, commit.sequence - 1):
            raise ConcurrentRewriteError(
                f"{self.folder.path} changed after it was read"
            )
        if commit.replaces:
            manifest = (
                [keeping.version, keeping.folders]
                if keeping
                else [commit.sequence - 1, []]
            )
            (part.folder / _KEPT).write_bytes(json.dumps(manifest).encode())
        bucket = f"{commit.sequence // COMMITS_PER_FOLDER:010d}"
        if key:
            (self._shelves_of(key) / bucket).create_folder()
        (self._markers / bucket / commit.marker).write_bytes(b"")
        return part

    def append(self, rows: DataFrame, key: str = "") -> Part:
        """Append ``rows``, at most once per ``key``."""
        return self.commit(self.write(rows), key)

    def replace(self, rows: DataFrame, keeping: Snapshot | None = None) -> Part:
        """Overwrite the table with ``rows``, retaining ``keeping`` if they were derived from it."""
        key = f"{REWRITE}{uuid4().hex}" if keeping else ""
        return self.commit(self.write(rows, replace=True), key, keeping)

    def replace_in_pieces(self, queries: Sequence[Callable[[], DataFrame]]) -> None:
        """Overwrite the table with the results of independent queries, run concurrently."""
        folder = self.new_part_folder(replace=True)

        def write(index: int) -> None:
            conform_to_schema(queries[index](), self.schema).write.parquet(
                (folder / str(index)).path
            )

        run_concurrently(
            self.spark, *(partial(write, index) for index in range(len(queries)))
        )
        self.commit(Part(folder, self.schema))

    def append_records(
        self,
        records: Iterable[Mapping],
        key: str = "",
        replace: bool = False,
        section: str = "",
    ) -> None:
        """Append a few log records directly from the driver, without running a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(list(records), to_arrow_schema(self.schema)), buffer
        )
        folder = self.new_part_folder(replace)
        # Spark ignores files with a leading underscore, so streams never read a partial file.
        (folder / "_records").write_bytes(buffer.getvalue().to_pybytes())
        target_folder = folder / f"{SECTION}={section}" if section else folder
        (folder / "_records").move_to(target_folder / "records.parquet")
        self.commit(Part(folder, self.schema), key)

    def compact(self, most_pieces: int = 1) -> None:
        """Compact unpartitioned data and partitions spanning more than ``most_pieces`` directories."""
        snapshot = self.snapshot()
        if len(snapshot.commits) > 1 or snapshot.initial is not None:
            counts = Counter(snapshot.sections.values())
            fragmented, retained = snapshot.split(
                {name for name, n in counts.items() if n > most_pieces}
            )
            self.replace(self.clustered(fragmented.read()), retained)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories that can be vacuumed.

        The list includes writes in progress, so use it only while no job is writing to this table.
        """
        active = set(self.snapshot().folders)
        parents, names = get_parent_paths(active), list(self.parts.child_names())
        for name in parents - {"."}:
            names += [
                f"{name}/{child}" for child in (self.parts / name).child_names("[^_.]*")
            ]
        return [
            (self.parts / name).path for name in sorted(set(names) - active - parents)
        ]

    def new_part_folder(self, replace: bool = False) -> Location:
        return self.parts / f"{REPLACING if replace else APPENDING}{uuid4().hex}"

    def _section(self) -> Column:
        return expr(self._layout or "''").cast("string")

    def _shelves_of(self, key: str) -> Location:
        """Return the directory indexing the marker buckets with commit attempts for ``key``."""
        return self.folder / "keys" / f"key={quote(key, safe='')}"

    def _require_only_appends_since(self, snapshot: Snapshot) -> None:
        current = self.snapshot().commits
        if {c for c in current if c.replaces or c.sequence <= snapshot.version} != set(
            snapshot.commits
        ):
            raise ConcurrentRewriteError(
                f"{self.folder.path} changed after it was read"
            )


def write_split(
    rows: DataFrame,
    accepted: Column,
    main: Table,
    quarantine: Table,
    replace: bool = False,
) -> tuple[Part, Part]:
    """Write accepted rows to ``main`` and rejected rows to ``quarantine`` in a single pass.

    Separate writes would require parsing every document twice or caching them all. Both parts are
    returned uncommitted.
    """
    staging = main.folder / f"split-{uuid4().hex}"
    start_time = time.monotonic()
    rows.withColumn("accepted", accepted).write.partitionBy("accepted").parquet(
        staging.path
    )
    duration_ms = _milliseconds_since(start_time)

    def move_to_table(source: Location, table: Table) -> Part:
        folder = table.new_part_folder(replace)
        source.create_folder()
        source.move_to(folder)
        return Part(folder, table.schema, duration_ms)

    parts = move_to_table(staging / "accepted=true", main), move_to_table(
        staging / "accepted=false", quarantine
    )
    staging.discard()
    return parts


def get_parent_paths(paths: Iterable[str]) -> set[str]:
    return {str(parent) for path in paths for parent in PurePosixPath(path).parents}


def _parse_partition_value(folder: str) -> str | None:
    return next(iter(re.findall(f"{SECTION}=([^/]*)", folder)), None)


def _milliseconds_since(start_time: float) -> int:
    return round((time.monotonic() - start_time) * 1000)
