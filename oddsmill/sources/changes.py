"""Incremental reads and file-level change tracking for tables.

Data files are immutable, so a job that has processed a table up to some version only needs to read
the files of later commits, and a job that modifies rows only needs to rewrite the files containing
them. File names are collected to the driver, as they are for any scan; data rows never are.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    split,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from oddsmill.sources.table import (
    Commit,
    ConcurrentRewriteError,
    Snapshot,
    Table,
    get_parent_paths,
)

FILE_COLUMN = "file"

# Placeholder file name for a table's initial rows, which come from an export.
EXPORTED_FILE = ""

# Sentinel version that precedes all of a table's data, including its exported rows.
NO_VERSION = -1

MAX_ATTEMPTS = 3

_PROGRESS_KEY_PREFIX = "through"


def with_file_name(snapshot: Snapshot) -> DataFrame:
    """Read the snapshot, adding each row's path relative to the parts folder as ``FILE_COLUMN``."""
    exported_df = (
        replace(snapshot, folders=()).read().withColumn(FILE_COLUMN, lit(EXPORTED_FILE))
    )
    if not snapshot.folders:
        return exported_df
    path = substring_index("_metadata.file_path", f"/{snapshot.table.parts.name}/", -1)
    return (
        replace(snapshot, initial=None)
        .read()
        .withColumn(FILE_COLUMN, path)
        .unionByName(exported_df)
    )


def collect_file_names(df: DataFrame) -> set[str]:
    return {row[0] for row in df.select(FILE_COLUMN).distinct().collect()}


def part_of(name: str) -> str:
    """Return the name of the part that a file or folder belongs to."""
    return name.partition("/")[0]


def has_input(snapshot: Snapshot) -> bool:
    return bool(snapshot.folders) or snapshot.initial is not None


def split_by_files(
    snapshot: Snapshot, files: Collection[str]
) -> tuple[Snapshot, Snapshot]:
    """Split ``snapshot`` in two: the matching ``files`` plus any exported rows, and the rest."""
    parent_paths = get_parent_paths(files)
    matched = []
    rest = []
    pending = list(snapshot.folders)
    while pending:
        path = pending.pop()
        if path in parent_paths:
            pending += (
                f"{path}/{n}"
                for n in (snapshot.table.parts / path).child_names("[^_.]*")
            )
        else:
            (matched if path in files else rest).append(path)
    return replace(snapshot, folders=tuple(matched)), replace(
        snapshot, folders=tuple(rest), initial=None
    )


def get_commits_since(table: Table, version: int) -> list[Commit]:
    """Return the commits after ``version``, newest first."""
    return list(takewhile(lambda commit: commit.sequence > version, table.commits()))


def get_files_since(snapshot: Snapshot, version: int) -> Snapshot:
    """Restrict ``snapshot`` to files committed after ``version``, including rewritten files."""
    new_parts = {commit.part for commit in get_commits_since(snapshot.table, version)}
    folders = tuple(name for name in snapshot.folders if part_of(name) in new_parts)
    return replace(
        snapshot,
        folders=folders,
        initial=snapshot.initial if version == NO_VERSION else None,
    )


def filter_to_live_files(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep the rows whose ``FILE_COLUMN`` refers to a file in ``snapshot``."""
    paths = [*snapshot.folders, *([] if snapshot.initial is None else [EXPORTED_FILE])]
    # Use a single string literal, since a list would be sent to the JVM one element at a time.
    path_array = F.slice(split(lit("\n".join(paths)), "\n"), 1, len(paths))
    live_paths_df = snapshot.table.spark.range(1).select(
        explode(path_array).alias("holder")
    )
    depths = sequence(lit(1), size(split(FILE_COLUMN, "/")))
    path_prefixes = transform(
        depths,
        lambda depth: call_function(
            "substring_index", col(FILE_COLUMN), lit("/"), depth
        ),
    )
    exploded_df = df.withColumn("holder", explode(path_prefixes))
    return exploded_df.join(live_paths_df, "holder", "left_semi").drop("holder")


def get_sidecar_table(table: Table, suffix: str, schema: StructType) -> Table:
    """Return a sidecar table that stores a job's metadata about ``table``."""
    return Table(replace(table.folder, path=f"{table.folder.path}_{suffix}"), schema)


def make_progress_key(*positions: int) -> str:
    """Encode a job's progress as a commit key, so that it is saved atomically with the data."""
    return "_".join([_PROGRESS_KEY_PREFIX, *map(str, positions)])


def get_last_progress(table: Table, *default: int) -> tuple[int, ...]:
    """Return the positions in the latest progress key committed to ``table``, or ``default``."""
    for commit in table.commits():
        prefix, *positions = commit.key.split("_")
        if prefix == _PROGRESS_KEY_PREFIX:
            return tuple(map(int, positions))
    return default


def delete_rows(
    table: Table,
    condition: Column,
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Delete the rows that match ``condition``, rewriting only the files that contain them.

    Finding those files reads only the condition's columns and uses Parquet statistics to skip data.
    ``repartition`` distributes their remaining rows across new files. If another job rewrites the
    table concurrently, the delete is retried, for at most ``MAX_ATTEMPTS`` attempts in total.
    """

    def try_delete() -> None:
        snapshot = table.snapshot()
        if files := collect_file_names(with_file_name(snapshot).filter(condition)):
            affected, unaffected = split_by_files(snapshot, files)
            remaining_df = affected.read().filter(~coalesce(condition, lit(False)))
            repartitioned_df = (repartition or table.clustered)(remaining_df)
            table.replace(repartitioned_df, unaffected)

    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(ConcurrentRewriteError):
            return try_delete()
    try_delete()
