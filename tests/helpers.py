"""Helpers for building test inputs and inspecting results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmill import schemas
from oddsmill.operators import ordered, skew
from oddsmill.sources.table import Table

NOW = datetime(2026, 3, 15, 12, 30)


class Crash(Exception):
    """Simulated job failure used for fault injection."""


def as_arrow(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with NULL."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def write_dataset(folder: Path, **tables: list[dict]) -> Path:
    """Write each export table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.EXPORT_TABLES.items():
        pq.write_table(
            as_arrow(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def write_stream_file(
    folder: str | Path, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    staging_path = Path(folder) / f"_{uuid4().hex}"
    pq.write_table(as_arrow(rows, schema), staging_path)
    staging_path.rename(Path(folder) / f"{uuid4().hex}.parquet")


def documents(spark: SparkSession, **docs: dict | str) -> DataFrame:
    """Create a DataFrame of raw documents keyed by ID, each given as a dict or verbatim text."""
    texts = {
        key: doc if isinstance(doc, str) else json.dumps(doc)
        for key, doc in docs.items()
    }
    rows = (
        {"doc_id": doc_id, "landed_at": NOW, "doc": text}
        for doc_id, text in texts.items()
    )
    return create_df(spark, schemas.RAW_DOCS, rows)


def message(
    offset: int, payload: dict | bytes | None, partition: int = 0, **columns
) -> dict:
    content = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    position = {"topic": "events", "partition_id": partition, "msg_offset": offset}
    return {**position, "sent_at": NOW, "payload": content, **columns}


def page(page_id: int, body: list | str | None, status: int | None = 200) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {"page_id": page_id, "fetched_at": NOW, "http_status": status, "body": text}


def values(source: DataFrame | Table, *columns: str) -> list:
    """Collect the given columns in sorted order: scalars for one column, tuples for several."""
    source = source if isinstance(source, DataFrame) else source.read()
    rows = sorted(map(tuple, source.select(*columns).collect()), key=_nulls_first)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def corrupt_files(df: DataFrame) -> None:
    """Corrupt the input files of ``df`` so that any job reading them fails."""
    for file in df.inputFiles():
        Path(file.removeprefix("file://")).write_bytes(b"not parquet")


def count_scanned_rows(df: DataFrame) -> int:
    """Return the file scan's output row count. The plan must not contain a shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written. The plan must not use AQE."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def _nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def paths_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: no broadcasts, many blocks, many tasks."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "BROADCAST_BYTES", 0)
        patch.setattr(ordered, "BLOCK_BITS", 2)
        yield


@contextmanager
def crash_on_commit(table: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a commit to ``table`` and assert that it is raised."""
    original_commit = Table.commit

    def failing_commit(self: Table, *args, **kwargs):
        if self.folder.name != table:
            return original_commit(self, *args, **kwargs)
        if after:
            original_commit(self, *args, **kwargs)
        raise Crash(f"crashed at {table}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crashed at"
    ):
        patch.setattr(Table, "commit", failing_commit)
        yield
