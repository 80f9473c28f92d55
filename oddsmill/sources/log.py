"""Operational logging for pipeline jobs: runs, batches, offsets and errors."""

from __future__ import annotations

import json
import secrets
import time
import traceback
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftleft, shiftright, xxhash64

from oddsmill.functions.times import timestamp_ntz_literal, utc_now
from oddsmill.sources.table import Part, Table


def new_log_id() -> int:
    """Generate a time-ordered id. Random low bits avoid collisions between concurrent jobs."""
    return (time.time_ns() // 1000) << 11 | secrets.randbits(11)


def append_with_timestamp(
    table: Table,
    column: str,
    records: Iterable[Mapping],
    key: str = "",
    at: datetime | None = None,
) -> None:
    """Set ``column`` to ``at`` (default: now) and append ``records`` to that date's partition."""
    at = at or utc_now()
    table.append_records(
        ({**r, column: at} for r in records), key, section=at.date().isoformat()
    )


def build_offset_log_rows(batches_df: DataFrame, key: str) -> DataFrame:
    """Build ``offset_log`` rows for a consumer's batches, reporting remaining messages as lag."""
    # Ids increase with the batch number, to order entries with the same partition and timestamp.
    base_id = shiftleft(shiftright(xxhash64(lit(key), "topic", "partition_id"), 34), 32)
    columns = {
        "metric_id": base_id + col("batch_number"),
        "logged_at": timestamp_ntz_literal(utc_now()),
    }
    renames = {
        "last_offset": "msg_offset",
        "messages": "messages_count",
        "remaining": "reported_lag",
    }
    return batches_df.withColumns(columns).withColumnsRenamed(renames)


def build_batch_log_rows(batches_df: DataFrame, key: str) -> DataFrame:
    """Build one ``batch_log`` row per consumer batch and target, with prorated write time."""
    raw_ms = "write_ms * landed DIV (landed + quarantined)"
    stack_expr = f"stack(2, 'raw', landed, {raw_ms}, 'quarantine', quarantined, write_ms - {raw_ms})"
    writes_df = build_offset_log_rows(batches_df, key).selectExpr(
        "metric_id",
        "logged_at",
        f"{stack_expr} AS (collection_name, row_count, duration_ms)",
    )
    batch_id = xxhash64("metric_id", "collection_name")
    return writes_df.filter("row_count > 0").withColumn("batch_id", batch_id)


@dataclass
class StageRun:
    """A running pipeline stage. The job tracks its processed record count in ``records``."""

    run_id: int = field(default_factory=new_log_id)
    records: int = 0


@dataclass(frozen=True)
class PipelineLog:
    """Appends to the log tables. Passing a ``key`` makes logging idempotent on batch replay."""

    stage_runs: Table
    run_ends: Table
    run_counts: Table
    offset_log: Table
    batch_log: Table
    error_log: Table

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(getattr(self, table_field.name) for table_field in fields(self))

    @contextmanager
    def run(self, run_type: str, **metadata) -> Iterator[StageRun]:
        """Log the start of a stage on entry, and its success or failure on exit."""
        run = StageRun()
        start_record = {
            "run_id": run.run_id,
            "run_type": run_type,
            "status": "running",
            "records_processed": 0,
            "metadata": json.dumps(metadata, default=str),
        }
        append_with_timestamp(self.stage_runs, "start_time", [start_record])
        try:
            yield run
        except BaseException as error:
            self._end(run, "failed", str(error))
            self._exception(run_type, error, {"run_id": run.run_id, **metadata})
            raise
        self._end(run, "success")

    def counts(self, run: StageRun, **counts: int) -> None:
        """Log a run's input counts by outcome, one row per named count."""
        self.run_counts.append_records(
            {"run_id": run.run_id, "name": name, "value": value}
            for name, value in counts.items()
        )

    def batch(self, collection: str, part: Part, key: str = "") -> None:
        """Log the row count and write duration of a part, unless it is empty."""
        self.writes(
            {collection: part.rows}, part.duration_ms, key and f"{key}-{collection}"
        )

    def writes(
        self, row_counts: Mapping[str, int], duration_ms: int, key: str = ""
    ) -> None:
        """Log one write's row count per collection, prorating its duration by row count."""
        records = []
        total = sum(row_counts.values())
        cumulative = 0
        for collection in filter(row_counts.get, row_counts):
            previous = cumulative
            cumulative = cumulative + row_counts[collection]
            prorated_ms = (
                duration_ms * cumulative // total - duration_ms * previous // total
            )
            metrics = {"row_count": row_counts[collection], "duration_ms": prorated_ms}
            records.append(
                {"batch_id": new_log_id(), "collection_name": collection, **metrics}
            )
        if records:
            append_with_timestamp(self.batch_log, "logged_at", records, key)

    def sent(self, topic: str, message_count: int) -> None:
        """Log how many messages a producer sent."""
        record = {
            "metric_id": new_log_id(),
            "topic": topic,
            "messages_count": message_count,
        }
        append_with_timestamp(self.offset_log, "logged_at", [record])

    def offsets(self, messages_df: DataFrame, consumer_group: str, key: str) -> None:
        """Log a consumer group's maximum offset and message count per partition."""
        offsets_df = messages_df.groupBy("topic", "partition_id").agg(
            F.max("msg_offset").alias("msg_offset"), count("*").alias("messages_count")
        )
        columns = {
            "metric_id": xxhash64(lit(key), "topic", "partition_id"),
            "logged_at": timestamp_ntz_literal(utc_now()),
            "consumer_group": lit(consumer_group),
        }
        self.offset_log.append(offsets_df.withColumns(columns), key)

    def errors(self, errors_df: DataFrame, key: str = "") -> Part:
        """Log error records. Each needs a unique context, since ``error_id`` is derived from it."""
        error_id = xxhash64("source_stage", "logged_at", "context_json")
        return self.error_log.append(errors_df.withColumn("error_id", error_id), key)

    def runs(self, run_type: str, runs_df: DataFrame) -> None:
        """Log run starts in bulk, from rows with a ``run_id`` and ``metadata``."""
        constants = {"run_type": run_type, "status": "running", "records_processed": 0}
        columns = {name: lit(value) for name, value in constants.items()}
        self.stage_runs.append(
            runs_df.withColumns(
                {**columns, "start_time": timestamp_ntz_literal(utc_now())}
            )
        )

    def ends(self, run_ends_df: DataFrame) -> Part:
        """Log run ends in bulk, with their ``status``, ``records_processed`` and error message."""
        columns = {
            "end_id": col("run_id"),
            "end_time": timestamp_ntz_literal(utc_now()),
        }
        return self.run_ends.append(run_ends_df.withColumns(columns))

    def _end(
        self, run: StageRun, status: str, error_message: str | None = None
    ) -> None:
        end_record = {
            "end_id": new_log_id(),
            "run_id": run.run_id,
            "status": status,
            "records_processed": run.records,
            "error_message": error_message,
        }
        append_with_timestamp(self.run_ends, "end_time", [end_record])

    def _exception(
        self, source_stage: str, error: BaseException, context: dict
    ) -> None:
        record = {
            "error_id": new_log_id(),
            "source_stage": source_stage,
            "error_type": type(error).__name__,
            "error_message": str(error),
            "stack_trace": "".join(traceback.format_exception(error)),
            "context_json": json.dumps(context, default=str),
        }
        append_with_timestamp(self.error_log, "logged_at", [record])
