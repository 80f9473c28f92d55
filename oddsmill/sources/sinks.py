"""Streaming sinks that write micro-batches to destinations outside the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from oddsmill.sources.scratch import stage_with_size

# Limits how much a console stream reads per trigger, and how much the driver holds at a time.
MAX_CONSOLE_BYTES = 4 << 20


class Sink(Protocol):
    """A destination for micro-batches. ``Table`` also implements this protocol."""

    def append(self, df: DataFrame, key: str) -> object:
        """Write the batch identified by ``key``. It is replayed if the stream crashes mid-write."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row as a line of JSON, without truncation.

    Set ``bytes_per_trigger`` on the topic so that a backlog arrives in small batches. One file can
    exceed that limit, so the output is also measured and fetched in chunks of ``piece_bytes``.
    Delivery is at-least-once: a batch interrupted by a stream crash is printed again.
    """

    piece_bytes: int = MAX_CONSOLE_BYTES

    def append(self, df: DataFrame, key: str) -> None:
        json_line = to_json(struct("*"), {"ignoreNullFields": "false"})
        lines_df, size_bytes = stage_with_size(df.select(json_line.alias("line")))
        if size_bytes > self.piece_bytes:
            lines_df = lines_df.repartition(-(-size_bytes // self.piece_bytes))
        for (text,) in lines_df.toLocalIterator():
            print(text, flush=True)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table with the same read and append interface as ``Table``.

    ``identified_by`` lists the columns that uniquely identify a row within a batch. ``options`` are
    passed to Spark's JDBC source: credentials, ``batchsize``, or ``partitionColumn`` and its bounds
    for a parallel read.
    """

    spark: SparkSession
    url: str
    name: str
    identified_by: Sequence[str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.name, properties=dict(self.options))

    def append(self, df: DataFrame, key: str) -> None:
        """Append the batch ``key`` idempotently, skipping rows that were already written.

        Each task commits its own transaction, so a crash can leave a partially written batch.
        Replays are therefore deduplicated at the row level. The table is created on first use.
        """
        batch_df = df.withColumn("batch_key", lit(key))
        self._write(batch_df.filter(lit(False)), mode="ignore")
        existing_df = self.read().filter(col("batch_key") == key)
        join_cond = [
            batch_df[name].eqNullSafe(existing_df[name]) for name in self.identified_by
        ]
        self._write(batch_df.join(existing_df, join_cond, "left_anti"), mode="append")

    def _write(self, df: DataFrame, mode: str) -> None:
        properties = {
            "createTableColumnTypes": "batch_key VARCHAR(100)",
            **self.options,
        }
        df.write.jdbc(self.url, self.name, mode, properties)
