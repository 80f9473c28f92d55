"""Run a streaming query in micro-batches until its input is drained or a stop is requested."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oddsmill.sources.files import Location
from oddsmill.sources.scratch import scratch_scope

POLL_SECONDS = 0.5


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and shutdown settings for a streaming query.

    If ``interval_seconds`` is set, the query triggers at that interval. Otherwise it processes the
    available data and terminates. Setting ``stop`` ends the query after the current batch.
    """

    interval_seconds: float | None = None
    stop: threading.Event = field(default_factory=threading.Event)

    @property
    def trigger(self) -> dict:
        if self.interval_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.interval_seconds * 1000)} milliseconds"}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with a unique ``key``. A replay after a crash has the same rows and key."""

    rows: DataFrame
    number: int
    key: str


def run_batches(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    progress_dir: Location,
    pace: TriggerConfig | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Call ``handler`` for each batch not yet committed to the checkpoint in ``progress_dir``.

    Spark may replay a batch, so ``handler`` must commit its writes with ``MicroBatch.key`` as the
    idempotency key.
    """
    pace = pace or TriggerConfig()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint. Batch ids restart with a new checkpoint, so
        # without the query id, new batches would be mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", (progress_dir / "checkpoint").path)
        .trigger(**pace.trigger)
        .start(queryName=name)
    )
    try:
        _await_query(query, pace.stop)
    finally:
        query.stop()


def _await_query(query: StreamingQuery, stop_event: threading.Event) -> None:
    while not stop_event.is_set():
        if query.awaitTermination(POLL_SECONDS):
            return
    last_batch_id = _get_last_batch_id(query)
    while (
        query.status["isTriggerActive"] and _get_last_batch_id(query) == last_batch_id
    ):
        if query.awaitTermination(POLL_SECONDS):
            return


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None
