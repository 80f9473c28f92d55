"""Record Spark's progress metrics for a consumer's triggers in ``trigger_log``.

``batch_log`` records write durations. This log records total trigger durations and message ages,
which distinguishes slow processing from consumer lag.
"""

from __future__ import annotations

import threading
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.streaming import listener

from oddsmill.functions.times import as_utc
from oddsmill.sources.log import append_with_timestamp
from oddsmill.sources.warehouse import Warehouse

# Timeout for pending listener events. Spark sends them on a separate thread that may lag the query.
REPORT_SECONDS = 30


class TriggerLog(listener.StreamingQueryListener):
    """Context-managed listener that logs each trigger of the query named ``name``."""

    def __init__(self, warehouse: Warehouse, group: str):
        self.name = f"consumer_{uuid4().hex}"
        self._warehouse, self._group = warehouse, group
        self._run_id = None
        self._ended = threading.Event()

    def __enter__(self) -> TriggerLog:
        self._warehouse.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        if self._run_id:
            self._ended.wait(REPORT_SECONDS)
        self._warehouse.spark.streams.removeListener(self)

    def observe(self, messages: DataFrame) -> DataFrame:
        """Attach observed metrics. Min and max stay correct even if a batch is read twice."""
        return messages.observe(
            self.name,
            F.min("sent_at").cast("string").alias("first_sent_at"),
            F.max("sent_at").cast("string").alias("last_sent_at"),
            F.max(octet_length("payload")).alias("largest_payload"),
        )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if (
            self.name not in progress.observedMetrics
            or "addBatch" not in progress.durationMs
        ):
            return
        first_sent_at, last_sent_at, max_payload_bytes = progress.observedMetrics[
            self.name
        ]
        record = {
            "consumer_group": self._group,
            "trigger_number": progress.batchId,
            "trigger_ms": progress.durationMs["triggerExecution"],
            "handling_ms": progress.durationMs["addBatch"],
            "first_sent_at": first_sent_at and datetime.fromisoformat(first_sent_at),
            "last_sent_at": last_sent_at and datetime.fromisoformat(last_sent_at),
            "largest_payload": max_payload_bytes,
        }
        key = f"{progress.id}-{progress.batchId}"
        started_at = as_utc(datetime.fromisoformat(progress.timestamp))
        append_with_timestamp(
            self._warehouse.trigger_log, "started_at", [record], key, started_at
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self._ended.set()
