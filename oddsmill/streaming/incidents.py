"""Streaming tables that track run timeouts and error bursts in the pipeline's logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, pmod, when

from oddsmill import schemas
from oddsmill.functions.times import (
    EPOCH,
    elapsed_micros,
    timestamp_ntz_literal,
    utc_now,
)
from oddsmill.operators.ranking import latest_per_key
from oddsmill.operators.skew import Lookup
from oddsmill.reports.runs import RUN_TIMEOUT
from oddsmill.sources.table import by_day, conform_to_schema
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming.runner import MicroBatch, TriggerConfig, run_batches
from oddsmill.streaming.state import MergeOnReadTable, compact_partitions_if_needed

START_COLUMNS = ("run_type", "start_time")
REPORT_COLUMNS = ("end_id", "end_time", "status", "records_processed")

# Start events populate START_COLUMNS, end reports populate REPORT_COLUMNS, and matched runs both.
RUN_EVENTS = schemas.schema(
    *(schemas.STAGE_RUNS[name] for name in ("run_id", *START_COLUMNS)),
    *(schemas.RUN_ENDS[name] for name in REPORT_COLUMNS),
)
_EVENT_TIME = "coalesce(start_time, end_time)"

# Maximum gap between consecutive errors with the same key in a single burst.
BURST_GAP = timedelta(seconds=300)
ALERT_ERROR_THRESHOLD = 3

ERROR_KEY = ("source_stage", "error_type")
ERROR_BURSTS = schemas.schema(
    *(schemas.ERROR_LOG[name] for name in ERROR_KEY),
    first_at=schemas.TIMESTAMP_NTZ,
    last_at=schemas.TIMESTAMP_NTZ,
    errors=schemas.LONG,
)


def _is_timed_out(as_of: datetime) -> Column:
    return col("start_time") < timestamp_ntz_literal(as_of - RUN_TIMEOUT)


def with_outcome(states: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``outcome``: the reported status, falling back to ``timed_out`` or ``running``."""
    fallback_status = when(_is_timed_out(as_of), "timed_out").otherwise("running")
    return states.withColumn("outcome", coalesce("status", fallback_status))


def run_states(
    warehouse: Warehouse, clock: Callable[[], datetime] = utc_now
) -> MergeOnReadTable:
    """Return the table of started runs, each with its latest on-time report and current outcome.

    The outcome is computed on read, because a timeout emits no event that would trigger a batch.
    """

    def get_latest_states(states: DataFrame) -> DataFrame:
        columns = (*START_COLUMNS, *REPORT_COLUMNS)
        return latest_per_key(states, ["run_id"], ["end_time", "end_id"], columns)

    def add_outcome(states: DataFrame) -> DataFrame:
        return with_outcome(states, clock())

    return MergeOnReadTable(
        warehouse, "run_states", RUN_EVENTS, get_latest_states, add_outcome
    )


def track_runs(
    runs: DataFrame,
    reports: DataFrame,
    warehouse: Warehouse,
    pace: TriggerConfig | None = None,
) -> None:
    """Update ``run_states`` from the streams of run records and end reports.

    Either side may arrive arbitrarily late, so both are stored in a journal partitioned by day.
    A report only matches within ``RUN_TIMEOUT`` of the run's start, so each batch reads only the
    partitions around its event-time range.
    """
    journal = warehouse.table("run_signals", RUN_EVENTS, by_day(_EVENT_TIME))
    state_table = run_states(warehouse)
    starts = runs.filter(col("status") == "running").select("run_id", *START_COLUMNS)
    events = conform_to_schema(starts, RUN_EVENTS).unionByName(
        conform_to_schema(reports, RUN_EVENTS)
    )

    def update_states(batch: MicroBatch) -> None:
        new_events = journal.append(journal.clustered(batch.rows), batch.key).read()
        event_time = expr(_EVENT_TIME)
        min_time, max_time = new_events.agg(
            F.min(event_time), F.max(event_time)
        ).first()
        if min_time is not None:
            candidates = journal.read_since(*_get_padded_date_range(min_time, max_time))
            state_table.add(
                _get_affected_starts(candidates, min_time, max_time), batch.key
            )
        compact_partitions_if_needed(journal)

    run_batches(events, update_states, warehouse.progress("run_states"), pace)
    state_table.compact()


def _get_padded_date_range(min_time: datetime, max_time: datetime) -> tuple[date, date]:
    """Return the date bounds of a time range padded by ``RUN_TIMEOUT``, clamped to valid dates."""
    earliest = min_time - min(RUN_TIMEOUT, min_time - datetime.min)
    latest = max_time + min(RUN_TIMEOUT, datetime.max - max_time)
    return earliest.date(), latest.date()


def _get_affected_starts(
    journal: DataFrame, min_time: datetime, max_time: datetime
) -> DataFrame:
    """Return the run starts that events between ``min_time`` and ``max_time`` can affect.

    Each start appears without a report, and again for every matching report.
    """
    timeout = lit(RUN_TIMEOUT)
    earliest = timestamp_ntz_literal(min_time) - timeout
    latest = timestamp_ntz_literal(max_time) + timeout
    starts = journal.filter(col("start_time").between(earliest, latest))
    reports = journal.filter(col("end_time").between(earliest, latest)).drop(
        *START_COLUMNS
    )
    start_lookup = Lookup(starts.select("run_id", *START_COLUMNS).distinct(), "run_id")
    is_on_time = col("end_time").between(col("start_time"), col("start_time") + timeout)
    return starts.unionByName(
        start_lookup.attach(reports, "end_id", "inner").filter(is_on_time)
    )


def merge_bursts(bursts: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge bursts with the same error key that overlap or are at most ``gap`` apart.

    Bursts starting in the same ``gap``-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket at any error volume.
    """
    aggregations = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("errors").alias("errors"),
    )
    micros = elapsed_micros(timestamp_ntz_literal(EPOCH), col("first_at"))
    bucket = micros - pmod(micros, lit(gap // timedelta(microseconds=1)))
    buckets = bursts.groupBy(*ERROR_KEY, bucket.alias("slot")).agg(*aggregations)

    window = Window.partitionBy(*ERROR_KEY).orderBy("slot")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = coalesce(col("first_at") - previous_end > lit(gap), lit(True))
    sessionized = buckets.withColumn("begins", is_new_burst).withColumn(
        "burst", count_if("begins").over(window)
    )
    return sessionized.groupBy(*ERROR_KEY, "burst").agg(*aggregations).drop("burst")


def error_bursts(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of all error bursts, including small and ongoing ones."""
    return MergeOnReadTable(warehouse, "error_bursts", ERROR_BURSTS, merge_bursts)


def track_error_bursts(
    errors: DataFrame, warehouse: Warehouse, pace: TriggerConfig | None = None
) -> None:
    """Update ``error_bursts`` from an error stream. A late-arriving error may merge two bursts."""
    burst_table = error_bursts(warehouse)
    initial_bursts = errors.select(
        *ERROR_KEY,
        col("logged_at").alias("first_at"),
        col("logged_at").alias("last_at"),
        lit(1).alias("errors"),
    )
    progress_dir = warehouse.progress("error_bursts")
    run_batches(
        initial_bursts,
        lambda batch: burst_table.add(batch.rows, batch.key),
        progress_dir,
        pace,
    )
    burst_table.compact()


def get_burst_alerts(
    bursts: DataFrame, min_errors: int = ALERT_ERROR_THRESHOLD
) -> DataFrame:
    """Return the bursts with enough errors to raise an alert."""
    return bursts.filter(col("errors") >= min_errors)
