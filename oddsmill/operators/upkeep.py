"""Table maintenance between loads: retention, and merging end reports into runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from oddsmill.functions.times import in_lookback_window
from oddsmill.operators.ranking import latest_per_key

RETENTION_DAYS = 30

# Run columns that are overwritten by an end report.
END_REPORT_COLUMNS = ("end_time", "status", "records_processed", "error_message")


def is_event_expired(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    """Return true for events that ended more than ``days`` ago. A null end date never expires."""
    return ~in_lookback_window("end_date", as_of, timedelta(days=days))


def is_snapshot_expired(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    """Return true for snapshots whose ``taken_at`` is null or more than ``days`` ago."""
    return col("taken_at").isNull() | ~in_lookback_window(
        "taken_at", as_of, timedelta(days=days)
    )


def merge_run_end_reports(runs: DataFrame, end_reports: DataFrame) -> DataFrame:
    """Update each run from its latest end report, and flag the updated runs with ``applied``.

    A report overwrites existing values, including with nulls, even if the run had already
    finished. Reports for unknown runs are ignored.
    """
    latest = latest_per_key(
        end_reports, ["run_id"], ["end_time", "end_id"], END_REPORT_COLUMNS
    )
    reports = latest.select("run_id", struct(*END_REPORT_COLUMNS).alias("report"))
    has_report = col("report").isNotNull()
    merged = {
        name: when(has_report, col("report")[name]).otherwise(col(name))
        for name in END_REPORT_COLUMNS
    }
    joined = runs.join(reports, "run_id", "left")
    return joined.withColumns({**merged, "applied": has_report}).drop("report")
