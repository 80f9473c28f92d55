"""Reports exposed to SQL users as temporary views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from oddsmill.reports import events, runs, snapshots
from oddsmill.reports.categories import category_profile, category_stats
from oddsmill.schemas import DATASET_TABLES

# Maps each view name to its source table and report function.
VIEWS: dict[str, tuple[str, Callable[[DataFrame, datetime], DataFrame]]] = {
    "category_stats": (
        "market_events",
        lambda df, _: category_stats(category_profile(df)),
    ),
    "active_events": ("market_events", events.active_events),
    "top_volume_events": ("market_events", lambda df, _: events.top_volume(df)),
    "run_summary": ("stage_runs", lambda df, _: runs.run_summary(df)),
    "snapshot_freshness": ("size_snapshots", snapshots.snapshot_freshness),
}


def create_view(
    name: str, read_table: Callable[[str], DataFrame], as_of: datetime
) -> DataFrame:
    """Register one of ``VIEWS`` as a temporary view and return it as a DataFrame."""
    source_table, build_report = VIEWS[name]
    df = build_report(read_table(source_table), as_of)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_all_views(read_table: Callable[[str], DataFrame], as_of: datetime) -> None:
    """Register every dataset table and every report in ``VIEWS`` as a temporary view."""
    tables = {name: read_table(name) for name in DATASET_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name in VIEWS:
        create_view(name, tables.__getitem__, as_of)
