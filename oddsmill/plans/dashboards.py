"""Dashboard refresh jobs.

A refresh reads each table once, so all panels see the same snapshot. The panels are computed
concurrently and overwrite the stored ones in a single commit. Each entry has a label and a value
to plot, plus the full report row as JSON for tabular panels.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from oddsmill import schemas
from oddsmill.functions.times import lookback_start_date, timestamp_ntz_literal
from oddsmill.operators.ranking import share_of_total
from oddsmill.reports import categories, events, operations, quality, snapshots
from oddsmill.sources.dataset import read_runs_since
from oddsmill.sources.scratch import scratch_scope, stage
from oddsmill.sources.warehouse import Warehouse

PANEL_ENTRIES = schemas.schema(
    panel=schemas.STRING,
    label=schemas.STRING,
    rank=schemas.INT,
    value=DecimalType(30, 4),
    details=schemas.STRING,
    refreshed_at=schemas.TIMESTAMP_NTZ,
)
HOURLY_ENTRIES = schemas.schema(
    panel=schemas.STRING,
    label=schemas.STRING,
    hour_start=schemas.TIMESTAMP_NTZ,
    value=schemas.LONG,
    refreshed_at=schemas.TIMESTAMP_NTZ,
)

# Number of categories shown in the bar chart, the pie chart and the comparison dashboard.
BAR_CATEGORIES = 10
PIE_CATEGORIES = 8
COMPARED_CATEGORIES = 15


@dataclass(frozen=True)
class Panel:
    """A dashboard panel: a report plus SQL expressions for the plotted value and label.

    The defaults suit a single metric. A report without a ``rank`` column is ranked by label.
    """

    report: Callable[[], DataFrame]
    value: str
    label: str = "''"

    def entries(self, name: str, as_of: datetime) -> DataFrame:
        report_df = self.report()
        rank_expr = (
            "rank"
            if "rank" in report_df.columns
            else f"row_number() OVER (ORDER BY {self.label})"
        )
        entries_df = report_df.selectExpr(
            f"'{name}' AS panel",
            f"{self.label} AS label",
            f"{rank_expr} AS rank",
            f"{self.value} AS value",
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS details",
        )
        return entries_df.withColumn("refreshed_at", timestamp_ntz_literal(as_of))


def refresh_analysis(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Write and return the six panels covering the typed table's row counts and volume."""
    events_df = warehouse.market_events.read()
    with scratch_scope(warehouse.spark):
        profile_columns = ("category", "rows", "with_volume", "volume")
        profile_df = stage(
            categories.category_profile(events_df).select(*profile_columns)
        )
        top_categories = partial(categories.top_categories, profile_df)
        panels = {
            "total": Panel(partial(categories.event_count, profile_df), "event_count"),
            "top_categories": Panel(
                partial(top_categories, BAR_CATEGORIES), "event_count", "category"
            ),
            "category_pie": Panel(
                lambda: share_of_total(top_categories(PIE_CATEGORIES), "event_count"),
                "event_count",
                "category",
            ),
            "top_events": Panel(
                partial(events.top_events, events_df), "volume_num", "doc_id"
            ),
            "category_volume": Panel(
                partial(categories.category_volume, profile_df),
                "total_volume",
                "category",
            ),
            "timeline": Panel(
                partial(events.daily_timeline, events_df, as_of),
                "records_inserted",
                "date(day_start)",
            ),
        }
        return _store(warehouse, "analysis_dashboard", panels, as_of)


def refresh_comparison(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Write and return the eight panels comparing the typed table with the raw collection."""
    events_df = warehouse.market_events.read()
    sizes_df = warehouse.size_snapshots.read_since(
        lookback_start_date(as_of, snapshots.SNAPSHOT_VALIDITY)
    )
    with scratch_scope(warehouse.spark):
        profile_df = stage(categories.category_profile(events_df))
        top_categories = partial(
            categories.top_categories, profile_df, COMPARED_CATEGORIES
        )
        completeness = partial(
            categories.category_completeness, profile_df, COMPARED_CATEGORIES
        )
        panels = {
            "cleaned_count": Panel(
                partial(categories.event_count, profile_df), "event_count"
            ),
            "raw_count": Panel(
                partial(snapshots.recent_raw_count, sizes_df, as_of), "raw_count"
            ),
            "quality": Panel(
                partial(quality.quality_profile, profile_df, "cleaned"), "quality_pct"
            ),
            "categories": Panel(top_categories, "event_count", "category"),
            "completeness": Panel(completeness, "completeness_pct", "category"),
            "status": Panel(
                partial(events.status_distribution, events_df, as_of),
                "event_count",
                "status",
            ),
            "top_events": Panel(
                partial(events.top_events_detail, events_df, as_of),
                "volume_num",
                "doc_id",
            ),
            "timeline": Panel(
                partial(events.hourly_timeline, events_df, as_of),
                "records_inserted",
                "substring_index(string(hour_start), ':', 1)",
            ),
        }
        return _store(warehouse, "comparison_dashboard", panels, as_of)


def refresh_operations(
    warehouse: Warehouse, as_of: datetime, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Write and return the hourly panels for runs, messages, writes and errors.

    Only the daily log partitions that overlap the ``lookback`` window are read.
    """
    start_date = lookback_start_date(as_of, lookback)
    logs = {
        "stage_runs": read_runs_since(warehouse, start_date),
        "offset_log": warehouse.offset_log.read_since(start_date),
        "batch_log": warehouse.batch_log.read_since(start_date),
        "error_log": warehouse.error_log.read_since(start_date),
    }
    entries_df = operations.compute_hourly_panel_metrics(
        logs, as_of, lookback
    ).withColumn("refreshed_at", timestamp_ntz_literal(as_of))
    return (
        warehouse.table("operations_dashboard", HOURLY_ENTRIES)
        .replace(entries_df)
        .read()
    )


def _store(
    warehouse: Warehouse, table_name: str, panels: dict[str, Panel], as_of: datetime
) -> DataFrame:
    table = warehouse.table(table_name, PANEL_ENTRIES)
    table.replace_in_pieces(
        [partial(panel.entries, name, as_of) for name, panel in panels.items()]
    )
    return table.read()
