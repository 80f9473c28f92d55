"""Hourly run, message, write and error metrics for the operations dashboard panels."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from oddsmill.functions.times import in_lookback_window, time_bucket
from oddsmill.schemas import DATE_PARTITION_COLUMNS


class HourlyPanel(NamedTuple):
    """A log metric defined by a label column, a SQL expression to sum and a SQL row filter."""

    name: str
    label: str
    amount: str = "1"
    where: str = "true"

    @property
    def entry(self) -> Column:
        amount = coalesce(expr(self.amount), lit(0)).cast("bigint").alias("value")
        dimensions = lit(self.name).alias("panel"), col(self.label).alias("label")
        return when(expr(self.where), struct(*dimensions, amount))


PANELS = {
    "stage_runs": (
        HourlyPanel("runs", "run_type"),
        HourlyPanel("failed_runs", "run_type", where="status = 'failed'"),
    ),
    "offset_log": (
        HourlyPanel("published", "topic", "messages_count", "consumer_group IS NULL"),
        HourlyPanel(
            "consumed", "consumer_group", "messages_count", "consumer_group IS NOT NULL"
        ),
    ),
    "batch_log": (HourlyPanel("written", "collection_name", "row_count"),),
    "error_log": (HourlyPanel("errors", "source_stage"),),
}


def compute_hourly_panel_metrics(
    logs: Mapping[str, DataFrame], as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Sum ``value`` by ``panel`` and ``label`` for each hour that has rows within ``lookback``.

    Each log is scanned once for all of its panels, and all panels share one shuffle.
    """

    def build_entries(log_name: str) -> DataFrame:
        recent = logs[log_name].filter(
            in_lookback_window(DATE_PARTITION_COLUMNS[log_name], as_of, lookback)
        )
        hour = time_bucket(DATE_PARTITION_COLUMNS[log_name], "hour").alias("hour_start")
        return recent.select(
            hour, inline(array(*(panel.entry for panel in PANELS[log_name])))
        )

    entries = reduce(DataFrame.union, map(build_entries, PANELS)).filter(
        col("panel").isNotNull()
    )
    return entries.groupBy("panel", "label", "hour_start").agg(
        F.sum("value").alias("value")
    )
