"""Top-k selection, latest row per key, and summary statistics for small aggregated reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, last, max_by, row_number, struct, try_divide


def top(rows: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order``, with a leading 1-based ``rank`` column.

    Each task keeps only its local top ``n``, so only those rows are sorted and ranked.
    """
    rank = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(rank.alias("rank"), "*")


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the last row by ``order`` for each key, plus any ``aggregates``.

    Nulls sort first. Partial aggregation runs before the shuffle, so even a key with a billion
    rows does not cause skew.
    """
    latest = max_by(struct(*columns), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def share_of_total(report: DataFrame, value: str) -> DataFrame:
    """Add ``share_pct``, each row's percentage of the total. Use only on aggregated rows."""
    total = F.sum(value).over(Window.partitionBy())
    return report.withColumn(
        "share_pct", try_divide(col(value).cast("double") * 100, total)
    )


def series_summary(report: DataFrame, value: str, order: str) -> DataFrame:
    """Add chart legend statistics to every row: the series' sum, mean and last non-null value."""
    window = Window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return report.withColumns(
        {
            "legend_sum": F.sum(value).over(window),
            "legend_mean": avg(value).over(window),
            "legend_last": last(value, ignorenulls=True).over(window),
        }
    )
