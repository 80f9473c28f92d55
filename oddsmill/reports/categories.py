"""Size, volume and quality per category. Categories compare as exact text; refetches all count.

Every report here is read off one ``category_profile``. Used for a single report, the profile
shrinks to the columns and aggregates that the report needs. A dashboard stages it once and
serves all its category panels from that one scan.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, try_divide

from oddsmill.functions.metrics import (
    has_artwork,
    presence_flag,
    quality_alert,
    quality_band,
    round_amount,
    rounded_ratio,
    safe_percent,
)
from oddsmill.operators.ordered import number_rows
from oddsmill.operators.ranking import top

# The counts of filled columns that the quality reports show, and the column behind each.
COVERAGE_COLUMNS = {
    "with_images": "image",
    "with_icons": "icon",
    "with_series": "series_slug",
}


@cache
def coverage_counts() -> tuple[Column, ...]:
    """Aggregates: all rows, and those with each or several of the ``COVERAGE`` columns."""
    return (
        F.count("*").alias("rows"),
        *(
            count_if(presence_flag(column)).alias(name)
            for name, column in COVERAGE_COLUMNS.items()
        ),
        count_if(has_artwork()).alias("with_artwork"),
        count_if(has_artwork() & presence_flag("series_slug")).alias("with_all"),
    )


def category_profile(events: DataFrame) -> DataFrame:
    """The counts and sums of each category, with the uncategorised rows as one more."""
    return events.groupBy("category").agg(
        *coverage_counts(),
        F.count("volume_num").alias("with_volume"),
        F.sum("volume_num").alias("volume"),
        F.min("end_date").alias("earliest_end_date"),
        F.max("end_date").alias("latest_end_date"),
    )


def event_count(profile: DataFrame) -> DataFrame:
    """One row with the number of stored rows."""
    return profile.agg(coalesce(F.sum("rows"), lit(0)).alias("event_count"))


def category_stats(profile: DataFrame) -> DataFrame:
    """Rows, volume and the range of end dates per category, largest first."""
    stats = _drop_null_categories(profile).select(
        "category",
        col("rows").alias("total_events"),
        _mean_volume(),
        col("volume").alias("total_volume"),
        "earliest_end_date",
        "latest_end_date",
    )
    return stats.orderBy(desc("total_events"), "category")


def top_categories(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most rows."""
    counts = _drop_null_categories(profile).select(
        "category", col("rows").alias("event_count")
    )
    return top(counts, n, desc("event_count"), "category")


def category_volume(profile: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most volume, counting only rows that have one."""
    traded = _drop_null_categories(profile).filter(col("with_volume") > 0)
    totals = traded.select(
        "category", col("with_volume").alias("total_events"), *_volume_metrics()
    )
    return top(totals, n, desc("total_volume"), "category")


def category_overview(profile: DataFrame) -> DataFrame:
    """Rows, mean volume and image coverage per category, the uncategorised rows included."""
    overview = profile.select(
        "category",
        col("rows").alias("total"),
        _mean_volume(),
        "with_images",
        _percent_of_rows("with_images").alias("image_percentage"),
    )
    return overview.orderBy(desc("total"), "category")


def category_completeness(profile: DataFrame, n: int = 15) -> DataFrame:
    """For the ``n`` largest categories, the share of rows with image, icon and series."""
    figures = _drop_null_categories(profile).select(
        "category",
        col("rows").alias("total_events"),
        *COVERAGE_COLUMNS,
        _percent_of_rows("with_all").alias("completeness_pct"),
        *_volume_metrics(),
    )
    return top(figures, n, desc("total_events"), "category")


def category_quality(profile: DataFrame) -> DataFrame:
    """Each category's quality, its colour band, and whether it is under the alert line."""
    graded = profile.select(
        "category",
        col("rows").alias("total_events"),
        col("with_artwork").alias("complete_events"),
        _percent_of_rows("with_artwork").alias("quality_pct"),
    )
    percent = col("quality_pct")
    return graded.withColumns(
        {"band": quality_band(percent), "alert": quality_alert(percent)}
    )


def distinct_categories(profile: DataFrame) -> DataFrame:
    """Every category once, numbered in code point order."""
    return number_rows(_drop_null_categories(profile).select("category"), "category")


def _drop_null_categories(profile: DataFrame) -> DataFrame:
    return profile.filter(col("category").isNotNull())


def _percent_of_rows(count: str) -> Column:
    return safe_percent(col(count), col("rows"))


def _mean_volume() -> Column:
    return try_divide(col("volume").cast("double"), col("with_volume")).alias(
        "avg_volume"
    )


def _volume_metrics() -> list[Column]:
    return [
        rounded_ratio(col("volume"), col("with_volume")).alias("avg_volume"),
        round_amount(col("volume"), digits=30).alias("total_volume"),
    ]
