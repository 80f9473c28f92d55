"""Metric and label expressions shared across reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nullif, when

from oddsmill.functions.times import timestamp_ntz_literal

# Minimum quality percentages for the yellow and green bands. Anything below green raises an alert.
YELLOW_THRESHOLD = 70
GREEN_THRESHOLD = 90


def presence_flag(column: str | Column) -> Column:
    """Return true unless the string is NULL or empty. Whitespace-only strings count as present."""
    text = col(column) if isinstance(column, str) else column
    return text.isNotNull() & (text != "")


def has_artwork() -> Column:
    """Return true if a typed row has both an image and an icon. This defines the quality metric."""
    return presence_flag("image") & presence_flag("icon")


def round_amount(amount: Column, digits: int = 20) -> Column:
    """Round to two decimal places, half away from zero, and cast to decimal."""
    return F.round(amount, 2).cast(f"decimal({digits},2)")


def rounded_ratio(total: Column, count: Column, digits: int = 20) -> Column:
    """Round ``total / count`` to two decimal places, half away from zero; NULL if ``count`` is 0.

    Spark's decimal division rounds before ``round`` does, which can turn 0.004999996 into 0.01.
    Integer division in hundredths avoids this double rounding.
    """
    magnitude = call_function(
        "div", F.abs(total) * 200 + count, nullif(count, lit(0)) * 2
    )
    hundredths = when(total < 0, -magnitude).otherwise(magnitude).cast("decimal(20,0)")
    return (hundredths / 100).cast(f"decimal({digits},2)")


def safe_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, exact to two places; NULL if ``total`` is 0."""
    return rounded_ratio(part * 100, total, digits=5)


def event_status(end_date_col: str, as_of: datetime) -> Column:
    """Return ``Active`` if the end date is after ``as_of``, ``Unknown`` if NULL, else ``Ended``."""
    end = col(end_date_col)
    return (
        when(end > timestamp_ntz_literal(as_of), "Active")
        .when(end.isNull(), "Unknown")
        .otherwise("Ended")
    )


def quality_band(percent: Column) -> Column:
    """Map a quality percentage to ``green``, ``yellow`` or ``red``."""
    return (
        when(percent >= GREEN_THRESHOLD, "green")
        .when(percent >= YELLOW_THRESHOLD, "yellow")
        .when(percent.isNotNull(), "red")
    )


def quality_alert(percent: Column) -> Column:
    """Return true if a quality percentage is non-NULL and below the alert threshold."""
    return coalesce(percent < GREEN_THRESHOLD, lit(False))
