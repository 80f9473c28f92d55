"""Data completeness reports for artwork, series and document keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    grouping,
    lag,
    lit,
    nullif,
    posexplode_outer,
    to_date,
    trunc,
    when,
)

from oddsmill.functions.metrics import has_artwork, safe_percent
from oddsmill.functions.values import JSON_TYPES, as_text, json_type
from oddsmill.operators.cleaning import REQUIRED_KEYS, any_missing_or_empty
from oddsmill.operators.loading import flatten_events
from oddsmill.operators.parsing import field, is_object, with_entries
from oddsmill.reports.categories import (
    COVERAGE_COLUMNS,
    category_profile,
    coverage_counts,
)
from oddsmill.reports.snapshots import get_recent_peak
from oddsmill.sources.scratch import stage


def quality_profile(profile: DataFrame, source: str) -> DataFrame:
    """Aggregate a ``category_profile`` into one row of quality metrics, even if it is empty."""
    totals = {
        name: coalesce(F.sum(name), lit(0))
        for name in ("rows", "with_artwork", *COVERAGE_COLUMNS)
    }
    return profile.agg(
        lit(source).alias("data_source"),
        totals["rows"].alias("total_records"),
        count_distinct("category").alias("unique_categories"),
        *(totals[name].alias(name) for name in COVERAGE_COLUMNS),
        safe_percent(totals["with_artwork"], totals["rows"]).alias("quality_pct"),
    )


def quality_comparison(
    profile: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the typed table's quality metrics and the raw collection's peak count in the past hour."""
    raw_count = get_recent_peak(snapshots, as_of).select(
        lit("raw").alias("data_source"), col("peak").alias("total_records")
    )
    return quality_profile(profile, "cleaned").unionByName(
        raw_count, allowMissingColumns=True
    )


def compute_quality_by_stage(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute quality metrics for raw documents, those passing strict cleaning, and the typed table."""
    flattened = flatten_events(
        docs, "category", *COVERAGE_COLUMNS.values(), variants=REQUIRED_KEYS
    )
    has_required_keys = ~any_missing_or_empty(map(field, REQUIRED_KEYS))
    grouped = flattened.filter(is_object()).groupBy(
        "category", has_required_keys.alias("passes")
    )
    doc_profile = stage(grouped.agg(*coverage_counts()))
    return (
        quality_profile(doc_profile, "raw")
        .unionByName(quality_profile(doc_profile.filter("passes"), "cleaned"))
        .unionByName(quality_profile(category_profile(events), "typed"))
    )


def build_weekly_report(events: DataFrame) -> DataFrame:
    """Report row counts, distinct events and quality by week and category, with weekly totals."""
    with_week = events.filter(col("inserted_at").isNotNull()).withColumn(
        "week_start", trunc(to_date("inserted_at"), "week")
    )
    grouping_sets = [["week_start", "category"], ["week_start"]]
    weekly_stats = with_week.groupingSets(grouping_sets, "week_start", "category").agg(
        (grouping("category") == 1).alias("is_total"),
        count("*").alias("records"),
        count_distinct(nullif("slug", lit(""))).alias("events"),
        safe_percent(count_if(has_artwork()), count("*")).alias("quality_pct"),
    )
    week_window = Window.partitionBy("is_total", "category").orderBy("week_start")
    is_consecutive = lag("week_start").over(week_window) == date_sub("week_start", 7)
    previous_count = when(is_consecutive, lag("records").over(week_window)).otherwise(0)
    columns = ("week_start", "is_total", "category", "records", "events", "quality_pct")
    return weekly_stats.select(
        *columns, (col("records") - previous_count).alias("records_change")
    )


def profile_fields(docs: DataFrame) -> DataFrame:
    """Profile the frequency and JSON types of each top-level key in the parseable documents."""
    objects = with_entries(docs, col("doc")).filter(col("entries").isNotNull())
    entries = objects.select(
        posexplode_outer("entries").alias("position", "field_name", "value")
    )
    typed_entries = entries.withColumn("type", json_type(col("value")))
    is_empty = when(col("type") == "string", as_text(col("value")) == "")
    # Count each object under its first key to get the total without parsing again.
    is_first_key = coalesce("position", lit(0)) == 0
    counts = stage(
        typed_entries.groupBy("field_name").agg(
            count("*").alias("documents"),
            count_if(is_empty).alias("empty_strings"),
            count_if(is_first_key).alias("objects"),
            *(
                count_if(col("type") == name).alias(f"{name}_values")
                for name in JSON_TYPES
            ),
        )
    )
    seen_types = array(*(when(col(f"{name}_values") > 0, name) for name in JSON_TYPES))
    total_objects = counts.agg(F.sum("objects")).scalar()
    return (
        counts.filter(col("field_name").isNotNull())
        .withColumn("objects", total_objects)
        .select(
            "field_name",
            "documents",
            "null_values",
            "empty_strings",
            array_compact(seen_types).alias("json_types"),
            safe_percent(col("documents"), col("objects")).alias("present_pct"),
        )
    )
